"""Model hyperparameters and preset training profiles."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted trees. ``patience`` only applies to early stopping on a holdout set."""

    rounds: int
    learning_rate: float
    row_share: float
    column_share: float
    min_leaf_rows: int
    depth: int = 5
    bins: int = 64
    patience: int = 5
    seed: int = 0


@dataclass(frozen=True)
class BaggingConfig:
    """Hyperparameters for regression trees that consider log2(number of features) features at each split.

    With more than one tree, each is trained on its own bootstrap sample.
    """

    trees: int
    depth: int
    bins: int = 64
    seed: int = 0


@dataclass(frozen=True)
class Forests:
    """Hyperparameters for pairs of classification forests.

    Nodes smaller than ``min_split`` are not split; a float is a fraction of the samples and an int is a sample count.
    Each forest's trees are divided into ``folds`` groups, and each group is trained with one fold held out.
    """

    pairs: int
    trees: int
    min_split: float | int
    folds: int = 3

    def __post_init__(self) -> None:
        if self.pairs < 1 or not 2 <= self.folds <= self.trees:
            raise ValueError(
                f"forests need a pair, two folds and a tree for each fold: {self}"
            )


@dataclass(frozen=True)
class Cascading:
    """Hyperparameters for a cascade. Layers are added while holdout accuracy improves by more than ``tolerance``."""

    layer: Forests = Forests(pairs=2, trees=101, min_split=0.05)
    holdout: float | int = 0.2
    tolerance: float = 0.0
    layer_limit: int | None = None


@dataclass(frozen=True)
class Profile:
    """Settings for all five models and for the random holdout shared by the two boosted models."""

    ranker: BoostingConfig = BoostingConfig(
        rounds=3500,
        learning_rate=0.01,
        row_share=0.7,
        column_share=0.7,
        min_leaf_rows=5,
    )
    classifier: BoostingConfig = BoostingConfig(
        rounds=3000,
        learning_rate=0.05,
        row_share=0.8,
        column_share=0.9,
        min_leaf_rows=20,
    )
    tree: BaggingConfig = BaggingConfig(trees=1, depth=10)
    forest: BaggingConfig = BaggingConfig(trees=100, depth=8)
    scanning: Forests = Forests(pairs=1, trees=30, min_split=0.1)
    cascade: Cascading = Cascading()
    holdout_share: float = 0.1
    holdout_seed: int = 33


FULL = Profile()

# For jobs that include the ranker. It has no early stopping and each boosting round takes about eight Spark jobs, so
# both boosted models use a higher learning rate. The classifier still stops early, and the other models match FULL.
STANDARD = Profile(
    ranker=replace(FULL.ranker, rounds=50, learning_rate=0.1),
    classifier=replace(FULL.classifier, learning_rate=0.2),
)

# Fewer boosting rounds at a higher learning rate, fewer trees and a shallow cascade. Models still train on every row.
QUICK = Profile(
    ranker=replace(FULL.ranker, rounds=12, learning_rate=0.2),
    classifier=replace(FULL.classifier, rounds=12, learning_rate=0.2),
    forest=replace(FULL.forest, trees=20),
    scanning=replace(FULL.scanning, trees=8, folds=2),
    cascade=Cascading(
        layer=replace(FULL.cascade.layer, trees=20, folds=2), layer_limit=2
    ),
)

PROFILES = {"full": FULL, "standard": STANDARD, "quick": QUICK}
