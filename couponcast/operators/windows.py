"""Window aggregates within an owner, such as a user, that stay balanced when one owner has a huge share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from couponcast.operators.skew import SHARD, HotKeys

_CELL = "_cell"


@dataclass(frozen=True)
class GroupAggregate:
    """``merge`` of ``value`` over the owner's rows that agree with the current row in the ``within`` columns.

    ``merge`` must also combine its own partial results, as ``sum``, ``min`` and ``max`` do. With ``order``, an integer
    column of few distinct values such as a day number, only rows ``between`` two offsets from the current one count.
    """

    merge: Callable[[Column], Column]
    value: Column
    within: tuple[str, ...] = ()
    order: str | None = None
    between: tuple[int, int] = (Window.unboundedPreceding, Window.currentRow)

    @property
    def cell(self) -> tuple[str, ...]:
        """The columns, besides the owner, on which the result depends."""
        return (*self.within, self.order) if self.order else self.within

    def frame(self, group: Sequence[str]) -> WindowSpec:
        """The rows, or partial results, of a group that feed one result."""
        window = Window.partitionBy(*group)
        return (
            window.orderBy(self.order).rangeBetween(*self.between)
            if self.order
            else window
        )


AggregationStep = Mapping[str, GroupAggregate]


def with_group_aggregates(
    rows: DataFrame, owner: HotKeys, spread_by: Sequence[str], *steps: AggregationStep
) -> DataFrame:
    """Add the named aggregates to every row. Null is a value in all keys, and a step may read earlier steps' columns.

    Ordinary owners are shuffled once, and all windows run on that partitioning. A frequent owner would fill one task
    that way, so its rows are cut into shards by ``spread_by``, and each shard is sent the results that it needs.
    """
    ordinary = owner.divide(rows.where(~owner.is_hot) if owner else rows, owner.keys)
    for step in steps:
        direct = {
            name: spec.merge(spec.value).over(spec.frame([*owner.keys, *spec.within]))
            for name, spec in step.items()
        }
        ordinary = _add_windows(ordinary, owner.keys, step, direct)
    if not owner:
        return ordinary
    sharded = rows.where(owner.is_hot).withColumn(SHARD, owner.shard(spread_by))
    for step in steps:
        sharded = _attach_group_results(
            sharded, _aggregate_across_shards(sharded, owner.keys, step), owner, step
        )
    return ordinary.unionByName(sharded.drop(SHARD))


def _aggregate_across_shards(
    rows: DataFrame, owner: Sequence[str], step: AggregationStep
) -> DataFrame:
    """One row per shard and cell that occur together, holding that cell's aggregates over all shards.

    The window sees one partial result per shard and ``order`` value, however many rows the owner has.
    """
    cells = sorted({spec.cell for spec in step.values()})
    columns = sorted({column for cell in cells for column in cell})
    partial = rows.groupingSets(
        [(*owner, SHARD, *cell) for cell in cells], *owner, SHARD, *columns
    ).agg(
        F.grouping_id().alias(_CELL),
        *(spec.merge(spec.value).alias(name) for name, spec in step.items()),
    )
    # Columns outside a row's cell are null, so one partitioning serves every kind of cell.
    group = [
        *owner,
        *sorted({column for spec in step.values() for column in spec.within}),
        _CELL,
    ]
    merged = {}
    for name, spec in step.items():
        # A grouping id has one bit for each column that its set leaves out.
        own_cell = sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in spec.cell
        )
        merged[name] = spec.merge(F.when(F.col(_CELL) == own_cell, F.col(name))).over(
            spec.frame(group)
        )
    return partial.withColumns(merged)


def _attach_group_results(
    rows: DataFrame, results: DataFrame, owner: HotKeys, step: AggregationStep
) -> DataFrame:
    """Shuffle the results in among the rows and copy each across its cell: one shuffle in place of a join per cell."""
    shard = [*owner.keys, SHARD]
    mixed = owner.divide(rows.unionByName(results, allowMissingColumns=True), shard)
    copies = {
        name: F.max(name).over(Window.partitionBy(*shard, *spec.cell))
        for name, spec in step.items()
    }
    return (
        _add_windows(mixed, shard, step, copies)
        .where(F.col(_CELL).isNull())
        .drop(_CELL)
    )


def _add_windows(
    rows: DataFrame,
    partition: Sequence[str],
    step: AggregationStep,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Sort once for a cell and all its prefixes. Left to itself, the optimizer would sort again for every window."""
    sorted_by = None
    for name, spec in sorted(step.items(), key=lambda item: item[1].cell, reverse=True):
        if sorted_by is None or sorted_by[: len(spec.cell)] != spec.cell:
            sorted_by = spec.cell
            rows = rows.sortWithinPartitions(*partition, *sorted_by)
        rows = rows.withColumn(name, columns[name])
    return rows
