"""Discovery of named queries for the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from couponcast.plans import (
    components,
    deep_forests,
    entities,
    history,
    ingestion,
    ordering,
    predictions,
    quality,
    redemption,
    row_features,
    scores,
    streams,
    tree_models,
)

_MODULES = (
    ingestion,
    quality,
    row_features,
    entities,
    history,
    ordering,
    components,
    tree_models,
    deep_forests,
    predictions,
    scores,
    redemption,
    streams,
)


class Query(NamedTuple):
    """A query function and its optional DuckDB reference SQL."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def fits_models(self) -> bool:
        """Whether the query takes a ``profile`` of model sizes."""
        return "profile" in inspect.signature(self.run).parameters


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public function in the query modules, keyed by name."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
