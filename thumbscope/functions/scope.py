"""Review filters for ingestion and analysis: language, purchase channel and polarity."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Scope:
    """Filter criteria for reviews. A field set to None matches every row, including nulls."""

    language: str | None = None
    steam_purchase: bool | None = None
    voted_up: bool | None = None

    @property
    def settings(self) -> dict[str, str | bool]:
        """The required value of each filtered field; empty if no filters are set."""
        return {
            field: value for field, value in vars(self).items() if value is not None
        }

    def condition(self, get_column: Callable[[str], Column] = col) -> Column:
        """Return the scope as a predicate that can be pushed down to Parquet scans."""
        predicate = lit(True)
        for name, value in self.settings.items():
            predicate &= get_column(name) == value
        return predicate
