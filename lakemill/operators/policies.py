"""Access policies: redaction, row filters and column masks.

A policy is defined once and applied on every read of a table.  Open-source
Spark has no group directory, so the caller's membership is passed in; it is
a literal, so for members the optimizer folds the policy away entirely.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDACTED = "REDACTED"
MASK = "*********"  # nine asterisks shown instead of a masked value


def redact(c: Column, member: bool) -> Column:
    """Members see the value as text; others see ``REDACTED``."""
    return F.when(F.lit(member), c.cast("string")).otherwise(F.lit(REDACTED))


def mask(c: Column, member: bool) -> Column:
    """Members see the value; others see nine asterisks, also for NULL."""
    return F.when(F.lit(member), c.cast("string")).otherwise(F.lit(MASK))


def row_filter(predicate: Column, member: bool) -> Column:
    """Filter condition: members see every row; others see rows where the
    predicate is true.  A NULL outcome hides the row, because a filter keeps
    only true rows.  The membership literal folds away, leaving the plain
    predicate, which the Parquet reader can apply to row groups."""
    return F.lit(member) | predicate


@dataclass(frozen=True)
class Policy:
    """Row filter and column rules of one table."""

    row_predicate: Callable[[], Column] | None = None
    columns: Mapping[str, Callable[[Column, bool], Column]] = field(default_factory=dict)

    def apply(self, df: DataFrame, member: bool) -> DataFrame:
        if self.row_predicate is not None:
            df = df.filter(row_filter(self.row_predicate(), member))
        if self.columns:
            df = df.withColumns(
                {name: rule(F.col(name), member) for name, rule in self.columns.items()}
            )
        return df
