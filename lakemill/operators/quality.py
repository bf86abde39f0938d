"""Quality rules: quarantine flags, rule counts, constraint checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.columns import is_missing


class RuleViolation(ValueError):
    """Raised when data breaks a rule that must hold before a write."""


def quarantine_flag(required: Sequence[str]) -> Column:
    """True when any required column is NULL; never NULL itself."""
    flag = F.lit(False)
    for c in required:
        flag = flag | F.col(c).isNull()
    return flag


def flag_quarantine(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add ``is_quarantined``."""
    return df.withColumn("is_quarantined", quarantine_flag(required))


def split_quarantine(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined rows; every row lands in exactly one."""
    q = F.col("is_quarantined")
    return flagged.filter(~q), flagged.filter(q)


def valid_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with every required column present."""
    return df.filter(~quarantine_flag(required))


def rule_failures(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per named rule: rows where it is false or NULL, and all rows.

    A single pass over the data: every rule is one ``count_if`` of the same
    aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [
        F.count_if(~F.coalesce(rule, F.lit(False))).alias(f"_r{i}")
        for i, rule in enumerate(rules.values())
    ]
    counts = df.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("failed_rows"))
        for i, name in enumerate(rules)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r"), "_total").select(
        "r.rule", "r.failed_rows", F.col("_total").alias("total_rows")
    )


def assert_rules(df: DataFrame, rules: Mapping[str, Column]) -> None:
    """Raise :class:`RuleViolation` when any rule fails on any row."""
    failed = [
        (r["rule"], r["failed_rows"])
        for r in rule_failures(df, rules).collect()
        if r["failed_rows"]
    ]
    if failed:
        detail = ", ".join(f"{name}: {n} rows" for name, n in failed)
        raise RuleViolation(f"rule violated: {detail}")


def null_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL (or NaN) count, whether any, and the row count."""
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [
        F.count_if(is_missing(c, types[c])).alias(f"_n{i}") for i, c in enumerate(columns)
    ]
    counts = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(columns)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r"), "_rows").select(
        "r.column_name",
        (F.col("r.null_count") > 0).alias("has_null"),
        "r.null_count",
        F.col("_rows").alias("rows"),
    )


def not_null_check(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NOT NULL constraint report: per column, violating rows and a pass flag."""
    rep = null_report(df.select(*columns), columns)
    return rep.select(
        "column_name",
        F.col("null_count").alias("null_rows"),
        (F.col("null_count") == 0).alias("passes"),
    )


def refuse_nulls(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise :class:`RuleViolation` if a constrained column holds NULL."""
    bad = [r for r in not_null_check(df, columns).collect() if not r["passes"]] if columns else []
    if bad:
        detail = ", ".join(f"{r['column_name']}: {r['null_rows']} NULL rows" for r in bad)
        raise RuleViolation(f"NOT NULL constraint violated: {detail}")


def write_not_null(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write ``df`` only when no constrained column holds NULL; else refuse."""
    refuse_nulls(df, columns)
    df.write.mode("overwrite").parquet(path)


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, plus the NULL key when present."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter((F.col("rows") > 1) | any_null)


def foreign_key_orphans(
    child: DataFrame, parent: DataFrame, keys: Sequence[str], name: str = "rows"
) -> DataFrame:
    """Non-NULL child keys missing from the parent, with their child row counts.

    The child is reduced to one row per key before the anti join, so the join
    moves one row per key rather than every child row.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counts = child.filter(present).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return counts.join(parent.select(*keys).distinct(), on=list(keys), how="left_anti")
