"""Passenger list jobs: typed loads, joins, partitioned writes and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators.relational import group_argmax
from lakemill.session import workspace
from lakemill.sources.sinks import write_partitioned
from lakemill.sources.tables import read_table


def passengers_with_finances(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers left-joined to their finances (a passenger may appear twice)."""
    p = read_table(spark, folder, "passengers")
    f = read_table(spark, folder, "passenger_finances")
    return p.join(f, "passenger_id", "left")


def passenger_income_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write joined passengers with known age partitioned by sex, then read the
    table back and summarise income and age per sex."""
    ws = workspace(spark, "passenger_income", folder)
    target = f"{ws}/passengers_by_sex"
    rows = passengers_with_finances(spark, folder).filter(F.col("age").isNotNull())
    write_partitioned(rows, target, ["sex"])
    stored = spark.read.parquet(target)
    return stored.groupBy("sex").agg(
        F.avg("monthly_income").alias("avg_income"), F.max("age").alias("max_age"))


def survival_rate_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Survival percentage, and mean savings of non-survivors with known age."""
    p = read_table(spark, folder, "passengers")
    rate = p.agg((F.lit(100.0) * F.count_if(F.col("survived") == 1) / F.count(F.lit(1))).alias("survival_pct"))
    lost = passengers_with_finances(spark, folder).filter(
        (F.col("survived") == 0) & F.col("age").isNotNull())
    savings = lost.agg(F.avg("savings").alias("mean_savings_not_survived"))
    # both sides are single-row aggregates, combined by position
    return rate.withColumn("_k", F.lit(1)).join(savings.withColumn("_k", F.lit(1)), "_k").drop("_k")


def richest_survivor_per_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving passengers with known age holding their sex's highest income."""
    rows = passengers_with_finances(spark, folder).filter(
        (F.col("survived") == 1) & F.col("age").isNotNull() & F.col("monthly_income").isNotNull())
    return group_argmax(rows, ["sex"], "monthly_income").select(
        "passenger_id", "sex", "name", "age", "monthly_income")


PASSENGER_INCOME_SQL = """
SELECT sex, AVG(monthly_income) AS avg_income, MAX(age) AS max_age
FROM passengers p LEFT JOIN passenger_finances f USING (passenger_id)
WHERE age IS NOT NULL GROUP BY sex
"""

SURVIVAL_RATE_SQL = """
SELECT (SELECT 100.0 * COUNT(*) FILTER (WHERE survived = 1) / COUNT(*) FROM passengers) AS survival_pct,
       (SELECT AVG(savings) FROM passengers p LEFT JOIN passenger_finances f USING (passenger_id)
        WHERE survived = 0 AND age IS NOT NULL) AS mean_savings_not_survived
"""

RICHEST_SURVIVOR_SQL = """
WITH kept AS (SELECT passenger_id, sex, name, age, monthly_income
              FROM passengers p LEFT JOIN passenger_finances f USING (passenger_id)
              WHERE survived = 1 AND age IS NOT NULL AND monthly_income IS NOT NULL)
SELECT * FROM kept k
WHERE monthly_income = (SELECT MAX(monthly_income) FROM kept m WHERE m.sex IS NOT DISTINCT FROM k.sex)
"""
