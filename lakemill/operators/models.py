"""Model training helpers on Spark ML: hashed splits and folds, feature
preparation, random search over parameters, and model persistence."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.functions.columns import hash_unit


def hash_split(key: Column | str, fraction: float = 0.8, seed: int = 1) -> Column:
    """'train' or 'test' from a hash of the key and seed; repeatable anywhere."""
    return F.when(hash_unit(key, seed) < fraction, F.lit("train")).otherwise(F.lit("test"))


def hash_fold(key: Column | str, folds: int = 5, seed: int = 1) -> Column:
    return F.floor(hash_unit(key, seed) * folds).cast("int")


def imputed_features(columns: Sequence[str], output: str = "features", strategy: str = "mean") -> list:
    """Stages that fill missing values (learned on the training rows) and pack a vector."""
    filled = [f"{c}__filled" for c in columns]
    return [
        Imputer(inputCols=list(columns), outputCols=filled, strategy=strategy),
        VectorAssembler(inputCols=filled, outputCol=output),
    ]


# rows that a task of a fit gets at most
ROWS_A_TASK = 1_000_000


def in_few_partitions(rows: DataFrame, count: int, worth: int = ROWS_A_TASK) -> DataFrame:
    """``count`` rows in partitions of at most about a million, for fitting.

    A fit passes over its rows in a job for each step, and over many small
    partitions these jobs do little but start tasks and merge their results.
    While cores are free, every ``worth`` rows get a task of their own.
    """
    spread = min(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / worth))
    return rows.coalesce(max(1, spread, math.ceil(count / ROWS_A_TASK)))


def positive_probability(pred: DataFrame, name: str = "score") -> DataFrame:
    """Probability of class 1 from a classifier's probability vector."""
    return pred.withColumn(name, vector_to_array("probability")[1])


def log_uniform(rng: np.random.Generator, lo: float, hi: float) -> float:
    return float(math.exp(rng.uniform(math.log(lo), math.log(hi))))


@dataclass
class Trial:
    trial: int
    params: dict
    score: float
    model: PipelineModel


def run_trials(
    params: Sequence[dict],
    fit_and_score: Callable[[dict], tuple[float, PipelineModel]],
    parallelism: int = 4,
) -> list[Trial]:
    """Fit one model per parameter set, several at a time.

    Each trial submits its own Spark jobs from a driver thread, so trials
    share the cluster instead of running one after another.
    """
    def one(i_p):
        i, p = i_p
        score, model = fit_and_score(p)
        return Trial(i + 1, dict(p), score, model)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(one, enumerate(params)))


def runs_table(spark: SparkSession, trials: Sequence[Trial], metric: str) -> DataFrame:
    rows = [(t.trial, str(sorted(t.params.items())), float(t.score)) for t in trials]
    return spark.createDataFrame(rows, f"trial int, params string, {metric} double")


def best_trial(trials: Sequence[Trial]) -> Trial:
    """The highest score; on a tie the newest (latest) trial."""
    return max(trials, key=lambda t: (t.score, t.trial))


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def pipeline(stages: list) -> Pipeline:
    return Pipeline(stages=stages)


class ModelHistory:
    """Saved versions of one model and the record of which was deployed when.

    Every version keeps its own folder.  Deploying appends a row to the
    record, so the current model changes in one step and earlier ones can
    still be loaded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def deploy(self, model: PipelineModel, **notes: str | float | None) -> str:
        """Save ``model`` as a new version, make it the current one and return the version."""
        version = uuid.uuid4().hex
        model.write().save(f"{self.folder}/versions/{version}")
        row = self.spark.range(1).select(
            F.lit(version).alias("version"), F.current_timestamp().alias("deployed_at"), F.to_json(F.create_map(
                *[F.lit(x).cast("string") for pair in notes.items() for x in pair])).alias("notes"))
        row.write.mode("append").parquet(f"{self.folder}/deployments")
        return version

    def deployments(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/deployments")

    def current(self) -> PipelineModel:
        """The model deployed last."""
        last = self.deployments().orderBy(F.col("deployed_at").desc(), "version").first()
        return PipelineModel.load(f"{self.folder}/versions/{last['version']}")
