"""Session helpers: where jobs keep their tables and stream checkpoints.

Jobs that write intermediate tables (bronze, silver, gold, feature tables,
saved models) or stream checkpoints keep them below the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage, so the state survives the loss of any executor and a restarted job
resumes from it.  Only a local session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_ROOT_SUBDIR = "lakemill"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, set as
    its checkpoint folder.  A cluster session without it is refused, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # Spark adds a folder per application below the folder it was given;
        # jobs keep their state beside it, so a restarted application finds it
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "that jobs can keep their tables and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="lakemill-")
    sc.setCheckpointDir(root)
    return root


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def workspace(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    The folder name depends on the job and its input paths, so that running
    the same job again resumes from its own checkpoints, while the same job
    over other inputs never mixes state with it.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    path = f"{checkpoint_root(spark)}/{_ROOT_SUBDIR}/{job}/{digest}"
    local = _strip_scheme(path)
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path


def table_path(folder: str, name: str) -> str:
    """Path of a stored Parquet table named ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
