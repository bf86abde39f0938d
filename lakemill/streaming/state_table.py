"""Replay-safe keyed tables maintained by ``foreachBatch``.

A micro-batch can be delivered again after a failure.  Each batch ``n``
therefore builds version ``n`` of the table only from version ``n - 1`` and
its own rows; a replay of batch ``n`` recomputes exactly the same version
and overwrites its own output, so nothing is counted twice or lost.

Rows are placed in buckets by a hash of the key.  A batch rewrites only the
buckets its keys fall in; a small manifest per version names, for every
bucket, the version whose files hold it, so untouched buckets are shared
between versions rather than copied.  The manifest is written last and is
the version's commit point.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.streaming import files

_MANIFEST = "manifest"
_DATA = "data"


def bucket_column(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


class VersionedTable:
    """A keyed table updated once per micro-batch by ``merge(old, batch)``.

    ``merge`` receives the current rows of the buckets the batch touches (None
    when there are none yet) and the batch, and returns the new rows of those
    buckets.  Rows must keep their key, which decides their bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
        keys: Sequence[str],
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge = merge
        self.keys = list(keys)
        # a new table takes as many buckets as the session shuffles into;
        # an existing table keeps the count stored in its manifest
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        self._superseded: list[str] = []
        self._written: set[str] = set()

    # --- versions ---------------------------------------------------------------

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{_MANIFEST}/v={version:012d}.json"

    def _bucket_path(self, version: int, bucket: int) -> str:
        return f"{self.root}/{_DATA}/v={version:012d}/_bucket={bucket}"

    def _versions(self) -> list[int]:
        names = files.child_names(self.spark, f"{self.root}/{_MANIFEST}")
        return sorted(int(n[2:-5]) for n in names if n.startswith("v=") and n.endswith(".json"))

    def _manifest(self, before: int | None = None) -> dict[int, int]:
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return {}
        raw = json.loads(files.read_text(self.spark, self._manifest_path(versions[-1])))
        self.buckets = int(raw["buckets"])
        return {int(b): int(v) for b, v in raw["versions"].items()}

    # --- batch --------------------------------------------------------------------

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        manifest = self._manifest(before=batch_id)
        batch = batch.withColumn("_bucket", bucket_column(self.keys, self.buckets)).persist()
        try:
            touched = sorted(r["_bucket"] for r in batch.select("_bucket").distinct().collect())
            if not touched:
                return
            paths = [self._bucket_path(manifest[b], b) for b in touched if b in manifest]
            old = self.spark.read.parquet(*paths) if paths else None
            new = self.merge(old, batch.drop("_bucket"))
            new = new.withColumn("_bucket", bucket_column(self.keys, self.buckets))
            # a task for each bucket: the writer sorts what a task holds, and hashed buckets would share tasks
            (new.repartitionById(self.buckets, "_bucket").write.mode("overwrite").partitionBy("_bucket")
             .parquet(f"{self.root}/{_DATA}/v={batch_id:012d}"))
            written = {int(n.split("=", 1)[1]) for n in
                       files.child_names(self.spark, f"{self.root}/{_DATA}/v={batch_id:012d}")
                       if n.startswith("_bucket=")}
            self._written.update(self._bucket_path(batch_id, b) for b in written)
            updated = dict(manifest)
            for b in touched:
                if b in written:
                    updated[b] = batch_id
                else:
                    updated.pop(b, None)
            files.write_text(self.spark, self._manifest_path(batch_id),
                             json.dumps({"buckets": self.buckets, "versions": updated}))
        finally:
            batch.unpersist()
        # data replaced by this version stays until the next version commits,
        # since a replay of this batch would read it again; only data this
        # writer wrote itself is ever removed
        for path in self._superseded:
            files.remove(self.spark, path)
            self._written.discard(path)
        self._superseded = [p for p in (self._bucket_path(manifest[b], b) for b in touched
                                        if b in manifest and manifest[b] != batch_id)
                            if p in self._written]

    def read(self) -> DataFrame | None:
        """The newest committed version, or None before the first batch."""
        manifest = self._manifest()
        if not manifest:
            return None
        return self.spark.read.parquet(*[self._bucket_path(v, b) for b, v in sorted(manifest.items())])
