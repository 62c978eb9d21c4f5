"""Deduplicating stores fed by delivery batches, safe to rerun and to restart.

The store is a log partitioned by batch.  A merge reads the source once for all open
batches and writes the per-identity counts of batch b into partition ``load_batch=b``
(replacing the partitions of open batches only), then records all of them in the commit log.  The store
view groups the log by identity: first_batch is the smallest batch an identity
arrived in, deliveries the number of rows that carried it.  Hence

* a re-sent row inserts nothing new (its identity already has a first batch),
* rerunning a committed batch is skipped, and rerunning an uncommitted one
  rewrites the same partition,
* a restart merges the batches that are not committed yet, whether they are newer than
  the last commit or arrived late; partitions without a commit do not count,
* grouping batches into runs does not change the result.

Each merge touches only its own batch's rows; nothing rewrites the store.
Identity is every column except the batch, nulls equal to nulls.  Rows without a batch number
belong to no delivery and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

BATCH = "load_batch"


class BatchStore:
    """A deduplicating store of rows identified by ``identity`` columns."""

    def __init__(self, spark: SparkSession, path: str, identity: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.identity = identity
        self._columns: StructType | None = None

    @property
    def _log(self) -> str:
        return f"{self.path}/log"

    @property
    def _commits(self) -> str:
        return f"{self.path}/commits"

    def committed(self) -> list[int]:
        """Batches whose merge has completed."""
        try:
            rows = self.spark.read.parquet(self._commits).select(BATCH).distinct().collect()
        except Exception as err:  # a new store has no commit log yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return []
            raise
        return sorted(r[0] for r in rows)

    def last_committed(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def merge(self, source: DataFrame, batches: list[int] | None = None) -> list[int]:
        """Merge the given batches of ``source`` (default: all) that are not committed yet; returns their numbers.

        All of them are written together and committed together, so an interrupted run leaves the store as it was.
        """
        self._columns = source.select(*self.identity).schema
        batch = F.col(BATCH)
        rows = source.where(batch.isNotNull() & ~batch.isin(self.committed()))
        if batches is not None:
            rows = rows.where(batch.isin(batches))
        written = Observation("merged_batches")
        counts = (rows.groupBy(BATCH, *self.identity).agg(F.count(F.lit(1)).alias("rows"))
                  .observe(written, F.collect_set(BATCH).alias("batches")))
        (counts.hint("rebalance", batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(BATCH).parquet(self._log))
        merged = sorted(written.get["batches"])
        if merged:
            commits = self.spark.createDataFrame([(number,) for number in merged], f"{BATCH} int")
            commits.coalesce(1).write.mode("append").parquet(self._commits)
        return merged

    def view(self) -> DataFrame:
        """One row per stored identity with first_batch and deliveries; no rows after merging an empty source."""
        if self._columns is not None and not self.committed():
            empty = StructType(list(self._columns)).add("first_batch", IntegerType()).add("deliveries", LongType())
            return self.spark.createDataFrame([], empty)
        log = self.spark.read.parquet(self._log)
        done = self.spark.read.parquet(self._commits).select(BATCH).distinct()
        committed_log = log.join(F.broadcast(done), BATCH, "left_semi")
        return committed_log.groupBy(*self.identity).agg(
            F.min(BATCH).cast("int").alias("first_batch"), F.sum("rows").cast("long").alias("deliveries"))
