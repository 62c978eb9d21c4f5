"""Helpers shared by the text operators: table access, stage files and total orders over large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.settings import work_path
from taxilens.sources.sinks import stage_parquet

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(df: DataFrame, kind: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Lost executors then cost no recomputation of earlier steps, and the planner knows the
    table's real size when it chooses between a broadcast and a shuffle join.
    """
    return stage_parquet(df, work_path(df.sparkSession, f"llm/{kind}"))


def word_count(text: Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add ``position`` (from 1) and running sums in a total order, without moving all rows into one task.

    Rows are split by ranges of the order; each range sums its own rows and adds the total of the
    ranges before it.  ``totals`` maps a new column to the column it sums.  Only the range totals,
    one row per partition, meet in one window.
    """
    ranges = stage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = {"position": F.lit(1), **{new: F.col(old) for new, old in totals.items()}}
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.groupBy("_range").agg(*[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
               .select("_range", *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in sums]))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.join(offsets, "_range")
            .select(*df.columns, *[(F.sum(c).over(within) + F.col(f"_{n}")).alias(n) for n, c in sums.items()]))
