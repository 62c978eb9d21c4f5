"""Writers and their read-backs: headed CSV reports and folders, tuple text, partitioned tables.

Every writer writes in parallel except the one-file report, which is only
used for group-sized tables (at most a few hundred rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from taxilens.functions.calendar import wall_text

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a stage table and return it read back, cutting the lineage behind it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a small report as one headed CSV file; fail if the path already exists."""
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV files in parallel, one or more per folder."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def _as_text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def read_csv_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read every CSV file of a folder with the given types, dropping header lines anywhere.

    Lines are read as text fields first; a line whose first field equals the
    first column name is a header, wherever it sits in a file.
    """
    raw = spark.read.option("header", False).schema(_as_text_schema(schema)).csv(path)
    first = schema.fields[0].name
    body = raw.where(F.col(first).isNull() | (F.col(first) != first))
    return body.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def tuple_text(df: DataFrame, formats: dict | None = None) -> DataFrame:
    """One ``line`` per row: '(' + fields joined by commas + ')', null as an empty field.

    Timestamps use ``yyyy-MM-dd HH:mm:ss`` unless ``formats`` maps a column to
    a Column of its own text; doubles use their shortest round-trip text.
    """
    formats = formats or {}
    fields = []
    for f in df.schema.fields:
        if f.name in formats:
            text = formats[f.name]
        elif isinstance(f.dataType, TimestampNTZType):
            text = wall_text(F.col(f.name))
        else:
            text = F.col(f.name).cast("string")
        fields.append(F.coalesce(text, F.lit("")))
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")")).alias("line"))


def write_tuple_text(df: DataFrame, path: str, formats: dict | None = None) -> None:
    tuple_text(df, formats).write.mode("errorifexists").text(path)


def read_tuple_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read every file of a tuple-text folder back into typed rows."""
    lines = spark.read.text(path)
    inner = F.regexp_replace(F.regexp_replace(F.col("value"), r"^\(", ""), r"\)$", "")
    parts = lines.select(F.split(inner, ",", -1).alias("p"))
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.nullif(F.col("p")[i], F.lit(""))
        if isinstance(f.dataType, TimestampNTZType):
            value = F.to_timestamp_ntz(raw, F.lit(TIMESTAMP_TEXT))
        else:
            value = raw.cast(f.dataType)
        cols.append(value.alias(f.name))
    return parts.select(*cols)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write a table partitioned by one column, replacing the whole table on rerun.

    Rows are gathered by partition value first, so a value fills few files instead of one per task;
    adaptive execution splits a value that holds too many rows for one task.
    """
    (df.hint("rebalance", F.col(partition_col)).write.mode("overwrite")
       .option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(path))
