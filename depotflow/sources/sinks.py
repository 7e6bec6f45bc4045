"""Writing reports and loads: partitioned, replace-by-key, read back.

Report datasets are partitioned by ``target`` and ``job_id``; writes use
dynamic partition overwrite, so rewriting a request replaces exactly its own
output and leaves every other request's output untouched, and a rerun or a
replayed micro-batch leaves no duplicates.  Each write is committed by
Spark's output committer, and a run's outcome table is written last, so a
reader that trusts the outcome table never sees a half-written run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty string is written as "" and NULL as a bare empty field.  On
# reading, the parser hands a bare empty field over as ``nullValue`` (a NUL
# character here, which turns it into NULL) and a quoted one as the empty
# string, so NULL and '' both survive the round trip.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                     fmt: str = "parquet", rebalance: bool = False, compression: str | None = None) -> None:
    """Replace the partitions present in ``df`` and keep all others.

    With ``rebalance`` the rows are first shuffled by the partition columns
    under a rebalance hint: adaptive execution then packs small partitions
    into one task and splits a large one over several, so each output folder
    gets a few files of the advisory size instead of one small file from
    every task that happened to hold some of its rows.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_cols)
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_cols))
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def write_table(df: DataFrame, path: str, partition_cols: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Write a whole table, replacing what the path held."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.format(fmt).save(path)


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A Parquet dataset; with a ``schema``, one that was never written is empty."""
    if not schema:
        return spark.read.parquet(path)
    return _or_empty(spark, schema, lambda: spark.read.schema(schema).parquet(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV dataset of this module; one that was never written is empty."""
    return _or_empty(spark, schema, lambda: spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path))


def _or_empty(spark: SparkSession, schema: str, read: Callable[[], DataFrame]) -> DataFrame:
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
