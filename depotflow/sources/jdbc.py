"""Reading the warehouse tables from the operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.sources.schemas import TABLE_SCHEMAS


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partition_column: str | None = "id", lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read one table with its declared column types.

    With a partition column and bounds, the read is split into
    ``num_partitions`` parallel range queries (the bounds only shape the
    split; rows outside them are still read).  Filters and column pruning
    are pushed to the database by Spark's JDBC source.
    """
    options = dict(properties)
    options["customSchema"] = TABLE_SCHEMAS[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    if partition_column and lower_bound is not None and upper_bound is not None and num_partitions:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
