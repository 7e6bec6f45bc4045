"""Reading the warehouse tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Where a table's Parquet data lives under a snapshot folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table from ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class WarehouseTables:
    """The warehouse tables of one snapshot folder, read lazily by name.

    ``tables.orders_logs`` reads ``<root>/orders_logs.parquet`` with its
    declared schema.  Tables can also be supplied directly as DataFrames
    (``WarehouseTables.of(spark, orders_logs=df, ...)``), which is how tests
    and streaming micro-batches pass their own rows.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "WarehouseTables":
        return cls(spark, None, frames)

    def with_frames(self, **frames: DataFrame) -> "WarehouseTables":
        """A copy where some tables are replaced by the given DataFrames."""
        merged = {**self._frames, **frames}
        return WarehouseTables(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
