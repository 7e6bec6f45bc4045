"""Loads: a typed snapshot of all tables, a cleaned log, an incremental log store, and tables kept current by batches."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.timecalc import day_of
from depotflow.operators import cleaning
from depotflow.operators.changes import merge_in_place
from depotflow.operators.cleaning import marked_events
from depotflow.operators.quality import LINE_STATE_SCHEMA, upsert_line_state
from depotflow.plans import reports
from depotflow.plans.exports import ACTIVITY_SCHEMA
from depotflow.sources import sinks
from depotflow.sources.schemas import SNAPSHOT_TABLES, TABLE_KEYS, TABLE_SCHEMAS
from depotflow.sources.store import PART, PartStore, key_range
from depotflow.sources.tables import WarehouseTables

LOG_STORE_SCHEMA = TABLE_SCHEMAS["orders_logs"] + ", day DATE, load BIGINT"
ENRICHED_SCHEMA = ACTIVITY_SCHEMA.replace("ElapsedSeconds BIGINT, ", "").replace(", ElapsedBand STRING", "")
PROGRESS_SCHEMA = "load BIGINT, upto_id BIGINT"


def key_stats(df: DataFrame, name: str, key: str) -> DataFrame:
    """row_count, key_nulls and key_repeats of one table (key = its id column)."""
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(F.col("_k").isNull(), F.col("_n"))).alias("key_nulls"),
        F.sum(F.when(F.col("_k").isNotNull(), F.col("_n") - 1)).alias("key_repeats"),
    ).select(F.lit(name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
               for c in ("row_count", "key_nulls", "key_repeats")])


def source_snapshot_load(t: WarehouseTables, out: str) -> DataFrame:
    """Copy the eleven tables, typed, into ``out/<table>`` and report on each.

    Tables are read with their declared schemas (a value a declared type
    cannot hold fails the load), written unchanged (``orders_logs``
    partitioned by day of ``created_at``), and the statistics are computed
    on the written copy, so ``row_count`` is what was written.
    """
    stats = []
    for name in SNAPSHOT_TABLES:
        df = t.table(name)
        path = f"{out}/{name}"
        if name == "orders_logs":
            sinks.write_table(df.withColumn("day", day_of(F.col("created_at"))), path, ["day"])
            written = sinks.read_parquet(t.spark, path, TABLE_SCHEMAS[name] + ", day DATE")
        else:
            sinks.write_table(df, path)
            written = sinks.read_parquet(t.spark, path, TABLE_SCHEMAS[name])
        stats.append(key_stats(written, name, TABLE_KEYS[name]))
    return reduce(DataFrame.unionByName, stats)


def clean_activity_log(t: WarehouseTables, out: str) -> DataFrame:
    """Write the log's events that count and, apart from them, its other rows with their reason.

    The clean log has all columns of ``orders_logs`` (see :func:`read_clean_log`);
    both lie in ``out``, written in one pass.  Returns every row with its ``reason``,
    as it was written.
    """
    marked = marked_events(t.orders_logs)
    sinks.write_table(marked.withColumn("part", F.when(F.col("reason").isNull(), "clean").otherwise("set_aside")), out, ["part"])
    written = sinks.read_parquet(t.spark, out, f"{TABLE_SCHEMAS['orders_logs']}, reason STRING, first_id BIGINT, part STRING")
    return written.select("id", "order_id", "order_item_id", "curr_stk_id", "customer_id", F.col("used_barcode_num").alias("barcode"),
                          "action", "created_at", "created_by", "reason", "first_id")


def read_clean_log(spark: SparkSession, out: str) -> DataFrame:
    """The clean log that :func:`clean_activity_log` wrote."""
    return sinks.read_parquet(spark, f"{out}/part=clean", TABLE_SCHEMAS["orders_logs"])


def clean_barcode_labels(t: WarehouseTables, out: str) -> DataFrame:
    """Write the usable labels, each pair once, to ``out/labels`` and the others, with their reason, to ``out/set_aside``."""
    marked = f"{out}/marked"
    sinks.write_table(cleaning.clean_barcode_labels(t.barcodes, t.current_stocks), marked)
    rows = sinks.read_parquet(t.spark, marked)
    sinks.write_table(rows.where(F.col("reason").isNull()).select("curr_stk_id", F.col("clean").alias("barcode")).distinct(), f"{out}/labels")
    sinks.write_table(rows.where(F.col("reason").isNotNull()), f"{out}/set_aside")
    return rows


def read_log_store(spark: SparkSession, store: str) -> DataFrame:
    """The loaded log rows with their ``day``."""
    rows = sinks.read_parquet(spark, f"{store}/rows", LOG_STORE_SCHEMA)
    cols = [c.split(" ")[0] for c in TABLE_SCHEMAS["orders_logs"].split(", ")]
    return rows.select(*cols, "day")


def load_progress(spark: SparkSession, store: str) -> tuple[int, int | None]:
    """(next load number, highest id already loaded) of a log store."""
    try:
        progress = sinks.read_parquet(spark, f"{store}/progress", PROGRESS_SCHEMA)
        row = progress.agg(F.max("load").alias("load"), F.max("upto_id").alias("upto")).first()
    except AnalysisException:  # nothing loaded yet: the folder does not exist
        return 0, None
    if row is None or row["load"] is None:
        return 0, None
    return int(row["load"]) + 1, row["upto"]


def load_log_increment(spark: SparkSession, source: DataFrame, store: str) -> int:
    """Load the rows whose id exceeds the highest loaded id; return rows loaded.

    Rows land in ``store/rows/day=<date>/load=<n>`` (late rows in their own,
    older day; a null day in its own partition).  The load number and its
    highest id are recorded in ``store/progress`` only after the rows are
    committed.  A load interrupted before that record is redone under the
    same number, and dynamic partition overwrite replaces its partial
    output, so a restart never loses or duplicates a row.
    """
    load, upto = load_progress(spark, store)
    new = source if upto is None else source.where(F.col("id") > F.lit(upto))
    staged = new.withColumn("day", day_of(F.col("created_at"))).withColumn("load", F.lit(load).cast("long"))
    sinks.write_partitions(staged, f"{store}/rows", ["day", "load"])
    done = sinks.read_parquet(spark, f"{store}/rows", LOG_STORE_SCHEMA).where(F.col("load") == load)
    row = done.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("hi")).first()
    n = int(row["n"])
    if n:
        progress = spark.createDataFrame([(load, int(row["hi"]))], PROGRESS_SCHEMA)
        progress.write.mode("append").parquet(f"{store}/progress")
    return n


def incremental_log_load(spark: SparkSession, source: DataFrame, store: str) -> DataFrame:
    """Run increments until no new rows arrive; return the store read back."""
    while load_log_increment(spark, source, store):
        pass
    return read_log_store(spark, store)


def line_state_store(spark: SparkSession, path: str) -> PartStore:
    """The latest state of every order line, in ranges of lines."""
    return PartStore(spark, path, LINE_STATE_SCHEMA, key_range("order_item_id"))


def fold_line_states(store: PartStore, new_logs: DataFrame, epoch: int) -> list:
    """Take a batch of log rows into the line states; returns the parts it changed."""
    return store.fold(new_logs.where(F.col("order_item_id").isNotNull() & F.col("created_at").isNotNull()), upsert_line_state, epoch)


def enriched_activity_store(spark: SparkSession, path: str) -> PartStore:
    """The enriched activity log, in ranges of log ids."""
    return PartStore(spark, path, ENRICHED_SCHEMA, key_range("id"))


def merge_activity(store: PartStore, t: WarehouseTables, new_logs: DataFrame, epoch: int) -> list:
    """Insert or replace the batch's events, enriched, by id; returns the parts it changed."""
    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return merge_in_place(old, reports.activity_enriched(t, new, near=PART), new, "id", PART)
    return store.fold(new_logs, merge, epoch, dealt=True)
