"""The incremental log load: increments, a restart after a crash, exact result."""

import tempfile

from pyspark.sql import functions as F

from depotflow.functions.timecalc import day_of
from depotflow.operators.changes import merge_by_key, merge_in_place
from depotflow.plans import loads, reports
from depotflow.session import setting
from depotflow.sources import sinks
from depotflow.sources.tables import WarehouseTables
from oracle import data_dir


def test_increments_and_a_crashed_load_give_each_row_once(spark):
    logs = WarehouseTables(spark, data_dir("odd")).orders_logs
    store = tempfile.mkdtemp(prefix="depotflow-load-")
    mid = logs.agg(F.percentile_approx("id", 0.5)).first()[0]

    assert loads.load_log_increment(spark, logs.where(F.col("id") <= mid), store) > 0
    # a crash after some rows of the next load were written, before its progress record
    load, upto = loads.load_progress(spark, store)
    partial = (logs.where(F.col("id") > upto).limit(3)
               .withColumn("day", day_of(F.col("created_at")))
               .withColumn("load", F.lit(load).cast("long")))
    sinks.write_partitions(partial, f"{store}/rows", ["day", "load"])

    got = loads.incremental_log_load(spark, logs, store)
    want = logs.withColumn("day", day_of(F.col("created_at")))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
    assert loads.load_log_increment(spark, logs, store) == 0


def _rows(df):
    return sorted(map(str, df.collect()))


def test_enriched_events_stay_with_their_part(spark):
    t = WarehouseTables(spark, data_dir("odd"))
    logs = t.orders_logs.withColumn("part", F.col("id") % 5)
    with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        got = reports.activity_enriched(t, logs, near="part").withColumn("task", F.spark_partition_id())
        tasks = got.groupBy("part").agg(F.countDistinct("task").alias("n")).collect()
        assert len(tasks) == 5 and {r["n"] for r in tasks} == {1}
    assert _rows(got.drop("part", "task")) == _rows(reports.activity_enriched(t))


def test_rows_merged_in_place_equal_a_merge_by_key(spark):
    old = spark.createDataFrame([(i, i // 10, f"old {i}") for i in range(40)], "id long, part long, name string")
    new = spark.createDataFrame([(i, i // 10, f"new {i} {n}") for i in range(35, 45) for n in range(2)], old.schema)
    want = _rows(merge_by_key(old, new))
    assert len(want) == 45
    for most_sent in (5, 4):                                # five keys replace a row
        assert _rows(merge_in_place(old, new, new, "id", "part", most_sent).select(old.columns)) == want
