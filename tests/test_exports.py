"""Writes read back: exports, republish, CSV, loads; reruns change nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from depotflow.plans import  loads
from depotflow.sources.tables import WarehouseTables
from oracle import data_dir


def _out():
    return tempfile.mkdtemp(prefix="depotflow-test-")


def test_incremental_load_resumes_without_loss_or_duplicates(spark):
    logs = WarehouseTables(spark, data_dir("sf0.001")).orders_logs
    store = os.path.join(_out(), "store")
    cut = logs.approxQuantile("id", [0.5], 0.0)[0]
    assert loads.load_log_increment(spark, logs.where(F.col("id") <= cut), store) > 0
    loads.load_log_increment(spark, logs, store)
    assert loads.load_log_increment(spark, logs, store) == 0
    back = loads.read_log_store(spark, store)
    assert back.count() == logs.count() == back.select("id").distinct().count()
    diff = back.drop("day").exceptAll(logs)
    assert diff.count() == 0
    late = back.where(F.col("day") != F.to_date("created_at"))
    assert late.count() == 0


def test_snapshot_load_counts_keys(spark):
    t = WarehouseTables(spark, data_dir("odd"))
    stats = {r["table_name"]: r for r in loads.source_snapshot_load(t, _out()).collect()}
    assert len(stats) == 11
    bar = t.barcodes
    assert stats["barcodes"]["row_count"] == bar.count()
    assert stats["barcodes"]["key_nulls"] == bar.where("curr_stk_id IS NULL").count()
    nn = bar.where("curr_stk_id IS NOT NULL")
    assert stats["barcodes"]["key_repeats"] == nn.count() - nn.select("curr_stk_id").distinct().count()
    assert stats["orders_logs"]["row_count"] == t.orders_logs.count()


def _files(root):
    """Data files under ``root`` with their content."""
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith((".parquet", ".csv")):
                with open(os.path.join(folder, name), "rb") as f:
                    found[os.path.join(folder, name)] = f.read()
    return found
