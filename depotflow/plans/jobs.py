"""Jobs: each query of the library as a function of (spark, snapshot folder).

A snapshot folder holds one Parquet dataset per warehouse table
(``<root>/<table>.parquet``).  Jobs that write (exports, loads) write under
a fresh run folder inside the cluster's shared checkpoint folder and return
what they wrote, read back.  Single-request reports answer the request the
worker would serve next: the lowest-id valid pending request of that kind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators import analytics, approx, changes, enrich, graph, history, models, planning, quality
from depotflow.operators import requests as rq
from depotflow.plans import delivery, exports, loads, reports
from depotflow.session import new_run_dir, prepare, shared_dir
from depotflow.sources.tables import WarehouseTables


def tables(spark: SparkSession, root: str) -> WarehouseTables:
    prepare(spark)
    return WarehouseTables(spark, root)


def next_request(intake: DataFrame, kind: str):
    """The lowest-id valid request of a kind (one row), or None.

    Only one small row is taken, so the intake needs no checkpoint here.
    """
    return rq.valid_requests(intake, kind).orderBy("job_id").first()


# The bounds when no valid request is waiting: nothing lies between them.
NO_RANGE = {"range_lo": dt.datetime.max, "range_hi": dt.datetime.min, "action": None}


# ------------------------------------------------------------------ requests

def request_intake(spark: SparkSession, root: str) -> DataFrame:
    return rq.request_intake(tables(spark, root).export_jobs)


def oldest_pending_requests(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return rq.oldest_pending_requests(tables(spark, root).export_jobs, k)


def report_route(spark: SparkSession, root: str) -> DataFrame:
    return rq.report_route(rq.settled_intake(tables(spark, root).export_jobs))


def request_parameters(spark: SparkSession, root: str) -> DataFrame:
    return rq.request_parameters(tables(spark, root).export_jobs)


def request_queue_status(spark: SparkSession, root: str) -> DataFrame:
    return rq.request_queue_status(tables(spark, root).export_jobs)


def stuck_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.stuck_requests(tables(spark, root).export_jobs)


def overlapping_range_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.overlapping_range_requests(rq.settled_intake(tables(spark, root).export_jobs))


def order_request_matches(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    m = rq.order_request_matches(rq.settled_intake(t.export_jobs), t.order_items)
    return m.select("job_id", F.col("id").alias("OrderItemId"), "order_id")


def request_range_matches(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return rq.range_request_pairs(rq.settled_intake(t.export_jobs), t.orders_logs)


# ------------------------------------------------------------------- reports

def order_lines_report(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    req = next_request(rq.request_intake(t.export_jobs), rq.ORDERS)
    if req is None:
        return reports.order_lines_enriched(t, t.order_items.limit(0))
    return reports.order_lines_report(t, req["order_id"])


def activity_report(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    req = next_request(rq.request_intake(t.export_jobs), rq.ORDERS_LOGS) or NO_RANGE
    return reports.activity_report(t, req["range_lo"], req["range_hi"], req["action"])


def activity_summary(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    req = next_request(rq.request_intake(t.export_jobs), rq.ORDERS_LOGS) or NO_RANGE
    return reports.activity_summary(t, req["range_lo"], req["range_hi"], req["action"])


def activity_summaries(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return reports.summaries_for_requests(t, rq.settled_intake(t.export_jobs))


def elapsed_seconds(spark: SparkSession, root: str) -> DataFrame:
    return reports.elapsed_seconds(tables(spark, root).orders_logs)


def barcode_list(spark: SparkSession, root: str) -> DataFrame:
    return enrich.barcode_lists(tables(spark, root).barcodes)


def order_lines_enriched(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_lines_enriched(tables(spark, root))


def activity_enriched(spark: SparkSession, root: str) -> DataFrame:
    return reports.activity_enriched(tables(spark, root))


def pick_place_paths(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return enrich.pick_place_paths(t.current_stocks, t.stocks, t.boxes, t.locations, t.warehouses)


# ------------------------------------------------------------------- exports

def order_lines_export(spark: SparkSession, root: str) -> DataFrame:
    return exports.order_lines_export(tables(spark, root), new_run_dir(spark, "order_lines_export"))


def activity_export(spark: SparkSession, root: str) -> DataFrame:
    return exports.activity_export(tables(spark, root), new_run_dir(spark, "activity_export"))


def export_batch_run(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_batch_run(tables(spark, root), new_run_dir(spark, "export_batch_run"))


def report_delivery(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "report_delivery")
    return delivery.deliver_reports(tables(spark, root), {"default": f"{run}/default", "local": f"{run}/local"})


def report_sink_csv(spark: SparkSession, root: str) -> DataFrame:
    return exports.report_sink_csv(tables(spark, root), new_run_dir(spark, "report_sink_csv"))


def source_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.source_snapshot_load(tables(spark, root), new_run_dir(spark, "source_snapshot_load"))


def incremental_log_load(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return loads.incremental_log_load(spark, t.orders_logs, new_run_dir(spark, "incremental_log_load"))


def clean_activity_log(spark: SparkSession, root: str) -> DataFrame:
    return loads.clean_activity_log(tables(spark, root), new_run_dir(spark, "clean_activity_log"))


def clean_barcode_labels(spark: SparkSession, root: str) -> DataFrame:
    return loads.clean_barcode_labels(tables(spark, root), new_run_dir(spark, "clean_barcode_labels"))


# ------------------------------------------------------------ request history

def request_outcome_history(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return history.request_outcome_history(t.export_job_changes, t.export_jobs)


def request_pickup_delay(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return history.request_pickup_delay(t.export_jobs, t.export_job_changes)


def stale_activity_reports(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return history.stale_activity_reports(t.export_jobs, t.export_job_changes, t.orders_logs)


# ------------------------------------------------------------------- planning

def peak_staff_daily(spark: SparkSession, root: str) -> DataFrame:
    return planning.peak_staff_daily(tables(spark, root).orders_logs)


def worker_hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    return planning.worker_hourly_throughput(tables(spark, root).orders_logs)


def idle_stock_positions(spark: SparkSession, root: str, idle_days: int = 30) -> DataFrame:
    t = tables(spark, root)
    return planning.idle_stock_positions(t.current_stocks, t.orders_logs, t.barcodes, idle_days)


def items_ordered_together(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    t = tables(spark, root)
    return planning.items_ordered_together(t.order_items, t.current_stocks, min_orders)


def line_step_sequences(spark: SparkSession, root: str) -> DataFrame:
    return planning.line_step_sequences(tables(spark, root).orders_logs)


def fair_worker_pace(spark: SparkSession, root: str, break_minutes: int = 30) -> DataFrame:
    t = tables(spark, root)
    return planning.fair_worker_pace(t.orders_logs, t.current_stocks, t.boxes, break_minutes)


# ----------------------------------------------------------------- analytics

def user_pace_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_pace_daily(tables(spark, root).orders_logs)


def action_pace_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.action_pace_daily(tables(spark, root).orders_logs)


def band_mix_hourly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.band_mix_hourly(reports.elapsed_seconds(tables(spark, root).orders_logs))


def warehouse_daily_load(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return analytics.warehouse_daily_load(t.orders_logs, t.current_stocks, t.boxes, t.locations,
                                          t.warehouses)


def customer_line_volume(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_line_volume(tables(spark, root).order_items)


def order_fulfilment_status(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return analytics.order_fulfilment_status(t.order_items, t.orders_logs)


def line_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return analytics.line_activity_span(tables(spark, root).orders_logs)


def customer_activity_share(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return analytics.customer_activity_share(t.orders_logs, t.customers)


def item_activity(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return analytics.item_activity(t.orders_logs, t.current_stocks, t.stocks)


def box_occupancy(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return analytics.box_occupancy(t.boxes, t.current_stocks, t.locations, t.warehouses)


def action_transitions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.action_transitions(tables(spark, root).orders_logs)


def slowest_gaps_topk(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    t = tables(spark, root)
    return analytics.slowest_gaps_topk(reports.elapsed_seconds(t.orders_logs, keep=("created_by",)), t.users, k)


def user_red_gap_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_red_gap_ranking(tables(spark, root).orders_logs)


def picker_work_sessions(spark: SparkSession, root: str, break_minutes: int = 30) -> DataFrame:
    return analytics.work_sessions(tables(spark, root).orders_logs, break_minutes)


def hot_position_load(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hot_position_load(tables(spark, root).orders_logs)


# -------------------------------------------------------------------- audits

def dangling_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.dangling_reference_audit(tables(spark, root))


def repeated_scan_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_scan_events(tables(spark, root).orders_logs)


def late_logged_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_logged_events(tables(spark, root).orders_logs)


def scanned_barcode_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return quality.scanned_barcode_mismatch(t.orders_logs, t.barcodes)


def shared_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return quality.shared_barcodes(tables(spark, root).barcodes)


def logged_quantity_drift(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return quality.logged_quantity_drift(t.orders_logs, t.order_items)


def line_latest_state(spark: SparkSession, root: str) -> DataFrame:
    return quality.line_latest_state(tables(spark, root).orders_logs)


def barcode_linked_positions(spark: SparkSession, root: str) -> DataFrame:
    return graph.connected_positions(tables(spark, root).barcodes)


# ---------------------------------------------------------- sketches, models

def approx_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.gap_quantiles_daily(reports.elapsed_seconds(tables(spark, root).orders_logs))


def approx_daily_distinct_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return approx.daily_distinct_barcodes(tables(spark, root).orders_logs)


def approx_heavy_positions(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_positions(tables(spark, root).orders_logs)


def sampled_log_audit(spark: SparkSession, root: str, fraction: float = 0.01,
                      seed: int = 17) -> DataFrame:
    logs = tables(spark, root).orders_logs
    return approx.sample_rows(logs, fraction, seed).select("id", "customer_id", "action",
                                                          "created_at", "created_by")


def user_pace_trend(spark: SparkSession, root: str) -> DataFrame:
    return models.pace_trend(analytics.user_pace_daily(tables(spark, root).orders_logs))


def red_gap_risk_model(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    shared_dir(spark)                                       # where checkpoints go
    # Written once: the split, every step of the fit and the scoring all read the examples.
    examples = models.scan_features(t.orders_logs, t.current_stocks, t.boxes, t.locations).checkpoint()
    _, scored = models.red_gap_risk_model(examples)
    return scored


def daily_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    daily = models.daily_warehouse_volume(t.orders_logs, t.current_stocks, t.boxes, t.locations)
    return models.volume_forecast(daily)


def order_lines_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    return changes.snapshot_diff(old, new, "id")
