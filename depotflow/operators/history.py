"""What became of export requests: their runs, outcomes and waiting times.

A few requests run every night and hold most of the history, so nothing here
gathers the changes of one request in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.timecalc import whole_seconds
from depotflow.operators.requests import KNOWN_KINDS, ORDERS_LOGS, range_request_matches, request_intake
from depotflow.operators.sequence import ordered_scan

STARTED = "processing"
ENDED = ("done", "failed")
UNFINISHED = "unfinished"


def request_outcome_history(changes: DataFrame, export_jobs: DataFrame) -> DataFrame:
    """Every run of every request, with its outcome and the failures in a row up to it.

    A run starts with a change to ``processing``; if the next change of the
    request is ``done`` or ``failed``, that ends it, else it is ``unfinished``.
    An end without a start before it is a run of its own.  Changes that were
    written twice count once; those without a request or a time are left out.
    """
    once = (changes.where(F.col("job_id").isNotNull() & F.col("changed_at").isNotNull())
            .groupBy("job_id", "status", "reason", "changed_at").agg(F.min("id").alias("id")))
    placed = ordered_scan(once, ["job_id"], ["changed_at", "id"], position="place", cuts_from=changes)
    # A start is known by the place of the change that would end it, so both meet there.
    starts = placed.where(F.col("status") == STARTED).select(
        F.col("job_id").alias("_started_job"), (F.col("place") + 1).alias("_end_place"), F.col("changed_at").alias("started_at"))
    ends = placed.where(F.col("status").isin(*ENDED)).select(
        "job_id", "place", F.col("status").alias("outcome"), F.col("changed_at").alias("finished_at"), "reason")
    runs = (starts.join(ends, (F.col("_started_job") == F.col("job_id")) & (F.col("_end_place") == F.col("place")), "full_outer")
            .select(F.coalesce("job_id", "_started_job").alias("job_id"), F.coalesce("place", "_end_place").alias("place"),
                    "started_at", "finished_at", F.coalesce("outcome", F.lit(UNFINISHED)).alias("outcome"), "reason"))
    numbered = ordered_scan(runs, ["job_id"], ["place"], position="run_number", keep_bucket=True)
    last_done = F.when(F.col("outcome") == "done", F.col("run_number"))
    series = ordered_scan(numbered.withColumn("last_done", last_done), ["job_id"], ["place"], fill=["last_done"])
    kinds = export_jobs.select(F.col("id").alias("_id"), F.col("table_name").alias("kind"))
    return (series.join(kinds, F.col("job_id") == F.col("_id"), "left")
            .select("job_id", "run_number", "kind", "started_at", "finished_at", "outcome", "reason",
                    (F.col("run_number") - F.coalesce("last_done_filled", F.lit(0))).alias("failures_in_row")))


def request_pickup_delay(export_jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Per request: when it was created, picked up and first served, and how long that took.

    A request whose first change on record is already the worker's has no
    known creation.  Each request's history is reduced to its first changes
    before anything is joined.
    """
    change = F.struct("changed_at", "id", "status")
    by_worker, ended = F.col("status").isin(STARTED, *ENDED), F.col("status").isin(*ENDED)
    firsts = changes.where(F.col("changed_at").isNotNull()).groupBy("job_id").agg(
        F.min(change).alias("_first"), F.min(F.when(by_worker, change)).alias("_picked"), F.min(F.when(ended, change)).alias("_served"))
    kept = export_jobs.where(F.col("table_name").isin(*KNOWN_KINDS)).select("id", F.col("table_name").alias("kind"))
    known = kept.join(firsts, F.col("id") == F.col("job_id"), "left")
    created = F.when(F.coalesce(F.col("_first.id") != F.col("_picked.id"), F.lit(True)), F.col("_first.changed_at"))
    return (known.select(F.col("id").alias("job_id"), "kind", created.alias("created_at"), F.col("_picked.changed_at").alias("picked_up_at"),
                         F.col("_served.changed_at").alias("served_at"), F.col("_served.status").alias("outcome"))
            .select("*", whole_seconds(F.col("created_at"), F.col("picked_up_at")).alias("wait_seconds"),
                    whole_seconds(F.col("created_at"), F.col("served_at")).alias("delay_seconds")))


def stale_activity_reports(export_jobs: DataFrame, changes: DataFrame, logs: DataFrame) -> DataFrame:
    """Delivered activity reports that lack events, with how many and since when.

    Log ids rise as rows are written.  So a report lacks the events of its range
    whose id is not below the smallest id of all events that happened after its
    last delivery.  That id is found for all deliveries in one pass over the log,
    backwards in time.
    """
    done = (changes.where((F.col("status") == "done") & F.col("changed_at").isNotNull())
            .groupBy(F.col("job_id").alias("_done_job")).agg(F.max("changed_at").alias("delivered_at")))
    requests = request_intake(export_jobs.where(F.col("table_name") == ORDERS_LOGS).withColumn("status", F.lit("pending")))
    delivered = (requests.where(F.col("reason").isNull()).join(done, F.col("job_id") == F.col("_done_job")).drop("_done_job")).checkpoint()

    def backwards(time: str):
        return (-F.unix_micros(F.col(time).cast("timestamp"))).alias("_before")

    # At one instant deliveries come first: only later events count for them.
    moments = (delivered.select(backwards("delivered_at"), F.lit(0).alias("_event"), F.col("job_id").alias("_row"), F.lit(None).cast("long").alias("_minus_id"))
               .unionByName(logs.where(F.col("created_at").isNotNull())
                            .select(backwards("created_at"), F.lit(1).alias("_event"), F.col("id").alias("_row"), (-F.col("id")).alias("_minus_id"))))
    first_later = (ordered_scan(moments, [], ["_before", "_event", "_row"], prior_max=["_minus_id"]).where(F.col("_event") == 0)
                   .select(F.col("_row").alias("_job"), (-F.col("prior_max__minus_id")).alias("_first_later")))
    missing = F.col("id") >= F.col("_first_later")
    # The id goes with the request into the match, so that events are counted there and only counts are shuffled.
    asked = delivered.join(first_later, F.col("job_id") == F.col("_job")).drop("_job").checkpoint()
    events = range_request_matches(asked, logs.select("id", "created_at", "action"), keep=("_first_later",))
    return (events.groupBy("job_id").agg(F.count(F.lit(1)).alias("events"), F.count(F.when(missing, 1)).alias("missing_events"),
                                   F.min(F.when(missing, F.col("created_at"))).alias("first_missing_at"))
            .where(F.col("missing_events") > 0)
            .join(delivered.select(F.col("job_id").alias("_job"), "delivered_at"), F.col("job_id") == F.col("_job"))
            .select("job_id", "delivered_at", "events", "missing_events", "first_missing_at"))
