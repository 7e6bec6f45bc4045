"""Export requests: selection, parsing, validation, matching and routing.

The worker serves requests whose status is exactly ``pending`` and whose kind
(``table_name``) is ``orders`` (order lines report) or ``orders_logs``
(activity report).  Parameters come from the request's payload text; a bad
request is rejected with a reason and never stops the others.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.params import param, parse_payload, payload_texts, truthy, value_json, value_text, is_text
from depotflow.functions.timecalc import parse_minute, shift_hours, whole_seconds
from depotflow.operators.sequence import cut_values, with_slot

ORDERS = "orders"
ORDERS_LOGS = "orders_logs"
KNOWN_KINDS = (ORDERS, ORDERS_LOGS)

# Rejection reasons of a request, in the order they are checked.
BAD_PAYLOAD = "bad_payload"
MISSING_ORDER_ID = "missing_order_id"
BAD_ORDER_ID = "bad_order_id"
MISSING_RANGE = "missing_range"
BAD_TIME = "bad_time"
NO_ROWS = "no_rows"

# Slots of the log whose events requests take as a whole.
EVENTS_PER_SLOT = 1 << 12
MOST_SLOTS = 1 << 12

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

INTAKE_COLUMNS = ["job_id", "kind", "order_id", "range_lo", "range_hi", "action",
                  "local_host", "reason"]


def is_served(export_jobs: DataFrame) -> "F.Column":
    """Whether the worker takes a request up (case and spaces count)."""
    return F.coalesce((F.col("status") == "pending") & F.col("table_name").isin(*KNOWN_KINDS),
                      F.lit(False))


def pending_requests(export_jobs: DataFrame) -> DataFrame:
    """Pending requests of the two known kinds, all columns unchanged."""
    return export_jobs.where(is_served(export_jobs))


def oldest_pending_requests(export_jobs: DataFrame, k: int = 1) -> DataFrame:
    """The k pending requests with the lowest ids: the worker's next work."""
    return pending_requests(export_jobs).orderBy("id").limit(k)


def stuck_requests(export_jobs: DataFrame) -> DataFrame:
    """Requests left in ``processing``, which are never picked up again."""
    return export_jobs.where(F.col("status") == "processing").select("id", "table_name", "percent")


def request_intake(export_jobs: DataFrame) -> DataFrame:
    """Typed, validated parameters of every served request.

    One row per pending request of a known kind, with ``reason`` NULL when
    valid; rejected rows carry NULL parameters.  Activity bounds are parsed
    as ``YYYY-M-DTH:M`` local time and shifted by the fixed offset.  Each
    step is its own projection, so every parsed value is computed once.
    """
    parsed = pending_requests(export_jobs).select(
        F.col("id").alias("job_id"), F.col("table_name").alias("kind"),
        parse_payload(F.col("search_values")).alias("_p"))
    p = F.col("_p")
    keys = {"_oid": "order_id", "_lo": "min", "_hi": "max", "_act": "action", "_host": "local_host"}
    values = parsed.select("job_id", "kind", p.isNull().alias("_bad"),
                           *[param(p, key).alias(name) for name, key in keys.items()])
    judged = values.select(
        "job_id", "kind", "_bad",
        *[truthy(F.col(name)).alias(f"{name}_true") for name in keys],
        # A number must be spelt as a whole one; 7.0 is none.
        F.when(is_text(F.col("_oid")) | (F.schema_of_variant("_oid") == "BIGINT"), value_text(F.col("_oid"))).alias("_oid_text"),
        F.when(is_text(F.col("_lo")), value_text(F.col("_lo"))).alias("_lo_text"),
        F.when(is_text(F.col("_hi")), value_text(F.col("_hi"))).alias("_hi_text"),
        value_text(F.col("_act")).alias("_act_text"))
    typed = judged.select(
        "*",
        F.when(F.col("_oid_text").rlike(WHOLE_NUMBER), F.col("_oid_text").try_cast("bigint"))
         .alias("_order_num"),
        parse_minute(F.col("_lo_text")).alias("_lo_ts"),
        parse_minute(F.col("_hi_text")).alias("_hi_ts"))
    kind = F.col("kind")
    reason = (F.when(F.col("_bad"), F.lit(BAD_PAYLOAD))
              .when((kind == ORDERS) & ~F.col("_oid_true"), F.lit(MISSING_ORDER_ID))
              .when((kind == ORDERS) & F.col("_order_num").isNull(), F.lit(BAD_ORDER_ID))
              .when((kind == ORDERS_LOGS) & ~(F.col("_lo_true") & F.col("_hi_true")),
                    F.lit(MISSING_RANGE))
              .when((kind == ORDERS_LOGS) & (F.col("_lo_ts").isNull() | F.col("_hi_ts").isNull()),
                    F.lit(BAD_TIME)))
    reasoned = typed.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return reasoned.select(
        "job_id", "kind",
        F.when(ok & (kind == ORDERS), F.col("_order_num")).alias("order_id"),
        F.when(ok & (kind == ORDERS_LOGS), shift_hours(F.col("_lo_ts"))).alias("range_lo"),
        F.when(ok & (kind == ORDERS_LOGS), shift_hours(F.col("_hi_ts"))).alias("range_hi"),
        F.when(ok & F.col("_act_true"), F.col("_act_text")).alias("action"),
        F.when(ok, F.col("_host_true")).alias("local_host"),
        "reason")


def settled_intake(export_jobs: DataFrame) -> DataFrame:
    """:func:`request_intake`, materialized once by a reliable checkpoint.

    The intake is small (one row per served request) but its parsing
    expressions are large; fixing it before it feeds joins keeps every later
    plan, and each adaptive re-plan, small, and the served set stable.
    """
    from depotflow.session import shared_dir
    shared_dir(export_jobs.sparkSession)
    return request_intake(export_jobs).checkpoint(eager=True)


def valid_requests(intake: DataFrame, kind: str) -> DataFrame:
    return intake.where((F.col("kind") == kind) & F.col("reason").isNull())


def request_parameters(export_jobs: DataFrame) -> DataFrame:
    """One row per top-level payload key of every request, whatever its status.

    A value keeps its spelling, such as ``1.0`` or the order of inner keys; of a
    key that is given twice the last value counts.
    """
    text = F.col("search_values")
    parsed = export_jobs.select(F.col("id").alias("job_id"), parse_payload(text).alias("_p"), payload_texts(text).alias("_texts"))
    kv = parsed.where(F.col("_p").isNotNull()).select(
        "job_id", "_texts", F.explode(F.try_variant_get("_p", "$", "map<string,variant>")).alias("param", "value"))
    spelt = F.try_element_at(F.filter("_texts", lambda e: e.key == F.col("param")), F.lit(-1))
    return kv.select("job_id", "param",
                     F.when(is_text(F.col("value")), value_json(F.col("value")))
                      .otherwise(F.coalesce(spelt.value, value_json(F.col("value")))).alias("value_json"),
                     truthy(F.col("value")).alias("truthy"))


def report_route(intake: DataFrame) -> DataFrame:
    """Output root and folder of every valid request."""
    valid = intake.where(F.col("reason").isNull())
    return valid.select(
        "job_id", "kind",
        F.when(F.col("local_host"), F.lit("local")).otherwise(F.lit("default")).alias("target"),
        F.when(F.col("kind") == ORDERS, F.lit("orderList")).otherwise(F.lit("orderLog")).alias("folder"))


def order_request_matches(intake: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every valid order request paired with every line of its order."""
    reqs = valid_requests(intake, ORDERS).select("job_id", F.col("order_id").alias("_req_order"))
    return (order_items.join(reqs, F.col("order_id") == F.col("_req_order"), "inner")
            .drop("_req_order"))


def log_span(logs: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Earliest and latest ``created_at`` of the log (two scalars)."""
    row = logs.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def action_column(collation: str | None = None) -> "F.Column":
    """The log's ``action``, under ``collation`` if one is named."""
    return F.collate(F.col("action"), collation) if collation else F.col("action")


def range_request_matches(intake: DataFrame, logs: DataFrame,
                          span: tuple[dt.datetime | None, dt.datetime | None] | None = None,
                          collation: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every valid activity request paired with every log row it selects.

    A row matches when ``range_lo <= created_at <= range_hi`` and, if the
    request names an action, the action is equal (case and spaces count).
    The range join is an equi-join on the calendar day followed by the exact
    test: each request is exploded over the days it covers, clamped to the
    log's own span so that a range of years cannot explode.  ``collation``
    compares actions as in :func:`depotflow.plans.reports.select_events`.  Returns the log
    columns with ``job_id`` and the intake's columns ``keep`` in front.
    """
    if span is None:
        span = log_span(logs)
    lo_data, hi_data = span
    reqs = valid_requests(intake, ORDERS_LOGS).where(F.col("range_lo") <= F.col("range_hi"))
    if lo_data is None:
        kept = [F.lit(None).cast(intake.schema[c].dataType).alias(c) for c in keep]
        return logs.limit(0).select(F.lit(None).cast("long").alias("job_id"), *kept, *logs.columns)
    lo_day = F.greatest(F.to_date("range_lo"), F.lit(lo_data.date()))
    hi_day = F.least(F.to_date("range_hi"), F.lit(hi_data.date()))
    days = (reqs.select("job_id", *keep, "range_lo", "range_hi", F.col("action").alias("_req_action"),
                        lo_day.alias("_lo_day"), hi_day.alias("_hi_day"))
                .where(F.col("_lo_day") <= F.col("_hi_day"))
                .select("*", F.explode(F.sequence("_lo_day", "_hi_day")).alias("_day")))
    dated = logs.where(F.col("created_at").isNotNull()).withColumn("_log_day", F.to_date("created_at"))
    cond = ((F.col("_log_day") == F.col("_day"))
            & F.col("created_at").between(F.col("range_lo"), F.col("range_hi"))
            & (F.col("_req_action").isNull() | (action_column(collation) == F.col("_req_action"))))
    return dated.join(days, cond, "inner").select("job_id", *keep, *logs.columns)


def range_request_pairs(intake: DataFrame, logs: DataFrame) -> DataFrame:
    """The ``job_id`` and ``id`` of all pairs of :func:`range_request_matches`, where these two are all that is needed.

    The log is cut over time into slots of about equally many events, each a
    list of ids for every action.  A request takes the lists of the slots inside its range as they
    are; only the two slots that hold its ends are tested event by event.
    """
    dated = logs.where(F.col("created_at").isNotNull()).select("id", "created_at", "action")
    cuts = cut_values(dated, "created_at", min(MOST_SLOTS, math.ceil(dated.count() / EVENTS_PER_SLOT)))
    placed = with_slot(dated, "created_at", cuts, "_log_slot")
    reqs = (valid_requests(intake, ORDERS_LOGS).where(F.col("range_lo") <= F.col("range_hi"))
            .select("job_id", "range_lo", "range_hi", F.col("action").alias("_req_action")))
    ends = with_slot(with_slot(reqs, "range_lo", cuts, "_first"), "range_hi", cuts, "_last")
    selects = (F.col("_log_slot") == F.col("_slot")) & (F.col("_req_action").isNull() | (F.col("action") == F.col("_req_action")))

    inside = (ends.where(F.col("_last") - F.col("_first") > 1)
              .select("job_id", "_req_action", F.explode(F.sequence(F.col("_first") + 1, F.col("_last") - 1)).alias("_slot")))
    lists = placed.repartition("_log_slot").groupBy("_log_slot", "action").agg(F.collect_list(F.struct("id")).alias("_events"))
    # Requests pass by lists and not lists by requests, as all pairs of one passing row are held in memory at once.
    whole = inside.hint("merge").join(lists, selects).select("job_id", F.explode("_events").alias("_event")).select("job_id", "_event.id")

    cut = ends.select("job_id", "_req_action", "range_lo", "range_hi", F.explode(F.array_distinct(F.array("_first", "_last"))).alias("_slot"))
    tested = placed.join(cut, selects & F.col("created_at").between(F.col("range_lo"), F.col("range_hi")))
    return whole.unionByName(tested.select("job_id", "id"))


def overlapping_range_requests(intake: DataFrame) -> DataFrame:
    """Pairs of valid activity requests whose closed ranges share an instant.

    Two closed ranges overlap exactly when the later-starting one starts
    inside the earlier one.  So each request's start (a point, on one day)
    is joined to the day buckets of every range covering that day, and the
    exact test keeps ``earlier.lo <= later.lo <= earlier.hi``.  Each pair is
    produced once, by its later-starting member, with no cross join.
    """
    reqs = (valid_requests(intake, ORDERS_LOGS).where(F.col("range_lo") <= F.col("range_hi"))
            .select("job_id", "range_lo", "range_hi", "action"))
    earlier = reqs.select(*[F.col(c).alias(f"e_{c}") for c in reqs.columns],
                          F.explode(F.sequence(F.to_date("range_lo"), F.to_date("range_hi")))
                          .alias("_day"))
    later = reqs.select(*[F.col(c).alias(f"l_{c}") for c in reqs.columns],
                        F.to_date("range_lo").alias("_start_day"))
    starts_after = ((F.col("l_range_lo") > F.col("e_range_lo"))
                    | ((F.col("l_range_lo") == F.col("e_range_lo"))
                       & (F.col("l_job_id") > F.col("e_job_id"))))
    cond = ((F.col("_start_day") == F.col("_day")) & starts_after
            & (F.col("l_range_lo") <= F.col("e_range_hi")))
    pairs = later.join(earlier, cond, "inner")
    return pairs.select(
        F.least("e_job_id", "l_job_id").alias("job_a"),
        F.greatest("e_job_id", "l_job_id").alias("job_b"),
        whole_seconds(F.col("l_range_lo"), F.least("e_range_hi", "l_range_hi")).alias("overlap_seconds"),
        F.col("e_action").eqNullSafe(F.col("l_action")).alias("same_action"))


def request_queue_status(export_jobs: DataFrame) -> DataFrame:
    """Requests per stored (kind, status), how many are served and valid."""
    intake = settled_intake(export_jobs).select(F.col("job_id").alias("_jid"),
                                                F.col("reason").isNull().alias("_valid"))
    served = is_served(export_jobs)
    joined = (export_jobs.select("id", "table_name", "status", served.alias("_served"))
              .join(intake, F.col("id") == F.col("_jid"), "left"))
    return joined.groupBy("table_name", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_served"), 1)).alias("served"),
        F.count(F.when(F.col("_served") & F.col("_valid"), 1)).alias("valid"))


# ------------------------------------------------- reference SQL (DuckDB)

OLDEST_PENDING_REQUESTS_SQL = """
SELECT * FROM export_jobs
WHERE status = 'pending' AND table_name IN ('orders', 'orders_logs')
ORDER BY id LIMIT 1
"""

STUCK_REQUESTS_SQL = """
SELECT id, table_name, percent FROM export_jobs WHERE status = 'processing'
"""
