"""Workload and pace analytics over the activity log and order lines.

Every per-group ordered computation (gaps per worker, per action, per
session) goes through :mod:`depotflow.operators.sequence`, so a busy worker
or the large customer is split over many tasks instead of one.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.timecalc import (ORANGE_SECONDS, RED_SECONDS, day_of, hour_of,
                                          month_of, whole_seconds)
from depotflow.operators import enrich
from depotflow.operators.pace import pace_stats
from depotflow.operators.sequence import ordered_scan, with_gaps

ORDER = ("created_at", "id")
EVENTS_PER_TASK = 1_000_000


def _dated(logs: DataFrame, *required: str) -> DataFrame:
    cond = F.col("created_at").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return logs.where(cond)


def user_pace_daily(logs: DataFrame) -> DataFrame:
    """Per worker and day: span, mean gap between their own scans, projected time."""
    rows = _dated(logs, "created_by").select("id", "created_at", "created_by",
                                             day_of(F.col("created_at")).alias("day"))
    gapped = with_gaps(rows, keys=["created_by", "day"])
    return pace_stats(gapped, ["created_by", "day"])


def action_pace_daily(logs: DataFrame) -> DataFrame:
    """Per action (as stored) and day: how fast such events follow one another."""
    rows = _dated(logs).select("id", "created_at", "action",
                               day_of(F.col("created_at")).alias("day"))
    g = F.col("ElapsedSeconds")
    gapped = with_gaps(rows, keys=["action", "day"])
    return gapped.groupBy("action", "day").agg(
        F.count(F.lit(1)).alias("events"),
        (F.sum(g) / F.count(F.lit(1))).alias("mean_gap"),
        F.coalesce(F.avg(F.when(g < RED_SECONDS, g)), F.lit(0.0)).alias("filtered_mean_gap"),
        F.count(F.when(g < ORANGE_SECONDS, 1)).alias("green"),
        F.count(F.when((g >= ORANGE_SECONDS) & (g < RED_SECONDS), 1)).alias("orange"),
        F.count(F.when(g >= RED_SECONDS, 1)).alias("red"))


def band_mix_hourly(gaps: DataFrame) -> DataFrame:
    """Per hour of the log: events by band of the whole-log gaps, and their sum."""
    b = F.col("ElapsedBand")
    return gaps.groupBy(hour_of(F.col("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(b == "green", 1)).alias("green"),
        F.count(F.when(b == "orange", 1)).alias("orange"),
        F.count(F.when(b == "red", 1)).alias("red"),
        F.sum("ElapsedSeconds").alias("gap_seconds"))


def position_warehouses(current_stocks: DataFrame, boxes: DataFrame, locations: DataFrame,
                        warehouses: DataFrame) -> DataFrame:
    """Per position: the id of the warehouse it resolves to (NULL if any link breaks)."""
    places = enrich.place_chain(boxes, locations, warehouses)
    return (current_stocks.select(F.col("id").alias("_pos_id"), "box_id")
            .join(places, F.col("box_id") == F.col("_box_id"), "left")
            .select("_pos_id", F.col("_warehouse_id").alias("warehouse_id")))


def warehouse_daily_load(logs: DataFrame, current_stocks: DataFrame, boxes: DataFrame,
                         locations: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per warehouse and day: events, distinct staff, distinct lines, picks.

    Nearly every event has a line of its own that day, so telling lines apart takes
    memory for each event.  The events are dealt to as many tasks as their number
    asks for, and each line is counted where its first worker is.
    """
    pos = position_warehouses(current_stocks, boxes, locations, warehouses)
    slim = _dated(logs).select("curr_stk_id", day_of(F.col("created_at")).alias("day"), "created_by", "order_item_id",
                               F.coalesce(F.col("action") == "pick", F.lit(False)).alias("_pick"))
    rows = slim.join(pos, F.col("curr_stk_id") == F.col("_pos_id"), "left")
    line = ["warehouse_id", "day", "order_item_id"]
    tasks = max(int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(logs.count() / EVENTS_PER_TASK))
    by_line = rows.repartition(tasks, *line).groupBy(*line, "created_by").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("_pick").alias("picks"))
    first = F.row_number().over(Window.partitionBy(*line).orderBy("created_by")) == 1
    by_worker = by_line.withColumn("_new_line", first & F.col("order_item_id").isNotNull()).groupBy("warehouse_id", "day", "created_by").agg(
        F.sum("events").alias("events"), F.count_if("_new_line").alias("lines"), F.sum("picks").alias("picks"))
    return by_worker.groupBy("warehouse_id", "day").agg(
        F.sum("events").alias("events"), F.count("created_by").alias("staff"), F.sum("lines").alias("lines"), F.sum("picks").alias("picks"))


def customer_line_volume(order_items: DataFrame) -> DataFrame:
    """Per customer id as stored: lines, orders and quantity totals."""
    return order_items.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("orderQty").alias("order_qty"),
        F.sum("pickingQty").alias("picking_qty"),
        F.sum("putawayQty").alias("putaway_qty"))


def order_fulfilment_status(order_items: DataFrame, logs: DataFrame) -> DataFrame:
    """Per order: lines, quantities, short lines, lines with activity, last touch.

    The log is first reduced to one row per order line (pre-aggregated
    before the shuffle), so the join to the lines is N:1.
    """
    touched = (logs.where(F.col("order_item_id").isNotNull())
               .groupBy("order_item_id").agg(F.max("created_at").alias("_last_at")))
    lines = order_items.join(touched, F.col("id") == F.col("order_item_id"), "left")
    short = (F.col("orderQty").isNotNull() & F.col("pickingQty").isNotNull()
             & (F.col("pickingQty") < F.col("orderQty")))
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("orderQty").alias("order_qty"),
        F.sum("pickingQty").alias("picking_qty"),
        F.sum("putawayQty").alias("putaway_qty"),
        F.count(F.when(short, 1)).alias("short_lines"),
        F.count("order_item_id").alias("lines_logged"),
        F.max("_last_at").alias("last_event_at"))


def line_activity_span(logs: DataFrame) -> DataFrame:
    """Per logged order line: first and last event, span, events, staff, picks."""
    rows = _dated(logs, "order_item_id")
    return rows.groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.countDistinct("created_by").alias("staff"),
        F.count(F.when(F.col("action") == "pick", 1)).alias("picks"),
    ).select("order_item_id", "events", "first_at", "last_at",
             whole_seconds(F.col("first_at"), F.col("last_at")).alias("span_seconds"),
             "staff", "picks")


def customer_activity_share(logs: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id as stored: events, share of all log rows, first and last event."""
    per = logs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"))
    total = logs.count()
    names = customers.select(F.col("id").alias("_cid"), F.col("name"))
    return (per.join(names, F.col("customer_id") == F.col("_cid"), "left")
            .select("customer_id", "name", "events",
                    (F.col("events") / F.lit(float(total) if total else None)).alias("share"),
                    "first_at", "last_at"))


def item_activity(logs: DataFrame, current_stocks: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per item code: events, picks, distinct positions and staff."""
    codes = (current_stocks.select(F.col("id").alias("_pos_id"), "stock_id")
             .join(stocks.select(F.col("id").alias("_sid"), F.col("code").alias("ItemCode")),
                   F.col("stock_id") == F.col("_sid"), "left")
             .select("_pos_id", "ItemCode"))
    rows = (logs.select("curr_stk_id", "created_by", "action")
            .join(codes, F.col("curr_stk_id") == F.col("_pos_id"), "left"))
    return rows.groupBy("ItemCode").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("action") == "pick", 1)).alias("picks"),
        F.countDistinct("curr_stk_id").alias("positions"),
        F.countDistinct("created_by").alias("staff"))


def box_occupancy(boxes: DataFrame, current_stocks: DataFrame, locations: DataFrame,
                  warehouses: DataFrame) -> DataFrame:
    """Per box (empty ones too): positions, distinct items, location and warehouse."""
    held = current_stocks.groupBy(F.col("box_id").alias("_held_box")).agg(
        F.count(F.lit(1)).alias("positions"), F.countDistinct("stock_id").alias("items"))
    places = enrich.place_chain(boxes, locations, warehouses)
    return (places.join(held, F.col("_box_id") == F.col("_held_box"), "left")
            .select(F.col("_box_id").alias("box_id"), "PickPlace_B", "PickPlace_L", "PickPlace_W",
                    F.coalesce("positions", F.lit(0)).alias("positions"),
                    F.coalesce("items", F.lit(0)).alias("items")))


def action_transitions(logs: DataFrame) -> DataFrame:
    """How often each action follows another in a worker's own scan sequence."""
    rows = _dated(logs, "created_by").select("id", "created_at", "created_by", "action")
    scanned = ordered_scan(rows, ["created_by"], ORDER, prev=["id", "action"])
    pairs = scanned.where(F.col("prev_id").isNotNull())
    return pairs.groupBy(F.col("prev_action").alias("from_action"),
                         F.col("action").alias("to_action")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("created_by").alias("workers"))


def slowest_gaps(gaps: DataFrame, k: int = 100) -> DataFrame:
    """The k longest whole-log gaps (ties by smaller id), with who ended each."""
    top = gaps.orderBy(F.col("ElapsedSeconds").desc(), F.col("id").asc()).limit(k)
    # k rows at most: numbering them in one partition is bounded by k.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("ElapsedSeconds").desc(), F.col("id").asc())).cast("int"))
    return ranked


def slowest_gaps_topk(gaps: DataFrame, users: DataFrame, k: int = 100) -> DataFrame:
    """Rank 1..k of the longest pauses, with the name of who logged the event.

    ``gaps`` carries ``created_by``, so only k rows meet the users.
    """
    names = users.select(F.col("id").alias("_user_id"), F.col("name").alias("Created_by"))
    return (slowest_gaps(gaps, k).withColumnRenamed("created_by", "_by").join(names, F.col("_by") == F.col("_user_id"), "left")
            .select("rank", "id", "created_at", "ElapsedSeconds", "Created_by"))


def worker_gaps(logs: DataFrame) -> DataFrame:
    """Gaps between each worker's own consecutive scans over the whole table."""
    rows = _dated(logs, "created_by").select("id", "created_at", "created_by")
    return with_gaps(rows, keys=["created_by"])


def user_red_gap_ranking(logs: DataFrame, top: int = 10) -> DataFrame:
    """Per month, the ten workers with most red pauses between their own scans."""
    gapped = worker_gaps(logs)
    monthly = gapped.groupBy(month_of(F.col("created_at")).alias("month"), "created_by").agg(
        F.count(F.when(F.col("ElapsedSeconds") >= RED_SECONDS, 1)).alias("red"),
        F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("month").orderBy(F.col("red").desc(), F.col("created_by").asc())
    ranked = monthly.where(F.col("red") > 0).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "created_by", "red", "events")


def work_sessions(logs: DataFrame, break_minutes: int = 30) -> DataFrame:
    """Each worker's sessions: runs of scans with no break of ``break_minutes`` or more.

    Two ordered scans per worker: the first finds each row's gap and marks
    session starts (a worker's first row, or a gap of at least the break);
    the second carries the latest start forward to every row.
    """
    rows = _dated(logs, "created_by").select("id", "created_at", "created_by")
    breaks = break_minutes * 60
    scanned = ordered_scan(rows, ["created_by"], ORDER, prev=["created_at"], keep_bucket=True)
    g = F.coalesce(whole_seconds(F.col("prev_created_at"), F.col("created_at")), F.lit(0))
    first = F.col("prev_created_at").isNull()
    marked = scanned.select("id", "created_at", "created_by", "_scan_bucket", first.alias("_first"),
                            g.alias("_gap"),
                            F.when(first | (g >= breaks), F.col("created_at")).alias("_start_at"))
    # Start times rise along the order, so the latest start so far is their running maximum.
    sessioned = ordered_scan(marked, ["created_by"], ORDER, prior_max=["_start_at"])
    start = F.coalesce(F.col("_start_at"), F.col("prior_max__start_at"))
    red = (~F.col("_first")) & (F.col("_gap") >= RED_SECONDS) & (F.col("_gap") < breaks)
    return sessioned.groupBy("created_by", start.alias("session_start")).agg(
        F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(red, 1)).alias("red"),
    ).select("created_by", "session_start", "session_end", "events",
             whole_seconds(F.col("session_start"), F.col("session_end")).alias("span_seconds"), "red")


def hot_position_load(logs: DataFrame) -> DataFrame:
    """Events per position, ranked, with the cumulative share of all log rows.

    Ranking runs through the range-bucketed scan, so the position table is
    never gathered into one task however many positions there are.
    """
    per = logs.groupBy("curr_stk_id").agg(F.count(F.lit(1)).alias("events"))
    total = logs.count()
    keyed = per.select("curr_stk_id", "events", (-F.col("events")).alias("_neg_events"),
                       F.col("curr_stk_id").isNull().alias("_null_pos"))
    scanned = ordered_scan(keyed, [], ["_neg_events", "_null_pos", "curr_stk_id"],
                           running_sum=["events"], position="rank", by_range=True)
    return scanned.select("curr_stk_id", "events", F.col("rank").cast("long"),
                          (F.col("cum_events") / F.lit(float(total) if total else None))
                          .alias("cumulative_share"))


# ------------------------------------------------- reference SQL (DuckDB)
# Plain statements of the same results: ordered per-group steps use a
# single LAG window per group, which is what the bucketed scans replace.

_GAP = "coalesce(date_sub('second', lag(created_at) OVER (PARTITION BY {keys} ORDER BY created_at, id), created_at), 0)"

USER_PACE_DAILY_SQL = f"""
WITH r AS (SELECT id, created_at, created_by, CAST(created_at AS DATE) AS day
           FROM orders_logs WHERE created_at IS NOT NULL AND created_by IS NOT NULL),
g AS (SELECT *, {_GAP.format(keys='created_by, day')} AS g FROM r)
SELECT created_by, day, count(*) AS events,
       date_sub('second', min(created_at), max(created_at)) AS span_seconds,
       CAST(sum(g) AS DOUBLE) / count(*) AS mean_gap,
       coalesce(avg(CASE WHEN g < 10 THEN g END), 0.0) AS filtered_mean_gap,
       CAST(floor(coalesce(avg(CASE WHEN g < 10 THEN g END), 0.0) * count(*)) AS BIGINT) AS projected_seconds,
       count(*) FILTER (WHERE g >= 10) AS red_events
FROM g GROUP BY created_by, day
"""

ACTION_PACE_DAILY_SQL = f"""
WITH r AS (SELECT id, created_at, action, CAST(created_at AS DATE) AS day
           FROM orders_logs WHERE created_at IS NOT NULL),
g AS (SELECT *, {_GAP.format(keys='action, day')} AS g FROM r)
SELECT action, day, count(*) AS events, CAST(sum(g) AS DOUBLE) / count(*) AS mean_gap,
       coalesce(avg(CASE WHEN g < 10 THEN g END), 0.0) AS filtered_mean_gap,
       count(*) FILTER (WHERE g < 5) AS green,
       count(*) FILTER (WHERE g >= 5 AND g < 10) AS orange,
       count(*) FILTER (WHERE g >= 10) AS red
FROM g GROUP BY action, day
"""

BAND_MIX_HOURLY_SQL = """
WITH g AS (SELECT created_at, coalesce(date_sub('second', lag(created_at) OVER (ORDER BY created_at, id), created_at), 0) AS g
           FROM orders_logs WHERE created_at IS NOT NULL)
SELECT date_trunc('hour', created_at) AS hour, count(*) AS events,
       count(*) FILTER (WHERE g < 5) AS green, count(*) FILTER (WHERE g >= 5 AND g < 10) AS orange,
       count(*) FILTER (WHERE g >= 10) AS red, CAST(sum(g) AS BIGINT) AS gap_seconds
FROM g GROUP BY 1
"""

CUSTOMER_LINE_VOLUME_SQL = """
SELECT customer_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(orderQty) AS BIGINT) AS order_qty, CAST(sum(pickingQty) AS BIGINT) AS picking_qty,
       CAST(sum(putawayQty) AS BIGINT) AS putaway_qty
FROM order_items GROUP BY customer_id
"""

ORDER_FULFILMENT_STATUS_SQL = """
WITH t AS (SELECT order_item_id, max(created_at) AS last_at FROM orders_logs
           WHERE order_item_id IS NOT NULL GROUP BY order_item_id)
SELECT o.order_id, count(*) AS lines, CAST(sum(o.orderQty) AS BIGINT) AS order_qty,
       CAST(sum(o.pickingQty) AS BIGINT) AS picking_qty, CAST(sum(o.putawayQty) AS BIGINT) AS putaway_qty,
       count(*) FILTER (WHERE o.orderQty IS NOT NULL AND o.pickingQty IS NOT NULL AND o.pickingQty < o.orderQty) AS short_lines,
       count(t.order_item_id) AS lines_logged, max(t.last_at) AS last_event_at
FROM order_items o LEFT JOIN t ON t.order_item_id = o.id GROUP BY o.order_id
"""

LINE_ACTIVITY_SPAN_SQL = """
SELECT order_item_id, count(*) AS events, min(created_at) AS first_at, max(created_at) AS last_at,
       date_sub('second', min(created_at), max(created_at)) AS span_seconds,
       count(DISTINCT created_by) AS staff, count(*) FILTER (WHERE action = 'pick') AS picks
FROM orders_logs WHERE order_item_id IS NOT NULL AND created_at IS NOT NULL GROUP BY order_item_id
"""

CUSTOMER_ACTIVITY_SHARE_SQL = """
SELECT ol.customer_id, any_value(c.name) AS name, count(*) AS events,
       count(*) / (SELECT count(*) FROM orders_logs) AS share,
       min(ol.created_at) AS first_at, max(ol.created_at) AS last_at
FROM orders_logs ol LEFT JOIN customers c ON c.id = ol.customer_id GROUP BY ol.customer_id
"""

ITEM_ACTIVITY_SQL = """
SELECT s.code AS ItemCode, count(*) AS events, count(*) FILTER (WHERE ol.action = 'pick') AS picks,
       count(DISTINCT ol.curr_stk_id) AS positions, count(DISTINCT ol.created_by) AS staff
FROM orders_logs ol LEFT JOIN current_stocks cs ON cs.id = ol.curr_stk_id
LEFT JOIN stocks s ON s.id = cs.stock_id GROUP BY s.code
"""

BOX_OCCUPANCY_SQL = """
SELECT b.id AS box_id, b.name AS PickPlace_B, l.name AS PickPlace_L, w.name AS PickPlace_W,
       count(cs.id) AS positions, count(DISTINCT cs.stock_id) AS items
FROM boxes b LEFT JOIN locations l ON l.id = b.location_id
LEFT JOIN warehouses w ON w.id = l.warehouse_id
LEFT JOIN current_stocks cs ON cs.box_id = b.id
GROUP BY b.id, b.name, l.name, w.name
"""

ACTION_TRANSITIONS_SQL = """
WITH r AS (SELECT created_by, action,
                  lag(action) OVER (PARTITION BY created_by ORDER BY created_at, id) AS prev_action,
                  row_number() OVER (PARTITION BY created_by ORDER BY created_at, id) AS rn
           FROM orders_logs WHERE created_by IS NOT NULL AND created_at IS NOT NULL)
SELECT prev_action AS from_action, action AS to_action, count(*) AS transitions,
       count(DISTINCT created_by) AS workers
FROM r WHERE rn > 1 GROUP BY 1, 2
"""

SLOWEST_GAPS_TOPK_SQL = """
WITH g AS (SELECT id, created_at, created_by,
                  coalesce(date_sub('second', lag(created_at) OVER (ORDER BY created_at, id), created_at), 0) AS ElapsedSeconds
           FROM orders_logs WHERE created_at IS NOT NULL),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY ElapsedSeconds DESC, id) AS INTEGER) AS rank FROM g)
SELECT t.rank, t.id, t.created_at, t.ElapsedSeconds, u.name AS Created_by
FROM t LEFT JOIN users u ON u.id = t.created_by WHERE t.rank <= 100
"""

USER_RED_GAP_RANKING_SQL = f"""
WITH g AS (SELECT created_by, CAST(date_trunc('month', created_at) AS DATE) AS month,
                  {_GAP.format(keys='created_by')} AS g
           FROM orders_logs WHERE created_by IS NOT NULL AND created_at IS NOT NULL),
m AS (SELECT month, created_by, count(*) FILTER (WHERE g >= 10) AS red, count(*) AS events
      FROM g GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY red DESC, created_by) AS INTEGER) AS rank
      FROM m WHERE red > 0)
SELECT month, rank, created_by, red, events FROM r WHERE rank <= 10
"""

PICKER_WORK_SESSIONS_SQL = f"""
WITH g AS (SELECT id, created_by, created_at,
                  lag(created_at) OVER (PARTITION BY created_by ORDER BY created_at, id) AS prev_at
           FROM orders_logs WHERE created_by IS NOT NULL AND created_at IS NOT NULL),
s AS (SELECT *, coalesce(date_sub('second', prev_at, created_at), 0) AS g,
             CASE WHEN prev_at IS NULL OR date_sub('second', prev_at, created_at) >= 1800 THEN 1 ELSE 0 END AS is_start
      FROM g),
n AS (SELECT *, sum(is_start) OVER (PARTITION BY created_by ORDER BY created_at, id) AS session_no FROM s)
SELECT created_by, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events,
       date_sub('second', min(created_at), max(created_at)) AS span_seconds,
       count(*) FILTER (WHERE is_start = 0 AND g >= 10 AND g < 1800) AS red
FROM n GROUP BY created_by, session_no
"""

HOT_POSITION_LOAD_SQL = """
WITH p AS (SELECT curr_stk_id, count(*) AS events FROM orders_logs GROUP BY curr_stk_id),
r AS (SELECT *, row_number() OVER (ORDER BY events DESC, curr_stk_id ASC NULLS LAST) AS rank,
             sum(events) OVER (ORDER BY events DESC, curr_stk_id ASC NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM p)
SELECT curr_stk_id, events, rank, cum / (SELECT count(*) FROM orders_logs) AS cumulative_share FROM r
"""
