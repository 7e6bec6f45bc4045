"""Figures for planning staff, shifts, storage and the way that orders take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.timecalc import REQUEST_OFFSET_HOURS, shift_hours, wall_clock, whole_seconds
from depotflow.operators.analytics import work_sessions
from depotflow.operators.cleaning import marked_events
from depotflow.operators.enrich import place_chain
from depotflow.operators.sequence import ordered_scan


def peak_staff_daily(logs: DataFrame, break_minutes: int = 30) -> DataFrame:
    """Per day: the most workers active at one instant, the first such instant, and all who were active.

    A worker is active from the start to the end of each work session, both
    included; a session over midnight is active on both days.  Starts and ends
    are swept in time order, so that the running sum is the number of active
    workers.  At one instant, starts come before ends.
    """
    active = work_sessions(logs, break_minutes).select(
        "created_by", "session_start", "session_end",
        F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    starts = active.select("day", "created_by", F.greatest("session_start", midnight).alias("at"), F.lit(1).alias("change"))
    ends = (active.where(F.to_date("session_end") == F.col("day"))
            .select("day", "created_by", F.col("session_end").alias("at"), F.lit(-1).alias("change")))
    steps = starts.unionByName(ends).withColumn("is_end", F.col("change") < 0)
    swept = ordered_scan(steps, ["day"], ["at", "is_end", "created_by"], running_sum=["change"])
    highest_first = F.struct(-F.col("cum_change"), "at")
    peaks = (swept.where(~F.col("is_end")).groupBy("day")
             .agg(F.max("cum_change").alias("peak_staff"), F.min_by("at", highest_first).alias("peak_at")))
    staff = active.groupBy(F.col("day").alias("_day")).agg(F.countDistinct("created_by").alias("staff"))
    return (peaks.join(staff, F.col("day") == F.col("_day"))
            .select("day", F.col("peak_staff").cast("long").alias("peak_staff"), "peak_at", "staff"))


def worker_hourly_throughput(logs: DataFrame, offset_hours: int = REQUEST_OFFSET_HOURS) -> DataFrame:
    """Per worker and local hour of day: events, picks, and events per day with any."""
    local = shift_hours(F.col("created_at"), -offset_hours)
    rows = logs.where(F.col("created_at").isNotNull()).select("created_by", "action", local.alias("_at"))
    # One row per day first: the distinct days of a busy worker are then counted from few rows.
    daily = rows.groupBy("created_by", F.hour("_at").alias("hour"), F.to_date("_at").alias("_day")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("action") == "pick", 1)).alias("picks"))
    return (daily.groupBy("created_by", "hour")
            .agg(F.sum("events").alias("events"), F.sum("picks").alias("picks"), F.count(F.lit(1)).alias("days"))
            .withColumn("events_per_day", F.col("events") / F.col("days")))


def idle_stock_positions(current_stocks: DataFrame, logs: DataFrame, barcodes: DataFrame, idle_days: int = 30,
                         as_of=None) -> DataFrame:
    """Stock positions without an event for ``idle_days`` times 24 hours before ``as_of``, or without any.

    ``as_of`` (a datetime) is the log's latest time by default.  Log and
    barcodes are reduced to one row per position before they are joined.
    """
    as_of = as_of or logs.agg(F.max("created_at")).first()[0]
    now = wall_clock(as_of) if as_of else F.lit(None).cast("timestamp_ntz")
    last = (logs.where(F.col("created_at") <= now).groupBy(F.col("curr_stk_id").alias("_logged"))
            .agg(F.max("created_at").alias("last_event_at")))
    labels = (barcodes.where(F.col("barcode") != "").groupBy(F.col("curr_stk_id").alias("_labelled"))
              .agg(F.countDistinct("barcode").alias("_labels")))
    idle = F.col("last_event_at").isNull() | (F.col("last_event_at") <= shift_hours(now, 24 * idle_days))
    return (current_stocks.join(last, F.col("id") == F.col("_logged"), "left").where(idle)
            .join(labels, F.col("id") == F.col("_labelled"), "left")
            .select(F.col("id").alias("curr_stk_id"), "stock_id", "box_id", "last_event_at",
                    F.floor(F.timestamp_diff("HOUR", F.col("last_event_at"), now) / 24).alias("days_idle"),
                    F.coalesce("_labels", F.lit(0)).cast("long").alias("labels")))


def items_ordered_together(order_items: DataFrame, current_stocks: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of items that share at least ``min_orders`` orders, with the orders of each.

    An item counts once per order.  Items on fewer than ``min_orders`` orders
    can't be in such a pair and are dropped before any pair is formed; pairs are
    counted where they arise, so that a very common item costs no more than its
    number of different partners when rows are sent on.
    """
    items = current_stocks.where(F.col("stock_id").isNotNull()).select(F.col("id").alias("_pos"), F.col("stock_id").alias("item"))
    held = (order_items.where(F.col("order_id").isNotNull()).join(items, F.col("curr_stk_id") == F.col("_pos"))
            .select("order_id", "item").distinct())
    often = held.groupBy("item").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    kept = held.join(often.select(F.col("item").alias("_often")), F.col("item") == F.col("_often"), "left_semi")
    a, b = (kept.select(F.col("order_id").alias(f"order_{s}"), F.col("item").alias(f"item_{s}")) for s in "ab")
    pairs = (a.join(b, (F.col("order_a") == F.col("order_b")) & (F.col("item_a") < F.col("item_b")))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_both")).where(F.col("orders_both") >= min_orders))
    for s in "ab":
        pairs = pairs.join(often.select(F.col("item").alias(f"item_{s}"), F.col("orders").alias(f"orders_{s}")), f"item_{s}")
    return pairs.select("item_a", "item_b", "orders_both", "orders_a", "orders_b")


def line_step_sequences(logs: DataFrame) -> DataFrame:
    """The sequences of steps that order lines go through, with how many lines take each and how long.

    Events are those of the clean log.  Equal actions in direct succession are one step.
    """
    events = marked_events(logs).where(F.col("reason").isNull() & F.col("order_item_id").isNotNull() & F.col("action").isNotNull())
    scanned = ordered_scan(events.select("order_item_id", "id", "created_at", "action"), ["order_item_id"], ["created_at", "id"],
                           prev=["action"], cuts_from=logs)
    is_step = F.col("prev_action").isNull() | (F.col("prev_action") != F.col("action"))
    lines = scanned.groupBy("order_item_id").agg(
        F.array_sort(F.collect_list(F.when(is_step, F.struct("created_at", "id", "action")))).alias("_steps"),
        whole_seconds(F.min("created_at"), F.max("created_at")).alias("_seconds"))
    return (lines.groupBy(F.col("_steps.action").alias("steps"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("order_item_id").alias("first_line"), F.avg("_seconds").alias("mean_seconds")))


def fair_worker_pace(logs: DataFrame, current_stocks: DataFrame, boxes: DataFrame, break_minutes: int = 30) -> DataFrame:
    """Each worker's mean gap beside the one that all workers need for the same actions at the same locations.

    The gaps are first added up per worker and kind of work; all else is computed from those few rows.
    """
    events = marked_events(logs).where(F.col("reason").isNull() & F.col("created_by").isNotNull())
    scanned = ordered_scan(events.select("created_by", "id", "created_at", "action", "curr_stk_id"), ["created_by"], ["created_at", "id"],
                           prev=["created_at"], cuts_from=logs)
    gap = whole_seconds(F.col("prev_created_at"), F.col("created_at"))
    places = (current_stocks.select(F.col("id").alias("_pos"), "box_id")
              .join(boxes.select(F.col("id").alias("_box"), "location_id"), F.col("box_id") == F.col("_box")).select("_pos", "location_id"))
    work = (scanned.withColumn("_gap", gap).where(F.col("_gap") < 60 * break_minutes)
            .join(places, F.col("curr_stk_id") == F.col("_pos"), "left")
            .groupBy("created_by", "action", "location_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("_gap").alias("_sum")))
    usual = work.groupBy(F.col("action").alias("_a"), F.col("location_id").alias("_l")).agg((F.sum("_sum") / F.sum("_n")).alias("_usual"))
    paced = (work.join(usual, F.col("action").eqNullSafe(F.col("_a")) & F.col("location_id").eqNullSafe(F.col("_l")))
             .groupBy("created_by").agg(F.sum("_n").alias("gaps"), (F.sum("_sum") / F.sum("_n")).alias("mean_seconds"),
                                        (F.sum(F.col("_n") * F.col("_usual")) / F.sum("_n")).alias("expected_seconds")))
    return paced.withColumn("pace_index", F.when(F.col("expected_seconds") != 0, F.col("mean_seconds") / F.col("expected_seconds")))


def activity_past_places(logs: DataFrame, stays: DataFrame, boxes: DataFrame, locations: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every log event with the place where its item lay at that time.

    ``stays`` is any history of positions in boxes (``curr_stk_id, box_id, start_at``,
    NULL for a first stay without a known start); a stay lasts until the next one starts.
    ``stays_since`` counts the later stays.  Stays and events of a position are read in
    time order, and each event takes the last stay before it.
    """
    numbers = stays.groupBy(F.col("curr_stk_id").alias("_pos")).agg(F.count(F.lit(1)).alias("_stays"))
    moments = (stays.where(F.col("curr_stk_id").isNotNull())
               .select("curr_stk_id", F.col("start_at").alias("_at"), F.lit(0).alias("_event"), F.lit(0).cast("long").alias("id"),
                       F.struct("box_id").alias("_stay"), F.lit(1).alias("_one"))
               .unionByName(logs.where(F.col("curr_stk_id").isNotNull() & F.col("created_at").isNotNull())
                            .select("curr_stk_id", F.col("created_at").alias("_at"), F.lit(1).alias("_event"), "id", F.lit(0).alias("_one")),
                            allowMissingColumns=True))
    placed = ordered_scan(moments, ["curr_stk_id"], ["_at", "_event", "id"], fill=["_stay"], running_sum=["_one"],
                          cuts_from=logs.select(F.col("created_at").alias("_at"))).where(F.col("_event") == 1)
    known = placed.join(numbers, F.col("curr_stk_id") == F.col("_pos")).where(F.col("cum__one") > 0).select(
        F.col("id").alias("_placed"), F.col("_stay_filled.box_id").alias("_in_box"), (F.col("_stays") - F.col("cum__one")).alias("stays_since"))
    return (logs.select("id").join(known, F.col("id") == F.col("_placed"), "left")
            .join(place_chain(boxes, locations, warehouses), F.col("_in_box") == F.col("_box_id"), "left")
            .select("id", "stays_since", "PickPlace_W", "PickPlace_L", "PickPlace_B"))
