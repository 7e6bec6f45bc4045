"""The three reports, for one request or for a whole table of requests.

* Order lines report: each line of an order with its item, all barcodes of
  its stock position, its pick place and its customer.
* Activity report: each log event in a time range (and optional action),
  enriched, with the whole seconds since the previous event and a band.
* Activity summary: how long the work took, and how long it would have
  taken at the pace of its non-red gaps.

Filters run before the gaps (rows outside the filter are never consulted),
and the gaps run before the enrichment joins widen the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.timecalc import wall_clock
from depotflow.operators import enrich, requests
from depotflow.operators.pace import rows_of_paces, summary_rows
from depotflow.operators.ranges import range_paces
from depotflow.operators.sequence import with_gaps
from depotflow.sources.tables import WarehouseTables


def _profile(t: WarehouseTables, with_barcodes: bool) -> DataFrame:
    lists = enrich.barcode_lists(t.barcodes) if with_barcodes else None
    return enrich.position_profile(t.current_stocks, t.stocks, t.boxes, t.locations,
                                   t.warehouses, lists)


def order_lines_enriched(t: WarehouseTables, lines: DataFrame | None = None,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """The order lines report for every given line (default: all lines)."""
    lines = t.order_items if lines is None else lines
    return enrich.enrich_order_lines(lines, _profile(t, True), t.customers, extra)


def order_lines_report(t: WarehouseTables, order_id: int) -> DataFrame:
    """The order lines report of one order; only its own positions are resolved."""
    lines = t.order_items.where(F.col("order_id") == F.lit(order_id))
    needed = lines.select(F.col("curr_stk_id").alias("_needed")).distinct()
    own = t.with_frames(current_stocks=t.current_stocks.join(needed, F.col("id") == F.col("_needed"), "left_semi"),
                        barcodes=t.barcodes.join(needed, F.col("curr_stk_id") == F.col("_needed"), "left_semi"))
    return order_lines_enriched(own, lines)


def activity_enriched(t: WarehouseTables, logs: DataFrame | None = None, near: str | None = None) -> DataFrame:
    """Every log row enriched, without range filter or gaps.

    With ``near``, a column of ``logs``, rows stay together by it and keep it (see :func:`enrich.enrich_activity`).
    """
    logs = t.orders_logs if logs is None else logs
    return enrich.enrich_activity(logs, _profile(t, False), t.customers, t.users, extra=(near,) if near else (), near=near)


def select_events(logs: DataFrame, range_lo: dt.datetime, range_hi: dt.datetime,
                  action: str | None = None, collation: str | None = None) -> DataFrame:
    """Log rows with ``range_lo <= created_at <= range_hi`` and the action, if any.

    Actions compare exactly by default; ``collation`` (for example
    ``"UTF8_LCASE"``) compares them under that collation instead, for
    sources whose text comparison ignores case.
    """
    cond = F.col("created_at").between(wall_clock(range_lo), wall_clock(range_hi))
    if action is not None:
        cond = cond & (requests.action_column(collation) == F.lit(action))
    return logs.where(cond)


def activity_report(t: WarehouseTables, range_lo: dt.datetime, range_hi: dt.datetime,
                    action: str | None = None, collation: str | None = None) -> DataFrame:
    """The activity report of one range and optional action."""
    gapped = with_gaps(select_events(t.orders_logs, range_lo, range_hi, action, collation),
                       band="ElapsedBand")
    return enrich.enrich_activity(gapped, _profile(t, False), t.customers, t.users,
                                  enrich.ACTIVITY_REPORT_COLUMNS)


def activity_summary(t: WarehouseTables, range_lo: dt.datetime, range_hi: dt.datetime,
                     action: str | None = None, collation: str | None = None) -> DataFrame:
    """The two summary rows of one range and optional action (none if empty).

    It needs no dimension table, so none is joined.
    """
    gapped = with_gaps(select_events(t.orders_logs, range_lo, range_hi, action, collation)
                       .select("id", "created_at"))
    return summary_rows(gapped)


def elapsed_seconds(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Whole-log gaps: every row with a ``created_at``, in (created_at, id) order, with the columns ``keep``."""
    dated = logs.where(F.col("created_at").isNotNull()).select("id", "created_at", *keep)
    return with_gaps(dated, band="ElapsedBand").select("id", "created_at", "ElapsedSeconds",
                                                       "ElapsedBand", *keep)


# ---------------------------------------------------------------- bulk forms

def order_lines_for_requests(t: WarehouseTables, intake: DataFrame) -> DataFrame:
    """Order lines reports of all valid order requests, ``job_id`` in front."""
    lines = requests.order_request_matches(intake, t.order_items)
    return order_lines_enriched(t, lines, extra=("job_id",))


def request_events(t: WarehouseTables, intake: DataFrame) -> DataFrame:
    """Every valid activity request's events with their per-request gaps."""
    matched = requests.range_request_matches(intake, t.orders_logs)
    return with_gaps(matched, keys=["job_id"], band="ElapsedBand", cuts_from=t.orders_logs)


def activity_for_requests(t: WarehouseTables, intake: DataFrame,
                          gapped: DataFrame | None = None) -> DataFrame:
    """Activity reports of all valid activity requests, ``job_id`` in front.

    Requests may overlap; each request's gaps use only its own rows.
    """
    gapped = request_events(t, intake) if gapped is None else gapped
    return enrich.enrich_activity(gapped, _profile(t, False), t.customers, t.users,
                                  enrich.ACTIVITY_REPORT_COLUMNS, extra=("job_id",))


def summaries_for_requests(t: WarehouseTables, intake: DataFrame,
                           gapped: DataFrame | None = None) -> DataFrame:
    """The two summary rows of every valid activity request that has rows.

    Without events that are ``gapped`` already, the log is added up over time, so
    that the cost follows requests and events, not their pairs.
    """
    if gapped is None:
        return rows_of_paces(range_paces(requests.valid_requests(intake, requests.ORDERS_LOGS), t.orders_logs), ["job_id"])
    return summary_rows(gapped.select("job_id", "id", "created_at", "ElapsedSeconds"), ["job_id"])


# ------------------------------------------------- reference SQL (DuckDB)
# The gaps as one plain LAG over the whole table.

ELAPSED_SECONDS_SQL = """
SELECT id, created_at,
       coalesce(date_sub('second', lag(created_at) OVER (ORDER BY created_at, id), created_at), 0)
         AS ElapsedSeconds,
       CASE WHEN coalesce(date_sub('second', lag(created_at) OVER (ORDER BY created_at, id), created_at), 0) >= 10 THEN 'red'
            WHEN coalesce(date_sub('second', lag(created_at) OVER (ORDER BY created_at, id), created_at), 0) >= 5 THEN 'orange'
            ELSE 'green' END AS ElapsedBand
FROM orders_logs WHERE created_at IS NOT NULL
"""
