"""Paces of many overlapping time ranges, without pairing every range with every event in it.

The log is first added up over cells of time: minutes, and blocks of 16, 256, ... minutes.
A range is then put together from at most a few dozen cells of each size.  Only the minutes
that a range cuts through are looked at event by event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.timecalc import RED_SECONDS
from depotflow.operators.pace import paces
from depotflow.operators.sequence import with_gaps

MINUTE = 60_000_000                                         # in microseconds
BLOCK = 16
SIZES = [BLOCK ** level for level in range(6)]              # of cells, in minutes
CUT = 0                                                     # the size of a minute that a range covers in part


def _micros(time: Column) -> Column:
    return F.unix_micros(time.cast("timestamp"))


def _minute(micros: Column) -> Column:
    return F.floor(F.unix_seconds(F.timestamp_micros(micros)) / 60)


def _numbers(start: Column, end: Column) -> Column:
    """The whole numbers from ``start`` up to, but without, ``end``."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _sized(size: int, numbers: Column) -> Column:
    return F.transform(numbers, lambda n: F.struct(F.lit(size).alias("size"), n.alias("cell")))


def _cells(start: Column, end: Column) -> Column:
    """The fewest cells, as (size, number), that make up the minutes from ``start`` up to ``end``."""
    parts = []
    for size in SIZES:
        first, behind = F.ceil(start / size), F.floor(end / size)
        numbers = _numbers(first, behind)
        if size != SIZES[-1]:
            wide_first, wide_behind = F.ceil(start / (size * BLOCK)) * BLOCK, F.floor(end / (size * BLOCK)) * BLOCK
            numbers = F.when(wide_first < wide_behind, F.concat(_numbers(first, wide_first), _numbers(wide_behind, behind))).otherwise(numbers)
        parts.append(_sized(size, numbers))
    return F.concat(*parts)


def range_cells(ranges: DataFrame, first_minute: int, last_minute: int) -> DataFrame:
    """Add to ``ranges`` (``range_lo``, ``range_hi``, both included) the cells each is made of, one a row.

    Ranges are narrowed to the log's own minutes.  Adds ``_from`` and ``_until`` (in microseconds,
    the end not included), ``size`` and ``cell``.
    """
    narrowed = ranges.select("*", F.greatest(_micros(F.col("range_lo")), F.lit(first_minute * MINUTE)).alias("_from"),
                             F.least(_micros(F.col("range_hi")) + 1, F.lit((last_minute + 1) * MINUTE)).alias("_until"))
    minutes = narrowed.where("_from < _until").select("*", _minute(F.col("_from")).alias("_start"), _minute(F.col("_until")).alias("_end"))
    cut_first, cut_last = F.col("_from") > F.col("_start") * MINUTE, F.col("_until") > F.col("_end") * MINUTE
    cut = F.array_distinct(F.array_compact(F.array(F.when(cut_first, F.col("_start")), F.when(cut_last, F.col("_end")))))
    whole = _cells(F.col("_start") + cut_first.cast("long"), F.col("_end"))
    pieces = F.concat(whole, _sized(CUT, cut))
    return minutes.select(*ranges.columns, "_from", "_until", F.inline(pieces))


def _added_up() -> list[Column]:
    """Totals of rows that are totals themselves."""
    return [F.min("first").alias("first"), F.max("last").alias("last"),
            *[F.sum(c).alias(c) for c in ("events", "total", "fast", "fast_total")]]


def range_paces(requests: DataFrame, logs: DataFrame, red: int = RED_SECONDS) -> DataFrame:
    """:func:`depotflow.operators.pace.pace_stats` of the events that each request selects, by ``job_id``.

    ``requests`` have ``job_id``, ``range_lo``, ``range_hi`` and ``action`` (NULL: every
    action).  Within a range a gap is the same as in the whole log, among all events or
    those of the action; only the first event of a range has none there.
    """
    dated = logs.where(F.col("created_at").isNotNull())
    minute = _minute(_micros(F.col("created_at")))
    span = dated.agg(F.min(minute).alias("first"), F.max(minute).alias("last")).first()
    first_minute, last_minute = (0, -1) if span["first"] is None else span
    # Events are taken among all others ('') and among those of their action ('=pick').
    among = F.coalesce(F.concat(F.lit("="), F.col("action")), F.lit(""))
    # A request that is there several times counts each of its events as often.
    asked = requests.groupBy("job_id", "range_lo", "range_hi", among.alias("among")).agg(F.count(F.lit(1)).alias("_copies"))
    pieces = range_cells(asked, first_minute, last_minute)

    each = dated.select("id", "created_at", F.explode(F.array_distinct(F.array(F.lit(""), among))).alias("among"))
    needed = asked.select(F.col("among").alias("_needed")).distinct()
    gapped = with_gaps(each.join(needed, F.col("among") == F.col("_needed"), "left_semi"), keys=["among"], cuts_from=logs)
    gap = F.col("ElapsedSeconds")
    # Of events at one time only the first has a gap, so the longest is the gap before that time.
    events = gapped.select(
        F.col("among").alias("_among"), minute.alias("_minute"), _micros(F.col("created_at")).alias("_at"),
        F.struct("created_at", (-gap).alias("minus_gap")).alias("first"), F.col("created_at").alias("last"), F.lit(1).alias("events"),
        gap.alias("total"), (gap < red).cast("long").alias("fast"), F.when(gap < red, gap).otherwise(0).alias("fast_total"))

    minutes = events.groupBy("_among", "_minute").agg(*_added_up())
    sizes = F.array(*[F.struct(F.lit(s).alias("_size"), F.floor(F.col("_minute") / s).alias("_cell")) for s in SIZES])
    cells = minutes.select("*", F.inline(sizes)).groupBy("_among", "_size", "_cell").agg(*_added_up())
    request, totals = ["job_id", "range_lo", "range_hi", "among", "_copies"], ["first", "last", "events", "total", "fast", "fast_total"]
    whole = pieces.where(F.col("size") != CUT).join(
        cells, (F.col("among") == F.col("_among")) & (F.col("size") == F.col("_size")) & (F.col("cell") == F.col("_cell")))
    cut = pieces.where(F.col("size") == CUT).join(
        events, (F.col("among") == F.col("_among")) & (F.col("cell") == F.col("_minute"))
        & (F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_until")))
    found = whole.select(*request, *totals).unionByName(cut.select(*request, *totals)).groupBy(*request).agg(*_added_up())

    before = -F.col("first.minus_gap")
    slow_start = (before >= red).cast("long")
    fast = F.col("fast") + slow_start + (F.col("_copies") - 1) * F.col("events")
    stats = found.select(
        "job_id", (F.col("events") * F.col("_copies")).alias("events"), F.col("first.created_at").alias("_first"), F.col("last").alias("_last"),
        (F.col("total") - before).alias("_total"), ((F.col("fast_total") - F.when(before < red, before).otherwise(0)) / fast).alias("_fmean"),
        (F.col("events") - F.col("fast") - slow_start).alias("red_events"))
    return paces(stats, ["job_id"])
