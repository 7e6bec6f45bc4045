"""Ordered scans (previous row, carried values, position) that scale.

A window partitioned only by a group key puts a whole group into one task,
and a window with no key at all puts the whole table into one task.  A group
here may hold a large share of the log (the whole log for the warehouse-wide
gap, one busy worker, one large request), so the scan is split instead:

1. Cut the order into buckets by the value of its leading column, at its
   quantiles: a few rows with a wrong clock don't widen anyone's bucket.  The
   bucket is a plain expression of the row, so every use of the rows sees the
   same cut, whatever columns each use needs.  Where few values hold most rows,
   the order is cut by sampled ranges instead and written once.
2. Summarise each (group, bucket) by its row count and its last row.  That
   table has at most one row per bucket and group boundary, so it stays small.
3. Give each bucket one "ghost" row carrying what the group's earlier buckets
   end with, and run the window per (group, bucket), ghost first.

The result equals a plain window over the whole group, while no task ever
holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.timecalc import gap_band, whole_seconds
from depotflow.session import shared_dir

_BUCKET = "_scan_bucket"
_REAL = "_scan_real"
_OFFSET = "_scan_offset"
_HAS_PRED = "_scan_has_pred"


def _number(df: DataFrame, column: str) -> Column:
    """``column`` as a double that keeps its order."""
    c = F.col(column)
    if df.schema[column].dataType.typeName() == "timestamp_ntz":
        # Not by way of an instant: local time can jump back.
        return (F.unix_date(F.to_date(c)) * 86400.0 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c))
    return c.cast("double")


def cut_values(df: DataFrame, column: str, slots: int) -> list[float]:
    """Borders that deal the rows of ``df`` about equally to ``slots`` by the value of ``column``."""
    shares = [i / slots for i in range(1, slots)]
    found = df.agg(F.percentile_approx(_number(df, column), shares, max(10_000, 4 * slots))).first()[0] if shares else None
    return [-inf, *sorted(set(found or [0.0])), inf]


def with_slot(df: DataFrame, column: str, cuts: list[float], slot: str) -> DataFrame:
    """Add the number of each row's slot between ``cuts`` by the value of ``column``: -1 for null."""
    value, found = "_scan_value", "_scan_slot"
    cut = Bucketizer(splits=cuts, inputCol=value, outputCol=found, handleInvalid="keep")
    return (cut.transform(df.withColumn(value, _number(df, column)))
            .withColumn(slot, F.when(F.col(value).isNull(), -1).otherwise(F.col(found).cast("int"))).drop(value, found))


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 prev: Sequence[str] = (), fill: Sequence[str] = (),
                 prior_max: Sequence[str] = (), running_sum: Sequence[str] = (),
                 position: str | None = None, buckets: int | None = None,
                 keep_bucket: bool = False, by_range: bool = False,
                 cuts_from: DataFrame | None = None) -> DataFrame:
    """Add ordered-scan columns to ``df`` within each group of ``keys``.

    * ``prev_<c>`` for each ``c`` in ``prev``: the value of ``c`` on the
      previous row of the group in ``order`` (NULL on the group's first row);
    * ``<c>_filled`` for each ``c`` in ``fill``: the last non-null ``c`` on
      this row or any earlier row of the group;
    * ``prior_max_<c>`` for each ``c`` in ``prior_max``: the largest ``c``
      on the earlier rows of the group (NULL if none);
    * ``cum_<c>`` for each ``c`` in ``running_sum``: the sum of ``c`` over
      this row and all earlier rows of the group;
    * ``position`` (if named): the 1-based position of the row in its group.

    ``order`` must be unique within a group (append ``id``) so the result is
    deterministic.  Null keys form a group of their own.

    ``buckets`` (default: 16 for each shuffle partition) is the number of
    slots; adaptive execution packs small ones into one task.  The quantiles are
    those of ``cuts_from``, another frame with the leading column, where ``df``
    itself is costly to compute.  ``by_range``
    cuts by sampled ranges of the whole order, for leading columns that repeat
    few values; that writes a checkpoint of ``df``.

    A second scan over the output of a first one (same keys and order) can
    reuse its buckets: pass ``keep_bucket=True`` to the first.
    """
    keys, order, prev, fill = list(keys), list(order), list(prev), list(fill)
    prior_max, running_sum = list(prior_max), list(running_sum)
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if _BUCKET in df.columns:
        ranged = df
    elif by_range:
        shared_dir(spark)  # make sure checkpoints have a home
        sort_cols = [F.col(c).asc_nulls_first() for c in keys + order]
        ranged = df.repartitionByRange(buckets or n, *sort_cols).withColumn(_BUCKET, F.spark_partition_id()).checkpoint()
    else:
        cuts = cut_values(df if cuts_from is None else cuts_from, order[0], buckets or 16 * n)
        ranged = with_slot(df, order[0], cuts, _BUCKET)

    order_key = F.struct(*[F.col(c) for c in order])
    aggs = [F.count(F.lit(1)).alias("_scan_n")]
    # The last row's value of the leading order column is simply its maximum,
    # which aggregates in a hash table; other columns need max_by.
    aggs += [(F.max(c) if c == order[0] else F.max_by(F.col(c), order_key)).alias(f"_scan_last_{c}")
             for c in prev]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"_scan_lastnn_{c}")
             for c in fill]
    aggs += [F.max(c).alias(f"_scan_max_{c}") for c in prior_max]
    aggs += [F.sum(c).alias(f"_scan_sum_{c}") for c in running_sum]
    summary = ranged.groupBy(*keys, _BUCKET).agg(*aggs)

    by_bucket = Window.partitionBy(*keys).orderBy(_BUCKET)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    ghosts = summary.select(
        *keys, _BUCKET,
        *[F.lag(f"_scan_last_{c}").over(by_bucket).alias(c) for c in prev],
        *[F.last(f"_scan_lastnn_{c}", ignorenulls=True).over(earlier).alias(f"_scan_fill_{c}")
          for c in fill],
        *[F.max(f"_scan_max_{c}").over(earlier).alias(f"_scan_pmax_{c}") for c in prior_max],
        *[F.sum(f"_scan_sum_{c}").over(earlier).alias(f"_scan_psum_{c}") for c in running_sum],
        F.coalesce(F.sum("_scan_n").over(earlier), F.lit(0)).alias(_OFFSET),
        (F.row_number().over(by_bucket) > 1).alias(_HAS_PRED),
    ).where(F.col(_HAS_PRED)).drop(_HAS_PRED).withColumn(_REAL, F.lit(0))

    real = ranged.withColumn(_REAL, F.lit(1)).withColumn(_OFFSET, F.lit(0).cast("long"))
    for c in fill:
        real = real.withColumn(f"_scan_fill_{c}", F.col(c))
    for c in prior_max:
        real = real.withColumn(f"_scan_pmax_{c}", F.col(c))
    for c in running_sum:
        real = real.withColumn(f"_scan_psum_{c}", F.col(c))
    both = real.unionByName(ghosts, allowMissingColumns=True)

    w = Window.partitionBy(*keys, _BUCKET).orderBy(_REAL, *order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = both.select(
        "*",
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in prev],
        *[F.last(f"_scan_fill_{c}", ignorenulls=True).over(upto).alias(f"{c}_filled") for c in fill],
        *[F.max(f"_scan_pmax_{c}").over(before).alias(f"prior_max_{c}") for c in prior_max],
        *[F.sum(f"_scan_psum_{c}").over(upto).alias(f"cum_{c}") for c in running_sum],
        *([(F.sum(_REAL).over(upto) + F.sum(_OFFSET).over(upto)).alias(position)] if position else []),
    )
    helpers = ([_REAL, _OFFSET] + ([] if keep_bucket else [_BUCKET]) + [f"_scan_fill_{c}" for c in fill]
               + [f"_scan_pmax_{c}" for c in prior_max] + [f"_scan_psum_{c}" for c in running_sum])
    return out.where(F.col(_REAL) == 1).drop(*helpers)


def with_gaps(df: DataFrame, keys: Sequence[str] = (), ts: str = "created_at",
              order: Sequence[str] = ("created_at", "id"), out: str = "ElapsedSeconds",
              band: str | None = None, cuts_from: DataFrame | None = None) -> DataFrame:
    """Add the whole seconds since the previous row of the group (0 on its first).

    Rows are taken in ``order`` within each group of ``keys``; with no keys
    the gaps run across the whole frame.  Rows with a null ``ts`` must be
    removed first.  ``band`` optionally names a green/orange/red band column;
    ``cuts_from`` is that of :func:`ordered_scan`.
    """
    scanned = ordered_scan(df, keys, order, prev=[ts], cuts_from=cuts_from)
    gap = F.coalesce(whole_seconds(F.col(f"prev_{ts}"), F.col(ts)), F.lit(0)).cast("long")
    result = scanned.withColumn(out, gap).drop(f"prev_{ts}")
    if band:
        result = result.withColumn(band, gap_band(F.col(out)))
    return result
