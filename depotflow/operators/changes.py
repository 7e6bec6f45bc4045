"""Change capture: snapshot differences and merges by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_SENT = 4_000_000                                       # keys that every executor can hold at once


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Rows added, removed or changed between two snapshots of one table.

    One full outer join on the key.  ``changed_columns`` lists the differing
    columns (nulls equal nulls) in ascending name order; it is empty for
    added and removed rows.
    """
    cols = [c for c in old.columns if c != key]
    o = old.select(F.col(key).alias("_k_old"), *[F.col(c).alias(f"o_{c}") for c in cols],
                   F.lit(True).alias("_in_old"))
    n = new.select(F.col(key).alias("_k_new"), *[F.col(c).alias(f"n_{c}") for c in cols],
                   F.lit(True).alias("_in_new"))
    joined = o.join(n, F.col("_k_old") == F.col("_k_new"), "full_outer")
    diffs = F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c))
                      for c in sorted(cols)])
    changed = F.filter(diffs, lambda x: x.isNotNull())
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(F.size(changed) > 0, F.lit("changed")))
    out = joined.select(F.coalesce("_k_old", "_k_new").alias(key), change.alias("change"),
                        F.when(change == "changed", changed)
                         .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


def merge_by_key(target: DataFrame, batch: DataFrame, key: str = "id",
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Upsert ``batch`` into ``target`` by key: new keys are inserted, existing
    ones replaced by the batch row, keys absent from the batch stay.

    A key repeated inside the batch keeps one deterministic row (the largest
    by value), so merging the same batch twice equals merging it once.
    """
    columns = list(columns or target.columns)
    latest = _latest(batch.select(*columns), [key])
    kept = target.select(*columns).join(latest.select(F.col(key).alias("_bk")),
                                        F.col(key) == F.col("_bk"), "left_anti")
    return kept.unionByName(latest.select(*columns))


def _latest(batch: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each key: the largest by value."""
    rest = [c for c in batch.columns if c not in keys]
    return (batch.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def merge_in_place(target: DataFrame, batch: DataFrame, keys: DataFrame, key: str, near: str,
                   most_sent: int = MOST_SENT) -> DataFrame:
    """:func:`merge_by_key` for wide rows that lie together by ``near``, a column that follows from the key.

    ``keys`` are the batch's keys (``near`` and ``key``).  Those that replace a row of
    ``target`` are sent to its rows, which then need no shuffle.  Only where
    there are more than ``most_sent`` of them, the rows are dealt by ``near`` instead.
    """
    asked = keys.select(F.col(key).alias("_bk"), F.col(near).alias("_bn"))
    same = F.col(key) == F.col("_bk")
    replaced = asked.join(target.select(key), same, "left_semi").distinct().checkpoint()
    if replaced.count() <= most_sent:
        kept = target.join(F.broadcast(replaced), same, "left_anti")
    else:
        kept = target.repartition(near).join(replaced.repartition("_bn"), (F.col(near) == F.col("_bn")) & same, "left_anti")
    return kept.unionByName(_latest(batch.select(*target.columns), [near, key]))
