"""Sketches and sampling: quantiles, distinct counts, heavy hitters, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.timecalc import day_of


def gap_quantiles_daily(gaps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: exact event count and approximate p50, p90, p99 of the gaps.

    ``percentile_approx`` returns an actual gap value whose rank error is at
    most ``1 / accuracy`` of the day's rows; its sketch merges partially, so
    a busy day is not gathered into one task.
    """
    q = F.percentile_approx("ElapsedSeconds", [0.5, 0.9, 0.99], accuracy)
    per = gaps.groupBy(day_of(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return per.select("day", "events", *[F.col("_q")[i].cast("long").alias(name)
                                         for i, name in enumerate(["p50", "p90", "p99"])])


def daily_distinct_barcodes(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: events (exact), distinct scanned barcodes and staff (HyperLogLog++)."""
    code = F.when(F.col("used_barcode_num") != "", F.col("used_barcode_num"))
    return (logs.where(F.col("created_at").isNotNull())
            .groupBy(day_of(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct(code, rsd).alias("barcodes"),
                 F.approx_count_distinct("created_by", rsd).alias("staff")))


def heavy_positions(logs: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Positions that receive at least ``share`` of all log rows.

    Phase one runs Spark's frequent-items sketch (Karp, Schenker and
    Papadimitriou), which keeps every position above the support it is given
    (no false negatives) in at most ``1 / support`` candidates.  Phase two
    counts only those candidates exactly, in one filtered scan.  Candidates
    whose exact share is below ``share - slack / 2`` are dropped.
    """
    total = logs.count()
    if total == 0:
        return logs.sparkSession.createDataFrame([], "curr_stk_id BIGINT, events BIGINT, share DOUBLE")
    support = share - slack
    row = logs.select("curr_stk_id").stat.freqItems(["curr_stk_id"], support).first()
    candidates = [c for c in (row[0] if row else []) if c is not None]
    if not candidates:
        return logs.sparkSession.createDataFrame([], "curr_stk_id BIGINT, events BIGINT, share DOUBLE")
    counted = (logs.where(F.col("curr_stk_id").isin(candidates))
               .groupBy("curr_stk_id").agg(F.count(F.lit(1)).alias("events")))
    cut = (share - slack / 2) * total
    return counted.where(F.col("events") >= F.lit(cut)).select(
        "curr_stk_id", "events", (F.col("events") / F.lit(float(total))).alias("share"))


UNIT = float(1 << 53)


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 17, key: str = "id") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's key and the seed mapped to [0, 1), so it
    does not depend on how the table is split into files or partitions: the
    same seed on the same table gives the same rows, and no row is sent
    anywhere (a pure filter).
    """
    u = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(UNIT)
    return df.where(u < F.lit(fraction))
