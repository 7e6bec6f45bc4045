"""Models over the activity log: pace trends, red-pause risk and volume forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.timecalc import RED_SECONDS, day_of, whole_seconds
from depotflow.operators.sequence import ordered_scan

TREND_ORIGIN = dt.date(2024, 1, 1)


def pace_trend(daily: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Per worker with two or more days: least-squares line of daily mean gap over days."""
    x = F.datediff(F.col("day"), F.lit(origin)).cast("double")
    fit = daily.groupBy("created_by").agg(
        F.countDistinct("day").alias("days"),
        F.regr_slope(F.col("mean_gap"), x).alias("slope"),
        F.regr_intercept(F.col("mean_gap"), x).alias("intercept"))
    return fit.where(F.col("days") >= 2)


def scan_features(logs: DataFrame, current_stocks: DataFrame, boxes: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """One example per scan that has a successor by the same worker.

    Features are known when the scan happens: its action, hour, weekday, the
    location of its position and the gap that led to it; the label is
    whether the worker's next scan comes after a red pause.
    """
    rows = logs.where(F.col("created_at").isNotNull() & F.col("created_by").isNotNull()).select(
        "id", "created_at", "created_by", "curr_stk_id", F.lower(F.trim("action")).alias("act"))
    first = ordered_scan(rows, ["created_by"], ["created_at", "id"], prev=["created_at"],
                         keep_bucket=True)
    gapped = first.withColumn("gap_in", F.coalesce(
        whole_seconds(F.col("prev_created_at"), F.col("created_at")), F.lit(0)).cast("double"))
    second = ordered_scan(gapped.drop("prev_created_at"), ["created_by"], ["created_at", "id"],
                          prev=["id", "act", "created_at", "curr_stk_id", "gap_in"])
    example = second.where(F.col("prev_id").isNotNull()).select(
        F.col("prev_id").alias("id"), "created_by",
        F.coalesce(F.col("prev_act"), F.lit("none")).alias("action"),
        F.hour("prev_created_at").cast("double").alias("hour"),
        F.dayofweek("prev_created_at").cast("double").alias("weekday"),
        F.col("prev_curr_stk_id").alias("curr_stk_id"),
        F.col("prev_gap_in").alias("gap_in"),
        F.col("prev_created_at").alias("created_at"),
        (whole_seconds(F.col("prev_created_at"), F.col("created_at")) >= RED_SECONDS)
        .cast("double").alias("label"))
    loc = (current_stocks.select(F.col("id").alias("_pos_id"), "box_id")
           .join(boxes.select(F.col("id").alias("_box_id"), "location_id"),
                 F.col("box_id") == F.col("_box_id"), "left")
           .select("_pos_id", F.coalesce(F.col("location_id").cast("string"), F.lit("none"))
                   .alias("location")))
    return (example.join(loc, F.col("curr_stk_id") == F.col("_pos_id"), "left")
            .withColumn("location", F.coalesce("location", F.lit("none"))).drop("_pos_id"))


def red_gap_risk_model(examples: DataFrame, holdout_from: dt.datetime | None = None):
    """Train a logistic regression on scans before ``holdout_from`` and score the rest.

    Returns ``(model, scored)``: the fitted pipeline and the held-out scans
    with ``probability_red`` and ``prediction``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    ts = F.col("created_at")
    if holdout_from is None:
        cut = examples.select(F.unix_micros(ts.cast("timestamp")).cast("double").alias("_t")) \
            .approxQuantile("_t", [0.8], 0.001)
        holdout_from = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=cut[0]) if cut else None
    train = examples.where(ts < F.lit(holdout_from)) if holdout_from else examples
    test = examples.where(ts >= F.lit(holdout_from)) if holdout_from else examples
    stages = [
        StringIndexer(inputCols=["action", "location"], outputCols=["action_ix", "location_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["action_ix", "location_ix", "hour"],
                      outputCols=["action_vec", "location_vec", "hour_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["action_vec", "location_vec", "hour_vec", "weekday", "gap_in"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(test)
    return model, scored.select("id", "created_by", "created_at", "label",
                                vector_to_array("probability")[1].alias("probability_red"),
                                "prediction")


def daily_warehouse_volume(logs: DataFrame, current_stocks: DataFrame, boxes: DataFrame,
                           locations: DataFrame) -> DataFrame:
    """Events per warehouse (by its id as the location names it) and day."""
    loc = (current_stocks.select(F.col("id").alias("_pos_id"), "box_id")
           .join(boxes.select(F.col("id").alias("_box_id"), "location_id"),
                 F.col("box_id") == F.col("_box_id"), "left")
           .join(locations.select(F.col("id").alias("_loc_id"), "warehouse_id"),
                 F.col("location_id") == F.col("_loc_id"), "left")
           .select("_pos_id", "warehouse_id"))
    return (logs.where(F.col("created_at").isNotNull()).select("curr_stk_id", "created_at")
            .join(loc, F.col("curr_stk_id") == F.col("_pos_id"), "left")
            .groupBy("warehouse_id", day_of(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events")))


def volume_forecast(daily: DataFrame, horizon_days: int = 28, history_end: dt.date | None = None
                    ) -> DataFrame:
    """Forecast daily events per warehouse: linear trend times a weekday factor.

    Per warehouse, a least-squares line of daily events over the day number
    is fitted, and each weekday gets the mean ratio of actual to fitted
    events.  The forecast covers the ``horizon_days`` after the history's
    last day.  Days without events count as zero.  Events whose position
    resolves to no warehouse belong to no warehouse and get no forecast.
    """
    daily = daily.where(F.col("warehouse_id").isNotNull())
    if history_end is not None:
        daily = daily.where(F.col("day") <= F.lit(history_end))
    span = daily.groupBy("warehouse_id").agg(F.min("day").alias("_d0"), F.max("day").alias("_d1"))
    full = (span.select("warehouse_id", "_d0", F.explode(F.sequence("_d0", "_d1")).alias("day"))
            .join(daily, ["warehouse_id", "day"], "left")
            .select("warehouse_id", "day", "_d0", F.coalesce("events", F.lit(0)).cast("double").alias("y")))
    x = F.datediff("day", "_d0").cast("double")
    fit = full.groupBy("warehouse_id").agg(
        F.regr_slope("y", x).alias("slope"), F.regr_intercept("y", x).alias("intercept"),
        F.avg("y").alias("_mean"))
    trend = F.coalesce(F.col("intercept") + F.col("slope") * x, F.col("_mean"))
    fitted = full.join(fit, "warehouse_id").withColumn("_fit", trend)
    factors = fitted.groupBy("warehouse_id", F.dayofweek("day").alias("_dow")).agg(
        (F.sum("y") / F.sum(F.greatest(F.col("_fit"), F.lit(1e-9)))).alias("_factor"))
    future = (span.join(fit, "warehouse_id")
              .select("warehouse_id", "_d0", "slope", "intercept", "_mean",
                      F.explode(F.sequence(F.date_add("_d1", 1), F.date_add("_d1", horizon_days)))
                      .alias("day")))
    return (future.join(factors, (future.warehouse_id.eqNullSafe(factors.warehouse_id))
                        & (F.dayofweek(future.day) == factors._dow), "left")
            .select(future.warehouse_id, future.day,
                    F.greatest(F.lit(0.0), F.coalesce(F.col("intercept") + F.col("slope")
                                                      * F.datediff(future.day, F.col("_d0")).cast("double"),
                                                      F.col("_mean"))
                               * F.coalesce("_factor", F.lit(1.0))).alias("forecast_events")))


# ------------------------------------------------- reference SQL (DuckDB)

USER_PACE_TREND_SQL = """
WITH r AS (SELECT id, created_at, created_by, CAST(created_at AS DATE) AS day
           FROM orders_logs WHERE created_at IS NOT NULL AND created_by IS NOT NULL),
g AS (SELECT *, coalesce(date_sub('second', lag(created_at) OVER (PARTITION BY created_by, day ORDER BY created_at, id), created_at), 0) AS g FROM r),
d AS (SELECT created_by, day, CAST(sum(g) AS DOUBLE) / count(*) AS mean_gap FROM g GROUP BY 1, 2)
SELECT created_by, count(*) AS days,
       regr_slope(mean_gap, CAST(day - DATE '2024-01-01' AS DOUBLE)) AS slope,
       regr_intercept(mean_gap, CAST(day - DATE '2024-01-01' AS DOUBLE)) AS intercept
FROM d GROUP BY created_by HAVING count(*) >= 2
"""
