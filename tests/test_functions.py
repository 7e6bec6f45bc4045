import datetime as dt

from pyspark.sql import functions as F

from depotflow.functions import params, timecalc


def _one(spark, col, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first()["r"]


def test_payload_accepts_json_and_python_literals(spark):
    rows = [('{"a": 1}',), ("{'a': 'x', 'b': True, 'c': None}",), ("oops",), ("[]",), (None,),
            ("{'it': 'it\\'s \"quoted\"'}",), ('{"a": 1, "a": 2}',)]
    df = spark.createDataFrame(rows, "t STRING").select(
        F.to_json(params.parse_payload(F.col("t"))).alias("j"))
    got = [r["j"] for r in df.collect()]
    assert got == ['{"a":1}', '{"a":"x","b":true,"c":null}', None, None, None,
                   '{"it":"it\'s \\"quoted\\""}', '{"a":2}']


def test_truthiness_values(spark):
    cases = {'{"v": null}': False, '{"v": false}': False, '{"v": 0}': False, '{"v": 0.0}': False,
             '{"v": ""}': False, '{"v": []}': False, '{"v": {}}': False, "{}": False,
             '{"v": "0"}': True, '{"v": "false"}': True, '{"v": 1}': True, '{"v": true}': True,
             '{"v": [0]}': True, "{'v': True}": True, '{"v": -0.5}': True}
    df = spark.createDataFrame([(k,) for k in cases], "t STRING").select(
        "t", params.truthy(params.param(params.parse_payload(F.col("t")), "v")).alias("b"))
    assert {r["t"]: r["b"] for r in df.collect()} == cases


def test_parse_minute_and_offset(spark):
    def parse(text):
        return _one(spark, timecalc.shift_hours(timecalc.parse_minute(F.col("v"))), text)
    assert parse("2024-1-5T3:7") == dt.datetime(2024, 1, 5, 0, 7)
    for bad in ["2024-01-05 03:07", "2024-02-30T03:07", "2024-01-05T24:00", "2024-01-05T03:07:00", ""]:
        assert parse(bad) is None, bad


def test_whole_seconds_truncate(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 900000),
                                 dt.datetime(2024, 1, 1, 0, 0, 5, 100000))], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    assert df.select(timecalc.whole_seconds(F.col("a"), F.col("b")).alias("s")).first()["s"] == 4


def test_duration_label_and_rounding(spark):
    assert _one(spark, timecalc.duration_label(F.col("v")), 90061, "v BIGINT") == "25 saat 1 dakika 1 saniye"
    assert _one(spark, timecalc.round6(F.col("v")), 1 / 128, "v DOUBLE") == 0.007812
    assert _one(spark, timecalc.round6(F.col("v")), 1 / 640, "v DOUBLE") == 0.001563
    bands = spark.createDataFrame([(4,), (5,), (9,), (10,), (None,)], "v BIGINT").select(
        timecalc.gap_band(F.col("v")).alias("b"))
    assert [r["b"] for r in bands.collect()] == ["green", "orange", "orange", "red", None]


def test_action_filter_can_ignore_case(spark):
    import datetime as dt

    from depotflow.plans import reports
    # made-up log rows whose stored actions differ only in case
    logs = spark.createDataFrame(
        [(1, "pick", dt.datetime(2024, 1, 1, 8)), (2, "PICK", dt.datetime(2024, 1, 1, 9)),
         (3, "move", dt.datetime(2024, 1, 1, 10))],
        "id BIGINT, action STRING, created_at TIMESTAMP_NTZ")
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    exact = reports.select_events(logs, lo, hi, "pick")
    folded = reports.select_events(logs, lo, hi, "pick", collation="UTF8_LCASE")
    assert sorted(r["id"] for r in exact.collect()) == [1]
    assert sorted(r["id"] for r in folded.collect()) == [1, 2]


def test_bulk_range_matches_can_ignore_case(spark):
    import datetime as dt

    from depotflow.operators import requests as rq
    # made-up requests and log rows
    logs = spark.createDataFrame(
        [(1, "pick", dt.datetime(2024, 1, 1, 8)), (2, "PICK", dt.datetime(2024, 1, 2, 9)),
         (3, "move", dt.datetime(2024, 1, 1, 10))],
        "id BIGINT, action STRING, created_at TIMESTAMP_NTZ")
    intake = spark.createDataFrame(
        [(7, rq.ORDERS_LOGS, None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3), "pick", None)],
        "job_id BIGINT, kind STRING, order_id BIGINT, range_lo TIMESTAMP_NTZ, "
        "range_hi TIMESTAMP_NTZ, action STRING, reason STRING")
    exact = rq.range_request_matches(intake, logs)
    folded = rq.range_request_matches(intake, logs, collation="UTF8_LCASE")
    assert sorted(r["id"] for r in exact.collect()) == [1]
    assert sorted(r["id"] for r in folded.collect()) == [1, 2]
