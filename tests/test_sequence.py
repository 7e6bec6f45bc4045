"""The bucketed ordered scan equals a plain whole-group scan, on made-up rows."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from depotflow.operators.sequence import ordered_scan


def brute(rows, buckets):
    df = pd.DataFrame(rows, columns=["g", "t", "id", "v"])
    out = {}
    for g, grp in df.groupby("g", dropna=False):
        grp = grp.sort_values(["t", "id"])
        prev, last_v, best, total, pos = None, None, None, 0, 0
        for r in grp.itertuples():
            pos += 1
            total += r.v if r.v == r.v else 0
            out[r.id] = (prev, last_v if r.v != r.v else r.v, best, total, pos)
            prev = None if r.v != r.v else int(r.v)
            if r.v == r.v:
                last_v = int(r.v)
            best = r.t if best is None else max(best, r.t)
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), st.integers(0, 6),
                          st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=60),
       st.integers(1, 7))
def test_ordered_scan_matches_plain_scan(spark, rows, buckets):
    data = [(g, t, i, v) for i, (g, t, v) in enumerate(rows)]
    random.Random(len(data)).shuffle(data)
    df = spark.createDataFrame(data, "g INT, t INT, id INT, v INT")
    got = ordered_scan(df, ["g"], ["t", "id"], prev=["v"], fill=["v"], prior_max=["t"],
                       running_sum=["v"], position="pos", buckets=buckets).collect()
    want = brute([(g, t, i, float("nan") if v is None else v) for g, t, i, v in data], buckets)
    for r in got:
        p, filled, pmax, total, pos = want[r["id"]]
        assert r["prev_v"] == p
        assert r["v_filled"] == filled
        assert r["prior_max_t"] == pmax
        assert (r["cum_v"] or 0) == total
        assert r["pos"] == pos
    assert len(got) == len(data)


def test_a_wrong_clock_does_not_gather_the_log_in_one_bucket(spark):
    # Made-up log: one day of scans, and one scan of a device that lives in the year 9999.
    logs = spark.range(4000).selectExpr("id", "timestamp_ntz'2024-05-01 00:00:00' + make_dt_interval(0, 0, 0, id * 20) AS created_at")
    logs = logs.union(spark.sql("SELECT -1L, timestamp_ntz'9999-12-31 00:00:00'"))
    scanned = ordered_scan(logs, [], ["created_at", "id"], position="place", buckets=20, keep_bucket=True)
    sizes = [r["count"] for r in scanned.groupBy("_scan_bucket").count().collect()]
    assert len(sizes) == 20 and max(sizes) < 2 * 4000 / 20
    assert scanned.where("place <> if(id < 0, 4001, id + 1)").isEmpty()
