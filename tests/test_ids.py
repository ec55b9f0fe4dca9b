"""Dense ids and the running maximum over arrival order, against plain Python on rows
built here (many equal timestamps, to test that request ids split ties)."""

from __future__ import annotations

import datetime as dt
import random

from kerbside.operators.ids import dense_ids, running_max_before


def _rows(n: int, seed: int = 7) -> list[tuple[int, dt.datetime]]:
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 15)
    ids = rnd.sample(range(1, 10 * n), n)
    # Few distinct timestamps, so most rows tie on ts.
    return [(rid, start + dt.timedelta(seconds=rnd.randrange(50))) for rid in ids]


def test_ids_follow_ts_then_request_id(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, "request_id long, ts timestamp").repartition(7)
    got = {r["request_id"]: r["id"] for r in dense_ids(df, ["ts", "request_id"], 100, "id").collect()}
    expected = {rid: 100 + i + 1 for i, (rid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_empty_input_gets_no_ids(spark):
    df = spark.createDataFrame([], "request_id long, ts timestamp")
    assert dense_ids(df, ["ts", "request_id"], 5, "id").count() == 0


def test_running_max_before_each_request(spark):
    rows = _rows(2000, seed=11)
    carry = dt.datetime(2024, 1, 15, 0, 0, 20)
    df = spark.createDataFrame(rows, "request_id long, ts timestamp").repartition(5)
    got = {r["request_id"]: r["m"] for r in running_max_before(df, "request_id", "ts", carry, "m").collect()}
    best, expected = carry, {}
    for rid, ts in sorted(rows):
        expected[rid] = best
        best = max(best, ts)
    assert got == expected
