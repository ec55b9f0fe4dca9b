"""What a car holds at the time of a check, and what is known of its fines, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from kerbside.operators.enforcement import valid_holding_flags
from kerbside.operators.reports import receivables_by_day
from kerbside.operators.risk import fine_features
from kerbside.plans.common import register
from kerbside.sources.schemas import REGISTER_SCHEMAS
from tests.conftest import data_dir

START = dt.datetime(2024, 1, 20, 20)


def test_one_car_with_thousands_of_sessions_and_checks(spark):
    pick = random.Random(2)
    sessions = [(s := START + dt.timedelta(minutes=pick.randrange(6000)), s + dt.timedelta(minutes=pick.randrange(-5, 40))) for _ in range(3000)]
    holdings = [("AAA-111", 1, "session", "mobile parking", s, e) for s, e in sessions]
    holdings += [("AAA-111", 1, "session", None, START, None), ("AAA-111", 2, "permit", "business", START, START + dt.timedelta(days=1))]
    checks = [(i, "AAA-111", 1 + i % 2, START + dt.timedelta(minutes=pick.randrange(-100, 6100))) for i in range(5000)]
    found = valid_holding_flags(spark.createDataFrame(checks, "request_id long, plate_number string, zone_id long, ts timestamp"),
                                spark.createDataFrame(holdings, "plate_number string, zone_id long, kind string, status string, "
                                                                "start_date timestamp, end_date timestamp"))
    days = (START.date(), START.date() + dt.timedelta(days=1))
    expected = {(i, zone == 2, zone == 1) for i, _, zone, t in checks
                if (any(s <= t <= e for s, e in sessions) if zone == 1 else days[0] <= t.date() <= days[1])}
    assert {tuple(r) for r in found.collect()} == expected


def test_every_request_comes_back_once_with_its_columns(spark):
    hour = dt.timedelta(hours=1)
    holdings = spark.createDataFrame(
        [("AAA-111", 1, "permit", "business", START, START + 24 * hour), ("AAA-111", 1, "permit", "business", START, START + 48 * hour),
         ("BBB-222", 1, "session", None, START + 3 * hour, START + 5 * hour), ("BBB-222", 1, "session", None, START, START + 4 * hour),
         ("CCC-333", 2, "session", None, START, None), (None, None, "session", None, START, START + hour)],
        "plate_number string, zone_id long, kind string, status string, start_date timestamp, end_date timestamp")
    checks = [(1, "AAA-111", 1, START, "a"), (2, "AAA-111", 2, START, "b"), (3, "BBB-222", 1, START + 5 * hour, None),
              (4, "BBB-222", 1, START + 6 * hour, "d"), (5, "CCC-333", 2, START, "e"), (6, None, 1, START, "f"),
              (7, "BBB-222", None, START, "g"), (8, "BBB-222", 1, None, "h"), (9, "BBB-222", 1, START, "i"), (9, "BBB-222", 1, START, "i")]
    requests = spark.createDataFrame(checks, "request_id long, plate_number string, zone_id long, ts timestamp, street string")
    flags = {1: (True, False), 3: (False, True), 9: (False, True)}
    expected = sorted((i, street, *flags.get(i, (False, False))) for i, plate, zone, _, street in checks if plate and zone)
    columns = ["request_id", "street", "has_permit", "has_session"]
    found = valid_holding_flags(requests, holdings, every=True)
    assert sorted(map(tuple, found.select(*columns).collect()), key=repr) == sorted(expected, key=repr)
    assert {tuple(r) for r in valid_holding_flags(requests, holdings).collect()} == {(i, *f) for i, f in flags.items()}
    none = valid_holding_flags(requests, holdings.limit(0), every=True).where("has_permit OR has_session")
    assert none.count() == 0 and valid_holding_flags(requests.limit(0), holdings, every=True).count() == 0


def fines(spark, rows):
    blank = dict.fromkeys(REGISTER_SCHEMAS["issued_fines"].fieldNames())
    return spark.createDataFrame([{**blank, "already_paid": "NO", **r} for r in rows], REGISTER_SCHEMAS["issued_fines"])


def test_risk_counts_earlier_fines_only(spark):
    days = [START + dt.timedelta(days=d) for d in (0, 3, 3, 9)]
    table = fines(spark, [{"id": i, "plate_number": "AAA-111", "fine_date": d, "payment_deadline": d} for i, d in enumerate(days)])
    found = fine_features(register(spark, data_dir("sf0.001")).replace(issued_fines=table)).selectExpr("id", "round(exp(plate_fines) - 1)")
    assert {tuple(r) for r in found.collect()} == {(0, 0), (1, 1), (2, 1), (3, 3)}
