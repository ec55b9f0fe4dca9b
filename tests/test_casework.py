"""Owners' case files against a plain loop over the tables, and what the street repair writes."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kerbside.operators import casework
from kerbside.operators.enforcement import authorization_verdict
from kerbside.sources.register import distinct_requests, load_register
from kerbside.sources.schemas import FEED_SCHEMAS
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_case_files_hold_every_row_of_known_owners(spark, dataset):
    reg = load_register(spark, data_dir(dataset))
    owners_of, cars = defaultdict(set), defaultdict(list)
    for c in reg.car_data.collect():
        owners_of[c.plate_number].add(c.owner_id)
        cars[c.owner_id].append(c.plate_number)
    wanted = {}
    for name, table in (("permits", reg.parking_permits), ("sessions", reg.ongoing_mobile_parking), ("fines", reg.issued_fines)):
        wanted[name] = defaultdict(list)
        for r in table.select("id", "plate_number").collect():
            for owner in owners_of.get(r.plate_number, ()):
                wanted[name][owner].append(r.id)
    files = casework.owner_case_files(reg).collect()
    assert len(files) == reg.owners.count()
    for f in files:
        assert [c.plate_number for c in f.cars] == sorted(cars[f.owner_id])
        for name, ids in wanted.items():
            assert [r.id for r in f[name]] == sorted(ids[f.owner_id])


def test_repaired_streets_need_no_second_repair(spark):
    reg = load_register(spark, data_dir("sf0.001"))
    repairs = casework.street_repairs(reg.issued_fines, "street_name", reg.street_names)
    fixed = casework.with_repairs(reg.issued_fines, "street_name", repairs)
    assert fixed.count() == reg.issued_fines.count()
    assert fixed.columns == reg.issued_fines.columns
    assert repairs.where(F.col("street").isNotNull()).count() > 0
    assert casework.street_repairs(fixed, "street_name", reg.street_names).where(F.col("street").isNotNull()).count() == 0


def test_outcomes_of_checks_with_missing_values_and_repeated_deliveries(spark):
    """The rows are made up for the test."""
    reg = load_register(spark, data_dir("sf0.001"))
    streets = spark.createDataFrame([(1, "Low Road", 1), (2, None, 1), (3, "High Road", 2)], reg.street_names.schema)
    permits = spark.createDataFrame([(1, "AAA-111", "business", 1, dt.date(2024, 1, 1), dt.date(2024, 1, 5))], reg.parking_permits.schema)
    reg = reg.replace(street_names=streets, parking_permits=permits, ongoing_mobile_parking=reg.ongoing_mobile_parking.limit(0))
    noon = dt.datetime(2024, 1, 5, 12)
    checks = [(1, noon, 7, "AAA-111", "Low Road"), (1, noon, 7, "AAA-111", "Low Road"), (2, noon, 7, "AAA-111", "High Road"),
              (3, noon, 7, "BBB-222", "Low Road"), (4, noon, 7, None, "Low Road"), (5, noon, 7, "BBB-222", None), (6, noon, 7, "BBB-222", "No Road")]
    issues = [(1, noon, "issue", 7, "AAA-111", "Low Road", None), (2, noon - dt.timedelta(hours=1), "issue", 7, "BBB-222", "Low Road", None),
              (3, noon, "issue", 7, None, "Low Road", None), (4, noon, "issue", 7, "AAA-111", "High Road", None)]
    feeds = [distinct_requests(spark.createDataFrame(rows, FEED_SCHEMAS[name])) for name, rows in
             (("patrol_checks", checks), ("session_log", []), ("fine_requests", issues))]
    verdicts = authorization_verdict(feeds[0], reg, feeds[1], columns=("ts", "plate_number", "street"))
    assert {(r["request_id"], r["verdict"]) for r in verdicts.collect()} == {
        (1, "permit"), (2, "none"), (3, "none"), (4, "unknown_street"), (5, "unknown_street"), (6, "unknown_street")}
    found = {tuple(r) for r in casework.outcomes_by_zone_day(verdicts, feeds[2]).collect()}
    assert found == {(1, noon.date(), 2, 1, 0, 1), (2, noon.date(), 1, 1, 1, 0)}
    assert casework.outcomes_by_zone_day(verdicts.limit(0), feeds[2]).count() == 0
