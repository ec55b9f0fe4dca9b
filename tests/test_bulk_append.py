"""Bulk appends obey every rule of the register: each refused row below breaks one of them."""

from __future__ import annotations

from kerbside.operators.registry import bulk_append
from kerbside.sources.register import load_register
from kerbside.sources.schemas import REGISTER_SCHEMAS
from tests.conftest import data_dir


def _refused(spark, register, table, rows):
    # Made-up rows in the order of the table's columns.
    _, refused = bulk_append(register, table, spark.createDataFrame(rows, REGISTER_SCHEMAS[table]))
    return sorted((str(r[0]), r["reason"]) for r in refused.collect())


def test_owner_and_car_rules(spark):
    reg = load_register(spark, data_dir("sf0.001"))
    used = reg.owners.first()
    owner = ("Ann", "Lee", None, "Elm Row", 1, None, None, "1")
    assert _refused(spark, reg, "owners", [
        (900001, *owner, "a@x"), (900002, *owner, "a@x"), (900003, *owner, used.email), (900004, *owner, None),
        (900005, *owner, "b@x"), (900005, *owner, "b@x")]) == [
        ("900002", "duplicate"), ("900003", "duplicate"), ("900004", "null_required"), ("900005", "duplicate")]
    assert _refused(spark, reg, "car_data", [
        ("ZZZ-001", used.id, "Make", 900), ("ZZZ-002", used.id, "Make", 9999), ("ZZZ-003", 987654321, "Make", 900)]) == [
        ("ZZZ-002", "bad_weight"), ("ZZZ-003", "orphan")]


def test_an_empty_append_changes_nothing(spark):
    reg = load_register(spark, data_dir("sf0.001"))
    for table, schema in REGISTER_SCHEMAS.items():
        if table not in ("issued_fines", "ongoing_mobile_parking"):  # these take an insert clock
            appended, refused = bulk_append(reg, table, spark.createDataFrame([], schema))
            assert (appended.count(), refused.count()) == (getattr(reg, table).count(), 0)
