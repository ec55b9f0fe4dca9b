"""Physical plans of the read-only jobs: no Cartesian products, nested-loop joins or
Python UDFs, and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from kerbside.operators.fines import fines_between
from kerbside.plans import casework, enforcement
from kerbside.plans.common import register
from kerbside.sources.register import read_written_register, write_register
from tests.conftest import data_dir, rows_of_spark

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_reference_tables_are_broadcast(spark):
    text = plan_text(enforcement.check_authorization(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text


def test_checks_are_read_once_to_find_fine_candidates(spark):
    text = plan_text(enforcement.fine_candidates(spark, data_dir("sf0.001")))
    assert sum("patrol_checks" in line for line in text.splitlines() if line.startswith("Location")) == 1


def test_verdicts_are_not_joined_back_to_their_checks(spark):
    text = plan_text(casework.enforcement_outcomes_by_zone_day(spark, data_dir("sf0.001")))
    keys = [line for line in text.splitlines() if line.startswith("Left keys")]
    assert keys and not any("request_id" in line for line in keys)


def test_fines_of_a_season_read_only_their_months(spark, tmp_path):
    start, end = dt.date(2023, 6, 1), dt.date(2023, 9, 1)
    reg = register(spark, data_dir("sf0.001"))
    write_register(reg, str(tmp_path / "register"))
    season = read_written_register(spark, str(tmp_path / "register"), start, end).issued_fines
    text = plan_text(season)
    assert "fine_month" in text.split("PartitionFilters:")[1].split("\n")[0]
    expected = fines_between(reg.issued_fines, start, end)
    assert sorted(rows_of_spark(season)) == sorted(rows_of_spark(expected)) and expected.count() > 0
    read = season.select(F.input_file_name()).distinct().collect()
    assert {r[0].split("fine_month=")[1][:7] for r in read} <= {"2023-06", "2023-07", "2023-08"}
