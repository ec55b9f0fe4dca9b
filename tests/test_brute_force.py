"""Jobs whose rules are sequential, checked against plain Python loops over the same rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest
from kerbside.plans import analysis, registry
from tests.conftest import data_dir, rows_of_spark

DATASETS = ["odd", "sf0.001"]


def table(base: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{base}/{name}.parquet").to_pandas()


def distinct_requests(base: str, name: str, kind: str | None = None) -> list[dict]:
    df = table(base, name).drop_duplicates(subset=["request_id"])
    if kind is not None:
        df = df[df["kind"] == kind]
    df = df.assign(ts=pd.to_datetime(df["ts"]).dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("s"))
    df = df.sort_values(["ts", "request_id"])
    return [{k: (None if (not isinstance(v, str) and pd.isna(v)) else v) for k, v in r.items()}
            for r in df.to_dict("records")]


def values(df: pd.DataFrame, col: str) -> set:
    return {v for v in df[col] if v is not None and not (not isinstance(v, str) and pd.isna(v))}


@pytest.mark.parametrize("dataset", DATASETS)
def test_register_new_owners_in_order(spark, dataset):
    base = data_dir(dataset)
    emails, cars, permits = values(table(base, "owners"), "email"), values(table(base, "car_data"), "plate_number"), \
        values(table(base, "parking_permits"), "plate_number")
    next_owner = int(table(base, "owners")["id"].max()) + 1
    next_permit = int(table(base, "parking_permits")["id"].max()) + 1
    expected = {}
    for r in distinct_requests(base, "registry_requests", "register_new"):
        missing_owner = any(r[c] is None for c in ("first_name", "last_name", "street", "phone", "email"))
        checks = [(missing_owner, "missing_field"), (r["email"] in emails, "duplicate_email"),
                  (any(r[c] is None for c in ("plate_number", "manufacturer", "weight")), "missing_field"),
                  (not (0 < r["weight"] < 9999) if r["weight"] is not None else False, "bad_weight"),
                  (r["plate_number"] in cars, "duplicate_plate"),
                  (r["permit_type"] is None or r["zone_id"] is None, "missing_field"),
                  (r["permit_type"] not in ("residental", "business"), "bad_type"),
                  (r["plate_number"] in permits, "duplicate_plate")]
        reason = next((label for cond, label in checks if cond), None)
        if reason is None:
            emails.add(r["email"])
            cars.add(r["plate_number"])
            day = r["ts"].date()
            expected[r["request_id"]] = (True, None, next_owner, next_permit, day, dt.date(day.year + 1, 2, 1))
            next_owner += 1
            next_permit += 1
        else:
            expected[r["request_id"]] = (False, reason, None, None, None, None)
    got = {row[0]: tuple(row[1:]) for row in rows_of_spark(registry.register_new_owners(spark, base))}
    assert got == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_delete_streets_in_order(spark, dataset):
    base = data_dir(dataset)
    streets = table(base, "street_names")
    remaining = {s: int(z) for s, z in zip(streets["street"], streets["zone_id"]) if isinstance(s, str)}
    used = values(table(base, "issued_fines"), "street_name")
    session_zones = {int(z) for z in table(base, "ongoing_mobile_parking")["zone_id"].dropna()}
    expected = {}
    for r in distinct_requests(base, "registry_requests", "delete_street"):
        s = r["street"]
        if s not in remaining:
            outcome = "unknown"
        elif s in used:
            outcome = "refused_in_use"
        elif sum(1 for z in remaining.values() if z == remaining[s]) == 1 and remaining[s] in session_zones:
            outcome = "refused_zone_has_sessions"
        else:
            outcome = "deleted"
            del remaining[s]
        expected[r["request_id"]] = (s, outcome)
    got = {row[0]: tuple(row[1:]) for row in rows_of_spark(registry.delete_streets(spark, base))}
    assert got == expected


def _components(owners: pd.DataFrame) -> dict[int, tuple[int, int]]:
    parent = {int(i): int(i) for i in owners["id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def phone(p):
        d = "".join(ch for ch in p if ch.isdigit())
        if d.startswith("0036"):
            return "06" + d[4:]
        if d.startswith("36"):
            return "06" + d[2:]
        return d

    first = {}
    for r in owners.itertuples():
        keys = [("e", r.email.lower()), ("p", phone(r.phone))]
        if all(isinstance(v, str) for v in (r.first_name, r.last_name, r.street)):
            keys.append(("n", r.first_name, r.last_name, r.street))
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(int(r.id))
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = int(r.id)
    groups: dict[int, list[int]] = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize("dataset", DATASETS)
def test_owner_entities_are_connected_components(spark, dataset):
    base = data_dir(dataset)
    expected = _components(table(base, "owners"))
    got = {r[0]: (r[1], r[2]) for r in rows_of_spark(analysis.owner_entity_resolution(spark, base))}
    assert got == expected
