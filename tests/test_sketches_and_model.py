"""Approximate reports within their error bounds, and the risk model on held-out fines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kerbside.operators import risk
from kerbside.plans import analysis
from kerbside.sources.register import load_register
from tests.conftest import data_dir, duck_for

DATASETS = ["odd", "sf0.01"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_plates_within_bounds(spark, dataset):
    base = data_dir(dataset)
    exact = dict(((z, d), n) for z, d, n in duck_for(base).execute("""
        WITH c AS (SELECT DISTINCT request_id, ts, plate_number, street FROM patrol_checks)
        SELECT s.zone_id, CAST(c.ts AS DATE), count(DISTINCT c.plate_number) FROM c
        JOIN street_names s ON s.street = c.street WHERE c.plate_number IS NOT NULL GROUP BY 1, 2""").fetchall())
    got = {(r[0], r[1]): r[2] for r in analysis.approx_distinct_plates_per_zone_day(spark, base).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


@pytest.mark.parametrize("dataset", DATASETS)
def test_delay_quantiles_are_actual_delays_of_near_rank(spark, dataset):
    base = data_dir(dataset)
    rows = duck_for(base).execute("""
        SELECT s.zone_id, (epoch(f.payment_date) - epoch(f.fine_date)) / 86400.0 FROM issued_fines f
        LEFT JOIN street_names s ON s.street = f.street_name
        WHERE f.already_paid = 'YES' AND f.fine_date IS NOT NULL AND f.payment_date IS NOT NULL""").fetchall()
    by_zone: dict = {}
    for z, d in rows:
        by_zone.setdefault(z, []).append(d)
    for zone, n, p50, p90, p99 in analysis.approx_payment_delay_quantiles(spark, base).collect():
        delays = sorted(by_zone[zone])
        assert n == len(delays)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert any(abs(v - d) < 1e-9 for d in delays)
            lo = sum(d < v - 1e-9 for d in delays)
            hi = sum(d <= v + 1e-9 for d in delays)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_risk_model_ranks_held_out_fines(spark):
    base = data_dir("sf0.01")
    reg = load_register(spark, base)
    feats = risk.fine_features(reg)
    labelled = risk.outcomes(feats, dt.datetime(2024, 1, 15)).cache()
    train = labelled.where(F.col("id") % 5 != 0)
    held = labelled.where(F.col("id") % 5 == 0)
    scored = risk.score(risk.train(train), held).select("label", "risk").toPandas()
    rate = float(train.agg(F.avg("label")).first()[0])
    # Better than a constant guess of the training rate, by log loss.
    import numpy as np
    p = scored["risk"].clip(1e-6, 1 - 1e-6)
    model_loss = -np.mean(scored["label"] * np.log(p) + (1 - scored["label"]) * np.log(1 - p))
    base_loss = -np.mean(scored["label"] * np.log(rate) + (1 - scored["label"]) * np.log(1 - rate))
    assert model_loss <= base_loss + 1e-3
    assert scored["risk"].between(0, 1).all()


def test_risk_scores_every_pending_unpaid_fine(spark):
    base = data_dir("sf0.001")
    got = analysis.late_payment_risk(spark, base)
    expected = duck_for(base).execute("""SELECT count(*) FROM issued_fines WHERE already_paid = 'NO'
        AND fine_date IS NOT NULL AND payment_deadline >= TIMESTAMPTZ '2024-01-15 00:00:00+00'""").fetchone()[0]
    assert got.count() == expected
