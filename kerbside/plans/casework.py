"""Jobs for the permit and fine desks, with reference SQL for the tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import casework as ops
from kerbside.operators.enforcement import authorization_verdict
from kerbside.operators.fines import classify_issues
from kerbside.operators.sessions import replay_sessions
from kerbside.plans.common import Outputs, register, requests
from kerbside.plans.enforcement import AUTHORIZATION_VERDICT_SQL
from kerbside.sources.register import load_feed


def owner_case_files(spark: SparkSession, base: str) -> DataFrame:
    """One complete file per owner, for information requests and customer service."""
    return ops.owner_case_files(register(spark, base))


def permit_residency_audit(spark: SparkSession, base: str) -> DataFrame:
    """Residents' permits that do not fit the holder's address."""
    return ops.permit_residency_audit(register(spark, base))


def reconcile_unmatched_payments(spark: SparkSession, base: str) -> DataFrame:
    """Open fines that payments with a wrong fine id or plate may be meant for."""
    return ops.reconcile_payments(requests(spark, base, "fine_requests", "pay"), register(spark, base).issued_fines)


def fine_evidence_files(spark: SparkSession, base: str) -> DataFrame:
    """One file per newly issued fine with that day's records of the car, for answering objections."""
    reg = register(spark, base)
    issued = classify_issues(requests(spark, base, "fine_requests", "issue"), reg).where("accepted")
    return ops.fine_evidence_files(issued.select("request_id", "plate_number", "street_name", "zone_id", F.col("ts").alias("fine_date")),
                                   requests(spark, base, "patrol_checks"),
                                   replay_sessions(requests(spark, base, "session_log"), reg), reg)


def enforcement_outcomes_by_zone_day(spark: SparkSession, base: str) -> DataFrame:
    """What patrols found per zone and day, and how often a fine followed."""
    verdicts = authorization_verdict(requests(spark, base, "patrol_checks"), register(spark, base), requests(spark, base, "session_log"),
                                     columns=("ts", "plate_number", "street"))
    return ops.outcomes_by_zone_day(verdicts, requests(spark, base, "fine_requests", "issue"))


def repair_street_names(spark: SparkSession, base: str) -> DataFrame:
    """Fines and feeds written with misspelt streets put right; returns every unknown street text and its repair."""
    reg = register(spark, base)
    out = Outputs(spark, "repair_street_names")
    reports = []
    for name, column in (("issued_fines", "street_name"), ("fine_requests", "street_name"),
                         ("session_log", "street"), ("patrol_checks", "street")):
        rows = reg.issued_fines if name == "issued_fines" else load_feed(spark, base, name)
        repairs = out.write(ops.street_repairs(rows, column, reg.street_names), f"repairs/{name}")
        out.write(ops.with_repairs(rows, column, repairs), name)
        reports.append(repairs.select(F.lit(name).alias("table_name"), "street_text", "affected_rows", "street", "zone_id"))
    return reduce(DataFrame.unionByName, reports)


def _key(column: str) -> str:
    return f"lower(nfc_normalize(trim(regexp_replace({column}, '\\s+', ' ', 'g'))))"


PERMIT_RESIDENCY_AUDIT_SQL = f"""
WITH h AS (SELECT c.plate_number, min(o.id) AS owner_id FROM car_data c JOIN owners o ON o.id = c.owner_id GROUP BY 1),
p AS (SELECT p.id AS permit_id, p.plate_number, h.owner_id, p.zone_id,
             (SELECT min({_key('o.street')}) FROM owners o WHERE o.id = h.owner_id) AS home
      FROM parking_permits p LEFT JOIN h ON h.plate_number = p.plate_number WHERE p.permit_type = 'residental'),
s AS (SELECT {_key('street')} AS street, zone_id FROM street_names WHERE zone_id IS NOT NULL),
f AS (SELECT *, CASE WHEN owner_id IS NULL THEN 'no_holder'
                     WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.street = home) THEN 'outside_district'
                     WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.street = home AND s.zone_id = p.zone_id) THEN 'other_zone'
                END AS finding FROM p)
SELECT permit_id, plate_number, owner_id, zone_id, finding FROM f WHERE finding IS NOT NULL
"""

RECONCILE_UNMATCHED_PAYMENTS_SQL = """
WITH pay AS (SELECT DISTINCT request_id, fine_id, plate_number FROM fine_requests WHERE kind = 'pay'),
stray AS (SELECT * FROM pay WHERE NOT EXISTS (SELECT 1 FROM issued_fines f WHERE f.id = pay.fine_id
                                              AND f.plate_number = pay.plate_number)),
o AS (SELECT * FROM issued_fines f WHERE already_paid = 'NO' AND NOT EXISTS (
        SELECT 1 FROM pay WHERE pay.fine_id = f.id AND pay.plate_number = f.plate_number)),
c AS (SELECT s.request_id, o.id AS fine_id, 'fine_id' AS basis, o.surcharge_rate FROM stray s JOIN o ON o.id = s.fine_id
      UNION ALL
      SELECT s.request_id, o.id, 'plate', o.surcharge_rate FROM stray s JOIN o ON o.plate_number = s.plate_number)
SELECT s.request_id, c.fine_id, c.basis, c.surcharge_rate FROM stray s LEFT JOIN c ON c.request_id = s.request_id
"""

ENFORCEMENT_OUTCOMES_BY_ZONE_DAY_SQL = f"""
WITH verdicts AS ({AUTHORIZATION_VERDICT_SQL}),
k AS (SELECT DISTINCT request_id, date_trunc('second', ts) AS ts, plate_number, street FROM patrol_checks),
i AS (SELECT date_trunc('second', ts) AS ts, plate_number, street_name FROM fine_requests WHERE kind = 'issue'),
j AS (SELECT v.zone_id, CAST(k.ts AS DATE) AS check_day, v.verdict = 'none' AS bare,
             EXISTS (SELECT 1 FROM i WHERE i.plate_number = k.plate_number AND i.street_name = k.street
                     AND CAST(i.ts AS DATE) = CAST(k.ts AS DATE) AND i.ts >= k.ts) AS fined
      FROM verdicts v JOIN k ON k.request_id = v.request_id WHERE v.verdict <> 'unknown_street')
SELECT zone_id, check_day, count(*) AS checks, count(*) FILTER (bare) AS unauthorized,
       count(*) FILTER (bare AND fined) AS unauthorized_fined, count(*) FILTER (NOT bare AND fined) AS authorized_fined
FROM j GROUP BY 1, 2
"""

REPAIR_STREET_NAMES_SQL = f"""
WITH t AS (SELECT 'issued_fines' AS table_name, street_name AS street_text FROM issued_fines
           UNION ALL SELECT 'fine_requests', street_name FROM (SELECT DISTINCT request_id, street_name FROM fine_requests)
           UNION ALL SELECT 'session_log', street FROM (SELECT DISTINCT request_id, street FROM session_log)
           UNION ALL SELECT 'patrol_checks', street FROM (SELECT DISTINCT request_id, street FROM patrol_checks)),
u AS (SELECT table_name, street_text, count(*) AS affected_rows FROM t WHERE street_text IS NOT NULL
      AND street_text NOT IN (SELECT street FROM street_names WHERE street IS NOT NULL) GROUP BY 1, 2),
s AS (SELECT {_key('street')} AS spelling, min(street) AS street, min(zone_id) AS zone_id FROM street_names
      WHERE street IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT u.table_name, u.street_text, u.affected_rows, s.street, s.zone_id
FROM u LEFT JOIN s ON s.spelling = {_key('u.street_text')}
"""
