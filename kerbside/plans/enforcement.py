"""Jobs of the officer's check and the enforcement audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import enforcement, lookups
from kerbside.plans.common import register, requests


def check_authorization(spark: SparkSession, base: str) -> DataFrame:
    """Permits and stored sessions of each checked car for the street's zone."""
    reg = register(spark, base)
    return enforcement.check_authorization(requests(spark, base, "patrol_checks"), reg)


def resolve_zone(spark: SparkSession, base: str) -> DataFrame:
    """Zone of every patrol check's street."""
    return lookups.resolve_zone(requests(spark, base, "patrol_checks"), register(spark, base))


def resolve_price(spark: SparkSession, base: str) -> DataFrame:
    """Zone and current price of every fine issue request's street."""
    return lookups.resolve_price(requests(spark, base, "fine_requests", "issue"), register(spark, base))


def authorization_verdict(spark: SparkSession, base: str) -> DataFrame:
    """One verdict per patrol check at its own time."""
    return enforcement.authorization_verdict(requests(spark, base, "patrol_checks"), register(spark, base),
                                             requests(spark, base, "session_log"))


def fine_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Checks that found nothing valid and whose plate has no fine yet that day."""
    return enforcement.fine_candidates(requests(spark, base, "patrol_checks"), register(spark, base),
                                       requests(spark, base, "session_log"),
                                       requests(spark, base, "fine_requests", "issue"))


def officer_daily_workload(spark: SparkSession, base: str) -> DataFrame:
    """Checks, checks that found nothing valid, and fine requests per officer and day."""
    return enforcement.officer_daily_workload(requests(spark, base, "patrol_checks"),
                                              requests(spark, base, "fine_requests", "issue"),
                                              register(spark, base), requests(spark, base, "session_log"))


def covered_fines(spark: SparkSession, base: str) -> DataFrame:
    """Stored fines issued while a valid permit or session covered the car."""
    return enforcement.covered_fines(register(spark, base))


def unwarranted_fine_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stored fines that are same-day repeats or covered by a permit or session."""
    return enforcement.unwarranted_fine_audit(register(spark, base))


def sessions_for_plates(spark: SparkSession, base: str) -> DataFrame:
    """Stored sessions of each checked plate, ended or not."""
    return enforcement.sessions_for_plates(requests(spark, base, "patrol_checks"),
                                           register(spark, base).ongoing_mobile_parking)


def resolve_owner(spark: SparkSession, base: str) -> DataFrame:
    """Owner named by each register_existing request, with the number of namesakes."""
    return lookups.resolve_owner(requests(spark, base, "registry_requests", "register_existing"),
                                 register(spark, base).owners)


def owners_of_plates(spark: SparkSession, base: str) -> DataFrame:
    """Owner id of every fined plate that is a registered car."""
    reg = register(spark, base)
    return lookups.owners_of_plates(reg.issued_fines, reg.car_data)


# Reference SQL (DuckDB, tables registered as views under their names), used by
# the tests as an independent statement of each job's result.

_CHECKS = "SELECT DISTINCT request_id, date_trunc('second', ts) AS ts, officer_id, plate_number, street FROM patrol_checks"

_REPLAYED_SESSIONS = """
log AS (SELECT DISTINCT request_id, date_trunc('second', ts) AS ts, kind, plate_number, street FROM session_log),
starts AS (SELECT l.request_id, l.ts, l.plate_number, s.zone_id FROM log l
           JOIN street_names s ON s.street = l.street JOIN zone_prices p ON p.zone_id = s.zone_id
           WHERE l.kind = 'start' AND l.plate_number IS NOT NULL),
stops AS (SELECT request_id, ts, plate_number FROM log WHERE kind = 'stop' AND plate_number IS NOT NULL),
nxt AS (SELECT st.*, (SELECT min(sp.ts) FROM stops sp WHERE sp.plate_number = st.plate_number
                      AND (sp.ts > st.ts OR (sp.ts = st.ts AND sp.request_id > st.request_id))) AS stop_ts
        FROM starts st),
replay AS (SELECT plate_number, zone_id, ts AS v_from,
                  CASE WHEN stop_ts < ts + INTERVAL 3 HOUR THEN stop_ts ELSE ts + INTERVAL 3 HOUR END AS v_to
           FROM nxt)"""

_VERDICTS = f"""
WITH {_REPLAYED_SESSIONS},
c AS ({_CHECKS}),
z AS (SELECT c.*, s.zone_id FROM c LEFT JOIN street_names s ON s.street = c.street),
v AS (SELECT z.*, CASE
  WHEN z.zone_id IS NULL OR z.plate_number IS NULL OR z.street IS NULL THEN 'unknown_street'
  WHEN EXISTS (SELECT 1 FROM parking_permits p WHERE p.plate_number = z.plate_number AND p.zone_id = z.zone_id
               AND p.start_date <= CAST(z.ts AS DATE) AND CAST(z.ts AS DATE) <= p.end_date) THEN 'permit'
  WHEN EXISTS (SELECT 1 FROM ongoing_mobile_parking m WHERE m.plate_number = z.plate_number
               AND m.zone_id = z.zone_id AND m.start_date <= z.ts AND z.ts <= m.end_date)
    OR EXISTS (SELECT 1 FROM replay r WHERE r.plate_number = z.plate_number AND r.zone_id = z.zone_id
               AND r.v_from <= z.ts AND z.ts <= r.v_to) THEN 'mobile'
  ELSE 'none' END AS verdict FROM z)"""

CHECK_AUTHORIZATION_SQL = """
WITH c AS (SELECT DISTINCT request_id, plate_number, street FROM patrol_checks),
z AS (SELECT c.request_id, c.plate_number, s.zone_id FROM c JOIN street_names s ON s.street = c.street),
h AS (SELECT plate_number, zone_id, permit_type AS status, CAST(start_date AS TIMESTAMP) AS start_date,
             CAST(end_date AS TIMESTAMP) AS end_date FROM parking_permits
      UNION ALL
      SELECT plate_number, zone_id, permit_type, CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP)
      FROM ongoing_mobile_parking)
SELECT DISTINCT z.request_id, z.plate_number, h.status, z.zone_id, h.start_date, h.end_date
FROM z JOIN h ON h.plate_number = z.plate_number AND h.zone_id = z.zone_id
"""

RESOLVE_ZONE_SQL = """
WITH c AS (SELECT DISTINCT request_id, street FROM patrol_checks)
SELECT c.request_id, c.street, s.zone_id FROM c LEFT JOIN street_names s ON s.street = c.street
"""

RESOLVE_PRICE_SQL = """
WITH r AS (SELECT DISTINCT request_id, street_name FROM fine_requests WHERE kind = 'issue')
SELECT r.request_id, s.zone_id, p.parking_price FROM r
LEFT JOIN street_names s ON s.street = r.street_name LEFT JOIN zone_prices p ON p.zone_id = s.zone_id
"""

AUTHORIZATION_VERDICT_SQL = _VERDICTS + "\nSELECT request_id, zone_id, verdict FROM v\n"

FINE_CANDIDATES_SQL = _VERDICTS + """,
issues AS (SELECT DISTINCT request_id, date_trunc('second', ts) AS ts, plate_number FROM fine_requests
           WHERE kind = 'issue')
SELECT v.request_id, v.officer_id, v.plate_number, v.street, v.zone_id FROM v
WHERE v.verdict = 'none'
  AND NOT EXISTS (SELECT 1 FROM issued_fines f WHERE f.plate_number = v.plate_number
                  AND CAST(f.fine_date AS DATE) = CAST(v.ts AS DATE))
  AND NOT EXISTS (SELECT 1 FROM issues i WHERE i.plate_number = v.plate_number
                  AND CAST(i.ts AS DATE) = CAST(v.ts AS DATE) AND i.ts <= v.ts)
"""

_COVERED = """
fz AS (SELECT f.id, f.plate_number, f.fine_date, s.zone_id FROM issued_fines f
       JOIN street_names s ON s.street = f.street_name WHERE f.fine_date IS NOT NULL),
pc AS (SELECT DISTINCT fz.id FROM fz JOIN parking_permits p ON p.plate_number = fz.plate_number
       AND p.zone_id = fz.zone_id AND p.start_date <= CAST(fz.fine_date AS DATE)
       AND CAST(fz.fine_date AS DATE) <= p.end_date),
sc AS (SELECT DISTINCT fz.id FROM fz JOIN ongoing_mobile_parking m ON m.plate_number = fz.plate_number
       AND m.zone_id = fz.zone_id AND m.start_date <= fz.fine_date AND fz.fine_date <= m.end_date),
cov AS (SELECT id, 'permit' AS cover FROM pc
        UNION ALL SELECT id, 'session' FROM sc WHERE id NOT IN (SELECT id FROM pc))"""

COVERED_FINES_SQL = f"WITH {_COVERED}\nSELECT id, cover FROM cov\n"

UNWARRANTED_FINE_AUDIT_SQL = f"""
WITH {_COVERED},
d AS (SELECT id, surcharge_rate, row_number() OVER (PARTITION BY plate_number, CAST(fine_date AS DATE)
                                                    ORDER BY fine_date, id) AS rn
      FROM issued_fines WHERE fine_date IS NOT NULL)
SELECT d.id, CASE WHEN d.rn > 1 AND cov.id IS NOT NULL THEN 'repeat_and_covered'
                  WHEN d.rn > 1 THEN 'repeat' ELSE 'covered' END AS reason, d.surcharge_rate
FROM d LEFT JOIN cov ON cov.id = d.id WHERE d.rn > 1 OR cov.id IS NOT NULL
"""

SESSIONS_FOR_PLATES_SQL = """
WITH c AS (SELECT DISTINCT request_id, plate_number FROM patrol_checks WHERE plate_number IS NOT NULL)
SELECT c.request_id, m.id, m.zone_id, m.start_date, m.end_date FROM c
JOIN ongoing_mobile_parking m ON m.plate_number = c.plate_number
"""

RESOLVE_OWNER_SQL = """
WITH r AS (SELECT DISTINCT request_id, first_name, last_name FROM registry_requests
           WHERE kind = 'register_existing')
SELECT r.request_id, min(o.id) AS owner_id, CAST(count(o.id) AS BIGINT) AS match_count FROM r
LEFT JOIN owners o ON o.first_name = r.first_name AND o.last_name = r.last_name
GROUP BY r.request_id
"""

OWNERS_OF_PLATES_SQL = """
SELECT DISTINCT f.plate_number, c.owner_id FROM issued_fines f JOIN car_data c ON c.plate_number = f.plate_number
"""

OFFICER_DAILY_WORKLOAD_SQL = _VERDICTS + """,
issues AS (SELECT DISTINCT request_id, date_trunc('second', ts) AS ts, officer_id FROM fine_requests
           WHERE kind = 'issue'),
a AS (SELECT officer_id, CAST(ts AS DATE) AS day, count(*) AS checks,
             sum(CASE WHEN verdict = 'none' THEN 1 ELSE 0 END) AS none_checks, 0 AS fine_requests FROM v GROUP BY 1, 2
      UNION ALL
      SELECT officer_id, CAST(ts AS DATE), 0, 0, count(*) FROM issues GROUP BY 1, 2)
SELECT officer_id, day, CAST(sum(checks) AS BIGINT) AS checks, CAST(sum(fine_requests) AS BIGINT) AS fine_requests,
       CAST(sum(none_checks) AS BIGINT) AS checks_without_cover
FROM a GROUP BY 1, 2
"""
