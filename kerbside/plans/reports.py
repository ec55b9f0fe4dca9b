"""Report jobs over the register."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import lookups
from kerbside.operators import reports as ops
from kerbside.operators.fines import fines_between
from kerbside.plans.common import (EXPORT_AS_OF, MONTH_AS_OF, PERMIT_DAY, REPORT_AS_OF, SUMMER_END, SUMMER_START,
                                   register, requests)

FEEDS = ["session_log", "patrol_checks", "fine_requests", "registry_requests"]
#: In minutes: from a minute to three days.
LATENESS_LIMITS = [1, 10, 60, 360, 1440, 4320]


def permits_per_zone(spark: SparkSession, base: str) -> DataFrame:
    """Permits issued per zone, expired ones included."""
    return ops.permits_per_zone(register(spark, base).parking_permits)


def active_permits_per_zone(spark: SparkSession, base: str) -> DataFrame:
    """Permits valid on 1 February 2024 per zone and type."""
    return ops.active_permits_per_zone(register(spark, base).parking_permits, PERMIT_DAY)


def fine_receivables_by_day(spark: SparkSession, base: str) -> DataFrame:
    """What the city is owed, day by day."""
    return ops.receivables_by_day(register(spark, base).issued_fines)


def late_requests_by_limit(spark: SparkSession, base: str) -> DataFrame:
    """How many requests of each feed a stream would lose at various lateness limits, for choosing the streams' limits."""
    counts = [ops.late_requests(requests(spark, base, feed), LATENESS_LIMITS).select(F.lit(feed).alias("feed"), "*") for feed in FEEDS]
    return reduce(DataFrame.unionByName, counts)


def unpaid_this_month(spark: SparkSession, base: str) -> DataFrame:
    """Unpaid fines issued in the reporting month."""
    return ops.unpaid_this_month(register(spark, base).issued_fines, MONTH_AS_OF)


def collected_this_month(spark: SparkSession, base: str) -> DataFrame:
    """Amount paid in the reporting month."""
    return ops.collected_this_month(register(spark, base).issued_fines, MONTH_AS_OF)


def count_unpaid_fines(spark: SparkSession, base: str) -> DataFrame:
    """Number of unpaid fines."""
    return ops.count_unpaid_fines(register(spark, base).issued_fines)


def count_fines_between(spark: SparkSession, base: str) -> DataFrame:
    """Number of fines of the summer quarter."""
    return ops.count_rows(fines_between(register(spark, base).issued_fines, SUMMER_START, SUMMER_END), "fines")


def count_fines_per_officer(spark: SparkSession, base: str) -> DataFrame:
    """Fines per officer, 0 for those with none."""
    reg = register(spark, base)
    return ops.count_fines_per_officer(reg.issued_fines, reg.parking_officers)


def monthly_fine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Unpaid fines issued and amount collected, for every month."""
    return ops.monthly_fine_summary(register(spark, base).issued_fines)


def fines_per_zone_month(spark: SparkSession, base: str) -> DataFrame:
    """Fines and amounts per zone and month."""
    return ops.fines_per_zone_month(register(spark, base))


def officer_monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Fines, distinct plates and repeats per officer and month."""
    return ops.officer_monthly_activity(register(spark, base).issued_fines)


def namesake_owners(spark: SparkSession, base: str) -> DataFrame:
    """Names shared by several owners."""
    return ops.namesake_owners(register(spark, base).owners)


def owner_fleet_summary(spark: SparkSession, base: str) -> DataFrame:
    """Cars, permitted cars and business permits per owner."""
    return ops.owner_fleet_summary(register(spark, base))


def overdue_notices(spark: SparkSession, base: str) -> DataFrame:
    """Dunning list of overdue fines of registered cars."""
    return ops.overdue_notices(register(spark, base), REPORT_AS_OF)


def unregistered_plate_fines(spark: SparkSession, base: str) -> DataFrame:
    """Fines and unpaid amounts of plates that are not registered cars."""
    return ops.unregistered_plate_fines(register(spark, base))


def plate_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per plate: registration, permits, sessions, starts, checks and fines."""
    return ops.plate_activity_summary(register(spark, base), requests(spark, base, "session_log", "start"),
                                      requests(spark, base, "patrol_checks"))


def permit_expiry_after_years(spark: SparkSession, base: str) -> DataFrame:
    """Two-year permit terms, 29 February rolling to 1 March."""
    return ops.permit_expiry_after_years(register(spark, base).parking_permits, 2)


def permit_renewals_due(spark: SparkSession, base: str) -> DataFrame:
    """Permits ending within 30 days of the export day, with owner contacts for renewal notices."""
    return ops.permit_renewals_due(register(spark, base), EXPORT_AS_OF.date(), 30)


def deletion_blockers(spark: SparkSession, base: str) -> DataFrame:
    """Officers, streets and zones that other rows still refer to."""
    return ops.deletion_blockers(register(spark, base))


def permit_dossier(spark: SparkSession, base: str) -> DataFrame:
    """Owner, car and permit of every permitted car."""
    return lookups.permit_dossier(register(spark, base))


# Reference SQL (DuckDB) for the tests.

PERMITS_PER_ZONE_SQL = """
SELECT zone_id, CAST(count(*) AS BIGINT) AS number_of_permits FROM parking_permits WHERE id IS NOT NULL
GROUP BY zone_id
"""

ACTIVE_PERMITS_PER_ZONE_SQL = """
SELECT zone_id, permit_type, CAST(count(*) AS BIGINT) AS active_permits FROM parking_permits
WHERE start_date <= DATE '2024-02-01' AND end_date >= DATE '2024-02-01' GROUP BY zone_id, permit_type
"""

UNPAID_THIS_MONTH_SQL = """
SELECT CAST(count(*) AS BIGINT) AS waiting_for_payment FROM issued_fines
WHERE already_paid = 'NO' AND fine_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND fine_date < TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""

COLLECTED_THIS_MONTH_SQL = """
SELECT CAST(sum(surcharge_rate) AS DOUBLE) AS total_amount_paid FROM issued_fines
WHERE already_paid = 'YES' AND payment_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND payment_date < TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""

COUNT_UNPAID_FINES_SQL = "SELECT CAST(count(*) AS BIGINT) AS unpaid_fines FROM issued_fines WHERE already_paid = 'NO'"

COUNT_FINES_BETWEEN_SQL = """
SELECT CAST(count(*) AS BIGINT) AS fines FROM issued_fines
WHERE fine_date >= TIMESTAMPTZ '2023-06-01 00:00:00+00' AND fine_date < TIMESTAMPTZ '2023-09-01 00:00:00+00'
"""

COUNT_FINES_PER_OFFICER_SQL = """
SELECT o.id AS officer_id, CAST(count(f.id) AS BIGINT) AS fines FROM parking_officers o
LEFT JOIN issued_fines f ON f.officer_id = o.id GROUP BY o.id
"""

MONTHLY_FINE_SUMMARY_SQL = """
WITH months AS (SELECT CAST(date_trunc('month', fine_date) AS DATE) AS month FROM issued_fines
                WHERE fine_date IS NOT NULL
                UNION SELECT CAST(date_trunc('month', payment_date) AS DATE) FROM issued_fines
                WHERE already_paid = 'YES' AND payment_date IS NOT NULL)
SELECT m.month,
  CAST((SELECT count(*) FROM issued_fines f WHERE f.already_paid = 'NO'
        AND CAST(date_trunc('month', f.fine_date) AS DATE) = m.month) AS BIGINT) AS waiting_for_payment,
  (SELECT CAST(sum(f.surcharge_rate) AS DOUBLE) FROM issued_fines f WHERE f.already_paid = 'YES'
        AND CAST(date_trunc('month', f.payment_date) AS DATE) = m.month) AS total_amount_paid
FROM months m
"""

FINES_PER_ZONE_MONTH_SQL = """
SELECT s.zone_id, CAST(date_trunc('month', f.fine_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS fines,
       CAST(sum(f.surcharge_rate) AS DOUBLE) AS amount_issued,
       CAST(sum(CASE WHEN f.already_paid = 'YES' THEN f.surcharge_rate END) AS DOUBLE) AS amount_collected
FROM issued_fines f LEFT JOIN street_names s ON s.street = f.street_name
WHERE f.fine_date IS NOT NULL GROUP BY 1, 2
"""

OFFICER_MONTHLY_ACTIVITY_SQL = """
WITH d AS (SELECT *, row_number() OVER (PARTITION BY plate_number, CAST(fine_date AS DATE)
                                        ORDER BY fine_date, id) AS rn
           FROM issued_fines WHERE fine_date IS NOT NULL)
SELECT officer_id, CAST(date_trunc('month', fine_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS fines,
       CAST(count(DISTINCT plate_number) AS BIGINT) AS distinct_plates,
       CAST(sum(CASE WHEN rn > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_fines
FROM d GROUP BY 1, 2
"""

NAMESAKE_OWNERS_SQL = """
SELECT first_name, last_name, CAST(count(*) AS BIGINT) AS owners, min(id) AS lowest_id FROM owners
GROUP BY first_name, last_name HAVING count(*) >= 2
"""

OWNER_FLEET_SUMMARY_SQL = """
SELECT o.id AS owner_id,
  CAST((SELECT count(*) FROM car_data c WHERE c.owner_id = o.id) AS BIGINT) AS cars,
  CAST((SELECT count(*) FROM car_data c WHERE c.owner_id = o.id
        AND c.plate_number IN (SELECT plate_number FROM parking_permits)) AS BIGINT) AS permitted_cars,
  CAST((SELECT count(*) FROM car_data c JOIN parking_permits p ON p.plate_number = c.plate_number
        WHERE c.owner_id = o.id AND p.permit_type = 'business') AS BIGINT) AS business_permits
FROM owners o
"""

OVERDUE_NOTICES_SQL = """
SELECT f.id AS fine_id, f.plate_number, o.id AS owner_id, o.first_name, o.last_name, o.email, o.phone,
       f.surcharge_rate, f.payment_deadline
FROM issued_fines f JOIN car_data c ON c.plate_number = f.plate_number JOIN owners o ON o.id = c.owner_id
WHERE f.already_paid = 'NO' AND f.payment_deadline < TIMESTAMPTZ '2024-02-10 00:00:00+00'
"""

UNREGISTERED_PLATE_FINES_SQL = """
SELECT plate_number, CAST(count(*) AS BIGINT) AS fines,
       CAST(sum(CASE WHEN already_paid = 'NO' THEN 1 ELSE 0 END) AS BIGINT) AS unpaid_fines,
       CAST(sum(CASE WHEN already_paid = 'NO' THEN surcharge_rate END) AS DOUBLE) AS unpaid_amount
FROM issued_fines WHERE plate_number NOT IN (SELECT plate_number FROM car_data WHERE plate_number IS NOT NULL)
GROUP BY plate_number
"""

PLATE_ACTIVITY_SUMMARY_SQL = """
WITH starts AS (SELECT DISTINCT request_id, plate_number FROM session_log WHERE kind = 'start'),
checks AS (SELECT DISTINCT request_id, plate_number FROM patrol_checks),
plates AS (SELECT plate_number FROM car_data UNION SELECT plate_number FROM parking_permits
           UNION SELECT plate_number FROM ongoing_mobile_parking UNION SELECT plate_number FROM starts
           UNION SELECT plate_number FROM checks UNION SELECT plate_number FROM issued_fines)
SELECT p.plate_number,
  EXISTS (SELECT 1 FROM car_data c WHERE c.plate_number = p.plate_number) AS registered,
  CAST((SELECT count(*) FROM parking_permits x WHERE x.plate_number = p.plate_number) AS BIGINT) AS permits,
  CAST((SELECT count(*) FROM ongoing_mobile_parking x WHERE x.plate_number = p.plate_number) AS BIGINT)
    AS stored_sessions,
  CAST((SELECT count(*) FROM starts x WHERE x.plate_number = p.plate_number) AS BIGINT) AS starts,
  CAST((SELECT count(*) FROM checks x WHERE x.plate_number = p.plate_number) AS BIGINT) AS checks,
  CAST((SELECT count(*) FROM issued_fines x WHERE x.plate_number = p.plate_number) AS BIGINT) AS fines
FROM plates p WHERE p.plate_number IS NOT NULL
"""

PERMIT_EXPIRY_AFTER_YEARS_SQL = """
SELECT id, start_date,
  CASE WHEN month(start_date) = 2 AND day(start_date) = 29
            AND NOT ((year(start_date) + 2) % 4 = 0 AND ((year(start_date) + 2) % 100 <> 0
                                                        OR (year(start_date) + 2) % 400 = 0))
       THEN make_date(year(start_date) + 2, 3, 1)
       ELSE make_date(year(start_date) + 2, month(start_date), day(start_date)) END AS expiry
FROM parking_permits WHERE start_date IS NOT NULL
"""

DELETION_BLOCKERS_SQL = """
SELECT 'officer' AS kind, CAST(o.id AS VARCHAR) AS parent_key, CAST(count(*) AS BIGINT) AS "references"
FROM (SELECT DISTINCT id FROM parking_officers) o JOIN issued_fines f ON f.officer_id = o.id GROUP BY o.id
UNION ALL
SELECT 'street', s.street, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT street FROM street_names WHERE street IS NOT NULL) s
JOIN issued_fines f ON f.street_name = s.street GROUP BY s.street
UNION ALL
SELECT 'zone', CAST(z.zone_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT zone_id FROM zone_prices) z JOIN ongoing_mobile_parking m ON m.zone_id = z.zone_id
GROUP BY z.zone_id
"""

PERMIT_DOSSIER_SQL = """
SELECT c.plate_number, o.id AS owner_id, o.first_name, o.last_name, o.company_name, o.street, o.apartment_number,
       o.floor, o.door, o.phone, o.email, c.manufacturer, c.weight, p.id AS permit_id, p.permit_type, p.zone_id,
       p.start_date, p.end_date
FROM car_data c JOIN owners o ON o.id = c.owner_id JOIN parking_permits p ON p.plate_number = c.plate_number
"""

PERMIT_RENEWALS_DUE_SQL = """
SELECT p.id AS permit_id, p.plate_number, p.permit_type, p.zone_id, p.end_date, o.id AS owner_id, o.first_name,
       o.last_name, o.email, o.phone, CAST(p.end_date - DATE '2024-01-15' AS BIGINT) AS days_left
FROM parking_permits p JOIN car_data c ON c.plate_number = p.plate_number JOIN owners o ON o.id = c.owner_id
WHERE p.end_date >= DATE '2024-01-15' AND p.end_date <= DATE '2024-02-14'
"""

FINE_RECEIVABLES_BY_DAY_SQL = """
WITH f AS (SELECT CAST(fine_date AS DATE) AS issued, payment_deadline, coalesce(surcharge_rate, 0) AS amount,
             CASE WHEN already_paid = 'YES'
                  THEN greatest(CAST(fine_date AS DATE), coalesce(CAST(payment_date AS DATE), CAST(fine_date AS DATE))) END AS settled
           FROM issued_fines WHERE fine_date IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(issued), greatest(max(issued), max(settled)), INTERVAL 1 DAY)) AS DATE) AS day FROM f)
SELECT d.day, count(*) FILTER (f.issued = d.day) AS issued, count(*) FILTER (f.settled = d.day) AS settled,
       count(*) FILTER (f.settled IS NULL OR f.settled > d.day) AS open_fines,
       coalesce(sum(f.amount) FILTER (f.settled IS NULL OR f.settled > d.day), 0)::DOUBLE AS open_amount,
       count(*) FILTER ((f.settled IS NULL OR f.settled > d.day) AND f.payment_deadline < d.day) AS overdue_fines
FROM d JOIN f ON f.issued <= d.day GROUP BY d.day
"""

LATE_REQUESTS_BY_LIMIT_SQL = f"""
WITH r AS ({" UNION ALL ".join(f"SELECT DISTINCT '{feed}' AS feed, request_id, date_trunc('second', ts) AS ts FROM {feed}" for feed in FEEDS)}),
d AS (SELECT feed, max(ts) OVER (PARTITION BY feed ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts AS delay
      FROM r),
l AS (SELECT unnest({LATENESS_LIMITS}) AS limit_minutes)
SELECT feed, limit_minutes, count(*) AS requests, count(*) FILTER (delay > to_minutes(limit_minutes)) AS late_requests
FROM d, l GROUP BY 1, 2
"""
