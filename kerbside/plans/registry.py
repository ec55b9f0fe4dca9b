"""Jobs that change the register from the registry request feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import registry as ops
from kerbside.operators.reports import price_deletions
from kerbside.plans.common import Outputs, register, requests


def _run(spark: SparkSession, base: str, job: str, kind: str | None, op, with_requests: bool = True
         ) -> DataFrame:
    """Run a register operator, write its changed tables and the refused requests in full, return its result."""
    reg = register(spark, base)
    out = Outputs(spark, job)
    reqs = requests(spark, base, "registry_requests", kind) if with_requests else None
    result, changes = op(reqs, reg) if with_requests else op(reg)
    result = out.write(result, "result")
    for name, table in changes.items():
        if name == "_rejected":
            out.write(table, "quarantine")
        else:
            out.write(table, name)
    if "accepted" in result.columns:
        refused = result.where(~F.col("accepted")).select("request_id", "reason")
        out.write(reqs.join(refused, "request_id"), "quarantine")
    return result


def add_owners(spark: SparkSession, base: str) -> DataFrame:
    """Owners from add_owner requests with generated ids."""
    return _run(spark, base, "add_owners", "add_owner", ops.add_owners)


def add_cars(spark: SparkSession, base: str) -> DataFrame:
    """Cars of known owners from add_car requests."""
    return _run(spark, base, "add_cars", "add_car", ops.add_cars)


def issue_permits(spark: SparkSession, base: str) -> DataFrame:
    """Zone permits from issue_permit requests."""
    return _run(spark, base, "issue_permits", "issue_permit", ops.issue_permits)


def issue_permits_for_years(spark: SparkSession, base: str) -> DataFrame:
    """Zone permits for a term of two years from issue."""
    return _run(spark, base, "issue_permits_for_years", "issue_permit", partial(ops.issue_permits, years=2))


def register_new_owners(spark: SparkSession, base: str) -> DataFrame:
    """New owner, car and permit per request, all or nothing."""
    return _run(spark, base, "register_new_owners", "register_new", ops.register_new_owners)


def register_existing_owners(spark: SparkSession, base: str) -> DataFrame:
    """A car and permit for an owner found by name, all or nothing."""
    return _run(spark, base, "register_existing_owners", "register_existing", ops.register_existing_owners)


def delete_owners_by_plate(spark: SparkSession, base: str) -> DataFrame:
    """Owners of the given plates, with all their cars and permits."""
    return _run(spark, base, "delete_owners_by_plate", "delete_owner_by_plate", ops.delete_owners_by_plate)


def delete_owners_by_identity(spark: SparkSession, base: str) -> DataFrame:
    """Owners matching name and street, with all their cars and permits."""
    return _run(spark, base, "delete_owners_by_identity", "delete_owner_by_identity",
                ops.delete_owners_by_identity)


def delete_cars(spark: SparkSession, base: str) -> DataFrame:
    """Cars by plate with their permits."""
    return _run(spark, base, "delete_cars", "delete_car", ops.delete_cars)


def cascade_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Cars of missing owners and permits of missing cars, removed."""
    return _run(spark, base, "cascade_orphans", None, ops.cascade_orphans, with_requests=False)


def upsert_streets(spark: SparkSession, base: str) -> DataFrame:
    """Streets added or moved by set_street requests."""
    return _run(spark, base, "upsert_streets", "set_street", ops.upsert_streets)


def upsert_zone_prices(spark: SparkSession, base: str) -> DataFrame:
    """Zone prices set by set_price requests."""
    return _run(spark, base, "upsert_zone_prices", "set_price", ops.upsert_zone_prices)


def upsert_officers(spark: SparkSession, base: str) -> DataFrame:
    """Officers added or renamed by set_officer requests."""
    return _run(spark, base, "upsert_officers", "set_officer", ops.upsert_officers)


def delete_officers(spark: SparkSession, base: str) -> DataFrame:
    """Officers removed unless fines still refer to them."""
    return _run(spark, base, "delete_officers", "delete_officer", ops.delete_officers)


def delete_streets(spark: SparkSession, base: str) -> DataFrame:
    """Streets removed unless in use, then prices of zones left without streets."""
    return _run(spark, base, "delete_streets", "delete_street", ops.delete_streets)


def delete_zone_prices(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of deleting every zone's price; zones that stored sessions use keep theirs."""
    reg = register(spark, base)
    out = Outputs(spark, "delete_zone_prices")
    outcome = out.write(price_deletions(reg), "outcome")
    out.write(reg.zone_prices.join(outcome.where("outcome = 'deleted'"), "zone_id", "left_anti"), "zone_prices")
    return outcome


# Reference SQL (DuckDB) for the tests.

def _requests(kind: str, cols: str) -> str:
    return (f"SELECT DISTINCT request_id, date_trunc('second', ts) AS ts, {cols} FROM registry_requests "
            f"WHERE kind = '{kind}'")


ADD_OWNERS_SQL = f"""
WITH r AS ({_requests('add_owner', 'first_name, last_name, street, phone, email')}),
c AS (SELECT *, (first_name IS NULL OR last_name IS NULL OR street IS NULL OR phone IS NULL OR email IS NULL)
                AS missing,
             coalesce(email IN (SELECT email FROM owners WHERE email IS NOT NULL), false) AS stored FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY email, NOT missing AND NOT stored ORDER BY ts, request_id) AS rn
      FROM c),
d AS (SELECT *, CASE WHEN missing THEN 'missing_field' WHEN stored OR rn > 1 THEN 'duplicate_email' END AS reason
      FROM k)
SELECT request_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM owners)
       + row_number() OVER (PARTITION BY reason IS NULL ORDER BY ts, request_id) END AS owner_id
FROM d
"""

ADD_CARS_SQL = f"""
WITH r AS ({_requests('add_car', 'plate_number, owner_id, manufacturer, weight')}),
c AS (SELECT *, CASE WHEN plate_number IS NULL OR owner_id IS NULL OR manufacturer IS NULL OR weight IS NULL
                       THEN 'missing_field'
                     WHEN NOT (weight > 0 AND weight < 9999) THEN 'bad_weight'
                     WHEN owner_id NOT IN (SELECT id FROM owners WHERE id IS NOT NULL) THEN 'unknown_owner'
                     WHEN plate_number IN (SELECT plate_number FROM car_data WHERE plate_number IS NOT NULL)
                       THEN 'duplicate_plate' END AS r1 FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY plate_number, r1 IS NULL ORDER BY ts, request_id) AS rn FROM c)
SELECT request_id, r1 IS NULL AND rn = 1 AS accepted,
       CASE WHEN r1 IS NOT NULL THEN r1 WHEN rn > 1 THEN 'duplicate_plate' END AS reason
FROM k
"""

ISSUE_PERMITS_SQL = f"""
WITH r AS ({_requests('issue_permit', 'plate_number, permit_type, zone_id')}),
c AS (SELECT *, CASE WHEN plate_number IS NULL OR permit_type IS NULL OR zone_id IS NULL THEN 'missing_field'
                     WHEN permit_type NOT IN ('residental', 'business') THEN 'bad_type'
                     WHEN plate_number NOT IN (SELECT plate_number FROM car_data WHERE plate_number IS NOT NULL)
                       THEN 'unknown_car'
                     WHEN plate_number IN (SELECT plate_number FROM parking_permits WHERE plate_number IS NOT NULL)
                       THEN 'duplicate_plate' END AS r1 FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY plate_number, r1 IS NULL ORDER BY ts, request_id) AS rn FROM c),
d AS (SELECT *, CASE WHEN r1 IS NOT NULL THEN r1 WHEN rn > 1 THEN 'duplicate_plate' END AS reason FROM k)
SELECT request_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM parking_permits)
       + row_number() OVER (PARTITION BY reason IS NULL ORDER BY ts, request_id) END AS permit_id,
  CASE WHEN reason IS NULL THEN CAST(ts AS DATE) END AS start_date,
  CASE WHEN reason IS NULL THEN make_date(year(CAST(ts AS DATE)) + 1, 2, 1) END AS end_date
FROM d
"""
ISSUE_PERMITS_FOR_YEARS_SQL = ISSUE_PERMITS_SQL.replace(
    "make_date(year(CAST(ts AS DATE)) + 1, 2, 1)",
    "CAST(date_trunc('month', CAST(ts AS DATE)) + INTERVAL 2 YEAR AS DATE) + CAST(day(CAST(ts AS DATE)) - 1 AS INTEGER)")

REGISTER_EXISTING_OWNERS_SQL = f"""
WITH r AS ({_requests('register_existing',
                      'first_name, last_name, plate_number, manufacturer, weight, permit_type, zone_id')}),
o AS (SELECT r.request_id, min(o.id) AS owner_id, CAST(count(o.id) AS BIGINT) AS match_count FROM r
      LEFT JOIN owners o ON o.first_name = r.first_name AND o.last_name = r.last_name GROUP BY r.request_id),
c AS (SELECT r.*, o.owner_id, o.match_count,
        coalesce(r.plate_number IN (SELECT plate_number FROM car_data WHERE plate_number IS NOT NULL), false)
          AS stored_car,
        coalesce(r.plate_number IN (SELECT plate_number FROM parking_permits WHERE plate_number IS NOT NULL), false)
          AS stored_permit
      FROM r JOIN o ON o.request_id = r.request_id),
s AS (SELECT *, CASE WHEN match_count = 0 THEN 'unknown_owner'
                     WHEN plate_number IS NULL OR manufacturer IS NULL OR weight IS NULL THEN 'missing_field'
                     WHEN NOT (weight > 0 AND weight < 9999) THEN 'bad_weight'
                     WHEN stored_car THEN 'duplicate_plate'
                     WHEN permit_type IS NULL OR zone_id IS NULL THEN 'missing_field'
                     WHEN permit_type NOT IN ('residental', 'business') THEN 'bad_type'
                     WHEN stored_permit THEN 'duplicate_plate' END AS r1 FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY plate_number, r1 IS NULL ORDER BY ts, request_id) AS rn FROM s),
acc AS (SELECT request_id, plate_number, ts FROM k WHERE r1 IS NULL AND rn = 1),
d AS (SELECT k.*, EXISTS (SELECT 1 FROM acc a WHERE a.plate_number = k.plate_number
                          AND (a.ts < k.ts OR (a.ts = k.ts AND a.request_id < k.request_id))) AS dyn FROM k),
e AS (SELECT *, CASE WHEN match_count = 0 THEN 'unknown_owner'
                     WHEN plate_number IS NULL OR manufacturer IS NULL OR weight IS NULL THEN 'missing_field'
                     WHEN NOT (weight > 0 AND weight < 9999) THEN 'bad_weight'
                     WHEN stored_car OR dyn THEN 'duplicate_plate'
                     WHEN permit_type IS NULL OR zone_id IS NULL THEN 'missing_field'
                     WHEN permit_type NOT IN ('residental', 'business') THEN 'bad_type'
                     WHEN stored_permit THEN 'duplicate_plate' END AS reason FROM d)
SELECT request_id, reason IS NULL AS accepted, reason, owner_id, match_count,
  CASE WHEN reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM parking_permits)
       + row_number() OVER (PARTITION BY reason IS NULL ORDER BY ts, request_id) END AS permit_id
FROM e
"""

_CASCADE = """
cars AS (SELECT plate_number FROM car_data WHERE owner_id IN (SELECT owner_id FROM o))
SELECT 'owners' AS table_name, CAST(id AS VARCHAR) AS row_key FROM owners WHERE id IN (SELECT owner_id FROM o)
UNION ALL SELECT 'car_data', plate_number FROM cars
UNION ALL SELECT 'parking_permits', CAST(id AS VARCHAR) FROM parking_permits
WHERE plate_number IN (SELECT plate_number FROM cars)
"""

DELETE_OWNERS_BY_PLATE_SQL = """
WITH p AS (SELECT DISTINCT plate_number FROM registry_requests
           WHERE kind = 'delete_owner_by_plate' AND plate_number IS NOT NULL),
o AS (SELECT DISTINCT c.owner_id FROM car_data c JOIN p ON p.plate_number = c.plate_number
      WHERE c.owner_id IN (SELECT id FROM owners)),
""" + _CASCADE

DELETE_OWNERS_BY_IDENTITY_SQL = """
WITH q AS (SELECT DISTINCT first_name, last_name, street FROM registry_requests
           WHERE kind = 'delete_owner_by_identity'),
o AS (SELECT DISTINCT w.id AS owner_id FROM owners w JOIN q ON q.first_name = w.first_name
      AND q.last_name = w.last_name AND q.street = w.street),
""" + _CASCADE

DELETE_CARS_SQL = """
WITH p AS (SELECT DISTINCT plate_number FROM registry_requests WHERE kind = 'delete_car' AND plate_number IS NOT NULL),
cars AS (SELECT plate_number FROM car_data WHERE plate_number IN (SELECT plate_number FROM p))
SELECT 'car_data' AS table_name, plate_number AS row_key FROM cars
UNION ALL SELECT 'parking_permits', CAST(id AS VARCHAR) FROM parking_permits
WHERE plate_number IN (SELECT plate_number FROM cars)
"""

CASCADE_ORPHANS_SQL = """
WITH kept AS (SELECT plate_number FROM car_data WHERE owner_id IN (SELECT id FROM owners WHERE id IS NOT NULL))
SELECT 'car_data' AS table_name, plate_number AS row_key FROM car_data
WHERE owner_id IS NULL OR owner_id NOT IN (SELECT id FROM owners WHERE id IS NOT NULL)
UNION ALL SELECT 'parking_permits', CAST(id AS VARCHAR) FROM parking_permits
WHERE plate_number IS NULL OR plate_number NOT IN (SELECT plate_number FROM kept WHERE plate_number IS NOT NULL)
"""

UPSERT_STREETS_SQL = f"""
WITH r AS ({_requests('set_street', 'street, zone_id')}),
w AS (SELECT * FROM r WHERE street IS NOT NULL AND zone_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY street ORDER BY ts DESC, request_id DESC) = 1),
j AS (SELECT w.*, s.id AS old_id, s.zone_id AS old_zone FROM w LEFT JOIN street_names s ON s.street = w.street)
SELECT CASE WHEN old_id IS NOT NULL THEN old_id
            ELSE (SELECT coalesce(max(id), 0) FROM street_names)
                 + row_number() OVER (PARTITION BY old_id IS NULL ORDER BY ts, request_id) END AS id,
       street, zone_id,
       CASE WHEN old_id IS NULL THEN 'added' WHEN old_zone = zone_id THEN 'unchanged' ELSE 'updated' END AS change
FROM j
"""

UPSERT_ZONE_PRICES_SQL = f"""
WITH r AS ({_requests('set_price', 'zone_id, parking_price')}),
w AS (SELECT * FROM r WHERE zone_id IS NOT NULL AND parking_price IS NOT NULL
        AND zone_id IN (SELECT zone_id FROM street_names WHERE zone_id IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY ts DESC, request_id DESC) = 1)
SELECT zone_id, parking_price,
       CASE WHEN zone_id IN (SELECT zone_id FROM zone_prices) THEN 'updated' ELSE 'added' END AS change
FROM w
"""

UPSERT_OFFICERS_SQL = f"""
WITH r AS ({_requests('set_officer', 'officer_id, first_name, last_name')}),
w AS (SELECT * FROM r WHERE officer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY officer_id ORDER BY ts DESC, request_id DESC) = 1)
SELECT officer_id AS id, first_name, last_name,
       CASE WHEN officer_id IN (SELECT id FROM parking_officers) THEN 'updated' ELSE 'added' END AS change
FROM w
"""

DELETE_OFFICERS_SQL = f"""
WITH r AS ({_requests('delete_officer', 'officer_id')}),
c AS (SELECT *, coalesce(officer_id IN (SELECT id FROM parking_officers), false) AS known,
             coalesce(officer_id IN (SELECT officer_id FROM issued_fines WHERE officer_id IS NOT NULL), false) AS used
      FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY officer_id, known AND NOT used ORDER BY ts, request_id) AS rn FROM c)
SELECT request_id, officer_id, CASE WHEN NOT known THEN 'unknown' WHEN used THEN 'refused_in_use'
                                    WHEN rn = 1 THEN 'deleted' ELSE 'unknown' END AS outcome
FROM k
"""


DELETE_ZONE_PRICES_SQL = """
SELECT zone_id, CASE WHEN zone_id NOT IN (SELECT zone_id FROM zone_prices WHERE zone_id IS NOT NULL) THEN 'unknown'
                     WHEN zone_id IN (SELECT zone_id FROM ongoing_mobile_parking WHERE zone_id IS NOT NULL) THEN 'refused_in_use'
                     ELSE 'deleted' END AS outcome
FROM (SELECT zone_id FROM zone_prices UNION SELECT zone_id FROM street_names) WHERE zone_id IS NOT NULL
"""
