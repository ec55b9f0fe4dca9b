"""Loading, reloading and feed-ingest jobs, and SQL views over the register."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.registry import with_faults
from kerbside.plans.common import MONTH_AS_OF, Outputs, register
from kerbside.session import new_output_dir
from kerbside.sources import feeds
from kerbside.sources.register import (distinct_requests, load_feed, loaded_counts, read_written_register,
                                       write_register)
from kerbside.sources.schemas import KEY_COLUMN
from kerbside.sources.views import report_snapshot


def load_registry(spark: SparkSession, base: str) -> DataFrame:
    """Rows read per register table, with declared schemas enforced."""
    return loaded_counts(register(spark, base))


def reload_registry(spark: SparkSession, base: str) -> DataFrame:
    """The register rewritten into a new folder, fines laid out by month; rows written per table."""
    reg = register(spark, base)
    out_dir = new_output_dir(spark, "reload_registry")
    write_register(reg, out_dir)
    return loaded_counts(read_written_register(spark, out_dir))


# Parents come before the tables that refer to them.
LOAD_ORDER = ("owners", "street_names", "parking_officers", "car_data", "zone_prices", "parking_permits",
              "ongoing_mobile_parking", "issued_fines")


def build_clean_register(spark: SparkSession, base: str) -> DataFrame:
    """The exported register written anew with its sound rows only; returns the rejected rows' keys and reasons.

    A rejected row is no parent, so a rejected owner's cars and their permits are rejected too.
    """
    clean = register(spark, base)
    out = Outputs(spark, "build_clean_register")
    reports = []
    for table in LOAD_ORDER:
        rows = getattr(clean, table)
        checked = out.write(with_faults(rows, table, clean), f"checked/{table}")
        clean = clean.replace(**{table: out.write(checked.where(F.col("reason").isNull()).drop("reason"), table)})
        refused = out.write(checked.where(F.col("reason").isNotNull()), f"quarantine/{table}")
        reports.append(refused.select(F.lit(table).alias("table_name"), F.col(KEY_COLUMN[table]).cast("string").alias("row_key"),
                                      "reason"))
    return reduce(DataFrame.unionByName, reports)



def _ingest(spark: SparkSession, base: str, feed: str, classify) -> DataFrame:
    out = Outputs(spark, f"ingest_{feed}")
    result = out.write(classify(load_feed(spark, base, feed)), "requests")
    out.write(result.where("valid"), "valid")
    out.write(result.where(~F.col("valid")), "quarantine")
    return result


def ingest_session_log(spark: SparkSession, base: str) -> DataFrame:
    """The start/stop feed, de-duplicated, with quarantine reasons."""
    return _ingest(spark, base, "session_log", feeds.ingest_session_log)


def ingest_patrol_checks(spark: SparkSession, base: str) -> DataFrame:
    """The patrol check feed, de-duplicated, with quarantine reasons."""
    return _ingest(spark, base, "patrol_checks", feeds.ingest_patrol_checks)


def ingest_fine_requests(spark: SparkSession, base: str) -> DataFrame:
    """The fine issue/payment feed, de-duplicated, with quarantine reasons."""
    return _ingest(spark, base, "fine_requests", feeds.ingest_fine_requests)


def ingest_registry_requests(spark: SparkSession, base: str) -> DataFrame:
    """The register change feed, de-duplicated and written; requests per kind."""
    out = Outputs(spark, "ingest_registry_requests")
    reqs = out.write(distinct_requests(load_feed(spark, base, "registry_requests")), "requests")
    return feeds.registry_kinds(reqs)


def register_report_views(spark: SparkSession, base: str) -> DataFrame:
    """Views of the tables and both monthly reports at the reporting instant, queried once."""
    return report_snapshot(register(spark, base), MONTH_AS_OF)


# Reference SQL (DuckDB) for the tests.

_REGISTER = ("owners", "car_data", "parking_permits", "street_names", "zone_prices", "parking_officers",
             "ongoing_mobile_parking", "issued_fines")

LOAD_REGISTRY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _REGISTER)

RELOAD_REGISTRY_SQL = LOAD_REGISTRY_SQL

INGEST_SESSION_LOG_SQL = """
WITH r AS (SELECT DISTINCT request_id, date_trunc('second', ts) AS ts, kind, plate_number, street FROM session_log),
c AS (SELECT *, CASE WHEN kind IS NULL OR kind NOT IN ('start', 'stop') THEN 'bad_kind'
                     WHEN plate_number IS NULL THEN 'missing_plate'
                     WHEN kind = 'start' AND street IS NULL THEN 'missing_street' END AS reason FROM r)
SELECT request_id, ts, kind, plate_number, street, reason IS NULL AS valid, reason FROM c
"""

INGEST_PATROL_CHECKS_SQL = """
WITH r AS (SELECT DISTINCT request_id, date_trunc('second', ts) AS ts, officer_id, plate_number, street
           FROM patrol_checks),
c AS (SELECT *, CASE WHEN plate_number IS NULL THEN 'missing_plate'
                     WHEN street IS NULL THEN 'missing_street' END AS reason FROM r)
SELECT request_id, ts, officer_id, plate_number, street, reason IS NULL AS valid, reason FROM c
"""

INGEST_FINE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, date_trunc('second', ts) AS ts, kind, officer_id, plate_number,
                  street_name, fine_id FROM fine_requests),
c AS (SELECT *, CASE WHEN kind IS NULL OR kind NOT IN ('issue', 'pay') THEN 'bad_kind'
                     WHEN plate_number IS NULL THEN 'missing_plate'
                     WHEN kind = 'issue' AND officer_id IS NULL THEN 'missing_officer'
                     WHEN kind = 'issue' AND street_name IS NULL THEN 'missing_street'
                     WHEN kind = 'pay' AND fine_id IS NULL THEN 'missing_fine_id' END AS reason FROM r)
SELECT request_id, ts, kind, officer_id, plate_number, street_name, fine_id, reason IS NULL AS valid, reason FROM c
"""

INGEST_REGISTRY_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, date_trunc('second', ts) AS ts, kind FROM registry_requests)
SELECT kind, CAST(count(*) AS BIGINT) AS requests, min(ts) AS first_ts, max(ts) AS last_ts FROM r GROUP BY kind
"""

REGISTER_REPORT_VIEWS_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM issued_fines WHERE already_paid = 'NO'
          AND fine_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND fine_date < TIMESTAMPTZ '2024-02-01 00:00:00+00')
         AS waiting_for_payment,
       (SELECT CAST(sum(surcharge_rate) AS DOUBLE) FROM issued_fines WHERE already_paid = 'YES'
          AND payment_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
          AND payment_date < TIMESTAMPTZ '2024-02-01 00:00:00+00') AS total_amount_paid
"""

BUILD_CLEAN_REGISTER_SQL = """
WITH o1 AS (SELECT *, CASE WHEN id IS NULL OR first_name IS NULL OR last_name IS NULL OR street IS NULL OR phone IS NULL
                             OR email IS NULL THEN 'null_required' END AS f FROM owners),
o AS (SELECT *, coalesce(f, CASE WHEN EXISTS (SELECT 1 FROM o1 e WHERE e.f IS NULL AND e.email = o1.email AND e.id < o1.id)
                                 THEN 'duplicate' END) AS reason FROM o1),
s1 AS (SELECT *, CASE WHEN id IS NULL OR zone_id IS NULL THEN 'null_required' END AS f FROM street_names),
s AS (SELECT *, coalesce(f, CASE WHEN EXISTS (SELECT 1 FROM s1 e WHERE e.f IS NULL AND e.street = s1.street AND e.id < s1.id)
                                 THEN 'duplicate' END) AS reason FROM s1),
a AS (SELECT *, CASE WHEN id IS NULL OR first_name IS NULL OR last_name IS NULL THEN 'null_required' END AS reason
      FROM parking_officers),
c AS (SELECT *, CASE WHEN plate_number IS NULL OR owner_id IS NULL OR manufacturer IS NULL OR weight IS NULL THEN 'null_required'
                     WHEN NOT (weight > 0 AND weight < 9999) THEN 'bad_weight'
                     WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.id = owner_id AND o.reason IS NULL) THEN 'orphan' END AS reason
      FROM car_data),
z AS (SELECT *, CASE WHEN zone_id IS NULL OR parking_price IS NULL THEN 'null_required'
                     WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.zone_id = p.zone_id AND s.reason IS NULL) THEN 'orphan' END AS reason
      FROM zone_prices p),
p1 AS (SELECT *, CASE WHEN id IS NULL OR plate_number IS NULL OR permit_type IS NULL OR zone_id IS NULL THEN 'null_required'
                      WHEN permit_type NOT IN ('residental', 'business') THEN 'bad_enum'
                      WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.plate_number = p.plate_number AND c.reason IS NULL) THEN 'orphan'
                 END AS f FROM parking_permits p),
p AS (SELECT *, coalesce(f, CASE WHEN EXISTS (SELECT 1 FROM p1 e WHERE e.f IS NULL AND e.plate_number = p1.plate_number
                                              AND e.id < p1.id) THEN 'duplicate' END) AS reason FROM p1),
m AS (SELECT *, CASE WHEN id IS NULL OR plate_number IS NULL OR zone_id IS NULL THEN 'null_required'
                     WHEN NOT EXISTS (SELECT 1 FROM z WHERE z.zone_id = q.zone_id AND z.reason IS NULL) THEN 'orphan' END AS reason
      FROM ongoing_mobile_parking q),
i AS (SELECT *, CASE WHEN id IS NULL OR officer_id IS NULL OR plate_number IS NULL OR street_name IS NULL OR already_paid IS NULL
                       THEN 'null_required'
                     WHEN already_paid NOT IN ('YES', 'NO') THEN 'bad_enum'
                     WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.id = officer_id AND a.reason IS NULL) THEN 'orphan'
                     WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.street = street_name AND s.reason IS NULL) THEN 'orphan' END AS reason
      FROM issued_fines)
SELECT 'owners' AS table_name, CAST(id AS VARCHAR) AS row_key, reason FROM o WHERE reason IS NOT NULL
UNION ALL SELECT 'street_names', CAST(id AS VARCHAR), reason FROM s WHERE reason IS NOT NULL
UNION ALL SELECT 'parking_officers', CAST(id AS VARCHAR), reason FROM a WHERE reason IS NOT NULL
UNION ALL SELECT 'car_data', plate_number, reason FROM c WHERE reason IS NOT NULL
UNION ALL SELECT 'zone_prices', CAST(zone_id AS VARCHAR), reason FROM z WHERE reason IS NOT NULL
UNION ALL SELECT 'parking_permits', CAST(id AS VARCHAR), reason FROM p WHERE reason IS NOT NULL
UNION ALL SELECT 'ongoing_mobile_parking', CAST(id AS VARCHAR), reason FROM m WHERE reason IS NOT NULL
UNION ALL SELECT 'issued_fines', CAST(id AS VARCHAR), reason FROM i WHERE reason IS NOT NULL
"""
