"""Integrity check jobs over the exported register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import quality as ops
from kerbside.plans.common import Outputs, register


def check_required(spark: SparkSession, base: str) -> DataFrame:
    """NULLs in required columns."""
    return ops.check_required(register(spark, base))


def check_weight(spark: SparkSession, base: str) -> DataFrame:
    """Cars whose weight is outside the open range 0 to 9999."""
    return ops.check_weight(register(spark, base).car_data)


def check_enums(spark: SparkSession, base: str) -> DataFrame:
    """Permit types and paid flags outside their spellings."""
    return ops.check_enums(register(spark, base))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Repeated key and unique values."""
    return ops.check_unique(register(spark, base))


def check_references(spark: SparkSession, base: str) -> DataFrame:
    """Orphans on the six links."""
    return ops.check_references(register(spark, base))


def check_plate_format(spark: SparkSession, base: str) -> DataFrame:
    """Plates that are not three capitals, a hyphen and three digits."""
    return ops.check_plate_format(register(spark, base))


def registry_integrity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fault counts per table and reason; the detailed findings are written beside it."""
    out = Outputs(spark, "registry_integrity_summary")
    findings = out.write(ops.integrity_findings(register(spark, base)), "findings")
    return out.write(ops.integrity_summary(findings), "summary")


# Reference SQL (DuckDB) for the tests.

_REQUIRED = {
    "owners": ("id", "first_name", "last_name", "street", "phone", "email"),
    "car_data": ("plate_number", "owner_id", "manufacturer", "weight"),
    "parking_permits": ("id", "plate_number", "permit_type", "zone_id"),
    "street_names": ("id", "zone_id"),
    "zone_prices": ("zone_id", "parking_price"),
    "parking_officers": ("id", "first_name", "last_name"),
    "ongoing_mobile_parking": ("id", "plate_number", "zone_id"),
    "issued_fines": ("id", "officer_id", "plate_number", "street_name", "already_paid"),
}

CHECK_REQUIRED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({cols[0]} AS VARCHAR) AS row_key, '{c}' AS column_name, "
    f"'null_required' AS reason FROM {t} WHERE {c} IS NULL"
    for t, cols in _REQUIRED.items() for c in cols)

CHECK_WEIGHT_SQL = """
SELECT plate_number, weight FROM car_data WHERE weight IS NOT NULL AND NOT (weight > 0 AND weight < 9999)
"""

CHECK_ENUMS_SQL = """
SELECT 'parking_permits' AS table_name, CAST(id AS VARCHAR) AS row_key, 'permit_type' AS column_name,
       permit_type AS value FROM parking_permits
WHERE permit_type IS NOT NULL AND permit_type NOT IN ('residental', 'business')
UNION ALL
SELECT 'issued_fines', CAST(id AS VARCHAR), 'already_paid', already_paid FROM issued_fines
WHERE already_paid IS NOT NULL AND already_paid NOT IN ('YES', 'NO')
"""

_UNIQUE = [("owners", "id"), ("owners", "email"), ("car_data", "plate_number"), ("parking_permits", "id"),
           ("parking_permits", "plate_number"), ("street_names", "id"), ("street_names", "street"),
           ("zone_prices", "zone_id"), ("parking_officers", "id"), ("ongoing_mobile_parking", "id"),
           ("issued_fines", "id")]

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in _UNIQUE)

_LINKS = [("car_data", "plate_number", "owner_id", "owners", "id"),
          ("parking_permits", "id", "plate_number", "car_data", "plate_number"),
          ("zone_prices", "zone_id", "zone_id", "street_names", "zone_id"),
          ("ongoing_mobile_parking", "id", "zone_id", "zone_prices", "zone_id"),
          ("issued_fines", "id", "officer_id", "parking_officers", "id"),
          ("issued_fines", "id", "street_name", "street_names", "street")]

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, '{c}' AS column_name, 'orphan' AS reason "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for t, k, c, p, pc in _LINKS)

CHECK_PLATE_FORMAT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, plate_number, CAST(count(*) AS BIGINT) AS rows FROM {t} "
    f"WHERE plate_number IS NOT NULL AND NOT regexp_full_match(plate_number, '[A-Z]{{3}}-[0-9]{{3}}') "
    f"GROUP BY plate_number"
    for t in ("car_data", "parking_permits", "ongoing_mobile_parking", "issued_fines"))

REGISTRY_INTEGRITY_SUMMARY_SQL = f"""
WITH f AS (
  SELECT table_name, reason, CAST(1 AS BIGINT) AS n FROM ({CHECK_REQUIRED_SQL})
  UNION ALL SELECT 'car_data', 'bad_weight', 1 FROM ({CHECK_WEIGHT_SQL})
  UNION ALL SELECT table_name, 'bad_enum', 1 FROM ({CHECK_ENUMS_SQL})
  UNION ALL SELECT table_name, 'duplicate', occurrences FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT table_name, reason, 1 FROM ({CHECK_REFERENCES_SQL}))
SELECT table_name, reason, CAST(sum(n) AS BIGINT) AS findings FROM f GROUP BY 1, 2 HAVING sum(n) > 0
"""
