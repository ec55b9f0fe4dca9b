"""Approximate reports, owner entity resolution and late-payment risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import entities, risk, sketches
from kerbside.plans.common import EXPORT_AS_OF, register, requests


def approx_distinct_plates_per_zone_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct plates checked per zone and day."""
    return sketches.approx_distinct_plates_per_zone_day(requests(spark, base, "patrol_checks"),
                                                        register(spark, base))


def approx_payment_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of days to payment per zone."""
    return sketches.approx_payment_delay_quantiles(register(spark, base))


def approx_top_streets_by_checks(spark: SparkSession, base: str) -> DataFrame:
    """Streets carrying at least 1 % of the patrol checks."""
    return sketches.top_streets_by_checks(requests(spark, base, "patrol_checks"), 0.01)


def owner_entity_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Owner records grouped into likely persons."""
    return entities.owner_entities(register(spark, base).owners)


def late_payment_risk(spark: SparkSession, base: str) -> DataFrame:
    """Chance that each pending unpaid fine is paid late, at the export instant."""
    return risk.late_payment_risk(register(spark, base), EXPORT_AS_OF)


# Reference SQL (DuckDB) for the tests. The street counts are exact, so the
# heavy-hitter list can be stated exactly.

APPROX_TOP_STREETS_BY_CHECKS_SQL = """
WITH c AS (SELECT DISTINCT request_id, street FROM patrol_checks WHERE street IS NOT NULL),
n AS (SELECT street, CAST(count(*) AS BIGINT) AS checks FROM c GROUP BY street)
SELECT street, checks FROM n WHERE checks >= 0.01 * (SELECT count(*) FROM c)
"""
