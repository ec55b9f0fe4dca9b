"""Optional rules: the plate format check on register writes, narrowed owner lookups,
and rejecting ambiguous names."""

from __future__ import annotations

from pyspark.sql import functions as F
from kerbside.operators import registry
from kerbside.operators.lookups import resolve_owner
from kerbside.sources.register import distinct_requests, load_feed, load_register
from tests.conftest import data_dir


def _requests(spark, kind):
    base = data_dir("odd")
    return load_register(spark, base), distinct_requests(load_feed(spark, base, "registry_requests")) \
        .where(F.col("kind") == kind)


def test_lookup_narrowed_by_street_matches_fewer_or_equal(spark):
    reg, reqs = _requests(spark, "register_existing")
    by_name = resolve_owner(reqs, reg.owners).select("request_id", F.col("match_count").alias("n"))
    by_street = resolve_owner(reqs, reg.owners, ("first_name", "last_name", "street"))
    joined = by_name.join(by_street, "request_id")
    assert joined.where(F.col("match_count") > F.col("n")).count() == 0


def test_ambiguous_names_can_be_rejected(spark):
    reg, reqs = _requests(spark, "register_existing")
    result, _ = registry.register_existing_owners(reqs, reg, reject_ambiguous=True)
    assert result.where("accepted AND match_count > 1").count() == 0
