"""Reports over the register: counts, monthly totals and per-owner summaries.

All aggregations are partial-then-final hash aggregates; dates are UTC and
month filters are written as ranges so that they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.timecols import in_range, month_bounds, month_start, years_after
from kerbside.operators.fines import overdue_fines, repeat_fines
from kerbside.operators.ids import running_max_before
from kerbside.operators.lookups import with_zone
from kerbside.sources.register import Register


def permits_per_zone(permits: DataFrame) -> DataFrame:
    """Permits per zone, expired ones included; zones without permits are absent."""
    return (permits.where(F.col("id").isNotNull()).groupBy("zone_id")
                   .agg(F.count(F.lit(1)).alias("number_of_permits")))


def active_permits_per_zone(permits: DataFrame, day: dt.date) -> DataFrame:
    """Permits valid on ``day`` (the end day counts) per zone and type."""
    d = F.lit(day)
    return (permits.where((F.col("start_date") <= d) & (F.col("end_date") >= d))
                   .groupBy("zone_id", "permit_type").agg(F.count(F.lit(1)).alias("active_permits")))


def unpaid_this_month(fines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Unpaid fines issued in the month of ``as_of``; one row, 0 when none."""
    lo, hi = month_bounds(as_of)
    return (fines.where((F.col("already_paid") == "NO") & in_range(F.col("fine_date"), lo, hi))
                 .agg(F.count(F.lit(1)).alias("waiting_for_payment")))


def collected_this_month(fines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sum paid in the month of ``as_of``, whenever issued; one row, NULL when none."""
    lo, hi = month_bounds(as_of)
    return (fines.where((F.col("already_paid") == "YES") & in_range(F.col("payment_date"), lo, hi))
                 .agg(F.sum("surcharge_rate").alias("total_amount_paid")))


def count_unpaid_fines(fines: DataFrame) -> DataFrame:
    return fines.where(F.col("already_paid") == "NO").agg(F.count(F.lit(1)).alias("unpaid_fines"))


def count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_fines_per_officer(fines: DataFrame, officers: DataFrame) -> DataFrame:
    """Fines per officer, 0 for officers with none; unknown officers are not counted."""
    counts = fines.groupBy("officer_id").agg(F.count(F.lit(1)).alias("fines"))
    return (officers.select(F.col("id").alias("officer_id")).join(counts, "officer_id", "left")
                    .select("officer_id", F.coalesce(F.col("fines"), F.lit(0)).cast("long").alias("fines")))


def monthly_fine_summary(fines: DataFrame, *by: str) -> DataFrame:
    """For every month: unpaid fines issued in it and the amount paid in it; for each value of the columns ``by``, if any.

    A month has a row if a fine was issued or paid in it. Each fine counts once for either month, in one pass.
    """
    issued = F.struct(month_start(F.col("fine_date")).alias("month"),
                      (F.col("already_paid") == "NO").cast("long").alias("waiting"),
                      F.lit(None).cast("double").alias("paid"))
    paid = F.struct(F.when(F.col("already_paid") == "YES", month_start(F.col("payment_date"))).alias("month"),
                    F.lit(0).cast("long").alias("waiting"), F.col("surcharge_rate").alias("paid"))
    return (fines.select(*by, F.inline(F.array(issued, paid))).where(F.col("month").isNotNull())
                 .groupBy(*by, "month")
                 .agg(F.coalesce(F.sum("waiting"), F.lit(0)).cast("long").alias("waiting_for_payment"),
                      F.sum("paid").alias("total_amount_paid")))


def fines_per_zone_month(register: Register) -> DataFrame:
    """Fines, amount issued and amount collected per zone (NULL zone kept) and month."""
    fines = with_zone(register.issued_fines.where(F.col("fine_date").isNotNull()), register, "street_name")
    paid_amount = F.when(F.col("already_paid") == "YES", F.col("surcharge_rate"))
    return (fines.groupBy("zone_id", month_start(F.col("fine_date")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("fines"), F.sum("surcharge_rate").alias("amount_issued"),
                      F.sum(paid_amount).alias("amount_collected")))


def officer_monthly_activity(fines: DataFrame) -> DataFrame:
    """Per officer and month: fines, distinct plates and same-day repeat fines."""
    repeats = repeat_fines(fines).select("id", F.lit(1).alias("_repeat"))
    dated = fines.where(F.col("fine_date").isNotNull()).join(repeats, "id", "left")
    return (dated.groupBy("officer_id", month_start(F.col("fine_date")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("fines"), F.countDistinct("plate_number").alias("distinct_plates"),
                      F.count("_repeat").alias("repeat_fines")))


def namesake_owners(owners: DataFrame) -> DataFrame:
    """Names (first, last) held by two or more owners, with the id a lookup picks."""
    return (owners.groupBy("first_name", "last_name")
                  .agg(F.count(F.lit(1)).alias("owners"), F.min("id").alias("lowest_id"))
                  .where(F.col("owners") >= 2))


def owner_fleet_summary(register: Register) -> DataFrame:
    """Per owner: cars, cars with a permit and business permits (0 when none)."""
    permits = (register.parking_permits.groupBy("plate_number")
               .agg(F.count(F.lit(1)).alias("_permits"),
                    F.sum((F.col("permit_type") == "business").cast("long")).alias("_business")))
    cars = register.car_data.select("plate_number", "owner_id").join(permits, "plate_number", "left")
    per_owner = cars.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("cars"),
        F.count("_permits").alias("permitted_cars"),
        F.coalesce(F.sum("_business"), F.lit(0)).alias("business_permits"))
    return (register.owners.select(F.col("id").alias("owner_id")).join(per_owner, "owner_id", "left")
            .select("owner_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ("cars", "permitted_cars", "business_permits")]))


def overdue_notices(register: Register, as_of: dt.datetime) -> DataFrame:
    """Overdue fines of registered cars whose owner exists, with contact details."""
    overdue = overdue_fines(register.issued_fines, as_of).select(
        F.col("id").alias("fine_id"), "plate_number", "surcharge_rate", "payment_deadline")
    owners = register.owners.select(F.col("id").alias("owner_id"), "first_name", "last_name", "email", "phone")
    return (overdue.join(register.car_data.select("plate_number", "owner_id"), "plate_number")
                   .join(owners, "owner_id")
                   .select("fine_id", "plate_number", "owner_id", "first_name", "last_name", "email", "phone",
                           "surcharge_rate", "payment_deadline"))


def unregistered_plate_fines(register: Register) -> DataFrame:
    """Per fined plate that is not a registered car: fines, unpaid fines, unpaid amount."""
    unpaid = F.col("already_paid") == "NO"
    return (register.issued_fines.join(register.car_data.select("plate_number"), "plate_number", "left_anti")
            .groupBy("plate_number")
            .agg(F.count(F.lit(1)).alias("fines"), F.sum(unpaid.cast("long")).alias("unpaid_fines"),
                 F.sum(F.when(unpaid, F.col("surcharge_rate"))).alias("unpaid_amount")))


def plate_activity_summary(register: Register, starts: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per plate seen anywhere, with its count in each table.

    The six sources are reduced to (plate, counts) separately and then unioned
    and summed per plate: one aggregation instead of five outer joins.
    """
    z = F.lit(0).cast("long")

    def counts(df: DataFrame, column: str) -> DataFrame:
        agg = df.where(F.col("plate_number").isNotNull()).groupBy("plate_number").agg(F.count(F.lit(1)).alias(column))
        cols = ["registered_n", "permits", "stored_sessions", "starts", "checks", "fines"]
        return agg.select("plate_number", *[F.col(column) if c == column else z.alias(c) for c in cols])

    parts = [counts(register.car_data, "registered_n"), counts(register.parking_permits, "permits"),
             counts(register.ongoing_mobile_parking, "stored_sessions"), counts(starts, "starts"),
             counts(checks, "checks"), counts(register.issued_fines, "fines")]
    allp = reduce(lambda a, b: a.unionByName(b), parts)
    return (allp.groupBy("plate_number")
                .agg(*[F.sum(c).cast("long").alias(c) for c in
                       ["registered_n", "permits", "stored_sessions", "starts", "checks", "fines"]])
                .select("plate_number", (F.col("registered_n") > 0).alias("registered"), "permits",
                        "stored_sessions", "starts", "checks", "fines"))


def permit_expiry_after_years(permits: DataFrame, years: int) -> DataFrame:
    return (permits.where(F.col("start_date").isNotNull())
                   .select("id", "start_date", years_after(F.col("start_date"), years).alias("expiry")))


def deletion_blockers(register: Register) -> DataFrame:
    """Officers, streets and priced zones still referred to, with the number of references."""
    fines = register.issued_fines
    officers = (fines.groupBy("officer_id").agg(F.count(F.lit(1)).alias("references"))
                     .join(register.parking_officers.select(F.col("id").alias("officer_id")), "officer_id",
                           "left_semi")
                     .select(F.lit("officer").alias("kind"), F.col("officer_id").cast("string").alias("parent_key"),
                             "references"))
    streets = (fines.groupBy("street_name").agg(F.count(F.lit(1)).alias("references"))
                    .join(register.street_names.where(F.col("street").isNotNull())
                          .select(F.col("street").alias("street_name")), "street_name", "left_semi")
                    .select(F.lit("street").alias("kind"), F.col("street_name").alias("parent_key"), "references"))
    zones = (register.ongoing_mobile_parking.groupBy("zone_id").agg(F.count(F.lit(1)).alias("references"))
             .join(register.zone_prices.select("zone_id"), "zone_id", "left_semi")
             .select(F.lit("zone").alias("kind"), F.col("zone_id").cast("string").alias("parent_key"), "references"))
    return officers.unionByName(streets).unionByName(zones).where(F.col("references") > 0)


def permit_renewals_due(register: Register, day: dt.date, days: int) -> DataFrame:
    """Permits ending from ``day`` to ``days`` days later, with the car owner's contacts.

    Only permits of registered cars whose owner exists are listed; days_left
    counts from ``day`` to the end day.
    """
    window_end = day + dt.timedelta(days=days)
    due = register.parking_permits.where((F.col("end_date") >= F.lit(day)) & (F.col("end_date") <= F.lit(window_end)))
    owners = register.owners.select(F.col("id").alias("owner_id"), "first_name", "last_name", "email", "phone")
    return (due.select(F.col("id").alias("permit_id"), "plate_number", "permit_type", "zone_id", "end_date")
               .join(register.car_data.select("plate_number", "owner_id"), "plate_number")
               .join(owners, "owner_id")
               .select("permit_id", "plate_number", "permit_type", "zone_id", "end_date", "owner_id", "first_name",
                       "last_name", "email", "phone",
                       F.datediff(F.col("end_date"), F.lit(day)).cast("long").alias("days_left")))


def receivables_by_day(fines: DataFrame) -> DataFrame:
    """Per day, the fines issued, settled, still open and overdue, and the amount open.

    Each fine becomes a few changes on the days it is issued, settled and overdue. They are
    summed per day before anything is ordered, so the running totals see one row per day.
    """
    issued = F.to_date("fine_date")
    paid = F.when(F.col("already_paid") == "YES", F.greatest(issued, F.coalesce(F.to_date("payment_date"), issued)))
    overdue = F.when(F.col("payment_deadline").isNotNull(), F.greatest(issued, F.date_add(F.to_date("payment_deadline"), 1)))
    amount = F.coalesce("surcharge_rate", F.lit(0.0)).cast("decimal(20,6)")
    none, one = F.lit(0), F.lit(1)
    zero = F.lit(0).cast("decimal(20,6)")

    def change(day: F.Column, issues: F.Column, settles: F.Column, owed: F.Column, late: F.Column) -> F.Column:
        return F.struct(day.alias("day"), issues.alias("issued"), settles.alias("settled"), owed.alias("owed"), late.alias("late"))

    was_late = overdue < paid
    changes = F.array(change(issued, one, none, amount, none), change(paid, none, one, -amount, F.when(was_late, -1).otherwise(0)),
                      change(F.when(was_late | paid.isNull(), overdue), none, none, zero, one))
    daily = (fines.where(F.col("fine_date").isNotNull()).select(F.inline(changes)).where(F.col("day").isNotNull())
                  .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("issued", "settled", "owed", "late")]))
    moved = daily.where("issued > 0 OR settled > 0")
    days = moved.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    w = Window.orderBy("day")
    filled = days.join(daily, "day", "left").fillna(0, ["issued", "settled", "late"])
    return filled.select("day", "issued", "settled", (F.sum("issued").over(w) - F.sum("settled").over(w)).alias("open_fines"),
                         F.coalesce(F.sum("owed").over(w), zero).cast("double").alias("open_amount"),
                         F.sum("late").over(w).alias("overdue_fines"))


def price_deletions(register: Register) -> DataFrame:
    """Per zone with a price or a street, whether its price can be deleted: not while stored sessions use the zone."""
    prices = register.zone_prices.select("zone_id").distinct().withColumn("_priced", F.lit(True))
    used = register.ongoing_mobile_parking.select("zone_id").distinct().withColumn("_used", F.lit(True))
    zones = prices.select("zone_id").union(register.street_names.select("zone_id")).where(F.col("zone_id").isNotNull()).distinct()
    outcome = F.when(F.col("_priced").isNull(), "unknown").when(F.col("_used"), "refused_in_use").otherwise("deleted")
    return zones.join(prices, "zone_id", "left").join(used, "zone_id", "left").select("zone_id", outcome.alias("outcome"))


def late_requests(feed: DataFrame, limits: list[int]) -> DataFrame:
    """How many requests of a feed a stream would lose at each lateness limit, in minutes; one row per limit.

    A request's delay is how far its time lies behind the latest time of all requests that arrived before it.
    """
    arrived = running_max_before(feed.select("request_id", "ts"), "request_id", "ts", None, "_before")
    delay = F.unix_seconds("_before") - F.unix_seconds("ts")
    counts = arrived.agg(F.count(F.lit(1)).alias("requests"), *[F.count_if(delay > 60 * m).alias(f"_{m}") for m in limits])
    rows = [F.struct(F.lit(m).alias("limit_minutes"), "requests", F.col(f"_{m}").alias("late_requests")) for m in limits]
    return counts.select(F.inline(F.array(*rows)))
