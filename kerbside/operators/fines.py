"""Fines: issuing, paying, listing and the double-charge audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.timecols import event_day, in_range, midnight_of, plus_days
from kerbside.operators.ids import dense_ids, max_value
from kerbside.operators.lookups import with_zone_price
from kerbside.policy import DEFAULT_POLICY, Policy
from kerbside.sources.register import Register

FINE_COLUMNS = ["id", "officer_id", "plate_number", "fine_date", "street_name", "payment_deadline",
                "already_paid", "payment_date", "surcharge_rate"]


def classify_issues(issues: DataFrame, register: Register) -> DataFrame:
    """Issue requests with zone, price and the first failing check.

    reason: 'missing_field' (NULL officer, plate or street), 'unknown_officer',
    'unknown_street'; NULL when accepted. An unpriced zone is accepted with a
    NULL amount, unlike a session start.
    """
    officers = register.parking_officers.select(F.col("id").alias("officer_id"),
                                                         F.lit(True).alias("_known_officer"))
    req = issues.select("request_id", "ts", "officer_id", "plate_number", "street_name")
    known = req.join(officers, "officer_id", "left")
    priced = with_zone_price(known, register, "street_name")
    reason = (F.when(F.col("officer_id").isNull() | F.col("plate_number").isNull() | F.col("street_name").isNull(),
                     "missing_field")
               .when(F.col("_known_officer").isNull(), "unknown_officer")
               .when(F.col("zone_id").isNull(), "unknown_street"))
    return priced.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_known_officer")


def fine_columns(policy: Policy, id_col: str = "id") -> list:
    """The columns a new fine gets: dated at its request, due later, unpaid, priced."""
    return [F.col(id_col).alias("id"), F.col("officer_id"), F.col("plate_number"), F.col("ts").alias("fine_date"),
            F.col("street_name"), plus_days(F.col("ts"), policy.deadline_days).alias("payment_deadline"),
            F.lit("NO").alias("already_paid"), F.lit(None).cast("timestamp").alias("payment_date"),
            (F.col("parking_price") * F.lit(policy.fine_multiplier)).alias("surcharge_rate")]


def issue_fines(issues: DataFrame, register: Register, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per issue request: accepted, reason and the new fine's columns (NULL when rejected).

    Accepted fines get ids after the stored maximum, in (ts, request_id) order.
    """
    classified = classify_issues(issues, register)
    numbered = dense_ids(classified.where("accepted").select("request_id", "ts"), ["ts", "request_id"],
                         max_value(register.issued_fines, "id"), "id")
    out = (classified.join(numbered.select("request_id", "id"), "request_id", "left")
                     .select("request_id", "accepted", "reason", *fine_columns(policy)))
    return out.select("request_id", "accepted", "reason",
                      *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in FINE_COLUMNS])


def new_fines(issued: DataFrame) -> DataFrame:
    return issued.where("accepted").select(*FINE_COLUMNS)


def match_payments(payments: DataFrame, fines: DataFrame) -> DataFrame:
    """Payments that name both a fine's id and its plate, with the fine's id."""
    f = fines.select(F.col("id").alias("fine_id"), "plate_number")
    return payments.select("request_id", "ts", "fine_id", "plate_number").join(f, ["fine_id", "plate_number"], "left_semi")


def pay_fines(payments: DataFrame, fines: DataFrame) -> DataFrame:
    """Per paid fine: already_paid 'YES', the latest matching payment's time, counts.

    Payments are aggregated per fine id first, so the join with the fines
    table carries one row per paid fine.
    """
    matched = match_payments(payments, fines)
    per_fine = matched.groupBy("fine_id").agg(F.max("ts").alias("payment_date"),
                                              F.count(F.lit(1)).alias("payments"))
    return (fines.select("id", F.col("already_paid").alias("was_paid"))
                 .join(per_fine.withColumnRenamed("fine_id", "id"), "id", "inner")
                 .select("id", F.lit("YES").alias("already_paid"), "payment_date", "payments", "was_paid"))


def unmatched_payments(payments: DataFrame, fines: DataFrame) -> DataFrame:
    f = fines.select(F.col("id").alias("fine_id"), "plate_number")
    return payments.join(f, ["fine_id", "plate_number"], "left_anti")


def apply_payments(fines: DataFrame, paid: DataFrame) -> DataFrame:
    """The fines table with payments applied (latest payment sets the date)."""
    p = paid.select("id", F.col("payment_date").alias("_paid_at"))
    out = fines.join(p, "id", "left")
    hit = F.col("_paid_at").isNotNull()
    return out.select(*[F.when(hit, F.lit("YES")).otherwise(F.col("already_paid")).alias("already_paid")
                        if c == "already_paid" else
                        F.when(hit, F.col("_paid_at")).otherwise(F.col("payment_date")).alias("payment_date")
                        if c == "payment_date" else F.col(c) for c in FINE_COLUMNS])


def fines_today(issues: DataFrame, fines: DataFrame) -> DataFrame:
    """For each issue request, the plate's fines that UTC day already stored or requested earlier.

    Stored fines are counted per (plate, day) before the join; earlier requests
    are the request's position among that plate's requests of the day.
    """
    req = (issues.where(F.col("plate_number").isNotNull())
                 .select("request_id", "ts", "plate_number", event_day(F.col("ts")).alias("fine_day")))
    stored = (fines.where(F.col("fine_date").isNotNull())
                   .groupBy("plate_number", event_day(F.col("fine_date")).alias("fine_day"))
                   .agg(F.count(F.lit(1)).alias("_stored")))
    w = Window.partitionBy("plate_number", "fine_day").orderBy("ts", "request_id")
    earlier = F.row_number().over(w) - 1
    return (req.withColumn("_earlier", earlier)
               .join(stored, ["plate_number", "fine_day"], "left")
               .select("request_id", "plate_number", "fine_day",
                       (F.col("_earlier") + F.coalesce(F.col("_stored"), F.lit(0))).cast("long").alias("prior_fines")))


def overdue_fines(fines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Unpaid fines due before the reporting day's midnight (due this morning is not overdue)."""
    return fines.where((F.col("already_paid") == "NO") & (F.col("payment_deadline") < F.lit(midnight_of(as_of))))


def fines_between(fines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fines issued from the start day's midnight up to, not including, the end day's."""
    lo = dt.datetime(start.year, start.month, start.day)
    hi = dt.datetime(end.year, end.month, end.day)
    return fines.where(in_range(F.col("fine_date"), lo, hi))


def fines_by_officer(fines: DataFrame, register: Register) -> DataFrame:
    officers = register.parking_officers.select(F.col("id").alias("officer_id"))
    return fines.join(officers, "officer_id", "left_semi").select("officer_id", "id", "fine_date")


def unpaid_fines(fines: DataFrame) -> DataFrame:
    return fines.where(F.col("already_paid") == "NO")


def repeat_fines(fines: DataFrame) -> DataFrame:
    """Every fine after the first of its plate and UTC day, with the first one's id.

    The first fine per (plate, day) is a min aggregate (combined map-side), and
    the join back is on (plate, day), so no group is sorted in one task.
    """
    dated = (fines.where(F.col("fine_date").isNotNull())
                  .select("id", "plate_number", "fine_date", event_day(F.col("fine_date")).alias("fine_day")))
    first = (dated.groupBy("plate_number", "fine_day")
                  .agg(F.min(F.struct("fine_date", "id")).alias("_first")))
    return (dated.join(first, ["plate_number", "fine_day"])
                 .where(F.col("_first.id") != F.col("id"))
                 .select("id", "plate_number", "fine_day", F.col("_first.id").alias("first_fine_id")))


def top_fined_plates(fines: DataFrame, n: int = 100) -> DataFrame:
    """The n plates with the most fines; ties by plate text (code point order).

    The per-plate counts are aggregated map-side; ``orderBy().limit()`` keeps
    n rows per task before the final merge, and only those n rows are ranked.
    """
    counts = fines.groupBy("plate_number").agg(F.count(F.lit(1)).alias("fines"))
    top = counts.orderBy(F.col("fines").desc(), F.col("plate_number").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("fines").desc(),
                                                                       F.col("plate_number").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "plate_number", "fines")
