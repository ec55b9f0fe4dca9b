"""Mobile parking sessions: starts, stops, purges and replayed history.

A start is priced by its street's zone and lasts a fixed number of hours.
The stored table keeps sessions until a stop or a purge removes them; the
replayed history (``replay_sessions``) keeps every accepted start with the
time it really ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.timecols import as_timestamp, event_day, plus_hours
from kerbside.operators.ids import dense_ids, max_value
from kerbside.operators.lookups import with_zone_price
from kerbside.policy import DEFAULT_POLICY, Policy
from kerbside.sources.register import Register

SESSION_COLUMNS = ["id", "plate_number", "permit_type", "zone_id", "hourly_price", "start_date", "end_date"]


def classify_starts(log: DataFrame, register: Register) -> DataFrame:
    """Distinct start requests with zone, price and the first failing check.

    reason: 'missing_field' (NULL plate or street), 'unknown_street',
    'unpriced_zone'; NULL when the start is accepted.
    """
    starts = log.where(F.col("kind") == "start").select("request_id", "ts", "plate_number", "street")
    priced = with_zone_price(starts, register, "street")
    reason = (F.when(F.col("plate_number").isNull() | F.col("street").isNull(), "missing_field")
               .when(F.col("zone_id").isNull(), "unknown_street")
               .when(F.col("parking_price").isNull(), "unpriced_zone"))
    return priced.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def stop_requests(log: DataFrame) -> DataFrame:
    return (log.where((F.col("kind") == "stop") & F.col("plate_number").isNotNull())
               .select("request_id", "ts", "plate_number"))


def replay_sessions(log: DataFrame, register: Register, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per accepted start, ended by the plate's next stop or by expiry.

    Only a stop before expiry matters, so each start needs the stops of its
    plate within the following session length. Time is cut into buckets of
    one session length; a start looks at the stops of its own bucket and the
    next, so each stop is copied into its own and the previous bucket. The
    window then runs per (plate, bucket), which bounds a busy plate's work by
    its activity within two session lengths. Ordered latest first, a running
    minimum over the rows before the current one is the first later stop.
    """
    span = policy.session_hours * 3600
    starts = (classify_starts(log, register).where("accepted")
              .select("request_id", "ts", "plate_number", "zone_id", F.col("parking_price").alias("hourly_price")))
    stops = stop_requests(log)
    bucket = F.floor(F.unix_seconds(F.col("ts")) / span)
    start_rows = starts.withColumn("_b", bucket).withColumn("_stop", F.lit(False))
    stop_rows = (stops.withColumn("_b", F.explode(F.array(bucket, bucket - 1)))
                      .withColumn("_stop", F.lit(True))
                      .withColumn("zone_id", F.lit(None).cast("long"))
                      .withColumn("hourly_price", F.lit(None).cast("double")))
    events = start_rows.unionByName(stop_rows)
    later = (Window.partitionBy("plate_number", "_b")
                   .orderBy(F.col("ts").desc(), F.col("request_id").desc())
                   .rowsBetween(Window.unboundedPreceding, -1))
    next_stop = F.min(F.when(F.col("_stop"), F.col("ts"))).over(later)
    expiry = plus_hours(F.col("ts"), policy.session_hours)
    replayed = (events.withColumn("_next_stop", next_stop).where(~F.col("_stop"))
                      .withColumn("_stopped", F.col("_next_stop").isNotNull() & (F.col("_next_stop") < expiry)))
    return replayed.select(
        "request_id", "plate_number", "zone_id", "hourly_price",
        F.col("ts").alias("start_ts"),
        F.when(F.col("_stopped"), F.col("_next_stop")).otherwise(expiry).alias("end_ts"),
        F.when(F.col("_stopped"), F.lit("stopped")).otherwise(F.lit("expired")).alias("end_reason"))


def start_sessions(log: DataFrame, register: Register, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per start: accepted, reason and the new session's columns.

    Accepted sessions get ids after the stored maximum, in (ts, request_id) order.
    """
    starts = classify_starts(log, register)
    accepted = starts.where("accepted").select("request_id", "ts")
    numbered = dense_ids(accepted, ["ts", "request_id"], max_value(register.ongoing_mobile_parking, "id"), "id")
    out = starts.join(numbered.select("request_id", "id"), "request_id", "left")
    on = F.col("accepted")
    return out.select(
        "request_id", "accepted", "reason", "id",
        F.when(on, F.col("plate_number")).alias("plate_number"),
        F.when(on, F.lit(policy.mobile_label)).alias("permit_type"),
        F.when(on, F.col("zone_id")).alias("zone_id"),
        F.when(on, F.col("parking_price")).alias("hourly_price"),
        F.when(on, F.col("ts")).alias("start_date"),
        F.when(on, plus_hours(F.col("ts"), policy.session_hours)).alias("end_date"))


def sessions_after_starts(register: Register, started: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stored sessions plus accepted starts, then purged at the latest accepted start."""
    new = started.where("accepted").select(*SESSION_COLUMNS)
    table = register.ongoing_mobile_parking.select(*SESSION_COLUMNS).unionByName(new)
    latest = started.where("accepted").agg(F.max("start_date")).first()[0]
    if policy.purge_on_start and latest is not None:
        table = purge_expired(table, latest)
    return table


def stop_sessions(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Stored sessions deleted by a stop of their plate, whatever their zone."""
    plates = stop_requests(log).select("plate_number").distinct()
    return sessions.join(plates, "plate_number", "left_semi")


def purge_expired(sessions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sessions kept at ``as_of``: ended at or after it, or without an end."""
    return sessions.where(F.col("end_date").isNull() | (F.col("end_date") >= F.lit(as_of)))


def apply_session_log(log: DataFrame, register: Register, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The stored sessions after replaying the whole feed in (ts, request_id) order.

    Applying starts, purges and stops one by one reduces to three facts per
    session: a stop of its plate that comes after its creation removes it; so
    does the purge of any later accepted start with ts after its end. Since
    requests are in ts order, the purge that matters is the latest accepted
    start's. So the final table is a filter, with no sequential loop.
    """
    started = start_sessions(log, register, policy)
    new = started.where("accepted").select(*SESSION_COLUMNS, "request_id", F.col("start_date").alias("ts"))
    stored = (register.ongoing_mobile_parking.select(*SESSION_COLUMNS)
              .withColumn("request_id", F.lit(None).cast("long"))
              .withColumn("ts", F.lit(None).cast("timestamp")))
    table = stored.unionByName(new)
    last_stop = (stop_requests(log).groupBy("plate_number")
                 .agg(F.max(F.struct("ts", "request_id")).alias("_last_stop")))
    created = F.struct(F.col("ts"), F.col("request_id"))
    table = (table.join(last_stop, "plate_number", "left")
                  .where(F.col("_last_stop").isNull()
                         | (F.col("request_id").isNotNull() & (F.col("_last_stop") < created))))
    latest = started.where("accepted").agg(F.max("start_date")).first()[0]
    if policy.purge_on_start and latest is not None:
        table = purge_expired(table, latest)
    return table.select(*SESSION_COLUMNS, "request_id")


def zone_occupancy_by_hour(history: DataFrame) -> DataFrame:
    """Open sessions and distinct plates per zone and UTC hour.

    A session of at most a few hours touches a handful of hours, so exploding
    it over them multiplies rows by a small constant before the aggregation.
    """
    hours = F.explode(F.sequence(F.date_trunc("hour", F.col("start_ts")), F.date_trunc("hour", F.col("end_ts")),
                                 F.expr("INTERVAL 1 HOUR")))
    open_hours = (history.select("zone_id", "plate_number", "start_ts", "end_ts", hours.alias("hour_start"))
                         .where((F.col("start_ts") < F.col("hour_start") + F.expr("INTERVAL 1 HOUR"))
                                & (F.col("end_ts") > F.col("hour_start"))))
    return (open_hours.groupBy("zone_id", "hour_start")
                      .agg(F.count(F.lit(1)).alias("open_sessions"),
                           F.countDistinct("plate_number").alias("distinct_plates")))


def continuous_parking_spans(history: DataFrame) -> DataFrame:
    """Chains of back-to-back sessions of one plate in one zone (two or more)."""
    order = Window.partitionBy("plate_number", "zone_id").orderBy("start_ts", "request_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = history.withColumn("_reach", F.max("end_ts").over(before)) \
        .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("start_ts") > F.col("_reach")), 1).otherwise(0))
    spans = flagged.withColumn("_span", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (spans.groupBy("plate_number", "zone_id", "_span")
                 .agg(F.min("start_ts").alias("span_start"), F.max("end_ts").alias("span_end"),
                      F.count(F.lit(1)).alias("sessions"))
                 .where(F.col("sessions") >= 2)
                 .drop("_span"))


def double_paid_parking(history: DataFrame, permits: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sessions partly or wholly covered by a permit or an earlier session of the same plate and zone, with the seconds covered.

    An earlier session that covers any of a session covers it from its start on, so the latest end so far tells how long.
    Only sessions begun within one session length before can reach a session: each is copied into its own bucket
    of that length and the next, and the window runs within a bucket. Permits change at midnight only, so each
    session is cut at midnight and a piece is covered as a whole or not at all.
    """
    bucket = F.floor(F.unix_seconds(F.col("start_ts")) / (policy.session_hours * 3600))
    copies = (history.select("request_id", "plate_number", "zone_id", "start_ts", "end_ts", bucket.alias("_own"))
                     .withColumn("_bucket", F.explode(F.array(F.col("_own"), F.col("_own") + 1))))
    earlier = (Window.partitionBy("plate_number", "zone_id", "_bucket").orderBy("start_ts", "request_id")
                     .rowsBetween(Window.unboundedPreceding, -1))
    sessions = (copies.withColumn("_reach", F.greatest("start_ts", F.least("end_ts", F.coalesce(F.max("end_ts").over(earlier), "start_ts"))))
                      .where(F.col("_bucket") == F.col("_own")).where(F.col("end_ts") > F.col("start_ts")))
    last_second = F.col("end_ts") - F.expr("INTERVAL 1 SECOND")
    pieces = (sessions.withColumn("_day", F.explode(F.sequence(event_day(F.col("start_ts")), event_day(last_second))))
                      .withColumn("_from", F.greatest("start_ts", as_timestamp(F.col("_day"))))
                      .withColumn("_to", F.least("end_ts", as_timestamp(F.date_add("_day", 1)))))
    valid = permits.select(F.col("plate_number").alias("_plate"), F.col("zone_id").alias("_zone"), "start_date", "end_date")
    held = pieces.join(valid, (F.col("plate_number") == F.col("_plate")) & (F.col("zone_id") == F.col("_zone"))
                       & F.col("_day").between(F.col("start_date"), F.col("end_date")), "left")
    session = ["request_id", "plate_number", "zone_id", "start_ts", "end_ts"]
    by_piece = held.groupBy(*session, "_reach", "_from", "_to").agg((F.count("_plate") > 0).alias("_permit"))

    def seconds(to: str) -> F.Column:
        return F.greatest(F.unix_seconds(F.least("_to", to)) - F.unix_seconds("_from"), F.lit(0))

    by_permit = F.when(F.col("_permit"), seconds("_to")).otherwise(0)
    by_session = seconds("_reach")
    return by_piece.groupBy(*session).agg(
        F.sum(by_permit).alias("permit_seconds"), F.sum(by_session).alias("session_seconds"),
        F.sum(F.greatest(by_permit, by_session)).alias("double_seconds")).where("double_seconds > 0")
