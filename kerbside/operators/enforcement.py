"""Officer checks: what a checked car holds for the street's zone, and verdicts.

Permits, stored sessions and replayed sessions are unioned into one table of
holdings, so each check needs a single shuffle join on (plate, zone); the
validity interval is a condition on top of the equi-keys, never a nested
loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.timecols import as_timestamp, event_day
from kerbside.operators.fines import repeat_fines
from kerbside.operators.lookups import with_zone
from kerbside.operators.sessions import replay_sessions
from kerbside.policy import DEFAULT_POLICY, Policy
from kerbside.sources.register import Register


def _permits(register: Register) -> DataFrame:
    p = register.parking_permits
    return p.select("plate_number", "zone_id", F.lit("permit").alias("kind"),
                    F.col("permit_type").alias("status"),
                    as_timestamp(F.col("start_date")).alias("start_date"),
                    as_timestamp(F.col("end_date")).alias("end_date"))


def _stored_sessions(register: Register) -> DataFrame:
    s = register.ongoing_mobile_parking
    return s.select("plate_number", "zone_id", F.lit("session").alias("kind"),
                    F.col("permit_type").alias("status"), "start_date", "end_date")


def _valid_at(ts: Column) -> Column:
    """A permit holds on every UTC day from start to end; a session from start to end second."""
    permit_ok = (event_day(ts) >= F.to_date(F.col("start_date"))) & (event_day(ts) <= F.to_date(F.col("end_date")))
    session_ok = (ts >= F.col("start_date")) & (ts <= F.col("end_date"))
    return F.coalesce(F.when(F.col("kind") == "permit", permit_ok).otherwise(session_ok), F.lit(False))


def check_authorization(checks: DataFrame, register: Register) -> DataFrame:
    """All permits and stored sessions of the checked plate in the street's zone, valid or not.

    Identical rows of one check collapse (a distinct union), as in the
    officer's lookup.
    """
    zoned = (with_zone(checks.select("request_id", "plate_number", "street"), register)
             .where(F.col("zone_id").isNotNull() & F.col("plate_number").isNotNull())
             .select("request_id", "plate_number", "zone_id"))
    holdings = _permits(register).unionByName(_stored_sessions(register)).drop("kind")
    return (zoned.join(holdings, ["plate_number", "zone_id"], "inner")
                 .select("request_id", "plate_number", "status", "zone_id", "start_date", "end_date")
                 .distinct())


def holdings_with_history(register: Register, log: DataFrame | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Permits, stored sessions and (when a feed is given) replayed sessions."""
    parts = _permits(register).unionByName(_stored_sessions(register))
    if log is not None:
        replayed = replay_sessions(log, register, policy).select(
            "plate_number", "zone_id", F.lit("session").alias("kind"), F.lit(policy.mobile_label).alias("status"),
            F.col("start_ts").alias("start_date"), F.col("end_ts").alias("end_date"))
        parts = parts.unionByName(replayed)
    return parts


def _zoned_checks(checks: DataFrame, register: Register) -> DataFrame:
    return with_zone(checks, register)


def _with_session(requests: DataFrame, holdings: DataFrame, ts_col: str) -> DataFrame:
    """The requests with their UTC ``day`` and ``has_session``: whether a session of the same car and zone covers them.

    With the requests of the same car, zone and day in order of time, a request is covered if the latest end of all
    sessions begun so far is not over yet. The work is linear however many sessions and requests a car has, and spread
    by day. The result stays dealt out by plate and day, so a join on these needs no further shuffle.
    """
    days = F.explode(F.sequence(event_day(F.col("start_date")), event_day(F.col("end_date"))))
    sessions = holdings.where("kind = 'session' AND start_date <= end_date").select(
        "plate_number", "zone_id", days.alias("day"), F.col("start_date").alias(ts_col), F.col("end_date").alias("_until"))
    so_far = (Window.partitionBy("plate_number", "day", "zone_id").orderBy(ts_col, F.col("_until").desc_nulls_last())
                    .rowsBetween(Window.unboundedPreceding, 0))
    return (requests.withColumn("day", event_day(F.col(ts_col))).unionByName(sessions, allowMissingColumns=True)
                    .repartition("plate_number", "day").withColumn("_last_end", F.max("_until").over(so_far))
                    .where("_until IS NULL")
                    .withColumn("has_session", F.coalesce(F.col("_last_end") >= F.col(ts_col), F.lit(False)))
                    .drop("_until", "_last_end"))


def valid_holding_flags(requests: DataFrame, holdings: DataFrame, ts_col: str = "ts", every: bool = False) -> DataFrame:
    """Per request_id: has_permit and has_session valid at the request's time.

    Requests without either are left out, unless ``every`` is set: then each request with a plate and a zone comes back
    with all its columns, its UTC ``day`` and the flags, so that nothing has to be joined back to it. Sessions are then
    looked up only for the requests that no permit covers.
    """
    req = requests.where(F.col("plate_number").isNotNull() & F.col("zone_id").isNotNull())
    if not every:
        req = req.select("request_id", "plate_number", "zone_id", ts_col)
    p = holdings.where("kind = 'permit'").select(F.col("plate_number").alias("_p"), F.col("zone_id").alias("_z"), "kind",
                                                 "start_date", "end_date")
    cond = (req["plate_number"] == p["_p"]) & (req["zone_id"] == p["_z"]) & _valid_at(req[ts_col])
    permitted = req.join(p, cond, "left_semi")
    if every:
        held = permitted.withColumns({"day": event_day(F.col(ts_col)), "has_session": F.lit(False), "has_permit": F.lit(True)})
        return held.unionByName(_with_session(req.join(p, cond, "left_anti"), holdings, ts_col).withColumn("has_permit", F.lit(False)))
    parked = _with_session(req, holdings, ts_col).where("has_session").select("request_id", F.lit(False), F.lit(True))
    return (permitted.select("request_id", F.lit(True).alias("permit"), F.lit(False).alias("session")).union(parked)
                     .groupBy("request_id").agg(F.max("permit").alias("has_permit"), F.max("session").alias("has_session")))


def authorization_verdict(checks: DataFrame, register: Register, log: DataFrame | None,
                          policy: Policy = DEFAULT_POLICY, columns: tuple[str, ...] = ()) -> DataFrame:
    """One verdict per check at its own time: permit, mobile, none or unknown_street.

    ``columns`` names what else to return of ts, plate_number and street.
    """
    zoned = _zoned_checks(checks.select("request_id", "ts", "plate_number", "street"), register)
    known = F.col("zone_id").isNotNull() & F.col("plate_number").isNotNull()
    judged = valid_holding_flags(zoned.where(known), holdings_with_history(register, log, policy), every=True)
    verdict = F.when(F.col("has_permit"), "permit").when(F.col("has_session"), "mobile").otherwise("none")
    return (judged.withColumn("verdict", verdict).select("request_id", "zone_id", "verdict", *columns)
                  .unionByName(zoned.where(~known).withColumn("verdict", F.lit("unknown_street"))
                                    .select("request_id", "zone_id", "verdict", *columns)))


def fine_candidates(checks: DataFrame, register: Register, log: DataFrame | None, issues: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Checks that found nothing valid and whose plate has no fine yet that UTC day.

    A stored fine of the plate that day, or an issue request of the plate that
    day at or before the check, rules the check out. Both are reduced to one
    row per (plate, day) before the join: the instant from which the plate
    counts as fined, which for a stored fine is the start of the day.
    """
    zoned = _zoned_checks(checks.select("request_id", "ts", "officer_id", "plate_number", "street"), register)
    judged = valid_holding_flags(zoned, holdings_with_history(register, log, policy), every=True)
    open_checks = judged.where(~F.col("has_permit") & ~F.col("has_session"))
    stored = register.issued_fines.select("plate_number", event_day(F.col("fine_date")).alias("day"))
    requested = issues.select("plate_number", event_day(F.col("ts")).alias("day"), F.col("ts").alias("_fined_from"))
    first_fine = (stored.withColumn("_fined_from", as_timestamp(F.col("day"))).unionByName(requested)
                        .where(F.col("plate_number").isNotNull() & F.col("day").isNotNull())
                        .groupBy("plate_number", "day").agg(F.min("_fined_from").alias("_fined_from")))
    fined = [open_checks[c] == first_fine[c] for c in ("plate_number", "day")] + [F.col("_fined_from") <= F.col("ts")]
    out = open_checks.join(first_fine, fined, "left_anti")
    return out.select("request_id", "officer_id", "plate_number", "street", "zone_id")


def covered_fines(register: Register) -> DataFrame:
    """Stored fines issued while the car held a valid permit or stored session in the zone."""
    fines = (with_zone(register.issued_fines.select("id", "plate_number", "fine_date", "street_name"),
                       register, "street_name")
             .where(F.col("zone_id").isNotNull() & F.col("fine_date").isNotNull())
             .withColumnRenamed("id", "request_id"))
    flags = valid_holding_flags(fines, holdings_with_history(register, None), "fine_date")
    return flags.select(F.col("request_id").alias("id"),
                        F.when(F.col("has_permit"), "permit").otherwise("session").alias("cover"))


def unwarranted_fine_audit(register: Register) -> DataFrame:
    """Fines that are a repeat the same day, covered by a permit or session, or both."""
    repeats = repeat_fines(register.issued_fines).select("id", F.lit(True).alias("_repeat"))
    covered = covered_fines(register).select("id", F.lit(True).alias("_covered"))
    flagged = (register.issued_fines.where(F.col("fine_date").isNotNull()).select("id", "surcharge_rate")
               .join(repeats, "id", "left").join(covered, "id", "left")
               .where(F.col("_repeat").isNotNull() | F.col("_covered").isNotNull()))
    reason = (F.when(F.col("_repeat").isNotNull() & F.col("_covered").isNotNull(), "repeat_and_covered")
               .when(F.col("_repeat").isNotNull(), "repeat").otherwise("covered"))
    return flagged.select("id", reason.alias("reason"), "surcharge_rate")


def sessions_for_plates(checks: DataFrame, sessions: DataFrame) -> DataFrame:
    """For each check, every stored session of its plate, in any zone, ended or not."""
    req = checks.where(F.col("plate_number").isNotNull()).select("request_id", "plate_number")
    return (req.join(sessions.select("id", "plate_number", "zone_id", "start_date", "end_date"), "plate_number")
               .select("request_id", "id", "zone_id", "start_date", "end_date"))


def officer_daily_workload(checks: DataFrame, issues: DataFrame, register: Register, log: DataFrame | None,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per officer (as stored) and UTC day: checks made, checks that found nothing
    valid (verdict 'none') and fine issue requests sent.

    The three counts are aggregated separately per (officer, day), then combined
    by a union and one more aggregate rather than by outer joins.
    """
    verdicts = authorization_verdict(checks, register, log, policy).select("request_id", "verdict")
    checked = (checks.select("request_id", "officer_id", event_day(F.col("ts")).alias("day"))
               .join(verdicts, "request_id", "left")
               .groupBy("officer_id", "day")
               .agg(F.count(F.lit(1)).alias("checks"),
                    F.sum((F.col("verdict") == "none").cast("long")).alias("_uncovered")))
    sent = (issues.groupBy("officer_id", event_day(F.col("ts")).alias("day"))
                  .agg(F.count(F.lit(1)).alias("fine_requests")))
    z = F.lit(0).cast("long")
    parts = checked.select("officer_id", "day", "checks", "_uncovered", z.alias("fine_requests")) \
        .unionByName(sent.select("officer_id", "day", z.alias("checks"), z.alias("_uncovered"),
                                 "fine_requests"))
    return (parts.groupBy("officer_id", "day")
                 .agg(F.sum("checks").cast("long").alias("checks"),
                      F.sum("fine_requests").cast("long").alias("fine_requests"),
                      F.sum("_uncovered").cast("long").alias("checks_without_cover")))
