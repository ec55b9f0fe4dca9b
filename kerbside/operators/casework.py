"""Desk work on the register: case files, address checks, stray payments and misspelt streets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.texts import spelling_key
from kerbside.functions.timecols import event_day
from kerbside.sources.register import Register


def owner_case_files(register: Register) -> DataFrame:
    """One row per owner, with sorted lists of their cars and those cars' permits, sessions and fines."""
    cars = register.car_data.where(F.col("owner_id").isNotNull())
    plates = cars.select("owner_id", "plate_number").distinct()

    def listed(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
        return rows.groupBy("owner_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))

    files = register.owners.withColumnRenamed("id", "owner_id")
    lists = [listed(cars, "cars", ["plate_number", "manufacturer", "weight"])]
    for name, table, columns in (
            ("permits", register.parking_permits, ["id", "plate_number", "permit_type", "zone_id", "start_date", "end_date"]),
            ("sessions", register.ongoing_mobile_parking,
             ["id", "plate_number", "zone_id", "hourly_price", "start_date", "end_date"]),
            ("fines", register.issued_fines, ["id", "plate_number", "fine_date", "street_name", "payment_deadline",
                                              "already_paid", "payment_date", "surcharge_rate"])):
        lists.append(listed(table.select(*columns).join(plates, "plate_number"), name, columns))
    for part in lists:
        name = part.columns[-1]
        empty = F.array().cast(part.schema[name].dataType)
        files = files.join(part, "owner_id", "left").withColumn(name, F.coalesce(F.col(name), empty))
    return files


def permit_residency_audit(register: Register) -> DataFrame:
    """Residents' permits without a known holder, with a holder outside the district or for another zone than the holder's.

    Should a plate be registered several times, the lowest known owner id counts.
    """
    permits = register.parking_permits.where(F.col("permit_type") == "residental") \
        .select(F.col("id").alias("permit_id"), "plate_number", "zone_id")
    owners = register.owners.select(F.col("id").alias("owner_id"), "street")
    holders = (register.car_data.select("plate_number", "owner_id").join(owners, "owner_id")
               .groupBy("plate_number").agg(F.min(F.struct("owner_id", "street")).alias("_holder")))
    homes = (register.street_names.where(F.col("street").isNotNull() & F.col("zone_id").isNotNull())
             .groupBy(spelling_key(F.col("street")).alias("_street")).agg(F.collect_set("zone_id").alias("_zones")))
    held = permits.join(holders, "plate_number", "left").select(
        "permit_id", "plate_number", F.col("_holder.owner_id").alias("owner_id"), "zone_id",
        spelling_key(F.col("_holder.street")).alias("_street")).join(homes, "_street", "left")
    at_home = F.coalesce(F.array_contains("_zones", F.col("zone_id")), F.lit(False))
    finding = (F.when(F.col("owner_id").isNull(), "no_holder").when(F.col("_zones").isNull(), "outside_district")
                .when(~at_home, "other_zone"))
    return held.withColumn("finding", finding).where(F.col("finding").isNotNull()) \
        .select("permit_id", "plate_number", "owner_id", "zone_id", "finding")


def reconcile_payments(payments: DataFrame, fines: DataFrame) -> DataFrame:
    """The open fines that each payment without a matching fine may be meant for: by its fine id or by its plate.

    A payment without candidates has one row with NULLs. Nothing is marked as paid.
    """
    paid = payments.select("request_id", "fine_id", "plate_number")
    stored = fines.select(F.col("id").alias("fine_id"), "plate_number", "already_paid", "surcharge_rate")
    both = ["fine_id", "plate_number"]
    stray = paid.join(stored.select(*both), both, "left_anti")
    open_fines = stored.where(F.col("already_paid") == "NO").join(paid.select(*both), both, "left_anti")
    by_id = stray.drop("plate_number").join(open_fines, "fine_id").withColumn("basis", F.lit("fine_id"))
    by_plate = stray.drop("fine_id").join(open_fines, "plate_number").withColumn("basis", F.lit("plate"))
    found = reduce(DataFrame.unionByName, [x.select("request_id", "fine_id", "basis", "surcharge_rate")
                                           for x in (by_id, by_plate)])
    return stray.select("request_id").join(found, "request_id", "left")


def outcomes_by_zone_day(verdicts: DataFrame, issues: DataFrame) -> DataFrame:
    """Per zone and UTC day: checks, those that found nothing valid, and how many of either kind a fine followed.

    ``verdicts`` has one row per check with its zone_id, verdict, ts, plate_number and street. A check is
    followed by a fine if one was requested later that day for the same plate and street, so only the last
    request of a plate, street and day is joined.
    """
    last = (issues.groupBy("plate_number", F.col("street_name").alias("street"), event_day(F.col("ts")).alias("check_day"))
                  .agg(F.max("ts").alias("_last")))
    judged = (verdicts.where(F.col("verdict") != "unknown_street").withColumn("check_day", event_day(F.col("ts")))
                    .join(last, ["plate_number", "street", "check_day"], "left"))
    fined = F.coalesce(F.col("_last") >= F.col("ts"), F.lit(False))
    none = F.col("verdict") == "none"
    return judged.groupBy("zone_id", "check_day").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(none).alias("unauthorized"),
        F.count_if(none & fined).alias("unauthorized_fined"), F.count_if(~none & fined).alias("authorized_fined"))


def street_repairs(rows: DataFrame, column: str, streets: DataFrame) -> DataFrame:
    """Per unknown street text: affected_rows, and the one registered street it means, if any, with its zone.

    Rows repeated with the same request_id count once, where there is such a column.
    """
    known = streets.where(F.col("street").isNotNull())
    texts = rows.where(F.col(column).isNotNull())
    texts = texts.select("request_id", column).distinct() if "request_id" in rows.columns else texts.select(column)
    unknown = (texts.groupBy(F.col(column).alias("street_text")).agg(F.count(F.lit(1)).alias("affected_rows"))
                    .join(known.select(F.col("street").alias("street_text")), "street_text", "left_anti"))
    meant = (known.groupBy(spelling_key(F.col("street")).alias("_key"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("street").alias("street"), F.min("zone_id").alias("zone_id"))
                  .where("_n = 1").drop("_n"))
    return unknown.withColumn("_key", spelling_key(F.col("street_text"))).join(meant, "_key", "left").drop("_key")


def with_repairs(rows: DataFrame, column: str, repairs: DataFrame) -> DataFrame:
    """The rows with each repaired street text replaced by the registered spelling."""
    fixed = repairs.where(F.col("street").isNotNull()).select(F.col("street_text").alias(column), F.col("street").alias("_fixed"))
    return rows.join(fixed, column, "left").withColumn(column, F.coalesce("_fixed", column)).select(*rows.columns)


def fine_evidence_files(fines: DataFrame, checks: DataFrame, sessions: DataFrame, register: Register) -> DataFrame:
    """One row per new fine with all that is on record for its plate on its UTC day, in any zone, before or after it.

    ``fines`` has request_id, plate_number, street_name, zone_id and fine_date; ``sessions`` is the replayed history.
    Records are listed once per plate and day, however many fines the plate got that day.
    """
    fines = fines.withColumn("day", event_day(F.col("fine_date")))
    days = fines.select("plate_number", "day").distinct()
    stored = register.ongoing_mobile_parking.select("plate_number", F.col("start_date").alias("start_ts"),
                                                    F.col("end_date").alias("end_ts"), "zone_id")
    parked = stored.unionByName(sessions.select(*stored.columns)).where(
        event_day(F.col("start_ts")) <= event_day(F.col("end_ts")))
    permits = register.parking_permits.join(days, "plate_number").where(F.col("day").between(F.col("start_date"), F.col("end_date")))
    on_days = F.explode(F.sequence(event_day(F.col("start_ts")), event_day(F.col("end_ts"))))
    kinds = [("checks", checks.withColumn("day", event_day(F.col("ts"))), F.struct("request_id", "ts", "officer_id", "street")),
             ("permits", permits, F.struct("id", "permit_type", "zone_id", "start_date", "end_date")),
             ("sessions", parked.withColumn("day", on_days), F.struct("start_ts", "end_ts", "zone_id")),
             ("stored_fines", register.issued_fines.withColumn("day", event_day(F.col("fine_date"))), F.col("id")),
             ("other_fines", fines, F.col("request_id"))]
    files = fines
    for name, rows, entry in kinds:
        listed = (rows.select("plate_number", "day", entry.alias("_entry")).join(days, ["plate_number", "day"], "left_semi")
                      .groupBy("plate_number", "day").agg(F.sort_array(F.collect_list("_entry")).alias(name)))
        empty = F.array().cast(listed.schema[name].dataType)
        files = files.join(listed, ["plate_number", "day"], "left").withColumn(name, F.coalesce(F.col(name), empty))
    return files.withColumn("other_fines", F.array_remove("other_fines", F.col("request_id"))).select(
        "request_id", "plate_number", "street_name", "zone_id", "fine_date", *[name for name, *_ in kinds])
