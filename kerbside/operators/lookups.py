"""Street, zone, price and owner lookups.

Streets, prices and officers are reference tables of fixed size; they are
which Spark broadcasts while they are small in bytes, so the lookups add no
shuffle to the big side. Texts are compared exactly as stored: case,
spaces and Unicode form all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.sources.register import Register


def with_zone(df: DataFrame, register: Register, street_col: str = "street") -> DataFrame:
    """Add ``zone_id`` of the street named in ``street_col``; NULL when unknown."""
    streets = register.street_names.where(F.col("street").isNotNull()) \
        .select(F.col("street").alias("_street"), F.col("zone_id"))
    return df.join(streets, df[street_col] == streets["_street"], "left").drop("_street")


def with_price(df: DataFrame, register: Register) -> DataFrame:
    """Add the current ``parking_price`` of ``zone_id``; NULL when the zone has none."""
    prices = register.zone_prices.select("zone_id", "parking_price")
    return df.join(prices, "zone_id", "left")


def with_zone_price(df: DataFrame, register: Register, street_col: str = "street") -> DataFrame:
    return with_price(with_zone(df, register, street_col), register)


def resolve_zone(checks: DataFrame, register: Register) -> DataFrame:
    """Street to zone for each request: request_id, street, zone_id."""
    return with_zone(checks.select("request_id", "street"), register).select("request_id", "street", "zone_id")


def resolve_price(requests: DataFrame, register: Register, street_col: str = "street_name") -> DataFrame:
    """Street to zone to current price: request_id, zone_id, parking_price."""
    return (with_zone_price(requests.select("request_id", street_col), register, street_col)
            .select("request_id", "zone_id", "parking_price"))


def resolve_owner(requests: DataFrame, owners: DataFrame,
                  on: tuple[str, ...] = ("first_name", "last_name")) -> DataFrame:
    """Owner named by the ``on`` columns (first and last name by default, optionally
    narrowed by street, email or phone): lowest matching id and the number of matches.

    Owners are aggregated per key first (partial aggregation, so a very common
    name costs one row per task), then joined to the requests. NULL matches nothing.
    """
    keys = list(on)
    present = owners
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    names = present.groupBy(*keys).agg(F.min("id").alias("owner_id"), F.count(F.lit(1)).alias("match_count"))
    out = requests.select("request_id", *keys).join(names, keys, "left")
    return out.select("request_id", "owner_id",
                      F.coalesce(F.col("match_count"), F.lit(0)).cast("long").alias("match_count"))


def owners_of_plates(plates: DataFrame, cars: DataFrame) -> DataFrame:
    """Plate to owner id for the distinct plates given that are registered cars."""
    return (plates.select("plate_number").where(F.col("plate_number").isNotNull()).distinct()
                  .join(cars.select("plate_number", "owner_id"), "plate_number", "inner"))


def permit_dossier(register: Register) -> DataFrame:
    """Owner, car and permit in one row per car that has both an owner and a permit."""
    owners = register.owners.withColumnRenamed("id", "owner_id")
    permits = register.parking_permits.withColumnRenamed("id", "permit_id")
    return (register.car_data.join(owners, "owner_id", "inner").join(permits, "plate_number", "inner")
            .select("plate_number", "owner_id", "first_name", "last_name", "company_name", "street",
                    "apartment_number", "floor", "door", "phone", "email", "manufacturer", "weight",
                    "permit_id", "permit_type", "zone_id", "start_date", "end_date"))


FAR_PAST = "0001-01-01 00:00:00"
FAR_FUTURE = "9999-12-31 00:00:00"


def price_history(register: Register, changes: DataFrame) -> DataFrame:
    """Half-open price periods per zone: zone_id, valid_from, valid_to, parking_price.

    The stored price holds from the beginning; each change holds from its ts
    until the next change of the zone. Of several changes at one ts the one with
    the greatest request_id wins (the others get empty periods).
    """
    base = register.zone_prices.select("zone_id", F.lit(FAR_PAST).cast("timestamp").alias("valid_from"),
                                       F.lit(-1).cast("long").alias("request_id"), "parking_price")
    moves = changes.select("zone_id", F.col("ts").alias("valid_from"), "request_id", "parking_price")
    events = base.unionByName(moves)
    # Price changes are rare, so the per-zone window sees a small table.
    w = Window.partitionBy("zone_id").orderBy("valid_from", "request_id")
    return (events.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(w),
                                                      F.lit(FAR_FUTURE).cast("timestamp")))
                  .select("zone_id", "valid_from", "valid_to", "parking_price"))


def price_periods(register: Register, changes: DataFrame) -> DataFrame:
    """Per zone, the periods in which its price stayed the same, and the request that began each.

    The first period has no valid_from and the last no valid_to. Of several changes at one ts
    the one with the greatest request_id counts; a change to the price in force is none.
    """
    last = (changes.groupBy("zone_id", F.col("ts").alias("valid_from"))
                   .agg(F.max(F.struct("request_id", "parking_price")).alias("_c"))
                   .select("zone_id", "valid_from", "_c.parking_price", "_c.request_id"))
    stored = register.zone_prices.select("zone_id", F.lit(None).cast("timestamp").alias("valid_from"), "parking_price",
                                         F.lit(None).cast("long").alias("request_id"))
    w = Window.partitionBy("zone_id").orderBy(F.col("valid_from").asc_nulls_first())
    kept = (stored.unionByName(last).withColumn("_before", F.lag("parking_price").over(w))
                  .where(~F.col("parking_price").eqNullSafe(F.col("_before"))))
    return kept.withColumn("valid_to", F.lead("valid_from").over(w)).select("zone_id", "valid_from", "valid_to",
                                                                            "parking_price", "request_id")


def price_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """The price in force for each request's zone at its ts; NULL where the zone has none.

    The history is joined as one row per zone that holds all its price periods, so a request
    meets one row, however often prices change.
    """
    periods = (history.where("valid_from < valid_to").groupBy("zone_id")
                      .agg(F.collect_list(F.struct("valid_from", "valid_to", "parking_price")).alias("_periods")))
    in_force = F.filter("_periods", lambda p: (p["valid_from"] <= F.col("ts")) & (F.col("ts") < p["valid_to"]))
    return (requests.join(periods, "zone_id", "left")
                    .withColumn("parking_price", F.get(in_force, F.lit(0))["parking_price"]).drop("_periods"))
