"""Changes to the register: additions, registrations, deletions and upserts.

Every operator takes a DataFrame of requests (one row per request_id, with
``ts``) and returns ``(result, changes)``: ``result`` has one row per request
or per deleted row, ``changes`` maps table names to their new DataFrames.
Requests are handled in (ts, request_id) order against the register: checks
that do not depend on order are plain column expressions and joins; unique
values claimed by earlier accepted requests go through the first-come
resolver; ids follow the order through ``dense_ids``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.timecols import event_day, permit_expiry, plus_days, plus_hours, years_after
from kerbside.operators.firstcome import arrival_order, resolve_first_come
from kerbside.operators.ids import dense_ids, max_value
from kerbside.operators.lookups import resolve_owner, with_price, with_zone_price
from kerbside.functions.plates import plate_format_ok
from kerbside.operators.quality import weight_ok
from kerbside.policy import DEFAULT_POLICY, Policy
from kerbside.sources.register import Register
from kerbside.sources.schemas import KEY_COLUMN, REFERENCES, REGISTER_SCHEMAS, REQUIRED_COLUMNS, UNIQUE_COLUMNS

OWNER_FIELDS = ["first_name", "last_name", "company_name", "street", "apartment_number", "floor", "door",
                "phone", "email"]
OWNER_REQUIRED = ["first_name", "last_name", "street", "phone", "email"]
CAR_COLUMNS = ["plate_number", "owner_id", "manufacturer", "weight"]
PERMIT_COLUMNS = ["id", "plate_number", "permit_type", "zone_id", "start_date", "end_date"]
OWNER_COLUMNS = ["id", *OWNER_FIELDS]


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def flag_in(df: DataFrame, col: str, table: DataFrame, table_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the non-NULL value of ``col`` occurs in ``table_col``."""
    keys = table.where(F.col(table_col).isNotNull()).select(F.col(table_col).alias(col)).distinct() \
        .withColumn(flag, F.lit(True))
    return df.join(keys, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first true condition; NULL when none holds (NULL conditions are false)."""
    out = None
    for cond, label in checks:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(label)) if out is None else out.when(c, F.lit(label))
    return out


def _numbered(result: DataFrame, base: int, id_col: str) -> DataFrame:
    ids = dense_ids(result.where("accepted").select("request_id", "ts"), ["ts", "request_id"], base, id_col)
    return result.join(ids.select("request_id", id_col), "request_id", "left")


def _rank(result: DataFrame) -> DataFrame:
    """Position (1, 2, ...) of each accepted request in arrival order, as ``_rank``."""
    return _numbered(result, 0, "_rank")


def _permit_dates(ts: Column, years: int | None = None) -> tuple[Column, Column]:
    day = event_day(ts)
    return day, permit_expiry(day) if years is None else years_after(day, years)


# --- additions --------------------------------------------------------------------------------------

def add_owners(reqs: DataFrame, register: Register) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Owners with generated ids; a missing field or an email in use rejects."""
    r = reqs.select("request_id", "ts", *OWNER_FIELDS)
    r = flag_in(r, "email", register.owners, "email", "_stored_email")
    missing = any_null(OWNER_REQUIRED)
    r = r.withColumn("_ok", ~missing & ~F.col("_stored_email"))
    r = resolve_first_come(r, "_ok", ["email"])
    reason = _first_reason([(missing, "missing_field"), (F.col("_stored_email") | F.col("dup_email"), "duplicate_email")])
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    r = _numbered(r, max_value(register.owners, "id"), "owner_id").checkpoint(eager=True)
    new = r.where("accepted").select(F.col("owner_id").alias("id"), *OWNER_FIELDS)
    result = r.select("request_id", "accepted", "reason", "owner_id")
    return result, {"owners": register.owners.unionByName(new)}


def _car_checks(r: DataFrame, register: Register, policy: Policy) -> DataFrame:
    return flag_in(r, "plate_number", register.car_data, "plate_number", "_stored_car")


def _plate_check(policy: Policy) -> list[tuple[Column, str]]:
    """With the policy's plate check on, a plate that is not three capitals, a hyphen
    and three digits is rejected as 'bad_plate' (after the missing-field check)."""
    if not policy.check_plate_format:
        return []
    return [(~plate_format_ok(F.col("plate_number")), "bad_plate")]


def add_cars(reqs: DataFrame, register: Register, policy: Policy = DEFAULT_POLICY
             ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Cars of known owners; weight bounds and plate uniqueness are checked."""
    r = reqs.select("request_id", "ts", *CAR_COLUMNS)
    r = _car_checks(r, register, policy)
    r = flag_in(r, "owner_id", register.owners, "id", "_known_owner")
    static = [(any_null(CAR_COLUMNS), "missing_field"), *_plate_check(policy),
              (~weight_ok(F.col("weight"), policy), "bad_weight"), (~F.col("_known_owner"), "unknown_owner")]
    r = r.withColumn("_ok", _first_reason(static + [(F.col("_stored_car"), "duplicate_plate")]).isNull())
    r = resolve_first_come(r, "_ok", ["plate_number"])
    reason = _first_reason(static + [(F.col("_stored_car") | F.col("dup_plate_number"), "duplicate_plate")])
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).checkpoint(eager=True)
    new = r.where("accepted").select(*CAR_COLUMNS)
    return r.select("request_id", "accepted", "reason"), {"car_data": register.car_data.unionByName(new)}


def issue_permits(reqs: DataFrame, register: Register, policy: Policy = DEFAULT_POLICY, years: int | None = None
                  ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Permits from the request day to 1 February of the following year, or for a term of whole ``years``."""
    r = reqs.select("request_id", "ts", "plate_number", "permit_type", "zone_id")
    r = flag_in(r, "plate_number", register.car_data, "plate_number", "_known_car")
    r = flag_in(r, "plate_number", register.parking_permits, "plate_number", "_stored_permit")
    static = [(any_null(["plate_number", "permit_type", "zone_id"]), "missing_field"), *_plate_check(policy),
              (~F.col("permit_type").isin(*policy.permit_types), "bad_type"), (~F.col("_known_car"), "unknown_car")]
    r = r.withColumn("_ok", _first_reason(static + [(F.col("_stored_permit"), "duplicate_plate")]).isNull())
    r = resolve_first_come(r, "_ok", ["plate_number"])
    reason = _first_reason(static + [(F.col("_stored_permit") | F.col("dup_plate_number"), "duplicate_plate")])
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    r = _numbered(r, max_value(register.parking_permits, "id"), "permit_id")
    start, end = _permit_dates(F.col("ts"), years)
    on = F.col("accepted")
    r = r.withColumn("start_date", F.when(on, start)).withColumn("end_date", F.when(on, end)).checkpoint(eager=True)
    new = r.where("accepted").select(F.col("permit_id").alias("id"), "plate_number", "permit_type", "zone_id",
                                     "start_date", "end_date")
    result = r.select("request_id", "accepted", "reason", "permit_id", "start_date", "end_date")
    return result, {"parking_permits": register.parking_permits.unionByName(new)}


def register_new_owners(reqs: DataFrame, register: Register, policy: Policy = DEFAULT_POLICY
                        ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Owner, car and permit per request, all or nothing."""
    r = reqs.select("request_id", "ts", *OWNER_FIELDS, "manufacturer", "weight", "permit_type", "zone_id",
                    "plate_number")
    r = flag_in(r, "email", register.owners, "email", "_stored_email")
    r = flag_in(r, "plate_number", register.car_data, "plate_number", "_stored_car")
    r = flag_in(r, "plate_number", register.parking_permits, "plate_number", "_stored_permit")
    m_owner = any_null(OWNER_REQUIRED)
    m_car = any_null(["plate_number", "manufacturer", "weight"])
    bad_w = ~weight_ok(F.col("weight"), policy)
    m_permit = any_null(["permit_type", "zone_id"])
    bad_t = ~F.col("permit_type").isin(*policy.permit_types)
    static = [(m_owner, "missing_field"), (F.col("_stored_email"), "duplicate_email"), (m_car, "missing_field"),
              *_plate_check(policy), (bad_w, "bad_weight"), (F.col("_stored_car"), "duplicate_plate"), (m_permit, "missing_field"),
              (bad_t, "bad_type"), (F.col("_stored_permit"), "duplicate_plate")]
    r = r.withColumn("_ok", _first_reason(static).isNull())
    r = resolve_first_come(r, "_ok", ["email", "plate_number"])
    reason = _first_reason([(m_owner, "missing_field"),
                            (F.col("_stored_email") | F.col("dup_email"), "duplicate_email"),
                            (m_car, "missing_field"), *_plate_check(policy), (bad_w, "bad_weight"),
                            (F.col("_stored_car") | F.col("dup_plate_number"), "duplicate_plate"),
                            (m_permit, "missing_field"), (bad_t, "bad_type"),
                            (F.col("_stored_permit"), "duplicate_plate")])
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    r = _rank(r)
    on = F.col("accepted")
    start, end = _permit_dates(F.col("ts"))
    r = (r.withColumn("owner_id", F.when(on, F.lit(max_value(register.owners, "id")) + F.col("_rank")))
          .withColumn("permit_id", F.when(on, F.lit(max_value(register.parking_permits, "id")) + F.col("_rank")))
          .withColumn("start_date", F.when(on, start)).withColumn("end_date", F.when(on, end))
          .checkpoint(eager=True))
    ok = r.where("accepted")
    changes = {
        "owners": register.owners.unionByName(ok.select(F.col("owner_id").alias("id"), *OWNER_FIELDS)),
        "car_data": register.car_data.unionByName(ok.select("plate_number", "owner_id", "manufacturer", "weight")),
        "parking_permits": register.parking_permits.unionByName(
            ok.select(F.col("permit_id").alias("id"), "plate_number", "permit_type", "zone_id",
                      "start_date", "end_date")),
    }
    result = r.select("request_id", "accepted", "reason", "owner_id", "permit_id", "start_date", "end_date")
    return result, changes


def register_existing_owners(reqs: DataFrame, register: Register, policy: Policy = DEFAULT_POLICY,
                             reject_ambiguous: bool = False) -> tuple[DataFrame, dict[str, DataFrame]]:
    """A car and permit for an owner found by first and last name, all or nothing.

    The lowest matching id is used; with ``reject_ambiguous`` a name held by
    several owners is rejected as 'ambiguous_owner' instead.
    """
    r = reqs.select("request_id", "ts", "first_name", "last_name", "plate_number", "manufacturer", "weight",
                    "permit_type", "zone_id")
    r = r.join(resolve_owner(reqs, register.owners), "request_id", "left")
    r = flag_in(r, "plate_number", register.car_data, "plate_number", "_stored_car")
    r = flag_in(r, "plate_number", register.parking_permits, "plate_number", "_stored_permit")
    owner_checks = [(F.col("match_count") == 0, "unknown_owner")]
    if reject_ambiguous:
        owner_checks.append((F.col("match_count") > 1, "ambiguous_owner"))
    m_car = any_null(["plate_number", "manufacturer", "weight"])
    bad_w = ~weight_ok(F.col("weight"), policy)
    m_permit = any_null(["permit_type", "zone_id"])
    bad_t = ~F.col("permit_type").isin(*policy.permit_types)
    tail = [(m_permit, "missing_field"), (bad_t, "bad_type"), (F.col("_stored_permit"), "duplicate_plate")]
    static = owner_checks + [(m_car, "missing_field"), *_plate_check(policy), (bad_w, "bad_weight"),
                             (F.col("_stored_car"), "duplicate_plate")] + tail
    r = r.withColumn("_ok", _first_reason(static).isNull())
    r = resolve_first_come(r, "_ok", ["plate_number"])
    reason = _first_reason(owner_checks + [(m_car, "missing_field"), *_plate_check(policy), (bad_w, "bad_weight"),
                                           (F.col("_stored_car") | F.col("dup_plate_number"), "duplicate_plate")]
                           + tail)
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    r = _numbered(r, max_value(register.parking_permits, "id"), "permit_id")
    start, end = _permit_dates(F.col("ts"))
    r = r.withColumn("start_date", start).withColumn("end_date", end).checkpoint(eager=True)
    ok = r.where("accepted")
    changes = {
        "car_data": register.car_data.unionByName(ok.select("plate_number", "owner_id", "manufacturer", "weight")),
        "parking_permits": register.parking_permits.unionByName(
            ok.select(F.col("permit_id").alias("id"), "plate_number", "permit_type", "zone_id",
                      "start_date", "end_date")),
    }
    result = r.select("request_id", "accepted", "reason", "owner_id", "match_count", "permit_id")
    return result, changes


# --- deletions --------------------------------------------------------------------------------------

def _deleted_rows(cars_gone: DataFrame, cars_kept: DataFrame, register: Register,
                  owner_ids: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Deleted owners (if given), the deleted cars and the permits of those cars' plates."""
    parts, changes = [], {}
    if owner_ids is not None:
        ids = owner_ids.select(F.col("owner_id").alias("id"))
        gone = register.owners.join(ids, "id", "left_semi")
        parts.append(gone.select(F.lit("owners").alias("table_name"), F.col("id").cast("string").alias("row_key")))
        changes["owners"] = register.owners.join(ids, "id", "left_anti")
    parts.append(cars_gone.select(F.lit("car_data").alias("table_name"), F.col("plate_number").alias("row_key")))
    changes["car_data"] = cars_kept
    plates = cars_gone.select("plate_number").distinct()
    permits_gone = register.parking_permits.join(plates, "plate_number", "left_semi")
    parts.append(permits_gone.select(F.lit("parking_permits").alias("table_name"),
                                     F.col("id").cast("string").alias("row_key")))
    changes["parking_permits"] = register.parking_permits.join(plates, "plate_number", "left_anti")
    return reduce(lambda a, b: a.unionByName(b), parts), changes


def _cascade_from_owners(owner_ids: DataFrame, register: Register) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Owners, every car with their owner_id, and those cars' permits."""
    cars = register.car_data
    return _deleted_rows(cars.join(owner_ids, "owner_id", "left_semi"), cars.join(owner_ids, "owner_id", "left_anti"),
                         register, owner_ids)


def delete_owners_by_plate(reqs: DataFrame, register: Register) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The owners of the plates, with all their cars and those cars' permits."""
    plates = reqs.where(F.col("plate_number").isNotNull()).select("plate_number").distinct()
    owners = (register.car_data.join(plates, "plate_number", "left_semi").select("owner_id").distinct()
              .join(register.owners.select(F.col("id").alias("owner_id")), "owner_id", "left_semi"))
    return _cascade_from_owners(owners, register)


def delete_owners_by_identity(reqs: DataFrame, register: Register) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Every owner matching first name, last name and street exactly, with cascade."""
    keys = ["first_name", "last_name", "street"]
    who = reqs.where(~any_null(keys)).select(*keys).distinct()
    owners = register.owners.join(who, keys, "left_semi").select(F.col("id").alias("owner_id")).distinct()
    return _cascade_from_owners(owners, register)


def delete_cars(reqs: DataFrame, register: Register) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Cars by plate with their permits; owners stay."""
    plates = reqs.where(F.col("plate_number").isNotNull()).select("plate_number").distinct()
    cars = register.car_data
    return _deleted_rows(cars.join(plates, "plate_number", "left_semi"), cars.join(plates, "plate_number", "left_anti"),
                         register)


def cascade_orphans(register: Register) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Cars whose owner is gone, then permits whose car is gone."""
    owners = register.owners.select(F.col("id").alias("owner_id"))
    cars = register.car_data.join(owners, "owner_id", "left_semi")
    cars_gone = register.car_data.join(owners, "owner_id", "left_anti")
    permits = register.parking_permits.join(cars.select("plate_number"), "plate_number", "left_semi")
    permits_gone = register.parking_permits.join(cars.select("plate_number"), "plate_number", "left_anti")
    removed = cars_gone.select(F.lit("car_data").alias("table_name"), F.col("plate_number").alias("row_key")) \
        .unionByName(permits_gone.select(F.lit("parking_permits").alias("table_name"),
                                         F.col("id").cast("string").alias("row_key")))
    return removed, {"car_data": cars, "parking_permits": permits}


# --- reference tables ---------------------------------------------------------------------------------

def _latest(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The request latest in (ts, request_id) order per key, with its values."""
    win = F.max(F.struct(F.col("ts"), F.col("request_id"), *[F.col(v) for v in values])).alias("_w")
    return df.groupBy(key).agg(win).select(key, *[F.col(f"_w.{c}").alias(c) for c in ["ts", "request_id", *values]])


def upsert_streets(reqs: DataFrame, register: Register) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add streets or move them to another zone; the latest request per street wins."""
    r = reqs.select("request_id", "ts", "street", "zone_id")
    ok = r.where(F.col("street").isNotNull() & F.col("zone_id").isNotNull())
    win = _latest(ok, "street", ["zone_id"]).withColumnRenamed("zone_id", "new_zone")
    stored = register.street_names.where(F.col("street").isNotNull()).select("id", "street", F.col("zone_id").alias("old_zone"))
    joined = win.join(stored, "street", "left").withColumn("_new", F.col("id").isNull())
    fresh = dense_ids(joined.where("_new").drop("id"), ["ts", "request_id"],
                      max_value(register.street_names, "id"), "id")
    kept = joined.where(~F.col("_new"))
    change = (F.when(F.col("_new"), "added")
               .when(F.col("old_zone") == F.col("new_zone"), "unchanged").otherwise("updated"))
    result = (kept.unionByName(fresh).withColumn("change", change)
                  .select("id", "street", F.col("new_zone").alias("zone_id"), "change")).checkpoint(eager=True)
    untouched = register.street_names.join(result.select("street"), "street", "left_anti")
    table = untouched.unionByName(result.select("id", "street", "zone_id"))
    rejected = r.where(F.col("street").isNull() | F.col("zone_id").isNull()).withColumn("reason", F.lit("missing_field"))
    return result, {"street_names": table, "_rejected": rejected}


def upsert_zone_prices(reqs: DataFrame, register: Register) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Set zone prices; a price needs a zone with a street. Stored amounts are not repriced."""
    r = reqs.select("request_id", "ts", "zone_id", "parking_price")
    r = flag_in(r, "zone_id", register.street_names, "zone_id", "_has_street")
    reason = _first_reason([(any_null(["zone_id", "parking_price"]), "missing_field"),
                            (~F.col("_has_street"), "unknown_zone")])
    r = r.withColumn("reason", reason)
    win = _latest(r.where(F.col("reason").isNull()), "zone_id", ["parking_price"])
    stored = register.zone_prices.select("zone_id", F.lit(True).alias("_had"))
    result = (win.join(stored, "zone_id", "left")
                 .select("zone_id", "parking_price",
                         F.when(F.col("_had").isNull(), "added").otherwise("updated").alias("change")))
    table = register.zone_prices.join(result.select("zone_id"), "zone_id", "left_anti") \
        .unionByName(result.select("zone_id", "parking_price"))
    return result, {"zone_prices": table, "_rejected": r.where(F.col("reason").isNotNull())}


def upsert_officers(reqs: DataFrame, register: Register) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add or rename officers; the latest request per officer id wins."""
    r = reqs.select("request_id", "ts", F.col("officer_id").alias("id"), "first_name", "last_name")
    ok = r.where(~any_null(["id", "first_name", "last_name"]))
    win = _latest(ok, "id", ["first_name", "last_name"])
    stored = register.parking_officers.select("id", F.lit(True).alias("_had"))
    result = (win.join(stored, "id", "left")
                 .select("id", "first_name", "last_name",
                         F.when(F.col("_had").isNull(), "added").otherwise("updated").alias("change")))
    table = register.parking_officers.join(result.select("id"), "id", "left_anti") \
        .unionByName(result.select("id", "first_name", "last_name"))
    rejected = r.where(any_null(["id", "first_name", "last_name"])).withColumn("reason", F.lit("missing_field"))
    return result, {"parking_officers": table, "_rejected": rejected}


def delete_officers(reqs: DataFrame, register: Register) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove officers who issued no fines; the first request deletes, later ones find nothing."""
    r = reqs.select("request_id", "ts", "officer_id")
    r = flag_in(r, "officer_id", register.parking_officers, "id", "_known")
    r = flag_in(r, "officer_id", register.issued_fines, "officer_id", "_in_use")
    deletable = r.where(F.col("_known") & ~F.col("_in_use"))
    first = deletable.groupBy("officer_id").agg(F.min(arrival_order()).alias("_first"))
    r = r.join(first, "officer_id", "left")
    outcome = (F.when(~F.col("_known"), "unknown").when(F.col("_in_use"), "refused_in_use")
                .when(F.col("_first") == arrival_order(), "deleted").otherwise("unknown"))
    result = r.select("request_id", "officer_id", outcome.alias("outcome"))
    gone = first.select(F.col("officer_id").alias("id"))
    return result, {"parking_officers": register.parking_officers.join(gone, "id", "left_anti")}


def delete_streets(reqs: DataFrame, register: Register) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove streets not named by fines, keeping at least one street in a zone with sessions.

    Per zone with stored sessions whose every street would go, the street
    whose first request comes last is refused, since at that point it is the
    zone's last street; all other deletable streets go at their first request.
    """
    r = reqs.select("request_id", "ts", "street")
    streets = register.street_names.where(F.col("street").isNotNull()).select("street", "zone_id")
    r = r.join(streets, "street", "left")
    r = flag_in(r, "street", register.issued_fines, "street_name", "_in_use")
    known = F.col("zone_id").isNotNull()
    cands = (r.where(known & ~F.col("_in_use")).groupBy("street", "zone_id")
              .agg(F.min(arrival_order()).alias("_first")))
    zone_size = streets.groupBy("zone_id").agg(F.count(F.lit(1)).alias("_streets"))
    with_sessions = register.ongoing_mobile_parking.select("zone_id").distinct().withColumn("_sessions", F.lit(True))
    per_zone = (cands.groupBy("zone_id").agg(F.count(F.lit(1)).alias("_cands"), F.max("_first").alias("_last_first"))
                     .join(zone_size, "zone_id").join(with_sessions, "zone_id", "left")
                     .withColumn("_guard", F.col("_sessions").isNotNull() & (F.col("_cands") == F.col("_streets"))))
    cands = cands.join(per_zone.select("zone_id", "_guard", "_last_first"), "zone_id") \
        .withColumn("_kept", F.col("_guard") & (F.col("_first") == F.col("_last_first")))
    r = r.join(cands.select("street", "_first", "_kept"), "street", "left")
    outcome = (F.when(~known, "unknown").when(F.col("_in_use"), "refused_in_use")
                .when(F.col("_kept"), "refused_zone_has_sessions")
                .when(F.col("_first") == arrival_order(), "deleted").otherwise("unknown"))
    result = r.select("request_id", "street", outcome.alias("outcome")).checkpoint(eager=True)
    gone = cands.where(~F.col("_kept")).select("street")
    table = register.street_names.join(gone, "street", "left_anti")
    prices = register.zone_prices.join(table.select("zone_id").distinct(), "zone_id", "left_semi")
    return result, {"street_names": table, "zone_prices": prices}


# --- bulk appends -----------------------------------------------------------------------------------

# Defaults of omitted columns; every other omitted column is NULL.
DEFAULTS = {"issued_fines": {"already_paid": "NO"}}


def apply_defaults(rows: DataFrame, table: str) -> DataFrame:
    """Add the table's missing columns with their defaults; supplied NULLs stay NULL."""
    schema = REGISTER_SCHEMAS[table]
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(DEFAULTS.get(table, {}).get(f.name)).cast(f.dataType).alias(f.name))
    extra = [c for c in rows.columns if c not in schema.fieldNames()]
    return rows.select(*cols, *extra)


def derive_on_insert(rows: DataFrame, table: str, register: Register, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The columns the register's insert rules overwrite, computed from the insert clock ``ts``.

    Fines are dated at ``ts``, due ``deadline_days`` later and cost the street's
    zone price times the multiplier; sessions start at ``ts``, last
    ``session_hours``, are labelled and take the zone's price. Other tables are
    unchanged.
    """
    if table == "issued_fines":
        priced = with_zone_price(rows.drop("zone_id") if "zone_id" in rows.columns else rows, register, "street_name")
        return (priced.withColumn("fine_date", F.col("ts"))
                      .withColumn("payment_deadline", plus_days(F.col("ts"), policy.deadline_days))
                      .withColumn("surcharge_rate", F.col("parking_price") * F.lit(policy.fine_multiplier))
                      .drop("zone_id", "parking_price"))
    if table == "ongoing_mobile_parking":
        priced = with_price(rows, register)
        return (priced.withColumn("start_date", F.col("ts"))
                      .withColumn("end_date", plus_hours(F.col("ts"), policy.session_hours))
                      .withColumn("permit_type", F.lit(policy.mobile_label))
                      .withColumn("hourly_price", F.col("parking_price")).drop("parking_price"))
    return rows


def with_faults(rows: DataFrame, table: str, parents: Register, stored: DataFrame | None = None,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add reason: why a row may not enter the table; NULL where it may.

    The first of these counts: 'null_required', 'bad_weight', 'bad_enum', 'orphan' (a link finds no
    row in ``parents``) and 'duplicate' (a key or unique value that ``stored`` has, or a
    row without the faults before and with a lower key; of rows with equal keys one enters).
    """
    checks = [(any_null(list(REQUIRED_COLUMNS[table])), "null_required")]
    if table == "car_data":
        checks.append((~weight_ok(F.col("weight"), policy), "bad_weight"))
    if table == "parking_permits":
        checks.append((~F.col("permit_type").isin(*policy.permit_types), "bad_enum"))
    if table == "issued_fines":
        checks.append((~F.col("already_paid").isin(*policy.paid_flags), "bad_enum"))
    found = rows
    for i, (column, parent, parent_column) in enumerate(REFERENCES.get(table, ())):
        found = flag_in(found, column, getattr(parents, parent), parent_column, f"_parent{i}")
        checks.append((F.col(column).isNotNull() & ~F.col(f"_parent{i}"), "orphan"))
    found = found.withColumn("_fault", _first_reason(checks))
    order = [KEY_COLUMN[table], *[c for c in REGISTER_SCHEMAS[table].fieldNames() if c != KEY_COLUMN[table]]]
    repeated = []
    for i, column in enumerate(UNIQUE_COLUMNS[table]):
        if stored is not None:
            found = flag_in(found, column, stored, column, f"_stored{i}")
            repeated.append(F.col(f"_stored{i}"))
        sound = Window.partitionBy(column, F.col("_fault").isNull()).orderBy(*order)
        found = found.withColumn(f"_place{i}", F.row_number().over(sound))
        repeated.append(F.col(column).isNotNull() & (F.col(f"_place{i}") > 1))
    duplicate = reduce(lambda a, b: a | b, repeated)
    return found.withColumn("reason", F.coalesce("_fault", F.when(duplicate, "duplicate"))).select(*rows.columns, "reason")


def bulk_append(register: Register, table: str, rows: DataFrame, policy: Policy = DEFAULT_POLICY
                ) -> tuple[DataFrame, DataFrame]:
    """Append rows with explicit keys to one table, as one multi-row insert would.

    Omitted columns take their defaults, insert rules fill the derived columns
    (from the insert clock ``ts``), and faulty rows are rejected (see
    ``with_faults``). Returns (new table, rejected rows with reason).
    """
    stored = getattr(register, table)
    full = derive_on_insert(apply_defaults(rows, table), table, register, policy)
    checked = with_faults(full, table, register, stored, policy).checkpoint(eager=True)
    appended = stored.unionByName(checked.where(F.col("reason").isNull()).select(*REGISTER_SCHEMAS[table].fieldNames()))
    return appended, checked.where(F.col("reason").isNotNull())
