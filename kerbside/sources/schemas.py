"""Declared schemas of the register tables and the request feeds."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, DT, TS = T.LongType(), T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


REGISTER_SCHEMAS: dict[str, T.StructType] = {
    "owners": _schema(("id", L), ("first_name", S), ("last_name", S), ("company_name", S),
                      ("street", S), ("apartment_number", L), ("floor", L), ("door", L),
                      ("phone", S), ("email", S)),
    "car_data": _schema(("plate_number", S), ("owner_id", L), ("manufacturer", S), ("weight", L)),
    "parking_permits": _schema(("id", L), ("plate_number", S), ("permit_type", S), ("zone_id", L),
                               ("start_date", DT), ("end_date", DT)),
    "street_names": _schema(("id", L), ("street", S), ("zone_id", L)),
    "zone_prices": _schema(("zone_id", L), ("parking_price", D)),
    "parking_officers": _schema(("id", L), ("first_name", S), ("last_name", S)),
    "ongoing_mobile_parking": _schema(("id", L), ("plate_number", S), ("permit_type", S), ("zone_id", L),
                                      ("hourly_price", D), ("start_date", TS), ("end_date", TS)),
    "issued_fines": _schema(("id", L), ("officer_id", L), ("plate_number", S), ("fine_date", TS),
                            ("street_name", S), ("payment_deadline", TS), ("already_paid", S),
                            ("payment_date", TS), ("surcharge_rate", D)),
}

FEED_SCHEMAS: dict[str, T.StructType] = {
    "session_log": _schema(("request_id", L), ("ts", TS), ("kind", S), ("plate_number", S), ("street", S)),
    "patrol_checks": _schema(("request_id", L), ("ts", TS), ("officer_id", L), ("plate_number", S),
                             ("street", S)),
    "fine_requests": _schema(("request_id", L), ("ts", TS), ("kind", S), ("officer_id", L),
                             ("plate_number", S), ("street_name", S), ("fine_id", L)),
    "registry_requests": _schema(("request_id", L), ("ts", TS), ("kind", S), ("first_name", S),
                                 ("last_name", S), ("company_name", S), ("street", S),
                                 ("apartment_number", L), ("floor", L), ("door", L), ("phone", S),
                                 ("email", S), ("plate_number", S), ("owner_id", L),
                                 ("manufacturer", S), ("weight", L), ("permit_type", S),
                                 ("zone_id", L), ("parking_price", D), ("officer_id", L)),
}

# Columns that may not be NULL, per register table (the first column of each
# table is its key and is required too).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "owners": ("id", "first_name", "last_name", "street", "phone", "email"),
    "car_data": ("plate_number", "owner_id", "manufacturer", "weight"),
    "parking_permits": ("id", "plate_number", "permit_type", "zone_id"),
    "street_names": ("id", "zone_id"),
    "zone_prices": ("zone_id", "parking_price"),
    "parking_officers": ("id", "first_name", "last_name"),
    "ongoing_mobile_parking": ("id", "plate_number", "zone_id"),
    "issued_fines": ("id", "officer_id", "plate_number", "street_name", "already_paid"),
}

# Key column of each register table, and the other columns that must be unique.
KEY_COLUMN = {name: schema.fields[0].name for name, schema in REGISTER_SCHEMAS.items()}
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "owners": ("id", "email"),
    "car_data": ("plate_number",),
    "parking_permits": ("id", "plate_number"),
    "street_names": ("id", "street"),
    "zone_prices": ("zone_id",),
    "parking_officers": ("id",),
    "ongoing_mobile_parking": ("id",),
    "issued_fines": ("id",),
}

# Columns whose value must occur in a parent table: (column, parent table, parent column).
REFERENCES: dict[str, tuple[tuple[str, str, str], ...]] = {
    "car_data": (("owner_id", "owners", "id"),),
    "parking_permits": (("plate_number", "car_data", "plate_number"),),
    "zone_prices": (("zone_id", "street_names", "zone_id"),),
    "ongoing_mobile_parking": (("zone_id", "zone_prices", "zone_id"),),
    "issued_fines": (("officer_id", "parking_officers", "id"), ("street_name", "street_names", "street")),
}

REGISTER_TABLES = tuple(REGISTER_SCHEMAS)
