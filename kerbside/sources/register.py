"""Typed reads of the register and its feeds, and repeatable reloads."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.timecols import whole_seconds
from kerbside.session import ensure_utc
from kerbside.sources.schemas import FEED_SCHEMAS, REGISTER_SCHEMAS

class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if declared == found:
        return True
    # Timestamps written without a zone are read as the UTC wall clock.
    return isinstance(declared, T.TimestampType) and isinstance(found, T.TimestampNTZType)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Footer schemas already checked in this process, keyed by path and the file's modification time.
_FOOTERS: dict[tuple, dict] = {}


def _stamp(path: str) -> tuple | None:
    """(path, mtime) for a local file or folder; None where the path is remote."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local or not os.path.exists(local):
        return None
    return (path, os.path.getmtime(local))


def _footer_schema(spark: SparkSession, path: str) -> dict:
    stamp = _stamp(path)
    if stamp is not None and stamp in _FOOTERS:
        return _FOOTERS[stamp]
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    if stamp is not None:
        _FOOTERS[stamp] = found
    return found


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, failing on a missing or mistyped column.

    The file schema comes from the Parquet footers only; the data is then read
    with the declared schema so that no type is ever inferred.
    """
    found = _footer_schema(spark, path)
    for field in schema.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{path}: missing column {field.name}")
        if not _compatible(field.dataType, found[field.name]):
            raise SchemaMismatch(f"{path}: column {field.name} is {found[field.name].simpleString()}, "
                                 f"declared {field.dataType.simpleString()}")
    read_schema = T.StructType([T.StructField(f.name, found[f.name], True) for f in schema.fields])
    df = spark.read.schema(read_schema).parquet(path)
    casts = [F.col(f.name).cast(f.dataType).alias(f.name) if found[f.name] != f.dataType else F.col(f.name)
             for f in schema.fields]
    return df.select(*casts)


@dataclass
class Register:
    """The eight register tables as DataFrames."""

    owners: DataFrame
    car_data: DataFrame
    parking_permits: DataFrame
    street_names: DataFrame
    zone_prices: DataFrame
    parking_officers: DataFrame
    ongoing_mobile_parking: DataFrame
    issued_fines: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in REGISTER_SCHEMAS}

    def replace(self, **changes: DataFrame) -> "Register":
        return Register(**{**self.tables(), **changes})

    @property
    def spark(self) -> SparkSession:
        return self.owners.sparkSession


def load_register(spark: SparkSession, base: str) -> Register:
    """Read the eight register tables below ``base`` with their declared schemas."""
    ensure_utc(spark)
    return Register(**{name: read_typed(spark, table_path(base, name), schema)
                       for name, schema in REGISTER_SCHEMAS.items()})


def load_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a raw request feed with its declared schema; copies are kept."""
    ensure_utc(spark)
    return read_typed(spark, table_path(base, name), FEED_SCHEMAS[name])


def distinct_requests(feed: DataFrame) -> DataFrame:
    """One row per request_id, with ts in whole seconds.

    Repeated deliveries are identical in every column, so the distinct rows have one per
    request. Select the columns and kinds needed first: both then reach the scan, and
    less is shuffled.
    """
    return feed.distinct().withColumn("ts", whole_seconds(F.col("ts")))


def loaded_counts(register: Register) -> DataFrame:
    """One row per register table with the number of rows read."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in register.tables().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_register(register: Register, out_dir: str) -> dict[str, str]:
    """Write every table to its own folder below ``out_dir``.

    issued_fines is laid out by the UTC month of fine_date, so that filters on fine_month
    prune whole folders; rows without a date get their own partition. The folder must be new: a table is never written over its source.
    """
    paths = {}
    for name, df in register.tables().items():
        path = table_path(out_dir, name)
        if name == "issued_fines":
            # Each task writes one file per month it holds, sorted by plate
            # within the month; no month is funnelled through a single task.
            (df.withColumn("fine_month", F.date_format(F.col("fine_date"), "yyyy-MM"))
               .sortWithinPartitions("fine_month", "plate_number")
               .write.mode("errorifexists").partitionBy("fine_month").parquet(path))
        else:
            df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def read_written_register(spark: SparkSession, out_dir: str, fines_from: dt.date | None = None, fines_before: dt.date | None = None
                          ) -> Register:
    """Read back a register written by :func:`write_register`.

    With ``fines_from`` and ``fines_before`` only the fines of the days between them are there, the first day included
    and the last one not, and only the folders of their months are read.
    """
    tables = {}
    for name, schema in REGISTER_SCHEMAS.items():
        df = spark.read.parquet(table_path(out_dir, name))
        if name == "issued_fines" and fines_from is not None:
            df = df.where((F.col("fine_month") >= f"{fines_from:%Y-%m}") & (F.to_date("fine_date") >= F.lit(fines_from)))
        if name == "issued_fines" and fines_before is not None:
            last = fines_before - dt.timedelta(days=1)
            df = df.where((F.col("fine_month") <= f"{last:%Y-%m}") & (F.to_date("fine_date") < F.lit(fines_before)))
        tables[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return Register(**tables)
