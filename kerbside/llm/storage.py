"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbside.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table, written to a new shared folder and read back.

    This cuts the lineage so that lost executors cost no recomputation of what came before,
    and tells Spark the table's true size before it chooses a join.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
