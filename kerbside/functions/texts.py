"""Comparing texts that people typed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def spelling_key(text: Column) -> Column:
    """Equal for texts that differ only in Unicode form, case or white space; accents count. NULL stays NULL.

    Spark has no function for Unicode forms, so this is an Arrow-batched one;
    apply it to distinct texts.
    """
    @F.pandas_udf("string")
    def key(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).lower().split()))
    return key(text)
