"""Ratcliff/Obershelp similarity of short names, as an Arrow-batched UDF.

Spark has no gestalt pattern matching built in, and Levenshtein ranks
misspellings differently (``titel``/``title`` is 0.8 here, 0.6 there), so
the standard library's matcher runs inside the tasks.  Callers pass only
distinct name pairs, never one pair per record.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def gestalt_ratio(a: str, b: str) -> float:
    """2*M/T of the two strings, no junk heuristic."""
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


@pandas_udf(DoubleType())
def _ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([None if x is None or y is None else gestalt_ratio(x, y)
                      for x, y in zip(a, b)], dtype="float64")


def name_similarity(a: Column, b: Column) -> Column:
    """Similarity of the lower-cased names ``a`` and ``b`` (order matters)."""
    return _ratio_udf(F.lower(a), F.lower(b))
