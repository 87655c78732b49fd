"""Text normalisation for human labels.

Spark has no Unicode normalisation function, so NFKC runs in an Arrow-batched
pandas UDF; trimming and lower-casing stay in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (full-width letters become ASCII, etc.)."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def normal_label(col: str | Column) -> Column:
    """NFKC, then white space trimmed at both ends, then lower case; empty → null."""
    c = F.col(col) if isinstance(col, str) else col
    # Python's str.strip() trims Unicode white space, which NFKC can leave
    # behind (e.g. ideographic space maps to ' ' but other spaces may remain).
    trimmed = F.regexp_replace(nfkc(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    out = F.lower(trimmed)
    return F.when(out != "", out)
