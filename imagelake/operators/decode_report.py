"""Byte-level format checks: what a file's bytes are, and whether they decode.

``byte_format`` sniffs leading bytes with built-in binary functions (no Python);
``decode_status`` runs the real decoder in an Arrow-batched UDF and tells a
cut-short image (it starts like a PNG or PPM) from bytes that are no image.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from imagelake.operators.codecs import decode_image, looks_like_image

PNG_SIGNATURE_HEX = "89504E470D0A1A0A"
# White-space bytes that may follow the 'P6' magic: space, tab, LF, VT, FF, CR.
WHITESPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_format(content: str | Column, length: str | Column) -> Column:
    """'empty', 'png', 'ppm' (P6 then white space) or 'other'."""
    data = _c(content)
    third = F.conv(F.hex(F.substring(data, 3, 1)), 16, 10).cast("int")
    is_ppm = (F.substring(data, 1, 2) == F.lit("P6").cast("binary")) & third.isin(*WHITESPACE_BYTES)
    return (F.when(_c(length) == 0, "empty")
            .when(F.substring(data, 1, 8) == F.unhex(F.lit(PNG_SIGNATURE_HEX)), "png")
            .when(is_ppm, "ppm")
            .otherwise("other"))


STATUS_TYPE = StructType([StructField("status", StringType()), StructField("error", StringType())])


@F.pandas_udf(STATUS_TYPE)
def _status(contents: pd.Series) -> pd.DataFrame:
    status, errors = [], []
    for raw in contents:
        try:
            decode_image(raw)
            status.append("decoded")
            errors.append(None)
        except Exception as exc:
            status.append("cut_short" if looks_like_image(raw) else "not_image")
            errors.append(f"{type(exc).__name__}: {exc}")
    return pd.DataFrame({"status": status, "error": errors})


def decode_status(df: DataFrame, column: str = "content") -> DataFrame:
    """Add ``decode_status`` (decoded, cut_short, not_image) and ``decode_error``."""
    tmp = "__decode"
    out = df.withColumn(tmp, _status.asNondeterministic()(F.col(column)))
    return out.select(*df.columns, F.col(f"{tmp}.status").alias("decode_status"),
                      F.col(f"{tmp}.error").alias("decode_error"))
