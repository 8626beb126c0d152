"""Text normalization for cleaning names and labels.

Spark has no Unicode normalization function, so composing accents (NFC) is the
one step done in Python. It runs as an Arrow-batched pandas UDF: Spark still
partitions the rows and the UDF sees one batch at a time.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def label_key_py(s: str | None) -> str | None:
    """NFC, surrounding blanks removed, inner white space runs made one space, lower case."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@functools.cache
def _label_key_udf():
    # Built on first use, since declaring a pandas UDF needs a running session. The
    # batch function is self-contained so executors need not import this package.
    def label_key_batch(s: pd.Series) -> pd.Series:
        import unicodedata as ud

        return s.map(lambda v: " ".join(ud.normalize("NFC", v).split()).lower(), na_action="ignore")

    return pandas_udf(label_key_batch, "string")


def label_key(c: Column | str) -> Column:
    """Column expression: the normalized form of a name or label (see ``label_key_py``)."""
    return _label_key_udf()(F.col(c) if isinstance(c, str) else c)
