"""Gunzip of payload bytes: the one step Spark has no built-in function for.

The UDF is Arrow-batched.  Callers mask its argument (``gunzip_text(when(c, b))``)
because Spark evaluates a UDF even on rows that a surrounding ``when`` skips.
"""

import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDFs of this module travel to the Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _gunzip_one(b):
    if b is None:
        return None
    try:
        out = []
        data = bytes(b)
        # Concatenated gzip members are one stream, as gzip readers treat them.
        while True:
            d = zlib.decompressobj(wbits=31)
            out.append(d.decompress(data))
            if not d.eof:
                return None
            data = d.unused_data
            if not data:
                break
        return b"".join(out).decode("utf-8", errors="replace")
    except (zlib.error, ValueError):
        return None


@F.pandas_udf(T.StringType())
def gunzip_text(payload: pd.Series) -> pd.Series:
    """Gunzip each payload and read it as UTF-8 (U+FFFD for invalid bytes).
    Null for null input and for anything that is not complete, valid gzip."""
    return payload.map(_gunzip_one, na_action="ignore")
