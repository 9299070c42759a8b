"""User page functions applied between read and write."""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_transform(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema=None) -> DataFrame:
    """Apply ``fn`` to every Arrow batch (a page of rows) of every partition.

    ``schema`` is the output schema; by default the input schema.  Pages are
    Arrow batches of ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows.
    NaN left in floating columns by the page function becomes NULL.
    """
    def pages(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for page in it:
            yield fn(page)

    return normalize_nulls(df.mapInPandas(pages, schema or df.schema))


def normalize_nulls(df: DataFrame) -> DataFrame:
    """NaN in float and double columns becomes NULL, as a database column would store it."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def clean_text_page(page: pd.DataFrame) -> pd.DataFrame:
    """An example page function: clean every text column as the warehouse does.

    Deletes control characters, U+00A0 and U+00C2 and trims spaces, NULLs
    kept.  Shown as a handler a loading team would plug in; the built-in
    column function ``clean_text`` is the faster way to do the same.
    """
    out = page.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and pd.api.types.infer_dtype(s, skipna=True) == "string":
            mask = s.notna()
            out.loc[mask, c] = (s[mask].str.replace("[\x00-\x1f\x7f-\x9f\xa0\xc2]+", "", regex=True)
                                .str.strip(" "))
    return out


# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
