"""Small helpers that keep a caller's own columns apart from working columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcover.config import fresh_dir

ROW = "_row"


def packed(df: DataFrame, replaced: Sequence[str] = ()) -> Column:
    """All columns of ``df`` but those in ``replaced``, as one struct named ``_row``.

    Working columns then cannot clash with the caller's, whatever their names.
    """
    gone = {name.lower() for name in replaced}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in gone]
    return F.struct(*(kept or [F.lit(None).alias("_none")])).alias(ROW)


def unpacked(df: DataFrame, *added: Column | str) -> DataFrame:
    """The columns packed in ``_row``, followed by ``added``."""
    fields = [f.name for f in df.schema[ROW].dataType.fields if f.name != "_none"]
    return df.select(*(F.col(ROW).getField(name).alias(name) for name in fields), *added)


def cut_index(value: Column, cuts: Sequence[int]) -> Column:
    """Number of the rising ``cuts`` that are not greater than a bigint ``value``; null counts as 0."""
    bounds = np.array(cuts, dtype=np.int64)

    @F.pandas_udf("int")
    def index(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, values.to_numpy(np.int64), side="right"))

    return index(F.coalesce(value, F.lit(-(2**63))))


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Takes less room than a checkpoint, and later jobs read only the columns they need.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
