"""Attach one-row aggregates (totals, thresholds) to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` to every row of ``df``.

    ``one_row`` must be a global aggregate (``DataFrame.agg`` without grouping),
    so it holds exactly one row; broadcasting it never multiplies ``df``.
    """
    return df.crossJoin(F.broadcast(one_row))
