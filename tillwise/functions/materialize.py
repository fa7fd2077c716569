"""Cut the lineage of an intermediate result that later steps read many times.

The result is written as Parquet to the session's checkpoint folder
(``spark.checkpoint.dir``, shared storage on a cluster) and read back: plans
stay short, the reader gets exact size statistics for join planning, and a lost
executor costs no recomputation. Only a local session without such a folder
gets a new one on the local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few short columns that every executor can hold.
ROWS_SENT = 1 << 20


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can read and write."""
    context = spark.sparkContext
    base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
        base = context.getCheckpointDir()
    return base.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    path = f"{shared_folder(df.sparkSession)}/tillwise-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def send_if_small(df: DataFrame, rows: int = ROWS_SENT) -> DataFrame:
    """``df`` computed once and, up to ``rows`` rows, sent whole to the other side of a join.

    Spark decides on a join before it knows the size of an aggregate, and may move a large
    table for the sake of a few rows."""
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= rows else stored
