"""Size checks before broadcasting and lineage cuts in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import job_folder


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as parquet to a fresh folder under the shared checkpoint root and
    read it back, cutting its lineage in one pass over the input.

    Used for small intermediate tables that are read several times: a lost executor
    then costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{job_folder(spark, 'tables')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when its counted rows are at most ``max_rows``.

    The count runs on ``df`` as it is; pass a materialized table when the count would
    otherwise recompute an expensive plan.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
