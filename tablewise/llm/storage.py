"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tablewise.sources.store import workspace


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared workspace and read it back.

    The result is computed once, has no lineage behind it and survives the loss
    of executors.  Each call writes a new folder under ``corpus/``.
    """
    spark = df.sparkSession
    path = f"{workspace(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
