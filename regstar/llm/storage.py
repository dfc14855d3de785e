"""Intermediate tables in the cluster's shared folder, which cut the lineage of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regstar.sources.workspace import new_workspace


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under a new name in the shared checkpoint folder and read it back.

    Later steps start from the table, so a lost executor costs only the tasks it ran.
    """
    folder = new_workspace(df.sparkSession, name)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
