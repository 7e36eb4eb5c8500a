"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postflow.workspace import new_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Later stages then start from files: a lost executor costs one read, and a
    result used twice is computed once.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
