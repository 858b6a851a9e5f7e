"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright.session import fresh_dir


def staged(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Writes ``df`` once as Parquet below the shared folder and returns the written table.

    Later steps read files instead of repeating the work, also after the loss
    of an executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
