"""Intermediate tables kept where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.sources.writers import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from the files, so a lost executor costs only its own tasks.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
