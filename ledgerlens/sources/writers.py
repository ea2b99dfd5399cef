"""Report sinks.

Writes go through Spark's Parquet writer in overwrite mode: the target's old
contents are cleared when the write starts and the new files are published
when the job commits. Files of an attempt that was stopped before committing
are never visible to readers (they stay under the writer's `_temporary`
folder, which readers skip), and the next overwrite replaces everything.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens import schemas
from ledgerlens.functions.periods import utc_date


def write_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report as Parquet, replacing the target's contents; no partitioning.

    `single_file=True` delivers exactly one data file. It routes every row
    through one task, so use it only for reports small enough for one writer.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def read_report(spark: SparkSession, path: str, schema: StructType = schemas.REPORT) -> DataFrame:
    """Read a written report back under its fixed schema."""
    return spark.read.schema(schema).parquet(path)


def write_period_store(df: DataFrame, store: str, keys: Sequence[str], replaced: Sequence[Sequence[object]] = ()) -> None:
    """Write report rows into a store partitioned by `keys`, replacing only the key values present in `df`.

    `replaced` lists key values, in the order of `keys`, whose stored rows go even if `df` has none for them.
    Stored rows are replaced when the new ones are complete, so a run that fails leaves the store as it was.
    """
    spark = df.sparkSession
    folders = [f"{store}/" + "/".join(f"{key}={value}" for key, value in zip(keys, values, strict=True)) for values in replaced]
    before = [_file_names(spark, folder) for folder in folders]
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(store)
    )
    for folder, names in zip(folders, before, strict=True):
        # Every write names its files anew, so the same names mean that no new rows came.
        if _file_names(spark, folder) == names:
            spark.createDataFrame([], df.drop(*keys).schema).write.mode("overwrite").parquet(folder)


def _file_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of the files in a folder; none if there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {file.getPath().getName() for file in files.listStatus(path)} if files.exists(path) else set()


def read_period_store(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """Read a partitioned store with partition column types taken from `schema`."""
    return spark.read.schema(schema).parquet(store)


def postings_once_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows in ranges of `keys`, each id_pk of a table_name once for equal keys.

    The one shuffle that lays out the files also brings copies together, and a large day is spread over several ranges.
    """
    order = list(dict.fromkeys([*keys, "table_name", "id_pk"]))
    return rows.repartitionByRange(*order).dropDuplicates(order)


def load_ledger(extracts: Sequence[tuple[str, str, DataFrame]], store: str, quarantine: str) -> None:
    """Load extracts, given as (table name, system, postings), into one ledger store.

    Postings whose system code is exactly their extract's go to `store`, laid out by asnu_code_fk and load_day
    (the UTC date of partition_dt), so that a report reads only its own system and days. All others go to
    `quarantine`, laid out by table_name. Copies (equal id_pk within a table) are kept once. Both targets are
    replaced, so loading the same extracts again leaves the same rows.

    Of copies that differ in where they belong, only those of one place count: the quarantine, or else the earliest day.
    """
    rows = reduce(
        DataFrame.unionByName,
        [
            df.withColumns({"table_name": F.lit(table), "own": F.col("asnu_code_fk").eqNullSafe(system), "load_day": utc_date("partition_dt")})
            for table, system, df in extracts
        ],
    )
    # Days since 1970 as a number, so that places can be compared without sorting; the limits stand for no day and the quarantine.
    rows = rows.withColumn("place", F.expr("IF(own, coalesce(unix_date(load_day), 2147483647), -2147483648)"))
    places = rows.groupBy("table_name", "id_pk").agg(F.min("place").alias("kept_place"), F.max("place").alias("last_place"))
    divided = shared(places.where("kept_place < last_place").select(F.col("table_name").alias("in_table"), F.col("id_pk").alias("id"), "kept_place"))
    try:
        divided.count()  # Once it is filled, Spark knows its size and broadcasts it if it is small.
        placed = rows.join(divided, F.expr("table_name = in_table AND id_pk <=> id"), "left").where("kept_place IS NULL OR place = kept_place")
        for part, keys, unwanted, target in (
            (placed.where("own"), ["asnu_code_fk", "load_day"], ["table_name"], store),
            (placed.where("NOT own"), ["table_name"], ["load_day"], quarantine),
        ):
            once = postings_once_by(part.drop("own", "place", *divided.columns), keys).drop(*unwanted)
            once.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(target)
    finally:
        divided.unpersist()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Only a local-mode session without the setting gets a fresh temporary
    folder, since there every task runs on this machine; a cluster session
    without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs and stream checkpoints, under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "ledgerlens", f"{name}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` write under the session's shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep `df` once for every plan branch that reads it; the first action fills it, `unpersist()` releases it."""
    return df.persist(level)
