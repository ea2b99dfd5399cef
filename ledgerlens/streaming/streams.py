"""Postings read as a stream, processed incrementally, with restartable checkpoints.

Rows may arrive days after rows of later load days, and none is dropped for
lateness, so no watermark discards state: per-key state lives in the state
store (configure the RocksDB provider for large key counts).

Sinks:
- stateless streams append to a Parquet file sink, whose commit log makes
  output exactly-once across restarts;
- kept-current tables are Parquet tables partitioned by a hash bucket of their
  key; each micro-batch rewrites the buckets that its keys fall in.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from ledgerlens import schemas
from ledgerlens.functions.accounts import either_side_in
from ledgerlens.functions.periods import Period, utc_date
from ledgerlens.operators.offices import lookup_effective
from ledgerlens.operators.rules import PurposeFilter
from ledgerlens.operators.scope import scoped, with_collection
from ledgerlens.operators.sides import flag_in
from ledgerlens.profiles import MaskProfile
from ledgerlens.sources.writers import ensure_checkpoint_dir

BATCH = "batch_id"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def postings_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Postings as a stream of files under the fixed schema, in arrival order."""
    reader = spark.readStream.schema(schemas.POSTINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def run_to_completion(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Process everything available into a Parquet file sink and return what a reader of it sees."""
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    run_to_completion(query)
    return stream.sparkSession.read.schema(stream.schema).parquet(target)


BUCKET = "bucket"
#: Buckets of a kept-current table; a store keeps the number that it was started with. Raise it for large tables.
BUCKETS = 32
#: True in the one row without data that each bucket holds, so that a bucket which loses its last row is rewritten too.
FILLER = "filler"


def _stored(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BATCH, LongType()), StructField(FILLER, BooleanType()), StructField(BUCKET, IntegerType())])


def _is_merged(spark: SparkSession, merged: str, schema: StructType, batch_id: int) -> bool:
    """Whether the merge of this batch was written completely before."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(merged, "_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        return False
    return not spark.read.schema(schema).parquet(merged).filter(F.col(FILLER) & (F.col(BATCH) == batch_id)).isEmpty()


def replace_rows(store: str, rows: DataFrame, replaced: DataFrame, batch_id: int, buckets: int = BUCKETS) -> None:
    """Put `rows` in place of all stored rows whose key is in `replaced`, a table of the key columns; nulls are equal.

    Only the buckets of those keys are read and rewritten. Their new content is written beside the store first, so a
    batch that is repeated after a stop, even one in the middle of the rewrite, starts from a complete merge.
    """
    spark, keys, schema = rows.sparkSession, replaced.columns, _stored(rows.schema)
    bucket, merged = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"), store.rstrip("/") + "_merged"
    if not _is_merged(spark, merged, schema, batch_id):
        touched = [r[0] for r in replaced.select(bucket).distinct().collect()]
        if not touched:
            return
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy(BUCKET).parquet(store)
        stored = spark.read.schema(schema).parquet(store).filter(F.col(BUCKET).isin(touched) & ~F.col(FILLER))
        gone = replaced.distinct().toDF(*[f"__{k}" for k in keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
        fresh = rows.withColumns({BATCH: F.lit(batch_id).cast("long"), FILLER: F.lit(False), BUCKET: bucket})
        fillers = spark.createDataFrame([(batch_id, True, b) for b in touched], StructType(schema.fields[-3:]))
        together = stored.join(gone, same, "left_anti").unionByName(fresh).unionByName(fillers, allowMissingColumns=True)
        together.write.mode("overwrite").parquet(merged)
    spark.read.schema(schema).parquet(merged).hint("rebalance", BUCKET).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BUCKET).parquet(store)


def current_rows(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The rows of a kept-current table; none before its first batch."""
    spark.createDataFrame([], _stored(schema)).write.mode("ignore").partitionBy(BUCKET).parquet(store)
    return spark.read.schema(_stored(schema)).parquet(store).filter(~F.col(FILLER)).select(*schema.fieldNames())


def kept_current(stream: DataFrame, keys: Sequence[str], folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Maintain an aggregate keyed by `keys`, replacing each batch's changed keys, and return its current table."""
    store = os.path.join(folder, "store")
    ensure_checkpoint_dir(stream.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.checkpoint()
        replace_rows(store, changed, changed.select(*keys), batch_id, buckets)

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return current_rows(stream.sparkSession, store, stream.schema)


# --- the streamed jobs ---------------------------------------------------------


def scope_rows(stream: DataFrame, profile: MaskProfile, period: Period) -> DataFrame:
    """Scoped postings, row by row."""
    return scoped(stream, profile.system, period)


def main_rows(stream: DataFrame, profile: MaskProfile, period: Period) -> DataFrame:
    """Scoped postings touching a main account, main sides flagged."""
    main = scoped(stream, profile.system, period).filter(either_side_in(profile.main))
    return flag_in(main, profile.main).select("id_pk", "dt_account", "kt_account", "dt_is_in_sheet", "kt_is_in_sheet")


def rule_rows(stream: DataFrame, profile: MaskProfile, period: Period, purpose: PurposeFilter) -> DataFrame:
    """Scoped postings whose purpose matches an in-scope rule."""
    return purpose.apply(scoped(stream, profile.system, period))


def office_rows(stream: DataFrame, offices: DataFrame, profile: MaskProfile, period: Period) -> DataFrame:
    """Scoped postings with every valid office version (stream-static left join), or one null."""
    looked = lookup_effective(scoped(stream, profile.system, period), offices)
    return looked.select("id_pk", "docum_filial_ek", "docum_filial_dp_code", "partition_dt", "filial_code")


def daily_counts(stream: DataFrame, profile: MaskProfile, period: Period) -> DataFrame:
    """Scoped postings per UTC load day; late rows update their day."""
    return (
        scoped(stream, profile.system, period)
        .groupBy(utc_date("partition_dt").alias("load_day"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def collection_maxima(stream: DataFrame, profile: MaskProfile, period: Period) -> DataFrame:
    """Largest debit and credit agreement id per collection among postings naming a party."""
    seeds = with_collection(scoped(stream, profile.system, period)).filter(
        F.coalesce(F.col("dt_subject_name"), F.col("kt_subject_name")).isNotNull()
    )
    return seeds.groupBy("document_collection").agg(
        F.max("dt_agreement_id_ek").alias("max_dt_agreement_id"),
        F.max("kt_agreement_id_ek").alias("max_kt_agreement_id"),
    )


def first_per_document(stream: DataFrame, profile: MaskProfile, period: Period) -> DataFrame:
    """One posting per docum_id (nulls one group): the lowest id_pk seen so far, whatever the arrival order."""
    scope = scoped(stream, profile.system, period)
    payload = [c for c in scope.columns if c != "docum_id"]
    first = scope.groupBy("docum_id").agg(F.min(F.struct(*payload)).alias("__first"))
    return first.select("docum_id", "__first.*").select(*scope.columns)
