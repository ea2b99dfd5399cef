"""Turn raw documents into tokens for training a language model.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages but the last
return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.additive_quality import keep_good, train_quality
from ledgerlens.llm.byte_pairs import encode_documents
from ledgerlens.llm.contamination import contained_items
from ledgerlens.llm.marked_hashes import MarkedHashes
from ledgerlens.llm.queries import tokenizer_file
from ledgerlens.llm.repeated_lines import without_repeated_runs
from ledgerlens.llm.similar_sets import similar_groups
from ledgerlens.llm.storage import stored


def good_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on `labels` rejects."""
    return keep_good(documents, train_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))


def first_runs(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut line runs that an earlier document has; a document of which nothing is left goes."""
    cut = without_repeated_runs(documents, count="__removed").where("__removed = 0 OR text != ''")
    return cut.withColumn("n_chars", F.expr("IF(__removed > 0, length(text), n_chars)")).select(documents.columns)


def one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows that agree in doc_id and text.

    The smallest doc_id stays, a null only if the group has no other; then the hash of doc_id and text decides.
    """
    keyed = documents.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = similar_groups(keyed.select(F.col("__row").alias("doc_id"), "text"), words=5, similarity=80)
    rows = keyed.groupBy("__row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("times"))
    members = rows.join(groups.select(F.col("doc_id").alias("__row"), "component_id").distinct(), "__row")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "__row"))["__row"].alias("first")
    firsts = members.groupBy("component_id").agg(first, F.count("*").alias("size")).where("size > 1")
    stays = F.coalesce(F.col("__row") == F.col("first"), F.lit(True)).alias("stays")
    # Only rows that go or that are repeated are looked up; all others pass as they are.
    special = stored(members.join(firsts, "component_id", "left").select("__row", "times", stays).where("NOT stays OR times > 1"), "copied-rows")
    others, looked_up = MarkedHashes.of(special, "__row").split(keyed, "__row")
    once = looked_up.join(special.where("stays"), "__row", "left_semi").dropDuplicates(["__row"])
    kept = looked_up.join(special, "__row", "left_anti").unionByName(once)
    return others.unionByName(kept).select(documents.columns)


def clean_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose text holds an item of `benchmark`, whatever their ids."""
    keyed = documents.withColumn("__text_id", F.xxhash64("text"))
    texts = keyed.select(F.col("__text_id").alias("doc_id"), "text")
    leaks = contained_items(texts, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(F.col("doc_id").alias("__text_id")).distinct()
    return keyed.join(leaks, "__text_id", "left_anti").select(documents.columns)


def tokens(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document; the digest of the decoded text shows that nothing was lost."""
    return encode_documents(documents, tokenizer_file()).drop("decoded")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", first_runs),
    ("near-copy join", one_of_each_group),
    ("benchmark decontamination", clean_documents),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents` of a folder of Parquet tables."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), name.replace(" ", "-"))
    return documents
