"""Each training-data operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.additive_quality import score_quality, train_quality
from ledgerlens.llm.byte_pairs import encode_documents
from ledgerlens.llm.chat_format import maximal_chats
from ledgerlens.llm.contamination import contained_items
from ledgerlens.llm.hyper_minhash import near_copies
from ledgerlens.llm.nearest_vectors import nearest_vectors
from ledgerlens.llm.phrase_mining import mine_phrases
from ledgerlens.llm.repeated_lines import without_repeated_runs
from ledgerlens.llm.secret_scan import scan_secrets
from ledgerlens.llm.sharding import shuffled_shards
from ledgerlens.llm.similar_sets import similar_groups
from ledgerlens.llm.token_alignment import align_tokenizers
from ledgerlens.llm.web_archive import read_archives, write_archives
from ledgerlens.sources.writers import work_folder

SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every logged conversation that is no earlier snapshot of another one."""
    return maximal_chats(_table(spark, data_dir, "conversations"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group `documents` whose sets of three-word shingles overlap by 90 per cent or more."""
    return similar_groups(_table(spark, data_dir, "documents"), words=3, similarity=90)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and digest the tokens of every document, and digest the text decoded from them."""
    return encode_documents(_table(spark, data_dir, "documents"), tokenizer_file(), keep_ids=False)


def shuffled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all `documents` to 40 shards in a reproducible random order; the law kept is `rows`."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law")
    )
    placed = shuffled_shards(sized, ["doc_id", "size", "text_crc32"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all `pages` to WARC files and say what each one reads back as."""
    folder = work_folder(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), folder, segment_bytes=1 << 14)
    return read_archives(spark, folder, keep_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credentials in every document and list where they are."""
    found = scan_secrets(_table(spark, data_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")
    base = F.filter("found", lambda f: f["kind"] != "random")
    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document; labels of a third of all ids, picked by hash, are held out of training."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_quality(documents, _table(spark, data_dir, "labels").where(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut runs of lines of fifty words or more out of every document but the first that has them."""
    return without_repeated_runs(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the twenty nearest of all `embeddings` for each one whose vec_id is divisible by twenty."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that hold four fifths or more of a `benchmark` item's five-word shingles."""
    return contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line up the tokens of a byte-level and a piece vocabulary in every document."""
    return align_tokenizers(_table(spark, data_dir, "documents"), tokenizer_file(), piece_file(), keep_groups=False)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the set phrases of each language in `documents`."""
    return mine_phrases(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group `documents` whose sets of four-word shingles overlap by 80 per cent or more and keep one of each group."""
    return near_copies(_table(spark, data_dir, "documents"), words=4, similarity=80)
