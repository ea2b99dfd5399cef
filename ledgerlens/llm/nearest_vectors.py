"""Nearest vectors by inner product, found through one-bit codes.

Every vector is turned by one random rotation and keeps one bit for each dimension, its
length, and how well the bits point along it. From these the inner product with a query
is estimated, with a bound on the error. Only vectors whose upper bound reaches the
lower bounds of the best ones so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

#: Queries, and candidates, that one task compares with each other.
QUERIES_PER_BLOCK = 4_096
ROWS_PER_BLOCK = 16_384
#: Width of the error bound, in standard deviations of the estimate.
BOUND = 3.0


def nearest_vectors(vectors: DataFrame, query_ids: str, k: int = 20, seed: int = 0) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product for each query.

    `vectors` has vec_id and embedding (array of float or double); other columns are ignored. `query_ids` is an
    SQL condition that chooses the rows that are queries. All rows but the query's own are candidates, or all
    with another vec_id. Scores are exact, in double precision; ties go to the smaller vec_id. Vectors that are
    null, empty, zero or hold a null or non-finite component take no part, nor do rows without a vec_id. Only
    vectors of the same dimension meet. A vec_id that is repeated with the same vector counts once.
    """
    usable = (
        "vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable).dropDuplicates(["vec_id", "embedding"])
    rows = stored(rows.withColumn("same", F.xxhash64("embedding")), "vectors")
    # Of equal vectors, the k + 1 with the smallest ids are all that any query can return.
    place = F.row_number().over(Window.partitionBy("same", "embedding").orderBy("vec_id"))
    rows_needed = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    queries = rows.where(query_ids)
    row_blocks, query_blocks = 1 + rows.count() // ROWS_PER_BLOCK, 1 + queries.count() // QUERIES_PER_BLOCK
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "embedding", F.size("embedding").alias("dims"), block(query_blocks).alias("q"), every(row_blocks).alias("r"))
    right = rows_needed.select("vec_id", "embedding", F.size("embedding").alias("dims"), block(row_blocks).alias("r"), every(query_blocks).alias("q"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return _search(asked, held, k, seed)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        left.groupBy("dims", "q", "r")
        .cogroup(right.groupBy("dims", "q", "r"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def rotation(dims: int, seed: int) -> np.ndarray:
    """A random rotation; the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def one_bit_codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, their lengths, and the cosines between vectors and signs."""
    turned = vectors @ turn
    lengths = np.linalg.norm(vectors, axis=1)
    cosines = np.abs(turned).sum(1) / (lengths * np.sqrt(vectors.shape[1]))
    return np.packbits(turned > 0, axis=1), lengths, cosines


def estimated_products(queries: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray], turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of all inner products of queries and coded vectors, and the half-widths of their bounds."""
    packed, lengths, cosines = codes
    dims = queries.shape[1]
    signs = np.unpackbits(packed, axis=1, count=dims).astype(np.float32) * 2 - 1
    turned = (queries @ turn).astype(np.float32)
    estimate = (turned @ signs.T) * (lengths / (np.sqrt(dims) * cosines)).astype(np.float32)
    spread = lengths * np.sqrt(np.maximum(1 / cosines**2 - 1, 0) / max(1, dims - 1))
    return estimate, BOUND * np.linalg.norm(queries, axis=1)[:, None] * spread[None, :]


def _search(asked: pd.DataFrame, held: pd.DataFrame, k: int, seed: int) -> pd.DataFrame:
    """The k best candidates of a block for each query of a block, with exact scores."""
    if not len(asked) or not len(held):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    held = held.sort_values("vec_id")
    ids, vectors = held["vec_id"].to_numpy(), np.stack(held["embedding"].to_numpy())
    turn = rotation(vectors.shape[1], seed)
    codes = one_bit_codes(vectors, turn)
    return pd.concat(_reranked(asked.iloc[i : i + 256], ids, vectors, codes, turn, k) for i in range(0, len(asked), 256))


def _reranked(asked: pd.DataFrame, ids: np.ndarray, vectors: np.ndarray, codes: tuple, turn: np.ndarray, k: int) -> pd.DataFrame:
    query_ids, queries = asked["vec_id"].to_numpy(), np.stack(asked["embedding"].to_numpy())
    estimate, width = estimated_products(queries, codes, turn)
    own = ids[None, :] == query_ids[:, None]
    low = np.where(own, -np.inf, estimate - width)
    # Some k candidates reach at least the k-th best lower bound; whatever can't is out.
    reach = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    found: Iterator = (np.flatnonzero(row) for row in (estimate + width >= reach[:, None]) & ~own)
    parts = []
    for query_id, query, at in zip(query_ids, queries, found, strict=True):
        scores = np.einsum("ij,j->i", vectors[at], query)
        best = np.argsort(-scores, kind="stable")[:k]
        parts.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][best], "score": scores[best]}))
    return pd.concat(parts)
