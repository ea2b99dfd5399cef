"""A quality classifier whose score is a sum of table look-ups.

The model is a generalised additive model with pairwise interactions. Each feature of a
text falls into a bin. Boosting takes the features in turn, fits a shallow tree to what
is still unexplained and adds it to the feature's table; then it does the same for the
pairs of features that interact most. Scoring adds up one entry of each table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import shingle_sequence, utf8_chunks, word_hashes

FEATURES = (
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "mark_share", "pipe_share", "beyond_ascii_share",
    "distinct_word_share", "top_word_share", "distinct_shingle_share", "distinct_line_share", "words_per_line",
)
#: Labelled rows that a model is trained on, at most.
TRAINING_ROWS = 20_000
BINS = 32
PASSES = 60
PAIRS = 6
RATE = 0.25
#: Second derivatives that every leaf has beforehand.
CALM = 5.0


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; a null or empty text has only zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    for start, data, offsets in utf8_chunks(texts):
        if not len(data):
            continue
        hashes, first = word_hashes(data, offsets)
        joined = shingle_sequence(hashes, 5)
        kinds = _byte_kinds()[data]
        tallies = np.stack([np.concatenate(([0], np.cumsum(kinds == k)))[offsets] for k in range(1, 7)], 1)
        tallies = np.diff(tallies, axis=0)
        breaks = np.flatnonzero(data == ord("\n"))
        for i, (a, b, lo, hi) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            if a == b:
                continue
            _, times = np.unique(hashes[a:b], return_counts=True)
            cuts = breaks[np.searchsorted(breaks, lo) : np.searchsorted(breaks, hi)]
            lines = data[lo:hi].tobytes().split(b"\n")
            size, words = hi - lo, b - a
            out[start + i] = (
                np.log1p(words), size / words, *(tallies[i] / size), len(times) / words, times.max() / words,
                len(np.unique(joined[a : b - 4])) / (words - 4) if words > 4 else 1.0, len(set(lines)) / len(lines), words / (len(cuts) + 1),
            )
    return out


def _byte_kinds() -> np.ndarray:
    """Upper case 1, digits 2, symbols 3, exclamation and question marks 4, pipes 5, bytes beyond ASCII 6."""
    kinds = np.zeros(256, np.uint8)
    for kind, letters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@[]^_{}~\\`", b"!?", b"|", bytes(range(128, 256))), 1):
        kinds[list(letters)] = kind
    return kinds


@dataclass
class AdditiveModel:
    """Bin edges and tables of a trained model; an untrained one gives every text an even chance."""

    edges: list[np.ndarray] = field(default_factory=list)
    tables: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS)))
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS, BINS)))
    start: float = 0.0

    def binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, k], "right") for k, e in enumerate(self.edges)], 1)

    def chance(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        total = np.full(len(features), self.start)
        if self.edges:
            bins = self.binned(features)
            for k, table in enumerate(self.tables):
                total += table[bins[:, k]]
            for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
                total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Train on rows of features and their labels (0 or 1); with one label only, the model is a constant."""
    if not len(labels) or labels.min() == labels.max():
        return AdditiveModel(start=0.0 if not len(labels) else 4.0 * (2 * labels[0] - 1))
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(column, steps)) for column in features.T], np.zeros((features.shape[1], BINS)))
    model.start = float(np.log(labels.mean() / (1 - labels.mean())))
    bins, total = model.binned(features), np.full(len(labels), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(PASSES):
        for k in range(features.shape[1]):
            g, h = (np.bincount(bins[:, k], x, BINS) for x in slopes())
            change = RATE * _tree(g, h)
            model.tables[k] += change
            total += change[bins[:, k]]

    every = [(a, b) for a in range(features.shape[1]) for b in range(a)]
    cells = lambda a, b: bins[:, a] * BINS + bins[:, b]
    grids = lambda a, b: [np.bincount(cells(a, b), x, BINS * BINS).reshape(BINS, BINS) for x in slopes()]
    model.pairs = sorted(every, key=lambda p: -_quadrants(*grids(*p))[1])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(PASSES):
        for k, (a, b) in enumerate(model.pairs):
            change = RATE * _quadrants(*grids(a, b))[0]
            model.pair_tables[k] += change
            total += change.ravel()[cells(a, b)]
    return model


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The values of a tree of depth two over the bins of one feature."""
    values = np.zeros(len(g))
    middle = _best_cut(g, h)
    for lo, hi in ((0, middle), (middle, len(g))):
        cut = lo + _best_cut(g[lo:hi], h[lo:hi])
        for a, b in ((lo, cut), (cut, hi)):
            values[a:b] = g[a:b].sum() / (h[a:b].sum() + CALM)
    return values


def _best_cut(g: np.ndarray, h: np.ndarray) -> int:
    if len(g) < 2:
        return len(g)
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g**2 / (left_h + CALM) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + CALM)
    return int(gain.argmax()) + 1


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The values of the best tree that cuts both features once, and its gain."""
    def corners(x: np.ndarray) -> list[np.ndarray]:
        sums = x.cumsum(0).cumsum(1)
        low = sums[:-1, :-1]
        return [low, sums[:-1, -1:] - low, sums[-1:, :-1] - low, sums[-1, -1] - sums[:-1, -1:] - sums[-1:, :-1] + low]

    parts = list(zip(corners(g), corners(h), strict=True))
    gain = sum(a**2 / (b + CALM) for a, b in parts)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    leaf = [float(a[i, j] / (b[i, j] + CALM)) for a, b in parts]
    values = np.empty_like(g)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaf
    return values, float(gain[i, j] - g.sum() ** 2 / (h.sum() + CALM))


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Train on the texts of labelled documents.

    `labels` has doc_id and quality (0 or 1); null labels and ids are left out. Of more than `rows` labels, those
    with the smallest hashes of their ids are taken. Only their features come to the driver.
    """
    taken = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(taken), "doc_id").select("quality", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), *map(pa.array, rows.T)], ["quality", *FEATURES])

    found = texts.mapInArrow(features, ", ".join(["quality int", *(f"{f} double" for f in FEATURES)])).orderBy("quality", *FEATURES).toPandas()
    return fit(found[[*FEATURES]].to_numpy(float), found["quality"].to_numpy(float))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) for every row of `documents`: the chance, from 0 to 1, that its text is of good quality.

    Only `text` counts; null and empty texts are alike and have a score too.
    """
    return documents.select("doc_id", "text").mapInArrow(_scores(model), "doc_id long, score double")


def keep_good(documents: DataFrame, model: AdditiveModel, least: float = 0.5) -> DataFrame:
    """The rows of `documents` whose text scores `least` or more, with all their columns."""

    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.chance(text_features(batch.column(place))) >= least))

    return documents.mapInArrow(run, documents.schema)


def _scores(model: AdditiveModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.chance(text_features(batch.column(1))))], ["doc_id", "score"])

    return run
