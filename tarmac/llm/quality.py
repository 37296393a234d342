"""Text quality by a generalised additive model with pairwise terms.

The score is the logistic of a sum of lookups: one table per feature, and one
per pair of features that interact.  The tables are learnt by boosting that
goes round the features in turn, each time adding a small tree over one
feature's bins.  Scoring a million documents is a few array additions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.batches import slices, texts_of

TRAIN_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, SMOOTHING = 150, 0.15, 2.0
KEEP_SCORE = 0.7

FEATURES = (
    "words", "word_length", "distinct_words", "repeated_neighbours", "top_word", "capitals",
    "digits", "stops", "other_marks", "beyond_ascii", "distinct_lines", "line_words",
)


def features_of(text: str) -> tuple[float, ...]:
    """The values of ``FEATURES``; all shares are 0 for a text without words."""
    words = text.split()
    n = len(words)
    if not n:
        return (0.0,) * len(FEATURES)
    counts = Counter(words)
    letters = len(text) - text.count(" ")
    kinds = np.bincount(np.frombuffer(text.encode("latin-1", "replace"), np.uint8), minlength=256)
    capitals, small, digits = kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum()
    stops = kinds[44] + kinds[46]
    marks = kinds[33:127].sum() - capitals - small - digits - stops
    lines = text.split("\n")
    return (
        float(np.log1p(n)),
        letters / n,
        len(counts) / n**0.8,
        sum(map(eq, words, words[1:])) / n,
        max(counts.values()) / n,
        capitals / (capitals + small + 1),
        digits / letters,
        stops / n,
        marks / letters,
        kinds[128:].sum() / letters,
        len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))),
    )


def feature_rows(texts: list[str]) -> np.ndarray:
    return np.array([features_of(t) for t in texts], np.float32).reshape(-1, len(FEATURES))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + SMOOTHING)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SMOOTHING)


def line_tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree over one feature's bins, from each bin's sums of gradients and
    curvatures: the value of every bin."""
    cuts = [0, len(g)]
    for _ in range(leaves - 1):
        best = (0.0, 0)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                left, weight = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
                total, whole = g[a:b].sum(), h[a:b].sum()
                gains = _gain(left, weight) + _gain(total - left, whole - weight) - _gain(total, whole)
                k = int(np.argmax(gains))
                best = max(best, (float(gains[k]), a + k + 1))
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    starts = cuts[:-1]
    return np.repeat(_leaf(np.add.reduceat(g, starts), np.add.reduceat(h, starts)), np.diff(cuts))


def plane_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut along each of two features: the gain, and every cell's value."""

    def quarters(x: np.ndarray) -> np.ndarray:
        low = np.cumsum(np.cumsum(x, 0), 1)
        a, rows, columns = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1]
        return np.stack([a, rows - a, columns - a, low[-1, -1] - rows - columns + a])

    gs, hs = quarters(g), quarters(h)
    gains = _gain(gs, hs).sum(0) - _gain(g.sum(), h.sum())
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    a, b, c, d = _leaf(gs[:, i, j], hs[:, i, j])
    rows, columns = np.arange(g.shape[0])[:, None] > i, np.arange(g.shape[1])[None] > j
    return float(gains[i, j]), np.where(rows, np.where(columns, d, c), np.where(columns, b, a))


@dataclass
class AdditiveModel:
    """Bin edges and tables; see :func:`fit`."""

    edges: list[np.ndarray]
    start: float
    lines: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k]) for k, e in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins = self.bins(rows)
        total = self.start + sum(self.lines[k][b] for k, b in enumerate(bins))
        for i, j, table in self.pairs:
            total = total + table[bins[i] * PAIR_BINS // BINS, bins[j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> AdditiveModel:
    """Learn the tables.  Without both labels the score is their constant
    (0.5 without rows)."""
    n = rows.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.zeros(0) for k in range(n)]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((n, BINS)), [])
    if len(set(labels.tolist())) < 2:
        return model
    bins = model.bins(rows)
    total = np.full(len(rows), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k in range(n):
            g, h = slopes()
            step = RATE * line_tree(np.bincount(bins[k], g, BINS), np.bincount(bins[k], h, BINS))
            model.lines[k] += step
            total += step[bins[k]]
    cells = {(i, j): bins[i] * PAIR_BINS // BINS * PAIR_BINS + bins[j] * PAIR_BINS // BINS for i, j in combinations(range(n), 2)}

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        g, h = slopes()
        return plane_tree(*(np.bincount(cells[pair], x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in (g, h)))

    chosen = sorted(cells, key=lambda pair: -tree(pair)[0])[:PAIRS]
    model.pairs = [(i, j, np.zeros((PAIR_BINS, PAIR_BINS))) for i, j in chosen]
    for _ in range(rounds // 3):
        for i, j, table in model.pairs:
            step = RATE * tree((i, j))[1]
            table += step
            total += step.ravel()[cells[i, j]]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_ROWS) -> AdditiveModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1)
    marks, on at most ``limit`` labels picked by a hash of their ids.  Labels
    that are null, or without a document, are left out."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = feature_rows(texts_of(batch, "text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), lists], names=["quality", "features"])

    # The picked labels are bounded by ``limit``.
    marked = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("quality").cast("int").alias("quality"), "text")
    found = marked.mapInArrow(measure, "quality int, features array<float>").toArrow()
    rows = found.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    labels_found = found.column("quality").to_numpy().astype(float)
    order = np.lexsort([*rows.T, labels_found])  # the same model however the rows arrive
    return fit(rows[order], labels_found[order])


def score_quality(docs: DataFrame, model: AdditiveModel, keep: Sequence[str] = ("doc_id",), output: str = "score") -> DataFrame:
    """The columns ``keep`` and the ``output`` (0 to 1, higher is better) of
    every row; a null text counts as empty."""
    if output in keep:
        raise ValueError(f"the output column {output} is among the kept ones")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = [*keep, output]
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(output, T.DoubleType(), False)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            scores = sent.value.score(feature_rows(texts_of(batch, "_text")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=names)

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(score, schema)
