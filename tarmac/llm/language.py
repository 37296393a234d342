"""Language identification by a bidirectional gated recurrent network.

The network reads the bytes of a word from both ends and labels every byte
with a language; a document's probabilities are the mean over its bytes.
Words are read apart, so each distinct word is read once per worker.
Training is plain backpropagation through time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import slices, texts_of

TRAIN_DOCS, TRAIN_WORDS = 2_000, 40_000
STATES, STEPS, BATCH, RATE = 12, 500, 256, 0.01
WORD = re.compile(r"[^\W\d_]{1,16}")  # a longer word is read in parts
WORD_CACHE = 500_000
READ_WORDS = 8192
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def byte_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of words as columns (time by word), and which are real."""
    raw = [w.encode() for w in words]
    longest = max(map(len, raw), default=1)
    table = np.frombuffer(b"".join(x.ljust(longest, b"\0") for x in raw), np.uint8).reshape(-1, longest).T
    return table, np.arange(longest)[:, None] < np.array([len(x) for x in raw])


class Reader:
    """One direction of the network: a gated recurrent unit over bytes."""

    def __init__(self, rng: np.random.Generator):
        self.weights = {
            "byte": rng.normal(0, 0.3, (256, 3 * STATES)).astype(np.float32),
            "state": rng.normal(0, 0.3, (STATES, 3 * STATES)).astype(np.float32),
            "bias": np.zeros(STATES, np.float32),
        }

    def read(self, table: np.ndarray, real: np.ndarray, steps: list | None = None) -> np.ndarray:
        """The state after each byte; padding leaves the state as it is.
        ``steps`` gathers what :meth:`learn` needs."""
        w, n = self.weights, STATES
        h = np.zeros((table.shape[1], n), np.float32)
        out = np.empty((*table.shape, n), np.float32)
        for t, (x, m) in enumerate(zip(table, real[..., None])):
            a, b = w["byte"][x], h @ w["state"]
            gates = _sigmoid(a[:, : 2 * n] + b[:, : 2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            inner = b[:, 2 * n :] + w["bias"]
            new = np.tanh(a[:, 2 * n :] + reset * inner)
            if steps is not None:
                steps.append((x, m, h, keep, reset, inner, new))
            h = np.where(m, keep * h + (1 - keep) * new, h)
            out[t] = h
        return out

    def learn(self, steps: list, slopes: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, from those of all states."""
        w, n = self.weights, STATES
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        later = np.zeros_like(slopes[0])
        for (x, m, h, keep, reset, inner, new), slope in zip(reversed(steps), slopes[::-1]):
            d = later + slope
            moved = d * m
            d_new = moved * (1 - keep) * (1 - new * new)
            d_keep = moved * (h - new) * keep * (1 - keep)
            d_reset = d_new * inner * reset * (1 - reset)
            into_byte = np.concatenate([d_keep, d_reset, d_new], 1)
            into_state = np.concatenate([d_keep, d_reset, d_new * reset], 1)
            np.add.at(grads["byte"], x, into_byte)
            grads["state"] += h.T @ into_state
            grads["bias"] += into_state[:, 2 * n :].sum(0)
            later = d * ~m + moved * keep + into_state @ w["state"].T
        return grads


class LanguageModel:
    """Two readers and the layer that labels each byte from their states."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = (Reader(rng), Reader(rng))
        self.label = {"weights": rng.normal(0, 0.3, (2 * STATES, len(languages))).astype(np.float32), "bias": np.zeros(len(languages), np.float32)}

    def _label(self, table: np.ndarray, real: np.ndarray, steps: tuple[list | None, list | None] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        forward = self.readers[0].read(table, real, steps[0])
        backward = self.readers[1].read(table[::-1], real[::-1], steps[1])[::-1]
        states = np.concatenate([forward, backward], 2)
        odds = states @ self.label["weights"] + self.label["bias"]
        odds = np.exp(odds - odds.max(2, keepdims=True))
        return states, odds / odds.sum(2, keepdims=True)

    def word_sums(self, words: list[str]) -> np.ndarray:
        """Each word's sum, over its bytes, of the languages' probabilities."""
        words_by_length = sorted(range(len(words)), key=lambda k: len(words[k]))
        out = np.zeros((len(words), len(self.languages)), np.float32)
        for k in range(0, len(words), READ_WORDS):
            part = words_by_length[k : k + READ_WORDS]
            table, real = byte_table([words[i] for i in part])
            out[part] = (self._label(table, real)[1] * real[..., None]).sum(0)
        return out

    def gradients(self, words: list[str], targets: np.ndarray) -> tuple[float, list[tuple[dict, dict]]]:
        """Mean loss of a batch, and each part's weights with their gradients."""
        table, real = byte_table(words)
        steps: tuple[list, list] = ([], [])
        states, odds = self._label(table, real, steps)
        count = real.sum()
        loss = -(np.log(odds[:, np.arange(len(words)), targets] + 1e-12) * real).sum() / count
        slope = odds.copy()
        slope[:, np.arange(len(words)), targets] -= 1
        slope *= real[..., None] / count
        of_label = {"weights": np.einsum("tbs,tbl->sl", states, slope), "bias": slope.sum((0, 1))}
        into = slope @ self.label["weights"].T
        forward = self.readers[0].learn(steps[0], into[..., :STATES])
        backward = self.readers[1].learn(steps[1], into[::-1, :, STATES:])
        return float(loss), [(self.label, of_label), (self.readers[0].weights, forward), (self.readers[1].weights, backward)]

    def train(self, words: list[str], targets: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> None:
        """Adam over batches of words drawn by the root of their counts."""
        rng, chance = np.random.default_rng(1), np.sqrt(counts) / np.sqrt(counts).sum()
        moments: dict[tuple[int, str], list] = {}
        for step in range(1, steps + 1):
            picked = rng.choice(len(words), BATCH, p=chance)
            rate = RATE * min(1, 2 - 2 * step / (steps + 1))
            for weights, grads in self.gradients([words[k] for k in picked], targets[picked])[1]:
                for name, g in grads.items():
                    m = moments.setdefault((id(weights), name), [0, 0])
                    m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
                    weights[name] -= (rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def train_languages(docs: DataFrame, docs_limit: int = TRAIN_DOCS, words_limit: int = TRAIN_WORDS) -> LanguageModel | None:
    """Learn the values of ``lang`` from the words of at most ``docs_limit``
    documents, picked by a hash of their ids, and of their words at most
    ``words_limit``.  Rows without a language or text are left out; without
    any words there is no model."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    picked = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(docs_limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = Counter(chain.from_iterable(zip(repeat(lang), WORD.findall(text.lower())) for lang, text in zip(batch.column(0).to_pylist(), texts_of(batch, "text"))))
            columns = [[k[0] for k in found], [k[1] for k in found], [*found.values()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["lang", "word", "n"])

    sample = known.join(F.broadcast(picked), "doc_id").select("lang", "text")
    words = sample.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rows = sorted(words.orderBy(F.xxhash64("word", "lang"), "word", "lang").limit(words_limit).collect())
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    model = LanguageModel(languages)
    model.train([r.word for r in rows], np.array([languages.index(r.lang) for r in rows]), np.array([r.n for r in rows], float))
    return model


class WordSums:
    """The sums of the words a worker has met; about ``WORD_CACHE`` of them."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.sums = np.zeros((0, len(self.model.languages)), np.float32)

    def of_texts(self, texts: list[str]) -> np.ndarray:
        """Each text's mean over its letters' bytes; 0 without letters."""
        if len(self.numbers) > WORD_CACHE:
            self._forget()
        found = [WORD.findall(t.lower()) for t in texts]
        words = [*chain.from_iterable(found)]
        unseen = [w for w in dict.fromkeys(words) if w not in self.numbers]
        if unseen:
            self.numbers.update(zip(unseen, range(len(self.sums), len(self.sums) + len(unseen))))
            self.sums = np.concatenate([self.sums, self.model.word_sums(unseen)])
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        ends = np.cumsum([0, *map(len, found)])
        running = np.concatenate([np.zeros((1, self.sums.shape[1])), np.cumsum(self.sums[numbers], 0, dtype=np.float64)])
        totals = running[ends[1:]] - running[ends[:-1]]
        return totals / np.maximum(totals.sum(1, keepdims=True), 1e-9)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the language's probability, of
    every row.  A null text, or one without letters, is ``und`` with score 0;
    so is every text without a model."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = WordSums(sent.value) if sent.value else None
        for batch in slices(batches, "text"):
            if sums:
                odds = sums.of_texts(texts_of(batch, "text"))
                best, scores = odds.argmax(1), np.minimum(odds.max(1), 1.0)
                names = [sums.model.languages[k] if s > 0 else UNKNOWN for k, s in zip(best.tolist(), scores.tolist())]
            else:
                names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
