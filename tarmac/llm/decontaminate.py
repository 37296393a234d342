"""Benchmark passages in training documents, by Wu-Manber search over words.

Benchmark texts are cut into windows of consecutive words.  A scan looks at
the last two words of a possible occurrence: a table of shifts says how far
the search can jump when no window has this pair there, or, when some window
ends in it, which windows to compare word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.batches import slices, texts_of

WINDOW_WORDS = 10
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = re.compile("[A-Z]+")
BLOCK_BYTES = 64 << 20


def words_of(text: str) -> list[str]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case and all other letters as they are."""
    if text.isascii():
        return WORD.findall(text.lower())
    return WORD.findall(UPPER.sub(lambda m: m[0].lower(), text))


def windows_of(words: Sequence[str], size: int = WINDOW_WORDS) -> list[tuple[str, ...]]:
    """All windows of ``size`` words; fewer words make one window."""
    return [tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []


class WindowSearch:
    """Finds many windows of one length at once."""

    def __init__(self, windows: set[tuple[str, ...]]):
        self.length = len(next(iter(windows)))
        self.block = min(2, self.length)
        self.skip = self.length - self.block + 1
        self.shifts: dict[tuple[str, ...], int] = {}
        self.ending: dict[tuple[str, ...], set[tuple[str, ...]]] = defaultdict(set)
        for window in windows:
            for end in range(self.block, self.length + 1):
                block = window[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.skip), self.length - end)
            self.ending[window[-self.block :]].add(window)

    def find(self, words: list[str]) -> Iterator[tuple[int, tuple[str, ...]]]:
        """Start and window of every occurrence."""
        end, last, length, skip = self.length, len(words), self.length, self.skip
        shift = self.shifts.get
        pairs = self.block == 2
        while end <= last:
            block = (words[end - 2], words[end - 1]) if pairs else (words[end - 1],)
            jump = shift(block, skip)
            if jump:
                end += jump
                continue
            window = tuple(words[end - length : end])
            if window in self.ending[block]:
                yield end - length, window
            end += 1


def _search(items: list[tuple[int, str]]) -> tuple[dict[tuple[str, ...], set[str]], list[WindowSearch]]:
    """The items that own each window, and a search for each window length."""
    owners: dict[tuple[str, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        for window in windows_of(words_of(text)):
            owners[window].add(str(item_id))
    lengths: dict[int, set] = defaultdict(set)
    for window in owners:
        lengths[len(window)].add(window)
    return owners, [WindowSearch(windows) for windows in lengths.values()]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Where documents repeat windows of benchmark items.

    One row per row of ``docs`` (``text`` and others): the columns ``keep``,
    ``n_words``, ``hits`` (start and end of each run of hit words, counted in
    words) and ``item_ids`` (sorted as strings).  Texts that are null or have
    no words have no hits; such items of ``benchmark`` (``item_id``,
    ``text``) match nothing.  Benchmarks of over 64 MB are searched for block
    by block."""
    added = T.StructType().add("_text", "string").add("n_words", "long")
    added = added.add("hits", T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))).add("item_ids", T.ArrayType(T.StringType()))
    if taken := {*keep} & {*added.names}:
        raise ValueError(f"output columns {sorted(taken)} are among the kept ones")
    schema = T.StructType([*(docs.schema[c] for c in keep), *added])
    hit_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    nothing = [F.lit(None).cast(added[name].dataType).alias(name) for name in added.names[1:]]
    found = docs.select(*keep, F.col("text").alias("_text"), *nothing)
    blocks = list(map(spark.sparkContext.broadcast, _blocks(benchmark)))
    for number, block in enumerate(blocks, 1):

        def search(batches: Iterator[pa.RecordBatch], block=block, last=number == len(blocks)) -> Iterator[pa.RecordBatch]:
            owners, searches = _search(block.value)
            for batch in slices(batches, "_text"):
                counts, hits, ids = [], [], []
                earlier = zip(batch.column("hits").to_pylist(), batch.column("item_ids").to_pylist())
                for text, (spans_before, ids_before) in zip(texts_of(batch, "_text"), earlier):
                    words = words_of(text)
                    places = [(x["start"], x["end"]) for x in spans_before or ()]
                    seen = set(ids_before or ())
                    for start, window in (x for s in searches for x in s.find(words)):
                        places.append((start, start + len(window)))
                        seen.update(owners[window])
                    spans: list[dict[str, int]] = []
                    for start, end in sorted(places):
                        if spans and start <= spans[-1]["end"]:
                            spans[-1]["end"] = max(end, spans[-1]["end"])
                        else:
                            spans.append({"start": start, "end": end})
                    counts.append(len(words))
                    hits.append(spans)
                    ids.append(sorted(seen))
                text = pa.nulls(batch.num_rows, pa.string()) if last else batch.column("_text")
                columns = [*batch.columns[: len(keep)], text, pa.array(counts, pa.int64()), pa.array(hits, hit_type), pa.array(ids, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        found = found.mapInArrow(search, schema)
    return found.drop("_text")
