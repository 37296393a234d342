"""Exact duplicates by a cuckoo index of text digests.

Each task keeps an index of the digests it has seen lately and sends on one
row per live digest, so a text that a third of all rows repeat costs each
task one row.  A second pass over the digests, dealt out by digest, joins the
tasks' findings.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import stored

SPACES = " \t\n\x0b\x0c\r"
LIVE_DIGESTS = 200_000
SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """A cuckoo filter whose buckets also hold the keys.

    A key's fingerprint lies in one of two buckets, each computable from the
    other, so entries can move and be deleted.  A fingerprint that matches is
    checked against the key stored beside it: there are no false hits.  When
    an insertion finds no room, the index doubles and is filled again from
    its stored keys.  Keys are ``bytes`` of 8 or more evenly spread bytes."""

    def __init__(self, buckets: int = 1 << 8):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks = [0] * (buckets * SLOTS)  # 0: free
        self.entries: list[tuple[bytes, Any] | None] = [None] * (buckets * SLOTS)
        self.size = 0

    def _places(self, key: bytes) -> tuple[int, int, int]:
        """Fingerprint, first and second bucket of a key."""
        number = int.from_bytes(key[:8], "little")
        mark = (number >> 48) | 1 << 16
        first = number & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995 >> 7)) & self.mask

    def _find(self, key: bytes) -> int:
        mark, first, second = self._places(key)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.entries[slot][0] == key:
                    return slot
        return -1

    def get(self, key: bytes) -> Any:
        """The value stored with a key; None if it isn't there."""
        slot = self._find(key)
        return None if slot < 0 else self.entries[slot][1]

    def insert(self, key: bytes, value: Any) -> None:
        """Store a value with a key, in place of an earlier one."""
        slot = self._find(key)
        if slot >= 0:
            self.entries[slot] = (key, value)
            return
        mark, bucket, second = self._places(key)
        entry = (key, value)
        self.size += 1
        for move in range(MAX_MOVES):
            for b in (bucket, second) if move == 0 else (bucket,):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.entries[slot] = mark, entry
                        return
            slot = bucket * SLOTS + move % SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = self._other(bucket, mark)
        kept = [*filter(None, self.entries), entry]
        self._clear(2 * (self.mask + 1))
        for key, value in kept:
            self.insert(key, value)

    def delete(self, key: bytes) -> Any:
        """Take a key out and return its value; None if it isn't there."""
        slot = self._find(key)
        if slot < 0:
            return None
        value = self.entries[slot][1]
        self.marks[slot], self.entries[slot] = 0, None
        self.size -= 1
        return value

    def items(self) -> Iterator[tuple[bytes, Any]]:
        return filter(None, self.entries)


def _merge(live: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins rows (digest, rows, length, doc_id, row) of equal digest.  With
    more than ``live`` digests, the oldest leave the index and are sent on."""
    names = ["digest", "rows", "length", "doc_id", "row"]
    types = [pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]

    def rank(value: tuple) -> tuple:
        _, length, doc_id, row = value
        return -length, doc_id is None, doc_id or 0, row

    def out(found: list[tuple[bytes, tuple]]) -> pa.RecordBatch:
        columns = zip(*((digest, *value) for digest, value in found))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, order = CuckooIndex(), deque()
        for batch in batches:
            for digest, *value in zip(*(batch.column(n).to_pylist() for n in names)):
                known = index.get(digest)
                if known is None:
                    index.insert(digest, tuple(value))
                    order.append(digest)
                else:
                    best = min(known, tuple(value), key=rank)
                    index.insert(digest, (known[0] + value[0], *best[1:]))
            if live and index.size > live:
                old = [order.popleft() for _ in range(index.size - live // 2)]
                yield out([(digest, index.delete(digest)) for digest in old])
        found = list(index.items())
        for k in range(0, len(found), 10_000):
            yield out(found[k : k + 10_000])

    return merge


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 of a text without its white space; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), SPACES, ""), 256))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of texts that are equal apart from white space.

    One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``text_hash`` (Spark's ``xxhash64``), ``digest``, ``length`` in code points, ``keep_id`` and ``group_size`` of
    its group, and ``kept``, true for one row of each group: the longest
    original text, then the smallest ``doc_id`` (null last); of rows that
    repeat both, one.  Null texts count as empty, and empty texts are equal."""
    schema = "digest binary, rows long, length int, doc_id long, row long"
    rows = stored(
        docs.select(
            text_digest().alias("digest"),
            F.lit(1).cast("long").alias("rows"),
            F.length(F.coalesce("text", F.lit(""))).alias("length"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("text").alias("text_hash"),
        ),
        "exact-duplicates",
    )
    by_task = rows.drop("text_hash").mapInArrow(_merge(LIVE_DIGESTS), schema)
    keepers = by_task.repartition("digest").mapInArrow(_merge(None), schema)
    keepers = keepers.select("digest", F.col("rows").alias("group_size"), F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    return rows.join(keepers, "digest").select("doc_id", "text_hash", "digest", "length", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"))
