"""Long passages that stand earlier in the corpus, found by suffix arrays.

Every stretch of ``PASSAGE`` bytes is a window.  Windows go to shards by the
least hash among the short strings inside them, so equal windows always meet
in one shard, and neighbouring windows mostly travel together as one segment.
A shard sets aside segments that nothing can match, keeps one of each group
of equal ones, and sorts all suffixes of the rest by induced sorting.  Equal
windows are then neighbours, and all but the earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import bytes_of, slices, take_ranges

PASSAGE = 100
ANCHOR = 16  # bytes of the short strings that decide on a window's shard
SIDE = (PASSAGE - ANCHOR) // 2  # bytes that a window has at least on one side of such a string
BLOCK_BYTES = 2 << 20
SHARD_BYTES = 32 << 20  # of text that a shard stands for
FACTOR = 0x9E3779B97F4A7C15
UNFACTOR = pow(FACTOR, -1, 1 << 64)
LAST, BREAK, FIRST_BYTE = 0, 1, 2  # symbols: end of all text, end of a segment, bytes from here on


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def string_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(raw * _powers(FACTOR, len(raw)), dtype=np.uint64)])
    found = (sums[size:] - sums[:-size]) * _powers(UNFACTOR, len(raw) - size + 1)
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def cut_segments(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of texts laid end to end, as runs with one least hash:
    that hash, the first and the end position of each run's bytes, and whether
    windows of the run may equal each other."""
    if len(raw) < PASSAGE:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2, np.zeros(0, bool))
    hashes = string_hashes(raw, ANCHOR)
    least, reach, wanted = hashes, 1, PASSAGE - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = np.zeros(len(raw) + 1, np.int8)  # where a window may start
    sizes = np.diff(offsets)
    long = sizes >= PASSAGE
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, (offsets[1:] - PASSAGE + 1)[long], -1)
    inside = np.cumsum(inside, dtype=np.int8)[: len(least)].astype(bool)
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    new[offsets[:-1][long]] = True
    starts = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + PASSAGE
    # Of two equal windows, the first has its least hash once more before the
    # second starts, and the second once more after the first ends.  So one window
    # before the last starts with that hash, and one after the first ends with it.
    opening = np.append(0, np.cumsum(hashes[: len(least)] == least))
    closing = np.append(0, np.cumsum(hashes[PASSAGE - ANCHOR :] == least))
    last = ends - PASSAGE
    periodic = (opening[last] > opening[starts]) & (closing[last + 1] > closing[starts + 1])
    return least[starts], starts, ends, periodic


class Buckets:
    """Places of the suffixes by their first symbol."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.counts = np.bincount(text, minlength=FIRST_BYTE + 256)
        self.ends = np.cumsum(self.counts)
        self.starts = self.ends - self.counts

    def put(self, order: np.ndarray, suffixes: np.ndarray, filled: np.ndarray, step: int) -> None:
        """Append suffixes to their buckets, upwards from the start
        (``step`` 1) or downwards from the end (-1)."""
        symbols = self.text[suffixes]
        by_symbol = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=len(self.counts))
        rank = np.arange(len(suffixes)) - np.repeat(np.cumsum(counts) - counts, counts)
        symbols = symbols[by_symbol]
        at = self.starts[symbols] + filled[symbols] + rank if step > 0 else self.ends[symbols] - 1 - filled[symbols] - rank
        order[at] = suffixes[by_symbol]
        filled += counts


def induce(buckets: Buckets, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from that of ``seeds``, the
    leftmost rising ones.  A falling suffix follows from the suffix after it
    in an upward pass, a rising one in a downward pass; a bucket's suffixes
    are handled together, and again as long as they add to their own bucket."""
    order = np.zeros(len(rising), np.int64)
    falling, filled = np.zeros(len(buckets.counts), np.int64), np.zeros(len(buckets.counts), np.int64)
    symbols = buckets.text[seeds]
    cuts = np.searchsorted(symbols, np.arange(len(buckets.counts) + 1))
    used = np.flatnonzero(buckets.counts).tolist()
    for c in used:
        done = 0
        while done < falling[c]:
            wave = order[buckets.starts[c] + done : buckets.starts[c] + falling[c]]
            done = int(falling[c])
            before = wave[wave > 0] - 1
            buckets.put(order, before[~rising[before]], falling, 1)
        before = seeds[cuts[c] : cuts[c + 1]]
        buckets.put(order, before[before > 0] - 1, falling, 1)
    for c in reversed(used):
        done = 0
        while done < filled[c]:
            wave = order[buckets.ends[c] - filled[c] : buckets.ends[c] - done][::-1]
            done = int(filled[c])
            before = wave[wave > 0] - 1
            buckets.put(order, before[rising[before]], filled, -1)
        wave = order[buckets.starts[c] : buckets.starts[c] + falling[c]][::-1]
        before = wave[wave > 0] - 1
        buckets.put(order, before[rising[before]], filled, -1)
        if c == LAST:
            order[0] = len(rising) - 1
    return order


def suffix_array(text: np.ndarray, depth: int = PASSAGE) -> np.ndarray:
    """All suffixes of ``text`` (symbols; ``LAST`` stands at its end only),
    sorted at least as far as their first ``depth`` symbols."""
    n = len(text)
    change = np.sign(np.diff(text.astype(np.int16)))
    at = np.where(change != 0, np.arange(n - 1), n)
    until = np.minimum.accumulate(at[::-1])[::-1]
    rising = np.append(change[np.minimum(until, n - 2)] > 0, True)
    least = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1  # leftmost rising suffixes, in text order
    buckets = Buckets(text)
    if len(least) > 1:
        # Substrings from one to the next sort by inducing from any order.
        rough = induce(buckets, rising, least[np.argsort(text[least], kind="stable")])
        number = np.full(n, -1, np.int64)
        number[least] = np.arange(len(least))
        ranked = number[rough]
        ranked = ranked[ranked >= 0]
        sizes = np.append(np.diff(least) + 1, 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * _powers(FACTOR, n), dtype=np.uint64)])
        content = (sums[least + sizes] - sums[least]) * _powers(UNFACTOR, n)[least]
        differ = (content[ranked][1:] != content[ranked][:-1]) | (sizes[ranked][1:] != sizes[ranked][:-1])
        names = np.empty(len(least), np.int64)
        names[ranked] = np.concatenate([[0], np.cumsum(differ)])
        # The string of names, sorted by ever longer stretches of itself.
        reach = 1
        while 2 * reach < depth + 2 and names.max() + 1 < len(names):
            ahead = np.zeros_like(names)
            ahead[:-reach] = names[reach:] + 1
            names = np.unique(names * (len(names) + 1) + ahead, return_inverse=True)[1]
            reach *= 2
        least = least[np.argsort(names, kind="stable")]
    return induce(buckets, rising, least)


def repeats(text: np.ndarray, windows: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Which windows (positions in ``text``, symbols) equal an earlier one by
    ``times``."""
    order = suffix_array(text)
    previous = np.empty(len(text), np.int64)
    previous[order[1:]] = order[:-1]
    previous[order[0]] = order[0]
    time = np.full(len(text), -1, np.int64)
    time[windows] = times
    # Permuted common prefixes, as far as they matter: eight bytes at a time.
    raw = np.maximum(text, FIRST_BYTE).astype(np.int64) - FIRST_BYTE
    padded = np.append(raw.astype(np.uint8), np.zeros(16, np.uint8)).tobytes()
    eight = np.empty(len(text) + 8, np.uint64)
    for k in range(8):
        part = np.frombuffer(padded, "<u8", (len(padded) - k) // 8, k)
        target = eight[k::8]
        target[:] = part[: len(target)]
    same = windows[(time[previous[windows]] >= 0) & (previous[windows] != windows)]
    for step in (*range(0, PASSAGE - 8, 8), PASSAGE - 8):
        same = same[eight[same + step] == eight[previous[same] + step]]
    joined = np.zeros(len(text), bool)
    joined[same] = True
    order = order[time[order] >= 0]
    first = np.flatnonzero(~joined[order])
    earliest = np.minimum.reduceat(time[order], first) if len(order) else np.zeros(0, np.int64)
    late = np.zeros(len(text), bool)
    late[order] = time[order] > np.repeat(earliest, np.diff(np.append(first, len(order))))
    return late[windows]


# What a segment carries on the way; its document is a number within the blob.
FIELDS = (("key", np.uint32), ("doc", np.uint32), ("start", np.uint32), ("size", np.uint32), ("periodic", np.bool_))
DOCUMENT = (("doc_id", np.int64), ("hash", np.int64))


def pack_segments(columns: dict[str, np.ndarray], text: np.ndarray) -> bytes:
    """Segments (``key``, ``doc_id``, ``hash``, ``start``, ``size``,
    ``periodic``), those of one document next to each other, and their bytes."""
    new = np.append(True, (np.diff(columns["doc_id"]) != 0) | (np.diff(columns["hash"]) != 0))
    documents = [columns[name][new].astype(kind).tobytes() for name, kind in DOCUMENT]
    numbered = columns | {"doc": np.cumsum(new) - 1}
    parts = [np.array([len(new), new.sum()], np.int64).tobytes(), *documents, *(numbered[name].astype(kind).tobytes() for name, kind in FIELDS), text.tobytes()]
    return zstandard.ZstdCompressor(level=6).compress(b"".join(parts))


def unpack_segments(blob: bytes) -> tuple[dict[str, np.ndarray], np.ndarray]:
    data, columns = zstandard.ZstdDecompressor().decompress(blob), {}
    count, documents = np.frombuffer(data, np.int64, 2).tolist()
    at = 16
    for fields, n in ((DOCUMENT, documents), (FIELDS, count)):
        for name, kind in fields:
            columns[name] = np.frombuffer(data, kind, n, at)
            at += n * np.dtype(kind).itemsize
    doc = columns.pop("doc")
    return columns | {name: columns[name][doc] for name, _ in DOCUMENT}, np.frombuffer(data, np.uint8, -1, at)


def may_match(keys: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which segments, laid end to end in ``text``, may share a window.

    A window reaches ``SIDE`` bytes to the left or to the right from the short
    string with its least hash.  So equal windows need equal bytes there, which
    most segments that merely share a common phrase do not have.  Where that
    string stands in a segment more than once, all segments of its key stay."""
    ends = np.cumsum(sizes)
    at = np.flatnonzero(string_hashes(text, ANCHOR) >> np.uint64(32) == np.repeat(keys, sizes)[: len(text) - ANCHOR + 1])
    owner = np.searchsorted(ends, at, side="right")
    inside = at + ANCHOR <= ends[owner]
    at, owner = at[inside], owner[inside]
    single = np.bincount(owner, minlength=len(keys)) == 1
    found = np.isin(keys, keys[~single])
    hashes = string_hashes(text, SIDE + ANCHOR)
    for first in (at - SIDE, at):
        whole = (first >= (ends - sizes)[owner]) & (first + SIDE + ANCHOR <= ends[owner])
        _, group, counts = np.unique(hashes[first[whole]], return_inverse=True, return_counts=True)
        found[owner[whole][counts[group] > 1]] = True
    return found


def repeated_in_block(columns: dict[str, np.ndarray], text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Repeated stretches among segments that may match each other: segment
    number, start and end in the segment's document."""
    sizes = columns["size"].astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    data = text.tobytes()
    whole = np.array([hash(data[a : a + n]) for a, n in zip(offsets.tolist(), sizes.tolist())], np.int64)
    by_time = np.lexsort((columns["start"], columns["hash"], columns["doc_id"]))
    # Equal segments: the earliest stands for all, the others are repeats.
    _, first, group = np.unique(whole[by_time], return_index=True, return_inverse=True)
    leader = by_time[first][group]
    later = by_time[leader != by_time]
    yield later, columns["start"][later].astype(np.int64), columns["start"][later] + sizes[later]
    kept = by_time[np.sort(first)]
    keys, counts = np.unique(columns["key"][kept], return_counts=True)
    kept = kept[np.isin(columns["key"][kept], keys[counts > 1]) | columns["periodic"][kept]]
    if len(kept):
        near = may_match(columns["key"][kept], take_ranges(text, offsets[kept], sizes[kept]), sizes[kept])
        kept = kept[near | columns["periodic"][kept]]
    if not len(kept):
        return
    sizes, offsets = sizes[kept], offsets[kept]
    at = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.full(int(sizes.sum()) + len(kept) + 1, BREAK, np.uint16)
    inner = np.repeat(at - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    symbols[inner] = take_ranges(text, offsets, sizes).astype(np.uint16) + FIRST_BYTE
    symbols[-1] = LAST
    counts = sizes - PASSAGE + 1
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner = np.repeat(np.arange(len(kept)), counts)
    ids = np.stack([columns["doc_id"][kept], columns["hash"][kept]])
    doc = np.concatenate([[0], np.cumsum((np.diff(ids) != 0).any(0))])  # ``kept`` is in order of time
    start = columns["start"][kept].astype(np.int64)[owner] + step
    late = repeats(symbols, at[owner] + step, (doc[owner] << 32) | start)
    edge = np.flatnonzero(late & ~np.concatenate([[False], late[:-1] & (owner[1:] == owner[:-1])]))
    last = np.flatnonzero(late & ~np.concatenate([late[1:] & (owner[1:] == owner[:-1]), [False]]))
    yield kept[owner[edge]], start[edge], start[last] + PASSAGE


def find_repeats(docs: DataFrame, shards: int) -> DataFrame:
    """Repeated stretches as ``doc_id``, ``text_hash`` and ``spans``, an array
    of numbers ``start << 32 | end`` in bytes, which may overlap."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw, offsets = bytes_of(batch, "text")
            keys, starts, ends, periodic = cut_segments(raw, offsets)
            owner = np.searchsorted(offsets, starts, side="right") - 1
            columns = {"key": keys >> np.uint64(32), "start": starts - offsets[owner], "size": ends - starts, "periodic": periodic}
            columns |= {"doc_id": batch.column(0).to_numpy()[owner], "hash": batch.column(1).to_numpy()[owner]}
            shard = (keys % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            bounds = np.searchsorted(shard[order], np.arange(shards + 1)).tolist()
            found = []
            for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if b > a:
                    part = order[a:b]
                    found.append((k, pack_segments({n: c[part] for n, c in columns.items()}, take_ranges(raw, starts[part], (ends - starts)[part]))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["shard", "segments"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs: dict[int, list[bytes]] = {}
        for batch in batches:
            for shard, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                blobs.setdefault(shard, []).append(blob)
        for shard in sorted(blobs):
            yield from match_shard(blobs.pop(shard))

    def match_shard(blobs: list[bytes]) -> Iterator[pa.RecordBatch]:
        # Keys first: most segments have a key of their own, do not repeat
        # themselves and are never needed again.
        keys, counts = np.unique(np.concatenate([unpack_segments(b)[0]["key"] for b in blobs]), return_counts=True)
        keys = keys[counts > 1]
        parts = []
        while blobs:
            columns, text = unpack_segments(blobs.pop())
            sizes = columns["size"].astype(np.int64)
            wanted = np.flatnonzero(np.isin(columns["key"], keys) | columns["periodic"])
            parts.append(({n: c[wanted] for n, c in columns.items()}, take_ranges(text, (np.cumsum(sizes) - sizes)[wanted], sizes[wanted])))
        columns = {n: np.concatenate([p[0][n] for p in parts]) for n in parts[0][0]}
        text = np.concatenate([p[1] for p in parts])
        del parts
        sizes = columns["size"].astype(np.int64)
        offsets = np.cumsum(sizes) - sizes
        order = np.argsort(columns["key"], kind="stable")
        key, block = columns["key"][order], np.cumsum(sizes[order]) // BLOCK_BYTES
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else []
        cuts = [*(s for k, s in enumerate(starts) if k == 0 or block[s] != block[starts[k - 1]]), len(key)]
        for a, b in zip(cuts, cuts[1:]):
            part = order[a:b]
            mine = {n: c[part] for n, c in columns.items()}
            for who, start, end in repeated_in_block(mine, take_ranges(text, offsets[part], sizes[part])):
                if len(who):
                    spans = [pa.array(mine["doc_id"][who]), pa.array(mine["hash"][who]), pa.array((start << 32) | end)]
                    yield pa.RecordBatch.from_arrays(spans, names=["doc_id", "text_hash", "span"])

    pieces = docs.mapInArrow(cut, "shard long, segments binary").repartition(shards, "shard")
    return pieces.mapInArrow(match, "doc_id long, text_hash long, span long").groupBy("doc_id", "text_hash").agg(F.collect_list("span").alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the bytes covered by a string of ``PASSAGE`` bytes that
    also starts earlier: in a document of smaller ``doc_id`` (null counts as
    largest), or earlier in the same one.

    One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_bytes`` in UTF-8, ``removed`` (start and end of each removed run) and
    ``kept``, the remaining bytes, which may end inside a character.  Repeats
    are judged on the input.  Null counts as empty.  Rows that repeat both
    ``doc_id`` and text count as one document; of different texts with one
    ``doc_id``, the order is fixed but arbitrary."""
    # As many shards as the texts need, so that none grows with the corpus.
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // SHARD_BYTES)
    source = docs.select(
        F.col("doc_id").cast("long").alias("real_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    repeated = find_repeats(source.select("doc_id", "text_hash", "text").where(F.octet_length("text") >= PASSAGE), shards)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches, "text"):
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, runs, rest, at = text.as_buffer().to_pybytes(), [], [], 0
                for span in sorted(spans.as_py() or ()):
                    start, end = span >> 32, span & 0xFFFFFFFF
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"start": start, "end": end})
                for r in runs:
                    rest.append(data[at : r["start"]])
                    at = r["end"]
                sizes.append(len(data))
                removed.append(runs)
                kept.append(b"".join([*rest, data[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, run), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    marked = source.join(repeated, ["doc_id", "text_hash"], "left").select(F.col("real_id").alias("doc_id"), "text", "spans")
    return marked.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary")
