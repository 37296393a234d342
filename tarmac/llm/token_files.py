"""Token ids of a corpus as compact binary files.

A file holds a stretch of the corpus in document order:

    chunk*  index  footer

A chunk is a block of ``BLOCK_IDS`` ids (the last may be shorter), turned by
90 degrees: plane k holds bit k of every id, and each plane is compressed
with zstandard on its own.  High bits of frequent ids are mostly 0, so their
planes nearly vanish.  The index, compressed JSON, names each chunk's offset,
ids and plane sizes, and each document's id and token count.  The footer is
the index's length (8 bytes, little endian) and ``MAGIC``.  A line feed, which
no reader looks at, follows each chunk and the footer.

Spark's text writer puts the bytes down as they are, so the files can lie in
any store that Spark can write to.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tarmac.llm.batches import slices, texts_of
from tarmac.llm.bpe import TextEncoder

MAGIC = b"BITPLANE"
BLOCK_IDS = 1 << 16
ROWS_OUT = 512
# Text bytes encoded at a time, and how many new pieces the tokenizers library
# gets in one text and how many texts in one call: it needs about a hundred
# bytes for every token until the call's results are gone.
SLICE_BYTES = 1 << 20
JOINED_PIECES = 512
TEXTS_A_CALL = 32


def turn_bits(lanes: np.ndarray) -> np.ndarray:
    """Each 64-bit word as 8 x 8 bits with rows and columns exchanged; doing
    it twice gives the words back."""
    for step, mask in ((7, 0x00AA00AA00AA00AA), (14, 0x0000CCCC0000CCCC), (28, 0x00000000F0F0F0F0)):
        swap = (lanes ^ (lanes >> np.uint64(step))) & np.uint64(mask)
        lanes = lanes ^ swap ^ (swap << np.uint64(step))
    return lanes


def pack_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """A block of 32-bit ids as compressed bit planes, with their sizes.
    Planes above the highest bit in use are left out."""
    planes = int(ids.max()).bit_length() if len(ids) else 0
    whole = np.zeros(-(-len(ids) // 8) * 8, "<u4")
    whole[: len(ids)] = ids
    press, packed = zstandard.ZstdCompressor(level=3), []
    for k in range(0, planes, 8):
        lanes = (whole >> k).astype(np.uint8).view("<u8")
        turned = turn_bits(lanes).view(np.uint8).reshape(-1, 8).T
        packed += [press.compress(plane.tobytes()) for plane in turned[: planes - k]]
    return b"".join(packed), [len(x) for x in packed]


def unpack_ids(data: memoryview, count: int, sizes: list[int]) -> np.ndarray:
    """The ids of a block packed by :func:`pack_ids`."""
    press, at, ids = zstandard.ZstdDecompressor(), 0, np.zeros(-(-count // 8) * 8, "<u4")
    for k in range(0, len(sizes), 8):
        turned = np.zeros((len(ids) // 8, 8), np.uint8)
        for j, size in enumerate(sizes[k : k + 8]):
            turned[:, j] = np.frombuffer(press.decompress(data[at : at + size]), np.uint8)
            at += size
        ids |= turn_bits(turned.view("<u8").ravel()).view(np.uint8).astype("<u4") << k
    return ids[:count]


@cache
def library_encoder(path: str) -> TextEncoder:
    """An encoder that hands each new piece of text to the ``tokenizers``
    library; one per worker process, kept between tasks.  Spark keeps all cores
    busy already, so the library's own threads would only get in their way."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    # A byte-level vocabulary writes each byte of a token as one letter.
    token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        token_bytes[i] = len(token)

    def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that start with a space go to the library joined,
        ``JOINED_PIECES`` at a time; the bytes of the tokens tell where each ends."""
        starts = [k for k, x in enumerate(pieces) if k == 0 or x[:1] != " " or k % JOINED_PIECES == 0]
        joined = ["".join(pieces[a:b]) for a, b in zip(starts, [*starts[1:], len(pieces)])]
        calls = (tokenizer.encode_batch_fast(joined[k : k + TEXTS_A_CALL], add_special_tokens=False) for k in range(0, len(joined), TEXTS_A_CALL))
        ids = np.concatenate([np.array(e.ids, np.int32) for call in calls for e in call])
        piece_ends = np.cumsum([len(x.encode()) for x in pieces])
        tokens_before = np.searchsorted(np.cumsum(token_bytes[ids]), piece_ends, side="right")
        return ids, np.diff(tokens_before, prepend=0)

    return TextEncoder(encode_pieces, special)


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` to each, and write all ids in
    ascending order of ``doc_id`` (null first; equal ids by text).

    A null or empty text has the end id alone.  An empty table writes no
    chunk.  Columns other than ``doc_id`` and ``text`` are ignored.  Each
    partition of Spark's range sort becomes one file."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary_path)
        chunks, doc_ids, counts, at, rest = [], [], [], 0, np.zeros(0, np.int32)

        def row(data: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["chunk"])

        for batch in slices(batches, "text", SLICE_BYTES):
            ids, offsets = encoder.encode(texts_of(batch, "text"))
            rest = np.concatenate([rest, np.insert(ids, offsets[1:], end_id)])
            doc_ids += batch.column(0).to_pylist()
            counts += (np.diff(offsets) + 1).tolist()
            while len(rest) >= BLOCK_IDS:
                data, sizes = pack_ids(rest[:BLOCK_IDS])
                chunks.append([at, BLOCK_IDS, sizes])
                at, rest = at + len(data) + 1, rest[BLOCK_IDS:]
                yield row(data)
        if counts:
            if len(rest):
                data, sizes = pack_ids(rest)
                chunks.append([at, len(rest), sizes])
                yield row(data)
            index = {"shard": TaskContext.get().partitionId(), "tokens": sum(counts), "chunks": chunks, "doc_ids": doc_ids, "counts": counts}
            data = zstandard.compress(json.dumps(index).encode())
            yield row(data + len(data).to_bytes(8, "little") + MAGIC)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, "chunk binary").select(F.col("chunk").cast("string")).write.option("lineSep", "\n").text(path)


def read_index(content: memoryview) -> dict:
    """The index of one file."""
    end = len(content) - 1 - len(MAGIC)
    if bytes(content[end:-1]) != MAGIC:
        raise ValueError("not a token file, or cut short")
    size = int.from_bytes(content[end - 8 : end], "little")
    return json.loads(zstandard.decompress(content[end - 8 - size : end - 8]))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the files written to ``path``: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids``, the token ids
    as little-endian unsigned 32-bit integers."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read_index(memoryview(x.as_buffer())) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in (("shard", pa.int32()), ("tokens", pa.int64()))], names=["shard", "tokens"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "doc_id", "local_start", "n_tokens", "ids"]
        for content in (memoryview(x.as_buffer()) for batch in batches for x in batch.column(0)):
            index = read_index(content)
            chunks, have, start = iter(index["chunks"]), np.zeros(0, np.uint32), 0
            for k in range(0, len(index["counts"]), ROWS_OUT):
                counts = np.array(index["counts"][k : k + ROWS_OUT], np.int64)
                blocks, n = [have], len(have)
                while n < counts.sum():
                    at, count, planes = next(chunks)
                    blocks.append(unpack_ids(content[at : at + sum(planes)], count, planes))
                    n += count
                have = np.concatenate(blocks)
                ends = np.cumsum(counts)
                raw = have[: ends[-1]].tobytes()
                ids = [raw[4 * a : 4 * b] for a, b in zip((ends - counts).tolist(), ends.tolist())]
                columns = [pa.array([index["shard"]] * len(counts), pa.int32()), pa.array(index["doc_ids"][k : k + ROWS_OUT], pa.int64()), pa.array(start + ends - counts), pa.array(counts), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                have, start = have[ends[-1] :], start + int(ends[-1])

    # One row per file: small enough to send to every task.
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    bases = files.mapInArrow(sizes, "shard int, tokens long").select("shard", F.coalesce(before, F.lit(0)).alias("base"))
    rows = files.mapInArrow(unpack, "shard int, doc_id long, local_start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(bases), "shard").select("doc_id", (F.col("base") + F.col("local_start")).alias("start"), "n_tokens", "ids")
