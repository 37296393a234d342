"""Near duplicates by a chosen-path set similarity join.

A document is its set of five-word shingles, and shingles are ordered by many
random hashes.  Each of several independent trees sends a document down paths
of its smallest shingles: documents that share most of their shingles mostly
choose a path in common.  At each level a node picks one hash, or two with a
chance of 1 in 3.  A pair at the threshold shares 3 of 4 choices, so it meets
in one child on average however deep the tree is.  Branching stops as soon as
a node is small, or almost all its documents are known to hang together: the
few others are then compared with each of them.

Inside a node, documents are compared by sketch.  Clear resemblance is
confirmed on the texts first.  What is unclear after that is settled in the
node on whole sets, and only links that join two groups leave it.

Texts with the same words are one document here, so groups of copies, however
large, cost one path.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from tarmac.llm.batches import slices, texts_of
from tarmac.session import stored

SHINGLE = 5
ALIKE_PERCENT = 75
# Ten trees of one level miss a pair at the threshold once in a million times
# (0.25 ** 10).  In each tree, a large node branches on in ``REPEATS`` ways, of
# which one keeps such a pair together with a chance of 0.60 after 3 levels,
# 0.48 after 5 and 0.37 after 8: at most 1 in 20,000 is missed.
TREES, REPEATS, DEPTH = 10, 4, 8
SKETCH = 128
# Equal values of two sketches at which a pair is worth a closer look: 4 standard
# errors of a sketch below the threshold.
WORTH = math.ceil(SKETCH * (ALIKE_PERCENT / 100 - 4 * (0.75 * 0.25 / SKETCH) ** 0.5))
CLEAR = math.ceil(SKETCH * (1 + ALIKE_PERCENT / 100) / 2)
# Up to this size, comparing all sketches of a node costs less than branching on,
# which gives each of its texts a place in dozens of further nodes.
NODE_SIZE = 4096

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = re.compile("[A-Z]+")


def words_of(text: str) -> list[str]:
    """Runs of characters other than white space; A-Z count as a-z."""
    text = text.lower() if text.isascii() else UPPER.sub(lambda m: m[0].lower(), text)
    return WORD.findall(text)


def shingles_of(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of five words; fewer words are one shingle, none are none."""
    if len(words) < SHINGLE:
        return {tuple(words)} if words else set()
    return set(zip(*(words[k:] for k in range(SHINGLE))))


class WordHashes(dict):
    """Remembers the hash of each word asked for."""

    def __missing__(self, word: str) -> int:
        found = self[word] = xxh64_intdigest(word)
        return found


def shingle_hashes(words: list[str], known: WordHashes) -> np.ndarray:
    """Distinct 64-bit hashes of the shingles."""
    if not words:
        return np.zeros(0, np.uint64)
    numbers = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    mixed = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        mixed = (mixed ^ numbers[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


_RNG = np.random.default_rng(75)
FACTORS = _RNG.integers(1 << 62, 1 << 63, SKETCH, np.uint64) | np.uint64(1)


def smallest(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``SKETCH`` random orders."""
    out = np.empty(SKETCH, np.uint32)
    low = (hashes ^ (hashes >> np.uint64(32)))[None]
    for k in range(0, SKETCH, 16):
        out[k : k + 16] = ((low * FACTORS[k : k + 16, None]) >> np.uint64(32)).min(1)
    return out


def describe(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``text_hash``, ``n_shingles``, ``same`` (a digest
    of the word sequence), ``path`` (the smallest shingle under each hash,
    4 bytes each) and ``sketch`` (one byte of each)."""
    names = ["row", "doc_id", "text_hash", "n_shingles", "same", "path", "sketch"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in slices(batches, "text"):
            if len(known) > 500_000:
                known.clear()
            sizes, same, paths, sketches = [], [], [], []
            for text in texts_of(batch, "text"):
                words = words_of(text)
                hashes = shingle_hashes(words, known)
                sizes.append(len(hashes))
                same.append(xxh3_128_digest(" ".join(words)) if words else None)
                least = smallest(hashes) if words else None
                paths.append(least.tobytes() if words else None)
                sketches.append(least.astype(np.uint8).tobytes() if words else None)
            columns = [*(batch.column(k) for k in range(3)), pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (same, paths, sketches))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return source.mapInArrow(measure, "row long, doc_id long, text_hash long, n_shingles long, same binary, path binary, sketch binary")


def _token(number: F.Column) -> F.Column:
    """The smallest shingle under one of the hashes."""
    return F.substring("path", F.pmod(number, F.lit(SKETCH)) * 4 + 1, F.lit(4))


def _place(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (``node``, ``id``, ``root``) of small and of large nodes, without
    nodes whose texts are known to hang together."""
    sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("first"), F.min("root").alias("least"), F.max("root").alias("most"))
    placed = stored(rows.join(sizes.where("least < most").drop("least", "most"), "node"), "near-duplicates")
    return placed.where(F.col("size") <= NODE_SIZE), placed.where(F.col("size") > NODE_SIZE)


def _parts(size: str) -> F.Column:
    return F.ceil(F.col(size) / (NODE_SIZE // 2))


def _in_parts(large: DataFrame) -> DataFrame:
    """Small parts of large nodes as nodes (``node``, ``id``); the first text
    of all belongs to each part."""
    part = F.xxhash64("node", F.pmod(F.xxhash64("id", "node"), _parts("size"))).alias("node")
    return large.select(part, "id").unionAll(large.select(part, F.col("first").alias("id"))).distinct()


def grow_trees(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes (``node``, ``id``) of trees of one level, in parts where they
    are too large, and the rows (``tree``, ``node``, ``id``) of large ones."""
    trees = F.explode(F.array(*map(F.lit, range(TREES)))).alias("tree")
    rows = texts.select("id", F.col("id").alias("root"), "path", trees).select("tree", F.xxhash64("tree", _token(F.col("tree") * 37)).alias("node"), "id", "root")
    small, large = _place(rows)
    return small.select("node", "id").unionAll(_in_parts(large)), large.select("tree", "node", "id")


def _measured(rows: DataFrame) -> DataFrame:
    """``rows`` (``node``, ``id``, ``root``) with each node's ``size``, its
    ``first`` text, its ``main`` group and the number of texts outside of that
    (``loose``); nodes whose texts all hang together are left out."""
    groups = rows.groupBy("node", "root").agg(F.count("*").alias("count"), F.min("id").alias("first"))
    sizes = groups.groupBy("node").agg(F.sum("count").alias("size"), F.min("first").alias("first"), F.max(F.struct("count", "root")).alias("main"))
    sizes = sizes.select("node", "size", "first", F.col("main.root").alias("main"), (F.col("size") - F.col("main.count")).alias("loose"))
    return stored(rows.join(sizes.where("loose > 0"), "node"), "near-duplicates")


def grow_on(large: DataFrame, texts: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Branches the ``large`` nodes of each tree until every node is small or
    all but a few of its texts hang together.

    Returns the nodes (``node``, ``id``) in which texts meet, and the rows of
    nodes that are still too large after ``DEPTH`` levels."""
    rows = _measured(with_roots(large, roots))
    leaves, rows = [_loose_with_all(rows.where(F.col("loose") <= NODE_SIZE // 2))], rows.where(F.col("loose") > NODE_SIZE // 2)
    # In one tree, every repeat and level picks hashes of its own: the step from one
    # to the next is odd.  It differs by tree, so that trees pick different ones.
    step, first = 2 * F.col("tree") + 1, F.col("repeat") + 1
    picks = [_token((F.col("tree") + step * (first + REPEATS * (2 * level + second))) * 37) for level in range(DEPTH) for second in range(2)]
    repeats = F.explode(F.array(*map(F.lit, range(REPEATS)))).alias("repeat")
    rows = rows.join(texts.select("id", "path"), "id").select("id", "root", "node", "tree", "path", repeats)
    rows = rows.select("id", "root", F.concat(*picks).alias("tokens"), F.xxhash64("node", "repeat").alias("node"))
    for level in range(DEPTH):
        one, two = (F.xxhash64("node", F.lit(second), F.substring("tokens", 8 * level + 4 * second + 1, 4)) for second in range(2))
        children = F.when(F.pmod(F.xxhash64("node", F.lit("fork")), F.lit(3)) == 0, F.array(one, two)).otherwise(F.array(one))
        rows = _measured(rows.select("id", "root", "tokens", F.explode(children).alias("node")))
        leaves.append(rows.where(F.col("size") <= NODE_SIZE).select("node", "id"))
        rows = rows.where(F.col("size") > NODE_SIZE)
        leaves.append(_loose_with_all(rows.where(F.col("loose") <= NODE_SIZE // 2)))
        rows = rows.where(F.col("loose") > NODE_SIZE // 2)
        if rows.isEmpty():
            break
        rows = rows if level == DEPTH - 1 else rows.select("id", "root", "tokens", "node")
    return reduce(DataFrame.unionAll, leaves), rows


def _loose_with_all(rows: DataFrame) -> DataFrame:
    """Nodes (``node``, ``id``) in which each text outside of the main group
    of a large node meets all others of that node, part by part.  With up to
    half of ``NODE_SIZE`` such texts, a node makes at most twice its rows."""
    turns, parts = _parts("loose"), _parts("size")
    turn, part = F.pmod(F.xxhash64("id"), turns), F.pmod(F.xxhash64("id", "node"), parts)
    all_of = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    loose = rows.where("root <> main").select("node", "id", turn.alias("turn"), all_of(parts).alias("part"))
    others = rows.select("node", "id", all_of(turns).alias("turn"), part.alias("part"))
    return loose.unionByName(others).select(F.xxhash64("node", "part", "turn", F.lit("loose")).alias("node"), "id").distinct()


def with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with the least text that each ``id`` is connected to (``root``)."""
    return rows.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))


def whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``node``, one node at a time; a node may start in one
    batch and end in the next."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column("node").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _resemblance(node: pa.Table) -> np.ndarray:
    """The number of equal values in the sketches of each two texts of a node."""
    sketches = np.frombuffer(b"".join(node.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
    values = np.ascontiguousarray(sketches.T)
    return np.stack([(values == one[:, None]).view(np.uint8).sum(0, dtype=np.uint8) for one in sketches])


def clear_links(nodes: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) that clearly resemble each other, as few as tie
    together all texts of a node that do, and none that are connected already."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in whole_nodes(batches):
            ids, group, found = node.column("id").to_numpy(), node.column("root").to_numpy().copy(), []
            clear = _resemblance(node) >= CLEAR
            for k in range(1, len(ids)):
                while len(apart := np.flatnonzero(clear[k, :k] & (group[:k] != group[k]))):
                    found.append((ids[apart[0]], ids[k]))
                    group[group == group[k]] = group[apart[0]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return _by_node(nodes, texts, roots).mapInArrow(link, "a long, b long").distinct()


def _by_node(nodes: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    placed = with_roots(nodes.join(texts.select("id", "sketch"), "id"), roots)
    return placed.select("node", "id", "root", "sketch").repartition("node").sortWithinPartitions("node", "id")


def unclear_texts(nodes: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of each node (``node``, ``id``) that may be alike enough to
    one which they are not connected with."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in whole_nodes(batches):
            group = node.column("root").to_numpy()
            if (group != group[0]).any():
                unclear = ((_resemblance(node) >= WORTH) & (group[:, None] != group)).any(1)
                if unclear.any():
                    yield from node.select(["node", "id"]).filter(pa.array(unclear)).combine_chunks().to_batches()

    return _by_node(nodes, texts, roots).mapInArrow(look, "node long, id long")


def settle(unclear: DataFrame, texts: DataFrame, whole: DataFrame, roots: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) among the texts of each node, on their whole sets
    of shingles, as few as tie together all that are alike enough."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as hashes of their shingles."""
        known = WordHashes()
        for batch in slices(batches, "text"):
            if len(known) > 500_000:
                known.clear()
            sets = [shingle_hashes(words_of(text), known).tobytes() for text in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(4)), pa.array(sets, pa.binary())], names=["node", "id", "root", "sketch", "set"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(1 << 20, np.uint8)
        for node in whole_nodes(measure(batches)):
            ids, group, found = node.column("id").to_numpy(), node.column("root").to_numpy().copy(), []
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in node.column("set")]
            low = [(x & np.uint64(len(marks) - 1)).astype(np.int32) for x in sets]
            sizes = np.array([len(x) for x in sets])
            worth = _resemblance(node) >= WORTH
            _, of, members = np.unique(group, return_inverse=True, return_counts=True)
            # A few texts outside of a large group are compared with it, not it with them.
            for k in np.argsort(members[of], kind="stable").tolist():
                others = np.flatnonzero(worth[k] & (group != group[k]))
                worth[:, k] = False
                if not len(others):
                    continue
                # The low bits of shingles count too much at most, never too little.
                marks[low[k]] = 1
                starts = np.cumsum(sizes[others]) - sizes[others]
                common = np.add.reduceat(marks[np.concatenate([low[m] for m in others])], starts, dtype=np.int64)
                marks[low[k]] = 0
                for m in others[enough(common, sizes[others], sizes[k])].tolist():
                    if group[m] != group[k] and enough(len(np.intersect1d(sets[m], sets[k], assume_unique=True)), sizes[m], sizes[k]):
                        found.append((ids[m], ids[k]))
                        group[group == group[k]] = group[m]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    placed = with_roots(unclear.join(texts.select("id", "sketch"), "id"), roots).join(whole, "id")
    ordered = placed.select("node", "id", "root", "sketch", "text").repartition("node").sortWithinPartitions("node", "id")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def enough(common: int | np.ndarray, left: int | np.ndarray, right: int) -> bool | np.ndarray:
    """Whether two sets of these sizes with so much in common are linked."""
    return 100 * common >= ALIKE_PERCENT * (left + right - common)


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets of shingles are alike enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, set()
        for batch in slices(batches, "right"):
            found = []
            for a, b, x, y in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), texts_of(batch, "left"), texts_of(batch, "right")):
                if a != last:
                    last, left = a, shingles_of(words_of(x))
                right = shingles_of(words_of(y))
                if enough(len(left & right), len(left), len(right)):
                    found.append((a, b))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["a", "b"])

    right = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
    both = right.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """The smallest id that each linked id is connected to: ``id``, ``root``.

    Every round links the neighbours of each id to the least of them, first
    the larger ones, then the smaller ones, until all links lead to a root.
    Links of a hub are never gathered, only aggregated."""
    links = stored(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id > root").distinct(), job)
    before = None
    while True:
        both = links.unionAll(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least(F.min("root"), F.col("id")).alias("least"))
        large = both.join(least, "id").where("root > id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        large = large.where("id > root").distinct()
        least = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(least, "id")
        small = small.select(F.col("root").alias("id"), F.col("least").alias("root")).unionAll(least.select("id", F.col("least").alias("root")))
        links = stored(small.where("id > root").distinct(), job)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state


def whole_texts(docs: DataFrame, rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the documents in ``wanted`` (``id``): ``id``, ``text``."""
    names = wanted.distinct().join(rows.withColumnRenamed("row", "id"), "id").select("id", F.col("doc_id").alias("of"), "text_hash")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash"), "text")
    same_row = (F.col("text_hash") == F.col("hash")) & F.col("of").eqNullSafe(F.col("doc_id"))
    return stored(source.join(names, same_row).select("id", "text").dropDuplicates(["id"]), "near-duplicates")


def connect(docs: DataFrame, rows: DataFrame, texts: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``roots`` after all texts that meet in a node and are alike enough are linked."""
    job = "near-duplicates"
    pairs = stored(clear_links(nodes, texts, roots), job)
    if not pairs.isEmpty():
        links = confirm(pairs, whole_texts(docs, rows, pairs.select(F.explode(F.array("a", "b")).alias("id"))))
        roots = components(roots.toDF("a", "b").unionByName(links), job)
    unclear = stored(unclear_texts(nodes, texts, roots), job)
    if not unclear.isEmpty():
        links = stored(settle(unclear, texts, whole_texts(docs, rows, unclear.select("id")), roots), job)
        if not links.isEmpty():
            roots = components(roots.toDF("a", "b").unionByName(links), job)
    return roots


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least
    0.75 of their sets of five-word shingles.

    One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``text_hash`` (Spark's ``xxhash64``), ``n_shingles``, ``component_id``,
    the smallest ``doc_id`` reachable, and ``kept``, true for one row of each
    component.  Null texts and texts without words are linked with nothing.
    Rows that share a ``doc_id`` are linked only if their texts are alike; a
    null ``doc_id`` is the smallest only where there is no other."""
    job = "near-duplicates"
    rows = stored(describe(docs), job)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("first")
    texts = stored(rows.where("same IS NOT NULL").groupBy("same").agg(F.min("row").alias("id"), first, F.min_by("path", "row").alias("path"), F.min_by("sketch", "row").alias("sketch")), job)
    nodes, large = grow_trees(texts)
    nobody = docs.sparkSession.createDataFrame([], "id long, root long")
    roots = connect(docs, rows, texts, stored(nodes, job), nobody)
    if not large.isEmpty():
        nodes, large = grow_on(large, texts, roots)
        roots = connect(docs, rows, texts, stored(nodes.unionAll(_in_parts(large)), job), roots)
        if not large.isEmpty():
            rest = _measured(with_roots(large.select("node", "id"), roots))
            roots = connect(docs, rows, texts, stored(_loose_with_all(rest), job), roots)

    placed = texts.select("same", "id", "first").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    groups = placed.join(placed.groupBy("root").agg(F.min("first").alias("keep")), "root").select("same", "keep")
    return rows.join(groups, "same", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("component_id"),
        (F.col("keep").isNull() | (F.col("keep.row") == F.col("row"))).alias("kept"),
    )
