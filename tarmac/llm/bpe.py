"""Byte-level byte-pair encoding and decoding of whole texts.

A text falls into words (pre-tokens), and each distinct word is encoded once
per worker.  Distinct words are encoded together by walking the trie of their
prefixes: the encoding of a prefix is fixed by its *last token* and the
encoding of what stands before that token, so one token per trie node is all
the state there is, and words that share a prefix share its states.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tarmac.llm.batches import slices, take_ranges, texts_of

# How this family of vocabularies cuts a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A lone space between two other characters always starts a new word.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
NEVER = 1 << 40
PIECE_CACHE = 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """A byte-level BPE vocabulary read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = {letter: b for b, letter in enumerate(byte_letters())}
        raw = {token: bytes(map(to_byte.__getitem__, token)) for token in spec["model"]["vocab"]}
        ids = {raw[token]: i for token, i in spec["model"]["vocab"].items()}
        self.cutter = Tokenizer.from_file(path).pre_tokenizer
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        count = 1 + max([*ids.values(), *self.special.values()])
        self.token_bytes = [b""] * count
        for token, i in ids.items():
            self.token_bytes[i] = token
        for text, i in self.special.items():
            self.token_bytes[i] = text.encode()
        # When training merged each token, and from which two halves.
        self.birth, self.left, self.right = [-1] * count, [0] * count, [0] * count
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = (ids[raw[x]] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = ids[self.token_bytes[a] + self.token_bytes[b]]
            self.merges[a, b] = rank
            self.birth[whole], self.left[whole], self.right[whole] = rank, a, b
        # Every beginning of a token; its id where it is a token itself.
        self.beginnings: dict[bytes, int] = {}
        for token in ids:
            for n in range(1, len(token)):
                self.beginnings.setdefault(token[:n], -1)
            self.beginnings[token] = ids[token]
        self.fits = lru_cache(1 << 18)(self._fits)

    def _fits(self, a: int, b: int) -> bool:
        """Whether merging the bytes of two tokens leaves just these two.

        Undo the merges that formed them, latest first; between two of these
        moments, a merge across the boundary would have come earlier."""
        end_a = end_b = NEVER
        birth = self.birth
        while True:
            rank = self.merges.get((a, b), NEVER)
            if rank < end_a and rank <= end_b and rank != NEVER:
                return False
            if birth[b] >= birth[a]:
                if birth[b] < 0:
                    return True
                end_b, b = birth[b], self.left[b]
            else:
                end_a, a = birth[a], self.right[a]

    def encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word with its token ids.

        In sorted order the words are the leaves of their prefix trie, depth
        first: what a word shares with its predecessor is the path that both
        have in common, and its states stay as they are."""
        beginnings, fits = self.beginnings, self.fits
        last, size, reach = [-1], [0], [0]  # of each prefix on the path: last token, its length, longest token beginning
        before = b""
        for word in sorted(set(words)):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :], size[shared + 1 :], reach[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                n = reach[-1] + 1
                while (token := beginnings.get(word[end - n : end])) is None:
                    n -= 1
                reach.append(n)
                while token < 0 or (n < end and not fits(last[end - n], token)):
                    n -= 1
                    token = beginnings.get(word[end - n : end], -1)
                last.append(token)
                size.append(n)
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= size[end]
            yield word, ids[::-1]
            before = word

    def words_of(self, piece: str) -> list[bytes]:
        """The words of a piece.  Beyond the Latin letters, which characters
        count as letters depends on the Unicode version, so there the
        ``tokenizers`` library itself cuts the piece."""
        if piece.isascii() or max(piece) < "\u0250":
            return [w.encode() for w in WORDS.findall(piece)]
        return [piece[a:b].encode() for _, (a, b) in self.cutter.pre_tokenize_str(piece)]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces, and how many each piece has."""
        split = [self.words_of(piece) for piece in pieces]
        known = dict(self.encode_words([w for words in split for w in words]))
        found = [known[words[0]] if len(words) == 1 else [i for w in words for i in known[w]] for words in split]
        return np.array([*chain.from_iterable(found)], np.int32), np.fromiter(map(len, found), np.int64, len(found))


class TextEncoder:
    """Encodes texts piece by piece, remembering the pieces.

    A piece reaches from one lone space to the next; no token crosses such a
    space, so pieces can be encoded apart.  ``encode_pieces`` gets the pieces
    not seen before and returns their ids, joined, and each one's number of
    ids.  Beyond about ``limit`` pieces, those met only once are forgotten."""

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], special: dict[str, int], limit: int = PIECE_CACHE):
        self.encode_pieces, self.limit = encode_pieces, limit
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._clear()

    def _clear(self) -> None:
        self.first: dict[str, int] = {}  # piece at the start of a text -> its number
        self.later: dict[str, int] = {}  # piece after a lone space; -1: the text must be cut with more care
        self.ids = np.zeros(1 << 16, np.int32)
        self.starts, self.sizes = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)
        self.met_again = np.zeros(1 << 14, bool)
        self.pieces = self.used = 0

    def _forget(self) -> None:
        """Keep only the pieces met again since they were learned or last
        kept; none if these alone fill most of the memory."""
        kept = np.flatnonzero(self.met_again[: self.pieces])
        first, later, ids, starts, sizes = self.first, self.later, self.ids, self.starts[kept], self.sizes[kept]
        # One entry more: the number -1 finds it and is dropped.
        renumbered = np.full(self.pieces + 1, -1)
        renumbered[kept] = np.arange(len(kept))
        self._clear()
        if len(kept) > self.limit * 3 // 4:
            return
        numbers = renumbered.tolist()
        self.first = {x: numbers[k] for x, k in first.items() if numbers[k] >= 0}
        self.later = {x: numbers[k] for x, k in later.items() if numbers[k] >= 0}
        self._append(take_ranges(ids, starts, sizes), sizes)

    def _append(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        used, pieces = self.used + len(ids), self.pieces + len(sizes)
        if used > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * used - self.used, np.int32)])
        if pieces > len(self.starts):
            more = np.zeros(2 * pieces - self.pieces, np.int64)
            self.starts, self.sizes = (np.concatenate([x[: self.pieces], more]) for x in (self.starts, self.sizes))
            self.met_again = np.concatenate([self.met_again[: self.pieces], more.astype(bool)])
        self.ids[self.used : used] = ids
        self.starts[self.pieces : pieces] = self.used + np.cumsum(sizes) - sizes
        self.sizes[self.pieces : pieces] = sizes
        self.used, self.pieces = used, pieces

    def _learn(self, firsts: set[str], laters: set[str]) -> None:
        for x in [x for x in laters if not x or x[0].isspace()]:
            self.later[x] = -1
            laters.discard(x)
        if not firsts and not laters:
            return
        names = [*firsts, *laters]
        ids, sizes = self.encode_pieces([*firsts, *(" " + x for x in laters)])
        for k, name in enumerate(names):
            (self.first if k < len(firsts) else self.later)[name] = self.pieces + k
        self._append(ids, sizes)

    def _numbers(self, cuts: list[list[str]]) -> np.ndarray:
        """The numbers of all pieces after the first of each cut text."""
        pieces = [*chain.from_iterable(cuts)]
        numbers = np.fromiter(map(self.later.get, pieces, repeat(-2)), np.int64, len(pieces))
        self.met_again[numbers[numbers >= 0]] = True
        unseen = np.flatnonzero(numbers == -2)
        if len(unseen):
            names = [pieces[k] for k in unseen.tolist()]
            self._learn(set(), set(names))
            numbers[unseen] = [*map(self.later.__getitem__, names)]
        return numbers

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the offset at which each
        text starts (one more entry than texts)."""
        if self.pieces > self.limit:
            self._forget()
        parts, owners, specials = texts, np.arange(len(texts)), []
        if self.special_pattern and any(s in text for text in texts for s in self.special):
            parts, owner_list = [], []
            for k, text in enumerate(texts):
                for j, part in enumerate(self.special_pattern.split(text)):
                    if j % 2:
                        specials.append((len(parts), self.special[part]))
                        part = ""
                    parts.append(part)
                    owner_list.append(k)
            owners = np.array(owner_list)
        cuts = [part.split(" ") for part in parts]
        firsts = [c.pop(0) for c in cuts]
        numbers = self._numbers(cuts)
        if len(numbers) and numbers.min() < 0:
            # Some spaces stand beside other white space and belong with it.
            part_of = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
            for k in np.unique(part_of[numbers < 0]).tolist():
                firsts[k], *cuts[k] = LONE_SPACE.split(parts[k])
            numbers = self._numbers(cuts)
        self.met_again[[self.first[x] for x in firsts if x in self.first]] = True
        self._learn(set(firsts).difference(self.first), set())
        counts = np.array([len(c) for c in cuts], np.int64)
        before = np.cumsum(counts) - counts
        numbers = np.insert(numbers, before, [self.first[x] for x in firsts])
        sizes = self.sizes[numbers]
        ids = take_ranges(self.ids, self.starts[numbers], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[before + np.arange(len(cuts)) + counts + 1]
        per_part = np.diff(ends, prepend=0)
        if specials:
            at = np.array([k for k, _ in specials])
            ids = np.insert(ids, ends[at], [i for _, i in specials])
            per_part[at] += 1
        per_text = np.bincount(owners, per_part, len(texts)).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(per_text)])


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process, kept between tasks."""
    return TextEncoder(vocabulary(path).encode_pieces, vocabulary(path).special)


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the token ids of ``text``, one row per row.

    Special tokens written out in a text become their ids; none are added.
    Null and empty texts have no tokens.  An output name that ``keep`` also
    has is an error.  The vocabulary file must exist on every machine."""
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])
    keep = list(keep)
    if ids in keep:
        raise ValueError(f"the output column {ids} is among the kept ones")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary_path)
        for batch in slices(batches, "_text"):
            values, offsets = encoder.encode(texts_of(batch, "_text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(len(keep))), lists], names=[*keep, ids])

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(encode, schema)


def decode_ids(tokens: DataFrame, vocabulary_path: str, ids: str = "token_ids", text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the text that the token ids stand for.

    Special tokens are written out.  Ids outside the vocabulary stand for
    nothing, bytes that are not UTF-8 for U+FFFD; null decodes to ''."""
    schema = T.StructType([*(tokens.schema[c] for c in keep), T.StructField(text, T.StringType(), False)])
    keep = list(keep)
    if text in keep:
        raise ValueError(f"the output column {text} is among the kept ones")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary(vocabulary_path).token_bytes
        sizes = np.array([*map(len, table), 0], np.int64)
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(table), np.uint8)
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                lists = batch.column(len(keep))
                counts = [0 if n is None else n for n in pa.compute.list_value_length(lists).to_pylist()]
                values = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                values[(values < 0) | (values >= len(table))] = len(table)
                raw = take_ranges(flat, starts[values], sizes[values]).tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes[values])])[np.cumsum([0, *counts])].tolist()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*(batch.column(j) for j in range(len(keep))), pa.array(texts, pa.string())], names=[*keep, text])

    return tokens.select(*keep, F.col(ids).alias("_ids")).mapInArrow(decode, schema)
