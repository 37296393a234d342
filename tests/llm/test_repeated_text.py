"""Removal of repeated passages against trying every window."""

import random
from functools import cmp_to_key

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm import repeated_text
from tarmac.llm.repeated_text import BREAK, FIRST_BYTE, LAST, remove_repeats, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([BREAK, FIRST_BYTE, FIRST_BYTE + 1, FIRST_BYTE + 255]), max_size=80))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, LAST]
    expected = sorted(range(len(text)), key=lambda k: text[k:])
    assert suffix_array(np.array(text, np.uint16), depth=200).tolist() == expected


def try_every_window(rows):
    """Rows of one doc_id and text are one document."""
    seen, out = set(), {}
    order = cmp_to_key(lambda x, y: (x > y) - (x < y))
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows}, key=lambda x: (x[0] is None, order(x[0] or 0))):
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[doc_id, text] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return sorted(str((r[0], *out[r[0], r[1] or ""])) for r in rows)


def check(docs):
    rows = remove_repeats(docs).collect()
    got = sorted(str((r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), bytes(r.kept))) for r in rows)
    assert got == try_every_window([(r.doc_id, r.text) for r in docs.collect()])


def test_removal_equals_trying_every_window(make_docs, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 5000)
    rng = random.Random(2)

    def prose(n):
        return "".join(rng.choice("abcdeéß \n😀") for _ in range(n))

    shared = [prose(n) for n in (98, 99, 100, 101, 150, 900)]
    texts = [prose(rng.randint(0, 300)) + rng.choice(shared) + prose(rng.randint(0, 90)) + rng.choice(shared)[rng.randint(0, 40) :] for _ in range(80)]
    texts += [texts[3], texts[3], "x" * 99, "x" * 100, "x" * 101, "ab" * 400, "ab" * 60, shared[5] * 3, "\0" * 250]
    check(make_docs(texts))


def test_only_segments_that_may_match_are_sorted(monkeypatch):
    """Texts that share a phrase, but no passage, never reach the suffix sort."""
    rng = np.random.default_rng(3)
    phrase, passage = rng.integers(97, 123, 30, np.uint8), rng.integers(97, 123, 100, np.uint8)

    def symbols_sorted(shared):
        sizes, sort = [], repeated_text.suffix_array
        monkeypatch.setattr(repeated_text, "suffix_array", lambda text: sizes.append(len(text)) or sort(text))
        texts = [np.concatenate([rng.integers(97, 123, 150, np.uint8), shared, rng.integers(97, 123, 150, np.uint8)]) for _ in range(40)]
        offsets = np.cumsum([0, *map(len, texts)])
        raw = np.concatenate(texts)
        keys, starts, ends, periodic = repeated_text.cut_segments(raw, offsets)
        doc = np.searchsorted(offsets, starts, side="right") - 1
        columns = {"key": (keys >> np.uint64(32)).astype(np.uint32), "start": starts - offsets[doc], "size": ends - starts, "periodic": periodic, "doc_id": doc, "hash": doc}
        found = list(repeated_text.repeated_in_block(columns, repeated_text.take_ranges(raw, starts, ends - starts)))
        monkeypatch.undo()
        return sum(sizes), len({d for who, _, _ in found for d in doc[who].tolist()})

    assert symbols_sorted(phrase) == (0, 0)
    assert symbols_sorted(passage)[1] == 39


def test_short_periodic_texts_lose_their_own_repeats(make_docs):
    rng = random.Random(4)
    units = [chr(0x21 + k) for k in range(60)] + ["".join(rng.choices("abcdefgh", k=k)) for k in range(2, 62)]
    texts = [(u * 180)[: rng.randint(101 + len(u), 180)] for u in units]
    check(make_docs(texts + ["=" * 150] * 5))


def test_odd_rows(odd_docs):
    check(odd_docs.where("doc_id IS NULL OR doc_id <> 3"))


def test_empty_table(make_docs):
    assert remove_repeats(make_docs([])).count() == 0
