"""Benchmark passages against a search that tries every position."""

import re

from hypothesis import given
from hypothesis import strategies as st

from tarmac.llm import decontaminate
from tarmac.llm.decontaminate import WindowSearch, find_passages, windows_of

words = st.lists(st.sampled_from("abc"), max_size=30)


@given(words, st.lists(st.lists(st.sampled_from("abc"), min_size=1, max_size=4).map(tuple), min_size=1))
def test_search_finds_what_trying_every_position_finds(text, windows):
    windows = {w for w in windows if len(w) == len(windows[0])}
    n = len(windows_of(windows.copy().pop(), 99)[0])
    expected = [(k, tuple(text[k : k + n])) for k in range(len(text) - n + 1) if tuple(text[k : k + n]) in windows]
    assert list(WindowSearch(windows).find(text)) == expected


def brute_force(text, items):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    text, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        n = min(10, len(item))
        for k in range(len(item) - n + 1 if n else 0):
            for at in range(len(text) - n + 1):
                if text[at : at + n] == item[k : k + n]:
                    hit |= {*range(at, at + n)}
                    found.add(str(item_id))
    return len(text), len(hit), sorted(found)


def test_documents_against_every_position(spark, make_docs, odd_docs, monkeypatch):
    long = " ".join(f"w{k}" for k in range(25))
    items = [(1, long), (2, "One, TWO!"), (10, "ÉTÉ"), (11, None), (12, "?!"), (2, "one two"), (13, " ".join(f"w{k}" for k in range(5, 15)))]
    docs = make_docs([long, "x " + long[10:60].upper() + " y", "été", "ÉTÉ one-two", "one two one two", long * 2]).unionAll(odd_docs)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = sorted((str(r.doc_id), *map(str, brute_force(r.text, items))) for r in docs.collect())
    for limit in (1 << 20, 1):  # all items at once, and one block for each
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", limit)
        rows = find_passages(spark, docs, benchmark).collect()
        assert sorted((str(r.doc_id), str(r.n_words), str(sum(h.end - h.start for h in r.hits)), str(r.item_ids)) for r in rows) == texts
    assert find_passages(spark, docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0
