"""Near duplicates against comparing all pairs."""

import random
import re

import pytest

from tarmac.llm import near_dedup


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                root[find(b)] = find(a)
    groups = {}
    for k, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(k), []).append(doc_id)
    return sorted((str(i), len(sets[k]), str(min((x for x in groups[find(k)] if x is not None), default=None))) for k, (i, _) in enumerate(rows)), len(groups)


def check(docs):
    rows = near_dedup.near_duplicates(docs).collect()
    expected, groups = all_pairs([(r.doc_id, r.text) for r in docs.collect()])
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in rows) == expected
    assert sum(r.kept for r in rows) == groups


@pytest.mark.parametrize("node_size", [128, 8])
def test_components_equal_those_of_all_pairs(make_docs, monkeypatch, node_size):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", node_size)
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(4000)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.choice((4, 30, 200, 400))) + (passage if base % 3 == 0 else [])
        for _ in range(rng.choice((1, 2, 5, 40 if base < 3 else 3))):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    check(make_docs(texts + texts[:40]))


def edited(rng, words, edits):
    """The words with some of them replaced by new ones."""
    copy = list(words)
    for k in rng.sample(range(len(copy)), edits):
        copy[k] = f"n{rng.random()}"
    return copy


def test_borderline_versions_find_their_few_partners(make_docs):
    rng = random.Random(1)
    texts, last = [], []
    for base in range(5):
        words = [f"b{base}w{k}" for k in range(400)]
        texts += [" ".join(edited(rng, words, 4)) for _ in range(60)]
        last += [" ".join(edited(rng, words, 10)) for _ in range(12)]
    check(make_docs(texts + last).orderBy("doc_id"))


def test_pairs_among_pages_of_one_template(make_docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 16)
    rng = random.Random(2)
    template = [f"t{k}" for k in range(300)]
    texts = []
    for page in range(60):
        words = template + [f"p{page}w{k}" for k in range(100)]
        texts += [" ".join(words), " ".join(template + edited(rng, words[300:], 13))]
    check(make_docs(texts))


def test_odd_rows(odd_docs):
    check(odd_docs)


def test_empty_table(make_docs):
    assert near_dedup.near_duplicates(make_docs([])).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200) if k != 100], "a long, b long")
    roots = {r.id: r.root for r in near_dedup.components(links).collect()}
    assert roots == {k: 0 if k <= 100 else 101 for k in range(1, 201) if k != 101}


def test_versions_just_below_the_threshold_are_looked_at_once_a_tree(make_docs, monkeypatch):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(150)]
    texts = [" ".join(edited(rng, words, 1)) for _ in range(200)] + [" ".join(edited(rng, words, 7)) for _ in range(200)]
    looked = []
    unclear_texts = near_dedup.unclear_texts

    def counted(*args):
        found = unclear_texts(*args)
        looked.append(found.count())
        return found

    monkeypatch.setattr(near_dedup, "unclear_texts", counted)
    check(make_docs(texts))
    assert 0 < sum(looked) <= near_dedup.TREES * len(texts)
