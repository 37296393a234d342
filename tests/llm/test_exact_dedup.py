"""Exact duplicates against a plain grouping, and the cuckoo index itself."""

import hashlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tarmac.llm.exact_dedup import CuckooIndex, exact_duplicates


@given(st.lists(st.tuples(st.sampled_from("idg"), st.integers(0, 400), st.integers()), max_size=600))
def test_cuckoo_index_behaves_like_a_dictionary(steps):
    index, model = CuckooIndex(buckets=2), {}
    for what, number, value in steps:
        key = hashlib.sha256(str(number).encode()).digest()
        if what == "i":
            index.insert(key, value)
            model[key] = value
        elif what == "d":
            assert index.delete(key) == model.pop(key, None)
        else:
            assert index.get(key) == model.get(key)
        assert index.size == len(model)
    assert dict(index.items()) == model


def test_groups_equal_a_plain_grouping(odd_docs):
    groups = defaultdict(list)
    for r in odd_docs.collect():
        text = r.text or ""
        groups["".join(c for c in text if c not in " \t\n\v\f\r")].append((-len(text), r.doc_id is None, r.doc_id))
    expected = sorted((str(i), str(min(g)[2]), len(g)) for g in groups.values() for _, _, i in g)
    rows = exact_duplicates(odd_docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_empty_table(make_docs):
    assert exact_duplicates(make_docs([])).count() == 0
