"""Text jobs: hand-built documents with odd lines, and brute-force checks."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq

from tarmac.operators import text as tx
from tarmac.plans import text as plans

from tables import ODD, SMALL, assert_same_rows

# Made-up documents for the test, with blank lines, tabs and a trailing LF.
DOCS = [
    (1, "The cat\n\nsat  on\tthe mat.\n", "a"),
    (2, "", None),
    (3, " lead\nZebra zoo\n   \n", "a"),
    (4, "1st line\nétude Über\nx\ny\nz\nw\nv", None),
]


def _docs(spark):
    return spark.createDataFrame(DOCS, "doc_id bigint, text string, source string")


def test_round_robin_and_line_counts(spark):
    lines = tx.document_lines(_docs(spark), keep=("source",))
    rr = {r["bucket"]: r["n"] for r in tx.round_robin_counts(lines).collect()}
    # Lines per document: 3, 1, 3 and 7.
    assert rr == {0: 1 + 1 + 2, 1: 1 + 1 + 1 + 3, 2: 1 + 1 + 2}
    counts = {(r["unit"], r["is_total"]): r["n"] for r in tx.line_counts(lines, "source").collect()}
    assert counts == {("a", False): 6, (None, False): 8, ("ALL", True): 14}


def test_round_robin_seven_lines(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc\nd\ne\nf\ng", "s")], "doc_id bigint, text string, source string")
    rr = {r["bucket"]: r["n"] for r in tx.round_robin_counts(tx.document_lines(docs)).collect()}
    assert rr == {0: 2, 1: 3, 2: 2}


def _python_words(text):
    return [w for w in re.split(r"[ \t\n\r\f]+", text) if w]


def test_word_count_matches_python(spark):
    for data_dir in (SMALL, ODD):
        texts = pq.read_table(f"{data_dir}/documents.parquet", columns=["text"]).column("text").to_pylist()
        expected = Counter(w for t in texts if t is not None for w in _python_words(t))
        df = plans.word_count(spark, data_dir)
        assert_same_rows(df, list(expected.items()))


def test_stage_counts_and_vocabulary(spark):
    lines = tx.document_lines(_docs(spark))
    toks = tx.line_tokens(lines, "regex")
    words = [r["word"] for r in toks.collect()]
    stages = {r["stage"]: r["n"] for r in tx.stage_counts(lines, "regex").collect()}
    assert stages == {"lines": 14, "tokens": len(words), "distinct_words": len(set(words))}
    vocab = {r["class"]: (r["n_words"], r["initials"]) for r in tx.vocabulary_by_initial(toks).collect()}
    distinct = set(words)
    lower = {w for w in distinct if re.match("[a-z]", w)}
    upper = {w for w in distinct if re.match("[A-Z]", w)}
    other = distinct - lower - upper
    assert vocab["lower"] == (len(lower), sorted({w[0] for w in lower}))
    assert vocab["upper"] == (len(upper), sorted({w[0] for w in upper}))
    assert vocab["other"] == (len(other), sorted({w[0] for w in other if w}))
    by_len = {r["bucket"]: r["n_words"] for r in tx.vocabulary_by_length(toks).collect()}
    assert by_len == dict(Counter(len(w) % 10 for w in distinct))


def test_first_line_and_lookup(spark):
    docs = _docs(spark)
    assert [tuple(r) for r in tx.first_line(docs).collect()] == [(1, "The cat")]
    counts = tx.word_counts(tx.line_tokens(tx.document_lines(docs), "space"))
    assert [tuple(r) for r in tx.lookup_word(counts, "cat").collect()] == [("cat", 1)]
    assert [tuple(r) for r in tx.lookup_word(counts, "").collect()] == [("", 4)]
    assert tx.lookup_word(counts, "Cat").count() == 0


def test_approx_vocabulary_within_five_percent(spark):
    words = tx.text_tokens(spark.read.parquet(f"{SMALL}/documents.parquet"), "words")
    exact = words.distinct().count()
    est = tx.approx_vocabulary_size(words).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_word_postings_sum_to_word_counts(spark):
    postings = plans.word_postings_table(spark, ODD)
    totals = postings.groupBy("word").agg({"n": "sum", "total": "max"}).collect()
    counts = {r["word"]: r["n"] for r in plans.shell_word_count(spark, ODD).collect()}
    assert {r[0]: (r[1], r[2]) for r in totals} == {w: (n, n) for w, n in counts.items()}


def test_keywords_of_common_and_rare_words(spark, monkeypatch):
    """Common words reach the documents' words by broadcast; only the rare
    ones are shuffled.  The results are those of counting by hand."""
    monkeypatch.setattr(tx, "RARE", 4, raising=False)
    texts = {k: " ".join(["all"] + ["half"] * (k % 2) + ["third"] * (2 * (k % 3 == 0)) + [f"own{k}"]) for k in range(12)} | {20: None, 21: " "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    words = {k: Counter((t or "").split()) for k, t in texts.items()}
    having = Counter(w for found in words.values() for w in found)
    expected = []
    for k, found in words.items():
        weights = sorted((-round(n * math.log(12 / having[w]), 6), w, n) for w, n in found.items() if having[w] < 12)
        expected += [(k, rank, w, n, -weight) for rank, (weight, w, n) in enumerate(weights[:2], 1)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = tx.document_keywords(docs, top=2)
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
