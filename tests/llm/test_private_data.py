"""Personal data against a plain search; labelers that are known to be good."""

import random
import re

import pytest

from tarmac.llm.private_data import BASE, estimate_reliabilities, find_private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_search(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if ok:
                spans.append((kind, *m.span()))
    return spans


def test_strict_spans_equal_a_plain_search(make_docs, odd_docs):
    # All of these are made up for the test.
    texts = [
        "😀 write a.b@c.org, x@y or a@b.c_d@e.f.g! 1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 000255.0.0.1",
        "4498907255849736 4498-9072-5584-9736 4498907255849737 12345678901234567890 0000 0000 0000 0",
        "+1 (917) 555-2670 +12 +1 2 3 4 5 6 7 8 9 +49.30-1234567- password=abc123def, (917) 555-2670 joe (at) host (dot) org",
        "a" * 100_000 + "@b.c" + ".d" * 20_000,
        "1" * 50_000 + " " + "1.2." * 5_000,
        "+1" + " " * 1000 + "x",
    ]
    rng = random.Random(3)
    texts += ["".join(rng.choice("01234567899.. -+@ab()") for _ in range(80)) for _ in range(400)]
    docs = make_docs([(k + 100, t) for k, t in enumerate(texts)]).unionAll(odd_docs)
    found = find_private_data(docs).collect()
    assert list(BASE) == list(PATTERNS)
    got = sorted((str(r.doc_id), [(s.kind, s.start, s.end) for s in r.spans if s.strict]) for r in found)
    assert got == sorted((str(r.doc_id), plain_search(r.text)) for r in docs.collect())


def test_proposed_spans_are_accepted_where_labelers_agree(make_docs):
    # Made up for the test: credentials and mail addresses among order numbers.
    texts = [f"My login: password=key{k}y{k * 7919}z and mail me{k}@example.org." for k in range(60)]
    texts += [f"See order 555-{k:03d}-0000 please" for k in range(100, 160)]
    rows = find_private_data(make_docs(texts)).collect()
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in rows}
    assert all(kinds[k] == ["email", "secret"] for k in range(60))
    assert not any(kinds[k] for k in range(60, 120))


@pytest.mark.parametrize("times", [1, 30])
def test_a_few_secrets_are_found_in_tables_of_any_size(make_docs, times):
    # Made up for the test: few credentials, mail addresses and look-alikes.
    texts = [f"My login: password=key{k}y{k * 7919}z" for k in range(3)] + ["set api_key=Zx81kkQ2"]
    texts += [f"Please mail me{k}@example.org or call +49 30 12345{k}0." for k in range(12)]
    texts += [f"See order 555-{k:03d}-0000 please" for k in range(100, 108)]
    rows = find_private_data(make_docs(texts * times)).collect()
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in rows}
    assert all("secret" in kinds[k] for k in kinds if k % len(texts) < 4)
    assert not any(kinds[k] for k in kinds if k % len(texts) >= 16)


def test_long_secrets_are_covered_whole(make_docs):
    # Made up for the test: long credentials, one with a valid card number inside.
    secrets = [("x7Kq" * 250)[k:] for k in range(60)] + ["x7Kq" * 100 + "4498907255849736" + "x7Kq" * 100]
    texts = [f"My login: password={s} and more" for s in secrets] + [f"See order 555-{k:03d}-0000 please" for k in range(100, 160)]
    rows = find_private_data(make_docs(texts)).collect()
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "secret"] for r in rows}
    assert all(spans[k] == [(10, 19 + len(s))] for k, s in enumerate(secrets))


def test_empty_table(make_docs):
    assert find_private_data(make_docs([])).count() == 0


def test_reliable_labelers_are_told_from_a_coin():
    rng, votes = random.Random(1), {}
    for _ in range(20_000):
        private = rng.random() < 0.3
        good = [(1 if private else -1) * (1 if rng.random() < 0.9 else -1) for _ in range(2)]
        vote = (*good, rng.choice((-1, 1)))
        votes[vote] = votes.get(vote, 0) + 1
    share, found = estimate_reliabilities(votes, rounds=300)
    assert found[0].private[1] > 0.8 and found[1].other[-1] > 0.8
    assert abs(found[2].private[1] - found[2].other[1]) < 0.1
    assert 0.2 < share < 0.4
