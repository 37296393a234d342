"""Edits of conversations against trying all short ones."""

import random
from itertools import product

import pytest

from tarmac.llm.turn_repair import BAD, CUT, INITIALS, edits_at_end, plan, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, step int, edit string"


def regular(initials):
    rest = initials[1:] if initials[:1] == "s" else initials
    return initials == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def tried(turns):
    """The least (cost, letters) over all edits with at most two inserts in a row."""
    best = None
    gaps = ["", *("".join(x) for n in (1, 2) for x in product("ua", repeat=n))]

    def go(k, cost, letters, initials):
        nonlocal best
        for inserted in gaps:
            price, audit, have = cost + 3 * len(inserted), letters + "I" * len(inserted), initials + inserted
            if best and price > best[0]:
                continue
            if k == len(turns):
                if regular(have):
                    best = min(best or (price, audit), (price, audit))
                continue
            go(k + 1, price + 4, audit + "D", have)
            if turns[k] < BAD:
                extra = 3 if turns[k] & CUT else 0
                go(k + 1, price + extra, audit + "K", have + "sua?"[turns[k] & 3])
                for role in "ua":
                    go(k + 1, price + 3 + extra, audit + "R", have + role)

    go(0, 0, "", "")
    return best


def planned(turns):
    edits = [e for group in plan(bytes(turns)) for e in group]
    edits += edits_at_end(edits[-1][2] if edits else 0)
    return sum(cost for _, cost, _ in edits), "".join(letter for letter, _, _ in edits)


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(4)
    for size in (0, 1, 2, 3):
        for _ in range(12):
            turns = [rng.choice((0, 1, 1, 2, 2, 3)) + rng.choice((0, 0, CUT, BAD)) for _ in range(size)]
            assert planned(turns) == tried(turns), turns


def test_long_conversations_need_few_checkpoints():
    assert planned([1, 2] * 50_000) == (0, "K" * 100_000)


def test_repaired_turns_and_faults(spark):
    # Made up for the test: a conversation with every fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi.\n"), (1, 2, "user", "Hi.\n"), (1, 3, "assistant", " \t"), (1, 4, "assistant", "Hello"),
        (2, None, None, None), (3, 0, "assistant", "Yes!"), (None, 1, "user", "Well?"), (None, 1, "assistant", "x" * 50_000 + "."),
    ]
    edits = repair_turns(spark.createDataFrame([(*r, 0, "clash") for r in rows], SCHEMA)).orderBy("conv_id", "step").collect()
    found = {c: [r for r in edits if r.conv_id == c] for c in (1, 2, 3, None)}
    assert "".join(r.edit for r in found[1]) == "KKDDK"
    assert [r.fault for r in found[1]] == [None, None, "duplicate", "blank", "truncated"]
    assert [r.illegal for r in found[1]] == [False, False, True, False, True]
    assert [(r.role, r.text) for r in found[1] if r.edit != "D"] == [("system", "Be kind."), ("user", "Hi.\n"), ("assistant", "Hello")]
    assert [(r.edit, r.fault) for r in found[2]] == [("D", "blank")]
    assert [(r.edit, r.role, r.text) for r in found[3]] == [("I", "user", ""), ("K", "assistant", "Yes!")]
    assert sum(r.cost for r in found[None]) == 6 and INITIALS == "sua"


@pytest.mark.parametrize("rows", [[], [(1, 1, "user", "")]])
def test_nothing_left(spark, rows):
    edits = repair_turns(spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)).collect()
    assert [r.edit for r in edits] == ["D"] * len(rows)
