import re
from itertools import product

import pytest

from recurwise.llm import conversations
from recurwise.llm.conversations import BLANK, DUPLICATE, TRUNCATED, cheapest_edits


def by_trying_all(turns, most=3):
    """The least (cost, names) over every sequence of edits with up to ``most`` inserted turns in a row."""
    best = None
    inserts = [""] + ["".join(p) for n in range(1, most + 1) for p in product("ua", repeat=n)]
    options = [[("D", "", 4)] if f in (BLANK, DUPLICATE) else [("D", "", 4), ("K", i, 3 * (f == TRUNCATED)), ("R", "u", 3 + 3 * (f == TRUNCATED)), ("R", "a", 3 + 3 * (f == TRUNCATED))] for i, f in turns]
    for edits in product(*options):
        for between in product(inserts, repeat=len(turns) + 1):
            roles, names, cost = between[0], "I" * len(between[0]), 3 * sum(map(len, between))
            for (name, role, c), more in zip(edits, between[1:]):
                roles, names, cost = roles + role + more, names + name + "I" * len(more), cost + c
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best or (cost, names), (cost, names))
    return best


@pytest.mark.parametrize("n", [0, 1, 2])
def test_cheapest_of_all_edits(n):
    kinds = list(product("suax", [None, BLANK, DUPLICATE, TRUNCATED]))
    for turns in product(kinds, repeat=n):
        assert cheapest_edits(turns) == by_trying_all(turns, 2), turns


def test_cheapest_of_three():
    for roles in product("sua", repeat=3):
        for faults in ([None] * 3, [None, TRUNCATED, None], [BLANK, None, TRUNCATED]):
            turns = list(zip(roles, faults))
            assert cheapest_edits(turns) == by_trying_all(turns, 1), turns


def test_long_conversations():
    assert cheapest_edits([("u", None), ("a", None)] * 50_000) == (0, "KK" * 50_000)
    cost, edits = cheapest_edits([("u", None), ("u", None), ("a", TRUNCATED)] * 20_000)
    assert cost == 6 * 20_000 and len(edits) == 20_000 * 4


SCHEMA = "conv_id long, turn long, role string, text string, cost int, audit string, gaps int"
TURNS = [  # made-up chat
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "),
    (2, 0, "user", "Hi!"), (2, 3, "user", "Anyone there?"), (2, 3, "user", "Anyone there?"), (2, 4, "assistant", "Yes, I"),
    (3, None, "user", None), (3, None, None, "what?"),
    (4, 5, "assistant", " \n"), (None, 1, "user", "Lost."),
]


def test_reports_and_repaired_turns(spark):
    rows = spark.createDataFrame([(*t, 1, "x", 2) for t in TURNS], SCHEMA).repartition(4)
    got = {r.conv_id: r for r in conversations.repair(rows).collect()}
    assert {i: tuple(r)[1:8] for i, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 10, "KIKDK"),
        3: (0, 1, 0, 0, 1, 8, "DD"),
        4: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert [tuple(t) for t in got[1].repaired] == [t[2:] for t in TURNS[:3]]
    assert [tuple(t) for t in got[2].repaired] == [("user", "Hi!"), ("assistant", ""), ("user", "Anyone there?"), ("assistant", "Yes, I")]
    assert got[3].repaired == got[4].repaired == []
    assert [tuple(t) for t in got[None].repaired] == [("user", "Lost."), ("assistant", "")]
    assert conversations.repair(rows.limit(0)).isEmpty()
