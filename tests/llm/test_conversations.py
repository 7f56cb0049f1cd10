"""The agenda against all edits of short conversations; faults and texts on invented turns."""

import itertools
import random
import re

from reelrank.llm import conversations


def plain_cheapest(codes):
    """Try every edit of every turn with up to two insertions before each and at the end."""
    best = None
    inserts = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    options = [[((), 0, "")] + [(i, 3 * len(i), "I" * len(i)) for i in inserts[1:]]] * (len(codes) + 1)
    turns = [[((role,) if role else (), cost, initial) for cost, initial, role in conversations.edits(c)] for c in codes]
    steps = [x for pair in zip(options, turns) for x in pair] + [options[-1]]
    for way in itertools.product(*steps):
        roles = "".join(r for part, _, _ in way for r in part)
        if re.fullmatch(r"(s?(ua)+)?", roles):
            value = sum(cost for _, cost, _ in way), "".join(initial for _, _, initial in way)
            best = min(best or value, value)
    return best


def test_all_edits_of_short_conversations(monkeypatch):
    random.seed(3)
    short = [*itertools.product("suaxUA-", repeat=1), *itertools.product("suaxUA-", repeat=2), *(random.choices("suaxUA-", k=3) for _ in range(40))]
    for codes in ["", *map("".join, short)]:
        assert conversations.cheapest(codes) == plain_cheapest(codes), codes
    long = ["".join(random.choices("suaxSUA-", weights=[1, 5, 5, 1, 1, 1, 1, 1], k=random.randint(5, 40))) for _ in range(300)]
    whole = [conversations.cheapest(codes) for codes in long]
    monkeypatch.setattr(conversations, "PART", 4)
    assert [conversations.cheapest(codes) for codes in long] == whole


def test_repair(spark):
    # Invented chat turns.
    rows = [
        (1, 2, "user", "And then?", "x"),
        (1, 1, "system", "Be brief.", "x"),
        (1, 4, "assistant", "No end", "x"),
        (1, 4, "assistant", "No end", "x"),
        (2, None, None, None, "x"),
        (2, None, "user", " \n\t", "x"),
        (3, 5, "user", "Hi!\n ", "x"),
        (None, 1, "assistant", "Well.", "x"),
        (4, 1, "user", "long " * 100_000 + ".", "x"),
        (4, 2, "assistant", "?", "x"),
    ]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, repaired string")
    found = {r.conv_id: r for r in conversations.repair(docs).collect()}
    assert found[1][1:8] == (1, 0, 1, 1, 1, 7, "KKKD") and [t.text for t in found[1].repaired] == ["Be brief.", "And then?", "No end"]
    assert found[2][1:8] == (0, 2, 0, 0, 1, 8, "DD") and found[2].repaired == []
    assert found[3][1:8] == (0, 0, 0, 0, 0, 3, "KI") and [tuple(t) for t in found[3].repaired] == [("user", "Hi!\n "), ("assistant", "")]
    assert found[None][1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert found[4].cost == 0 and found[4].repaired[0].text == rows[8][3]
    assert conversations.repair(docs.limit(0)).count() == 0


def test_long_conversation(spark):
    turns = spark.range(20_001).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    r = conversations.repair(turns).first()
    assert (r.cost, r.audit, len(r.repaired)) == (3, "K" * 20_001 + "I", 20_002)
