"""Repair of conversations against a search over all edits. The conversations are made up for the tests."""

import itertools
import random
from functools import cache

from sitesift.llm.turn_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def searched(codes):
    """Least (cost, edits) by trying every edit at every turn; the state says what may come next."""

    @cache
    def rest(at, state, inserted):
        # states: 0 nothing yet, 1 system stands, 2 after a user, 3 after an assistant
        found = [(0, "")] if at == len(codes) and state in (0, 3) else []
        role = "a" if state == 2 else "u"
        after = 2 if role == "u" else 3
        if at < len(codes):
            cost, edits = rest(at + 1, state, 0)
            found.append((cost + 2, "D" + edits))
            code, extra = codes[at].lower(), 5 * codes[at].isupper()
            if code != "-":
                cost, edits = rest(at + 1, after, 0)
                found.append((cost + extra, "K" + edits) if code == role else (cost + extra + 1, "R" + edits))
                if code == "s" and state == 0:
                    cost, edits = rest(at + 1, 1, 0)
                    found.append((cost + extra, "K" + edits))
        if inserted < 2:
            cost, edits = rest(at, after, inserted + 1)
            found.append((cost + 5, "I" + edits))
        return min(found, default=(10**9, ""))

    return rest(0, 0, 0)


def test_every_short_conversation():
    for n in range(5):
        for codes in map("".join, itertools.product("suaxSUA-", repeat=n)):
            assert cheapest_edits(codes) == searched(codes), codes


def test_long_conversations():
    draw = random.Random(3)
    for n in (20, 60, 150, 150):
        fair = "s" + "ua" * n
        codes = "".join(draw.choice("suaxUAS-") if draw.random() < 0.3 else c for c in fair if draw.random() > 0.1)
        assert cheapest_edits(codes) == searched(codes)


def test_very_long_conversation():
    draw = random.Random(4)
    codes = "".join(draw.choice("ua-U") if draw.random() < 0.1 else c for c in "ua" * 5000)
    cost, audit = cheapest_edits(codes)
    assert 0 < cost < 5000 and sum(c != "I" for c in audit) == len(codes)


def test_counts_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 3, "user", "One."), (2, 5, "user", "Two."), (2, 5, "user", "Two."), (2, 9, "assistant", " \n"), (2, None, "tool", "x"),
        (3, None, None, None),
        (4, 1, "user", "And so"), (4, 2, "assistant", "Yes.\t"),
        (None, 1, "assistant", "Alone."),
    ]
    df = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA).repartition(4)
    got = {r["conv_id"]: r for r in repair_conversations(df).collect()}
    assert set(got) == {1, 2, 3, 4, None}

    def summary(key):
        r = got[key]
        return tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")), [tuple(t) for t in r["repaired"]]

    assert summary(1) == ((0, 0, 0, 0, 0, 0, "KKK"), [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")])
    # tool 'x' is truncated and goes; the repeated and the blank turn must go
    assert summary(2) == ((4, 1, 1, 1, 3, 7, "DKRDD"), [("user", "One."), ("assistant", "Two.")])
    assert summary(3) == ((0, 1, 0, 0, 0, 2, "D"), [])
    assert summary(4) == ((0, 0, 0, 1, 0, 4, "DD"), [])
    assert summary(None) == ((0, 0, 0, 0, 0, 2, "D"), [])


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
