"""Conversation repair against all possible edits of small invented conversations."""

import hashlib
import random
from functools import lru_cache

from termsift.llm.conversations import repair_conversations, report_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost, edits and repaired lines of the cheapest repair, ties by the edits' letters; tries everything."""

    @lru_cache(None)
    def rest(i, last, inserts):
        found = []
        if i == len(turns) and last in ("", "a"):
            found.append((0, "", ()))
        for role in ("user", "assistant"):
            if inserts < 3 and role[0] in FOLLOWS[last]:
                cost, edits, lines = rest(i, role[0], inserts + 1)
                found.append((cost + 2, "I" + edits, (role + ":", *lines)))
        if i < len(turns):
            role, text, fault = turns[i]
            cost, edits, lines = rest(i + 1, last, 0)
            found.append((cost + 3, "D" + edits, lines))
            if fault in (None, "truncated"):
                for edit, given, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if given[:1] and given[:1] in FOLLOWS[last]:
                        cost, edits, lines = rest(i + 1, given[:1], 0)
                        found.append((cost + price + (fault == "truncated"), edit + edits, (f"{given}:{text}", *lines)))
        return min(found, key=lambda f: f[:2], default=(10**9, "", ()))

    return rest(0, "", 0)


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"


def test_every_repair_is_the_cheapest(spark):
    draw = random.Random(3)
    # Made-up turns: short texts, some blank or cut off, and a role that no conversation should have.
    texts, roles = ["Yes.", "No!", "Why", "", " \n", "So it is. \t"], ["system", "user", "assistant", "user", "assistant", "tool", ""]
    talks = {i: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))] for i in range(400)}
    rows = [(i, 2 * t, role, text, "x") for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    found = {r.conv_id: r for r in report_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(found) == len(talks)
    for i, turns in talks.items():
        of = faults(turns)
        cost, audit, lines = cheapest(tuple((r, t, f) for (r, t), f in zip(turns, of, strict=True)))
        r = found[i]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [of.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        assert r.gaps == len(turns) - 1


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "Null turns come first.", "x"), (1, 3, "assistant", "Then these.", "x"),
        (2, 1, None, "No role.", "x"), (2, 2, "user", None, "x"),
        (3, 5, "user", "Twice.", "x"), (3, 5, "user", "Twice.", "x"), (3, 6, "assistant", "y" * 3_000_000 + ".", "x"),
        (None, 1, "user", "No conversation", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in report_conversations(turns).collect()}
    assert (found[1].audit, found[1].gaps) == ("KK", 0)
    assert (found[2].audit, found[2].cost, found[2].blank) == ("DD", 6, 1)
    assert (found[3].audit, found[3].duplicate) == ("KDK", 1)
    assert (found[None].audit, found[None].cost, found[None].truncated) == ("D", 3, 1)
    edits = repair_conversations(turns).where("conv_id = 3").orderBy("step").collect()
    assert [(e.edit, e.turn, e.fault) for e in edits] == [("K", 5, None), ("D", 5, "duplicate"), ("K", 6, None)]
    assert report_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation_keeps_little(spark):
    from termsift.llm.conversations import Repair

    repair, given, most = Repair(), 0, 0
    for i in range(20_000):  # made-up turns; every fifth has the wrong role
        role = "user" if i % 2 == 0 or i % 5 == 0 else "assistant"
        given += len(list(repair.add((i, role, "x.", None), role[0], None)))
        most = max(most, i + 1 - given)
    assert most < 50
