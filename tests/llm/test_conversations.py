"""Repairs of conversations against an exhaustive search. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from estatelens.llm import conversations
from estatelens.llm.conversations import find_repairs, repaired_turns, transcript_digests

SOUND = re.compile("(s?(ua)+)?")


def slow_repair(turns):
    """Cheapest (cost, audit, transcript) by trying every edit of every turn, with up to two turns inserted at each place."""
    seen, faults = set(), []
    for role, text in turns:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None
    gaps = [[("I" * len(new), 5 * len(new), [(r, "") for r in new]) for k in range(3)
             for new in itertools.product(("user", "assistant"), repeat=k)]]
    choices = []
    for (role, text), fault in zip(turns, faults):
        extra = 5 if fault == "truncated" else 0
        edits = [("D", 2, [])]
        if fault not in ("blank", "duplicate"):
            edits += [("K", extra, [(role, text)])] + [("R", 1 + extra, [(r, text)]) for r in ("user", "assistant")]
        choices += [edits, gaps[0]]
    for edits in itertools.product(gaps[0], *choices):
        cost = sum(e[1] for e in edits)
        if best and cost > best[0]:
            continue
        result = [turn for e in edits for turn in e[2]]
        if SOUND.fullmatch("".join(role[:1] for role, _ in result)):
            found = cost, "".join(e[0] for e in edits), "\n".join(f"{r}:{t}" for r, t in result)
            best = min(best or found, found)
    return faults, best


def repaired(spark, rows, **options):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repairs = find_repairs(turns, **options)
    return turns, repairs, {r.conv_id: r for r in repairs.collect()}


def test_repairs_are_the_cheapest_and_least(spark):
    rng = random.Random(7)
    cases = [[(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No.", "Why?", "Hm", " \n", "Go!\t"]))
              for _ in range(rng.choice([0, 1, 2, 3, 3]))] for _ in range(120)]
    turns, repairs, found = repaired(spark, [(i, t, *turn) for i, case in enumerate(cases) for t, turn in enumerate(case)])
    digests = dict(map(tuple, transcript_digests(turns, repairs).collect()))
    for i, case in enumerate(cases):
        if case:
            faults, (cost, audit, transcript) = slow_repair(case)
            row = found[i]
            assert (row.cost, row.audit) == (cost, audit), case
            assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
            assert digests.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(transcript.encode()).hexdigest()


def test_long_conversations_are_repaired_in_blocks(spark, monkeypatch):
    rng = random.Random(2)
    turns = [(rng.choice("uuaas"), rng.choice([None, None, "truncated", "blank"])) for _ in range(900)]
    (cost, audit), = conversations.derive(turns, {0: (0, "")}, last=True).values()
    for size in (1, 7, 256):
        monkeypatch.setattr(conversations, "BLOCK_TURNS", size)
        whole = conversations.Conversation(1)
        for i, (initial, fault) in enumerate(turns):
            whole.add(i, initial, fault)
        assert whole.repaired()[-2:] == (cost, audit)


def test_odd_turns_and_extra_conversations(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, None, None), (1, 5, "assistant", "Hello."), (1, 9, "assistant", "Hello."), (2, None, "user", "x" * 100_000)]
    ids = spark.createDataFrame([(1,), (1,), (3,)], "conv_id long")
    turns, repairs, found = repaired(spark, rows, conversations=ids)
    assert tuple(found[1]) == (1, 3, 1, 1, 0, 3, 4, "KDKD")
    assert tuple(found[2]) == (2, 0, 0, 0, 1, 0, 2, "D")
    assert tuple(found[3]) == (3, 0, 0, 0, 0, 0, 0, "")
    assert [tuple(r) for r in repaired_turns(turns, repairs).orderBy("place").collect()] == [
        (1, 1, "user", "Hi.", "keep"), (1, 2, "assistant", "Hello.", "keep")]
    assert find_repairs(turns.limit(0)).count() == 0 == repaired_turns(turns.limit(0), repairs.limit(0)).count()


def test_missing_turns_are_inserted(spark):
    rows = [(1, 0, "user", "One."), (1, 2, "user", "Two."), (1, 3, "assistant", "Three.")]
    turns, repairs, found = repaired(spark, rows)
    assert found[1].audit == "DKK" and found[1].gaps == 1
    forced = repairs.selectExpr("conv_id", "'KIKK' AS audit")
    assert [r.edit for r in repaired_turns(turns, forced).orderBy("place").collect()] == ["keep", "insert", "keep", "keep"]
