"""Repairs against a search through all edits; the turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from vitae.llm import chat_repair
from vitae.llm.chat_repair import Audits, repair_conversations

ROLES = ["user", "assistant", "system", "tool", ""]
TEXTS = ["Hi.", "Yes!", "No?", "so", "", " \n", "Hi.", "well\t", "ok. "]


def cheapest(turns):
    """Cost, audit and repaired lines, found by trying edits in the order of cost and audit."""
    faults, seen = [], set()
    for role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, i, lines = heapq.heappop(heap)
        initials = "".join(line[0] for line in lines)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines, faults
        # The audit decides what comes next, so a place reached before can't become better.
        if not re.fullmatch("s?(ua)*u?", initials) or (i, initials[-1:], audit) in done:
            continue
        done.add((i, initials[-1:], audit))
        for role in ("user", "assistant"):
            if len(lines) <= len(turns) + 2:
                heapq.heappush(heap, (cost + 2, audit + "I", i, (*lines, f"{role}:")))
        if i < len(turns):
            (role, text), fault = turns[i], faults[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, lines))
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                if role:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 2, audit + "R", i + 1, (*lines, f"{new}:{text}")))


def test_equals_a_search_through_all_edits(spark):
    pick = random.Random(4)
    chats = {i: [(pick.choice(ROLES[: 3 + i % 3]), pick.choice(TEXTS)) for _ in range(pick.randrange(1, 7))] for i in range(400)}
    rows = [(i, k * 2, role, text, "x") for i, chat in chats.items() for k, (role, text) in enumerate(chat)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, told string").repartition(5)
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert got.keys() == chats.keys()
    for i, chat in chats.items():
        cost, audit, lines, faults = cheapest(chat)
        row = got[i]
        assert (row.cost, row.audit) == (cost, audit), chat
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(chat, chat[1:], strict=False)]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert row.gaps == len(chat) - 1


def test_nulls_ties_and_conversations_without_turns(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, "assistant", "Yes."), (1, 5, "assistant", "Yes."), (1, 9, None, None), (2, None, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    named = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(turns, named).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].blank, got[1].cost, got[1].audit) == (3, 1, 1, 6, "KKDD")
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (0, 1, 3, "D")
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(got[3]) == (3, 0, 0, 0, 0, 0, 0, "", nothing)
    assert repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("prime", [chat_repair.PRIME, 5])  # the second makes most hashes collide
def test_order_of_linked_strings(monkeypatch, prime):
    monkeypatch.setattr(chat_repair, "PRIME", prime)
    pick, audits = random.Random(1), Audits()
    texts = {0: ""}
    for _ in range(600):
        node = pick.choice(list(texts)[-40:])
        letter = pick.choice("DIKR")
        texts[audits.add(node, letter)] = texts[node] + letter
    for a, b in (pick.choices(list(texts), k=2) for _ in range(20_000)):
        assert audits.precedes(a, b) == (texts[a] < texts[b])
        assert audits.spell(a) == texts[a]


def test_a_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 == 0 or i % 97 == 0 else "assistant", f"Text {i}.") for i in range(20_000)]
    row = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    wrong = sum(i % 97 == 0 and i % 2 == 1 for i in range(20_000))
    assert (row.cost, row.audit.count("R"), len(row.audit)) == (2 * wrong, wrong, 20_000)
