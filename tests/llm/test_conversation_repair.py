"""Conversation repair against a search through all edits. All turns are made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from forecourt.llm import conversation_repair
from forecourt.llm.conversation_repair import conversation_digests, repair_conversations

LEGAL = re.compile("(s?(ua)+)?")
WORDS = re.compile(r"[^\x20\x09-\x0D]")


def plain_repair(rows):
    """Faults, cost, audit and lines of the repaired conversation, by trying every way to edit it."""
    rows = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    seen, faults = set(), []
    for _, _, role, text in rows:
        shown = WORDS.findall(text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else
                      "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    best = [(2 * len(rows), "D" * len(rows), [])]

    def edit(i, cost, audit, kept):
        if cost > best[0][0]:
            return
        if i == len(rows):
            if LEGAL.fullmatch("".join(role[:1] or "?" for role, _ in kept)):
                best[0] = min(best[0], (cost, audit, kept))
        else:
            _, _, role, text = rows[i]
            edit(i + 1, cost + 2, audit + "D", kept)
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                edit(i + 1, cost + extra, audit + "K", [*kept, (role, text)])
                for other in ("user", "assistant"):
                    edit(i + 1, cost + extra + 1, audit + "R", [*kept, (other, text)])
        for role in ("user", "assistant"):
            edit(i, cost + 5, audit + "I", [*kept, (role, "")])

    edit(0, 0, "", [])
    turns = [t for known, t, _, _ in rows if known]
    pairs = [a[2][:1] + b[2][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, kept = best[0]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest())


def conversations():
    rng = random.Random(11)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, "User"]
    texts = ["Hello.", "Is it ready?", "It is not", "Yes! ", "", " \n", None, "Größe?\t", "a", "b.", "c.", "d!"]
    rows = []
    for conv_id in range(400):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv_id, rng.choice([turn, turn, turn, turn + 2, None]), rng.choice(roles[:rng.choice([5, 8])]), rng.choice(texts)))
    return [*rows, (None, 1, "user", "Who asked?"), (None, 2, "assistant", "Nobody.")]


@pytest.mark.parametrize("span", [1024, 2])
def test_repair_against_all_edits(spark, monkeypatch, span):
    monkeypatch.setattr(conversation_repair, "SPAN", span)
    rows = conversations()
    wanted = defaultdict(list)
    for conv_id, *turn in rows:
        wanted[conv_id].append(turn)
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, position string")
    report, repaired = repair_conversations(turns.repartition(4))
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    got = {conv_id: (*found, digests.get(conv_id, nothing)) for conv_id, *found in report.collect()}
    assert got == {conv_id: plain_repair(turns) for conv_id, turns in wanted.items()}


def test_long_conversation(spark):
    turns = spark.range(5000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                         "if(id = 3001, '', concat('Turn ', id, '.')) as text")
    report, repaired = repair_conversations(turns)
    found = report.first()
    # A blank answer goes; the cheapest is to let one more turn go than to put a new one in its place.
    assert (found["gaps"], found["blank"], found["cost"]) == (0, 1, 4)
    assert found["audit"] == "K" * 3000 + "DD" + "K" * 1998
    assert repaired.count() == 4998


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    report, repaired = repair_conversations(turns)
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
