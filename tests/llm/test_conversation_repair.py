"""Conversation repair against a plain search over whole edit sequences, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np

from rivulet.llm.conversations import Repair, cheapest_edits

SCHEMA = "conv_id bigint, turn int, role string, text string, cost string"
BLANK = " \t\n\x0b\f\r"


def plain_repair(rows):
    """(fault counts, cost, audit, digest) by Dijkstra's search on (cost, audit)."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(BLANK)
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, kept = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        role = "assistant" if roles.endswith("u") else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role[0], kept + ((role, ""),)))
        if at == len(rows):
            continue
        _, own, text = rows[at]
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, kept))
        if faults[at] in ("", "t"):
            more = 5 if faults[at] else 0
            heapq.heappush(queue, (cost + 1 + more, audit + "R", at + 1, roles + role[0], kept + ((role, text),)))
            if own[:1] == role[0] or (own[:1] == "s" and not roles):
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + own[:1], kept + ((own, text),)))
    text = "\n".join(f"{r}:{x}" for r, x in kept)
    return tuple(map(faults.count, "bdt")) + (cost, audit, hashlib.sha256(text.encode()).hexdigest() if kept else None)


def made_up_conversations():
    rng = np.random.default_rng(5)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", "", " \t", None, "Why? ", "é", "Fine.\n"]
    return {
        c: [
            (None if rng.random() < 0.1 else int(rng.integers(0, 9)), roles[rng.choice(6, p=[0.4, 0.3, 0.1, 0.1, 0.05, 0.05])], texts[rng.integers(9)])
            for _ in range(rng.integers(1, 14))
        ]
        for c in range(300)
    }


def test_repair_equals_a_search_over_all_edits(spark):
    conversations = made_up_conversations()
    rows = [(c, t, r, x, "extra") for c, turns in conversations.items() for t, r, x in turns]
    repair = Repair(spark.createDataFrame(rows, SCHEMA).repartition(4))
    hashes = {r["conv_id"]: r["repaired_sha256"] for r in repair.hashes.collect()}
    reports = repair.reports.collect()
    got = {
        r["conv_id"]: (r["blank"], r["duplicate"], r["truncated"], r["cost"], r["audit"], hashes.get(r["conv_id"])) for r in reports
    }
    assert len(reports) == len(got)
    assert got == {c: plain_repair(turns) for c, turns in conversations.items()}


def test_repaired_turns_follow_the_grammar(spark):
    rows = [(c, t, r, x, None) for c, turns in made_up_conversations().items() for t, r, x in turns]
    found = {}
    for r in Repair(spark.createDataFrame(rows, SCHEMA)).turns.collect():
        found.setdefault(r["conv_id"], []).append((r["position"], r["role"]))
    for turns in found.values():
        assert [p for p, _ in sorted(turns)] == list(range(len(turns)))
        assert re.fullmatch("s?(ua)+", "".join(role[0] for _, role in sorted(turns)))


def test_gaps_adjacent_roles_and_missing_ids(spark):
    rows = [(1, 0, "user", "A.", None), (1, 4, "user", "B.", None), (1, 4, "user", "B.", None), (2, None, "system", "A.", None),
            (None, 1, "user", "A.", None), (None, 2, "assistant", "A.", None)]
    got = {r["conv_id"]: (r["gaps"], r["illegal"], r["audit"]) for r in Repair(spark.createDataFrame(rows, SCHEMA)).reports.collect()}
    assert got == {1: (3, 2, "KRD"), 2: (0, 0, "D"), None: (0, 0, "KK")}


def test_empty_table(spark):
    repair = Repair(spark.createDataFrame([], SCHEMA))
    assert (repair.reports.count(), repair.turns.count(), repair.hashes.count()) == (0, 0, 0)


def test_a_very_long_signature_with_shared_endings():
    long = "ua" * 50_000
    found = list(cheapest_edits([long, "s" + long]))
    assert [(cost, len(audit)) for _, cost, audit in found] == [(0, 100_000), (0, 100_001)]
