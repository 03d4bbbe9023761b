"""Prefix tree and repair of conversations against plain Python versions. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import conversations, repair

SCHEMA = "conv_id long, turn long, role string, text string, depth long, a string"
RECIPE = "conv_id long, base_id long, head long"
SIGN = re.compile(r"[^\x20\x09-\x0D]")


def table(spark, turns):
    """Turns with extra columns whose names the tree uses too."""
    return spark.createDataFrame([(*t, 7, "x") for t in turns], SCHEMA)


def stored(turns):
    """Turns of each conversation in their order."""
    found = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        if conv is not None:
            found.setdefault(conv, []).append((role or "", text or ""))
    return found


def brute_tree(turns, recipes):
    """Rows of the tree by prefix, from texts that are really put together."""
    known = stored(turns)
    whole = {c: tuple(known.get(b, [])[:h] + known.get(c, [])[h:]) for c, b, h in recipes}
    members, below = {}, {}
    for conv, turns_of in whole.items():
        for d in range(len(turns_of) + 1):
            members.setdefault(turns_of[:d], []).append(conv)
    for prefix in members:
        if prefix:
            below.setdefault(prefix[:-1], []).append(prefix)
    rows = {}
    for prefix in sorted(members, key=len, reverse=True):
        inner = [rows[p] for p in below.get(prefix, [])]
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1].split()) if prefix else 0
        rows[prefix] = {"conv_id": min(members[prefix]), "depth": len(prefix), "parent_conv_id": min(members[prefix[:-1]]) if prefix else None,
                        "n_convs": len(members[prefix]), "n_children": len(inner), "n_leaves": sum(r["n_leaves"] for r in inner) or 1,
                        "saved_tokens": saved + sum(r["saved_tokens"] for r in inner)}
    return list(rows.values()), {(c, len(t), min(members[t])) for c, t in whole.items()}


def assert_tree(spark, turns, recipes):
    tree, last = conversations.prefix_tree(table(spark, turns), spark.createDataFrame(recipes, RECIPE))
    rows, ends = brute_tree(turns, recipes)
    in_order = lambda found: sorted((tuple((v is None, v or 0) for v in (r[k] for k in rows[0])) for r in found))
    assert in_order(tree.collect()) == in_order(rows)
    named = last.alias("l").join(tree.select("depth", "a", "b", F.col("conv_id").alias("node")), ["depth", "a", "b"])
    assert {(r["conv_id"], r["depth"], r["node"]) for r in named.collect()} == ends


@pytest.fixture(scope="module")
def shared():
    rng = random.Random(1)
    turns = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["hi", "hi there", "", None, "a b  c"]))
             for c in range(60) for t in range(rng.randint(1, 6))]
    turns += [(60, None, "user", "no number"), (60, None, "user", "a second one"), (60, 3, "user", "x"), (60, 3, "user", "x"), (None, 0, "user", "lost")]
    recipes = [(c, rng.choice([c, c - c % 7, 500]), rng.randint(0, 8)) for c in range(62)]
    return turns, recipes


def test_prefix_tree_matches_built_texts(spark, shared):
    assert_tree(spark, *shared)


@pytest.fixture()
def small_batches(spark):
    """Arrow batches that long conversations do not fit in."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, 100)
    yield
    spark.conf.set(name, usual)


def test_prefix_tree_of_one_long_and_many_equal_conversations(spark, small_batches):
    turns = [(1, t, "user", f"turn {t}") for t in range(1200)] + [(c, t, "user", f"turn {t}") for c in range(2, 400) for t in range(3)]
    assert_tree(spark, turns, [(c, 1, c % 3) for c in range(1, 400)])


def test_equal_hashes_of_different_turns_are_found(spark, shared, monkeypatch):
    real, salts = conversations._hashed_turns, []

    def weak(turns, salt):
        salts.append(salt)
        hashed = real(turns, salt)
        return hashed if salt > 1 else hashed.withColumn("e1", (F.length("text") % 2).cast("long")).withColumn("e2", F.lit(5 * salt).cast("long"))

    monkeypatch.setattr(conversations, "_hashed_turns", weak)
    assert_tree(spark, *shared)
    assert salts == [0, 1, 2]


def test_prefix_tree_without_rows(spark):
    tree, last = conversations.prefix_tree(table(spark, []), spark.createDataFrame([], RECIPE))
    assert tree.count() == last.count() == 0
    alone, _ = conversations.prefix_tree(table(spark, []), spark.createDataFrame([(4, 0, 2)], RECIPE))
    assert [(r["depth"], r["n_convs"], r["n_leaves"]) for r in alone.collect()] == [(0, 1, 1)]


def brute_repair(turns):
    """Faults by kind, cost, audit and repaired turns, by a search over whole audits."""
    faults, seen = [], set()
    for turn in turns:
        signs = SIGN.findall(turn[1])
        faults.append("blank" if not signs else "duplicate" if turn in seen else "truncated" if signs[-1] not in ".!?" else "")
        seen.add(turn)
    due = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return faults, cost, audit, list(out)
        if (i, last, audit) in done or len(audit) > 2 * len(turns) + 2:
            continue
        done.add((i, last, audit))
        names = [r for r in ("user", "assistant") if r[0] in due[last]]
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] in ("", "truncated"):
                more = cost + (faults[i] == "truncated")
                if role[:1] and role[:1] in due[last]:
                    heapq.heappush(heap, (more, audit + "K", i + 1, role[:1], out + (turns[i],)))
                for name in names:
                    heapq.heappush(heap, (more + 2, audit + "R", i + 1, name[0], out + ((name, text),)))
        for name in names:
            heapq.heappush(heap, (cost + 2, audit + "I", i, name[0], out + ((name, ""),)))


def test_repair_matches_search(spark):
    rng = random.Random(2)
    turns = [(c, rng.choice([t, t, t, None]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
              rng.choice(["Yes.", "No!", "and", " \t", "", None, f"{t}?", f"{t}. "])) for c in range(400) for t in range(rng.randint(1, 6))]
    found = {r["conv_id"]: r for r in repair.repair_conversations(table(spark, turns + [(None, 1, "user", "x")])).collect()}
    assert found.keys() == stored(turns).keys()
    for conv, rows in stored(turns).items():
        faults, cost, audit, repaired = brute_repair(rows)
        row, initials = found[conv], [role[:1] for role, _ in rows]
        assert (row["cost"], row["audit"], [tuple(t) for t in row["repaired"]]) == (cost, audit, repaired)
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        known = [t for c, t, _, _ in turns if c == conv and t is not None]
        assert row["gaps"] == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_repair_of_a_long_conversation(spark, small_batches):
    # All turns are the user's, so an answer is missing after each; giving every second turn to the assistant costs as much.
    turns = [(1, t, "user", f"{t}.") for t in range(30_000)] + [(2, 0, "user", "a."), (2, 4, "assistant", "b.")]
    found = {r["conv_id"]: r for r in repair.repair_conversations(table(spark, turns)).collect()}
    assert found[1]["cost"] == 30_000 and found[1]["audit"] == "KR" * 15_000 and found[1]["illegal"] == 29_999
    assert (found[2]["gaps"], found[2]["cost"], found[2]["audit"]) == (3, 0, "KK")
    assert repair.repair_conversations(table(spark, [])).collect() == []


def test_ranks_order_nodes_by_their_letters():
    rng = np.random.default_rng(3)
    to = np.minimum(np.arange(200) + rng.integers(1, 4, 200), 199)
    letter = np.where(np.arange(200) < 199, rng.integers(1, 3, 200), 0)

    def letters(v):
        found = []
        while letter[v]:
            found.append(int(letter[v]))
            v = to[v]
        return found

    rank, _ = repair._ranked(letter, to)
    by_letters = {tuple(letters(v)): rank[v] for v in range(200)}
    assert [by_letters[k] for k in sorted(by_letters)] == sorted(by_letters.values()) and len(set(rank)) == len(by_letters)
