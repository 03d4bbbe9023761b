"""Repair of conversations: the cheapest edits that make the roles take turns.

A conversation is in order if it has an optional system turn and then pairs of
a user's and an assistant's turn, or nothing at all. The edits are found as
shortest paths. A node is a place in a conversation with the role before it; a
table of remaining costs, filled from the end, leaves the arcs that belong to
some cheapest path. Among these the alphabetically least is taken by prefix
doubling: nodes are ranked by the first letter to come, then by 2, 4, 8 and
more letters, each time from two ranks half as long. All conversations of a
batch are worked on at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
FAR = 1 << 40
# What came last: nothing, a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = pa.array(["", "system", "user", "assistant"])
# The role that must come next, for edits that may choose it.
NEXT = np.array([USER, USER, ASSISTANT, USER])
# FOLLOWS[before, role]: whether a turn of that role may stand there.
FOLLOWS = np.array([[0, 1, 1, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0, 0, 1, 0]], bool)
SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that end where a conversation ends."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = np.asarray(batch["conv_id"])
        cut = int(np.searchsorted(ids, ids[-1]))
        if held and ids[0] != held[-1]["conv_id"][-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _remaining_costs(first: np.ndarray, sizes: np.ndarray, role: np.ndarray, must_go: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """Least cost from each node to the end of its conversation. A conversation of n rows has n + 1 places."""
    costs = np.zeros((len(role) + len(sizes), 4), np.int64)
    order = np.argsort(-sizes, kind="stable")
    ends = first + sizes + np.arange(len(sizes))
    costs[ends] = [0, 2 * INSERT, INSERT, 0]
    for back in range(1, sizes.max(initial=0) + 1):
        active = order[:np.searchsorted(-sizes[order], -back, "right")]
        place = ends[active] - back
        row = place - active
        after, stays = costs[place + 1], np.where(must_go[row], FAR, extra[row])[:, None]
        kept = np.where(FOLLOWS[:, role[row]].T, after[np.arange(len(row)), role[row]][:, None] + KEEP, FAR)
        best = np.minimum(DELETE + after, stays + np.minimum(kept, REROLE + after[:, NEXT]))
        # Two more turns in a row never pay but at the start, so two passes are enough.
        for _ in range(2):
            best = np.minimum(best, INSERT + best[:, NEXT])
        costs[place] = best
    return costs


def _least_arcs(costs: np.ndarray, rows: np.ndarray, role: np.ndarray, must_go: np.ndarray, extra: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node the least letter of an arc on a cheapest path, and the node it leads to. A letter leads to one node
    only, as the order fixes every role that an edit may choose. The end has no letter and leads to itself."""
    node = np.arange(costs.size).reshape(costs.shape)
    letter, to = np.zeros(costs.shape, np.int64), node.copy()
    places = np.arange(len(costs))[:, None]
    stays = np.where(must_go, FAR, extra)[:, None]
    after = np.minimum(places[rows] + 1, len(costs) - 1)
    arcs = [("R", rows, stays + REROLE, after, NEXT[None, :]),
            ("K", rows, np.where(FOLLOWS[:, role].T, stays + KEEP, FAR), after, role[:, None]),
            ("I", slice(None), INSERT, places, NEXT[None, :]),
            ("D", rows, DELETE, after, np.arange(4)[None, :])]
    for name, where, cost, place, state in arcs:
        cheapest = cost + costs[place, state] == costs[where]
        letter[where] = np.where(cheapest, ord(name), letter[where])
        to[where] = np.where(cheapest, node[place, state], to[where])
    return letter.ravel(), to.ravel()


def _ranked(letter: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rank nodes by all letters to come, and the node that each leads to after 1, 2, 4 and more letters."""
    rank, jumps = letter, [to]
    while rank[jumps[-1]].any():
        # Ended audits have the letter 0, which stays the least rank.
        pair = rank * (rank.max() + 1) + rank[jumps[-1]]
        distinct, rank = np.unique(np.append(pair, 0), return_inverse=True)
        rank = rank[:-1]
        jumps.append(jumps[-1][jumps[-1]])
    return rank, jumps


def _edits(starts: np.ndarray, letter: np.ndarray, rank: np.ndarray, jumps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct audits from the starting nodes: which of them each start has, the nodes on the way and their bounds.

    Equal ranks mean equal letters, so one way stands for all starts with its rank.
    """
    _, one, which = np.unique(rank[starts], return_index=True, return_inverse=True)
    length, at = np.zeros(len(one), np.int64), starts[one]
    for k in reversed(range(len(jumps))):
        goes_on = letter[jumps[k][at]] > 0
        length += np.where(goes_on, 1 << k, 0)
        at = np.where(goes_on, jumps[k][at], at)
    length += letter[starts[one]] > 0
    bounds = np.concatenate([[0], np.cumsum(length)])
    step = np.arange(bounds[-1]) - np.repeat(bounds[:-1], length)
    way = np.repeat(starts[one], length)
    for k, jump in enumerate(jumps):
        way = np.where(step >> k & 1, jump[way], way)
    return which, way, bounds


def _ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The owner of each item, and its place among the owner's."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _seen_before(owner: np.ndarray, role: pa.ChunkedArray, text: pa.ChunkedArray) -> np.ndarray:
    codes = [c.combine_chunks().dictionary_encode().indices.to_numpy() for c in (role, text)]
    _, first = np.unique(np.stack([owner, *codes]), axis=1, return_index=True)
    seen = np.ones(len(owner), bool)
    seen[first] = False
    return seen


def _repair(table: pa.Table) -> pa.RecordBatch:
    ids = np.asarray(table["conv_id"])
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    sizes = np.diff(np.append(first, len(ids)))
    owner, _ = _ragged(sizes)
    last_character = np.asarray(table["last_character"])
    role = pc.index_in(table["initial"], pa.array(["", "s", "u", "a"])).fill_null(0).to_numpy().astype(np.int64)
    blank = last_character == ""
    duplicate = ~blank & _seen_before(owner, table["role"], table["text"])
    cut_off = ~blank & ~duplicate & ~np.isin(last_character, [".", "!", "?"])
    per_conversation = lambda flags: np.bincount(owner, flags, len(first)).astype(np.int64)

    must_go, extra = blank | duplicate, cut_off * TRUNCATED
    costs = _remaining_costs(first, sizes, role, must_go, extra)
    letter, to = _least_arcs(costs, np.arange(len(ids)) + owner, role, must_go, extra)
    starts = (first + np.arange(len(first))) * 4
    which, way, bounds = _edits(starts, letter, *_ranked(letter, to))

    letters = letter[way]
    audits = pa.array([letters[a:b].astype(np.uint8).tobytes().decode() for a, b in zip(bounds, bounds[1:])], pa.string())
    # An audit says how many rows lie before each edit, and what role stands there after it.
    uses_row = np.concatenate([[0], np.cumsum(letters != ord("I"))])
    before = uses_row[:-1] - np.repeat(uses_row[bounds[:-1]], np.diff(bounds))
    stays = np.flatnonzero(letters != ord("D"))
    upto = np.searchsorted(stays, bounds)
    edited, nth = _ragged(np.diff(upto)[which])
    edit = stays[upto[:-1][which[edited]] + nth]
    row = np.minimum(first[edited] + before[edit], len(ids) - 1)
    kept, inserted = letters[edit] == ord("K"), letters[edit] == ord("I")
    new_role = ROLES.take(pa.array(to[way[edit]] % 4))
    roles = pc.if_else(pa.array(kept), table["role"].combine_chunks().take(pa.array(row)), new_role)
    texts = pc.if_else(pa.array(inserted), "", table["text"].combine_chunks().take(pa.array(row)))
    offsets = np.concatenate([[0], np.cumsum(np.diff(upto)[which])])
    repaired = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([roles, texts], ["role", "text"]))

    turn = table["turn"].combine_chunks()
    turns, known = turn.fill_null(0).to_numpy().astype(np.int64), np.asarray(turn.is_valid())
    fresh = known & np.concatenate([[True], (turns[1:] != turns[:-1]) | (owner[1:] != owner[:-1]) | ~known[:-1]])
    # Rows are sorted by turn, nulls first, so the first and last known turns are the least and the greatest.
    lowest, highest = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    lowest[owner[known][::-1]], highest[owner[known]] = turns[known][::-1], turns[known]
    gaps = np.where(per_conversation(known) > 0, highest - lowest + 1 - per_conversation(fresh), 0)
    pairs = np.concatenate([[False], (owner[1:] == owner[:-1]) & ~(FOLLOWS[role[:-1], role[1:]] & (role[:-1] != START))])
    counts = {"gaps": gaps, "blank": per_conversation(blank), "duplicate": per_conversation(duplicate), "truncated": per_conversation(cut_off),
              "illegal": per_conversation(pairs), "cost": costs.ravel()[starts]}
    return pa.RecordBatch.from_pydict({"conv_id": ids[first], **counts, "audit": audits.take(pa.array(which)), "repaired": repaired})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired turns of each conversation in ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, nulls first, and equal ones by role and
    text. A role counts by its initial: s, u or a. A turn is at fault if its
    text is blank, repeats an earlier turn of the same role, or breaks off
    before a full stop, ``!`` or ``?``; only the first of these counts. Edits,
    with their letter and cost: keep (K, 0), give the role that is due (R, 2),
    delete (D, 3; a must for blank and repeated turns) and insert an empty
    turn (I, 2). Turns that break off cost 1 more unless deleted. Of equally
    cheap edits, those whose letters come first in ASCII order are taken.

    Returns a row for each ``conv_id``: ``gaps`` (turn numbers missing between
    the first and the last), the number of ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` (neighbours whose roles do not follow
    each other), ``cost``, ``audit`` (the letters) and ``repaired``. A null
    role or text is empty; rows without a ``conv_id`` are left out. A
    conversation is one row of the result, so one task reads all of it.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.substring(role, 1, 1).alias("initial"), F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1)).alias("last_character"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: map(_repair, _whole_conversations(batches)), SCHEMA)
