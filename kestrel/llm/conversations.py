"""The prefix tree of conversations that are put together from shared openings.

A rebuilt conversation is the opening of a stored one, followed by turns of
its own. Its text is never built. Each turn has a hash, and a run of turns the
product of theirs: a polynomial that can be cut and joined, so the product of
any rebuilt prefix comes from those of its two parts. Conversations with equal
products of equal length share a node of the tree. Stored turns with one hash
are compared by their text before the tree counts as right.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import written
from kestrel.llm.quality import words_of

# Two odd factors and their inverses modulo 2**64, one for each half of a product.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
INVERSES = np.array([pow(int(f), -1, 1 << 64) for f in FACTORS], np.uint64)
NODE = ["depth", "a", "b"]
TIE_CHARS = 64


def _powers(exponents: np.ndarray) -> np.ndarray:
    """Each factor to the given powers, negative ones included."""
    size = np.abs(exponents).astype(np.uint64)[:, None]
    return np.where(exponents[:, None] < 0, np.power(INVERSES, size), np.power(FACTORS, size))


def _lanes(table: pa.RecordBatch | pd.DataFrame, *names: str) -> np.ndarray:
    return np.stack([np.asarray(table[n]).astype(np.int64).view(np.uint64) for n in names], axis=1)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation from 1 and multiply their hashes up to each, with the last turn's product kept between batches."""
    conv, place, product = None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = np.asarray(batch["conv_id"])
        first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(ids))))
        goes_on = ids[0] == conv
        places = np.arange(1, len(ids) + 1) - first[owner] + np.where(owner == 0, place * goes_on, 0)
        terms = _lanes(batch, "e1", "e2") * _powers(places)
        total = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(terms, axis=0, dtype=np.uint64)])
        start = -total[first]
        if goes_on:
            start[0] += product
        upto = total[1:] + start[owner]
        before = upto - terms
        conv, place, product = ids[-1], int(places[-1]), upto[-1]
        lanes = {n: pa.array(np.ascontiguousarray(v).view(np.int64)) for n, v in
                 (("a", upto[:, 0]), ("b", upto[:, 1]), ("pa", before[:, 0]), ("pb", before[:, 1]))}
        yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"], "place": pa.array(places, pa.int64()), **lanes,
                                          "e1": batch["e1"], "e2": batch["e2"], "words": batch["words"]})


def _hashed_turns(turns: DataFrame, salt: int) -> DataFrame:
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    return rows.withColumn("e1", F.xxhash64(F.lit(2 * salt), "role", "text")).withColumn("e2", F.xxhash64(F.lit(2 * salt + 1), "role", "text"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace products within a stored conversation by those of the rebuilt one: the opening's, times the own turns' after the cut."""
    for batch in batches:
        opening, cut = _lanes(batch, "opening_a", "opening_b"), _lanes(batch, "cut_a", "cut_b")
        moved = _powers(np.asarray(batch["opened"]) - np.asarray(batch["head"]))
        columns = {n: batch[n] for n in ("conv_id", "depth", "ref", "e1", "e2", "words")}
        for names in (("a", "b"), ("pa", "pb")):
            product = opening + moved * (_lanes(batch, *names) - cut)
            columns |= {n: pa.array(np.ascontiguousarray(product[:, i]).view(np.int64)) for i, n in enumerate(names)}
        yield pa.RecordBatch.from_pydict(columns)


MEMBER = "conv_id long, depth long, ref long, e1 long, e2 long, words long, a long, b long, pa long, pb long"


def _members(hashed: DataFrame, recipes: DataFrame) -> DataFrame:
    """A row for each rebuilt conversation and prefix: its product, that of the prefix before, and the stored turn it ends with."""
    narrow = hashed.select("conv_id", "turn", "role", F.substring("text", 1, TIE_CHARS).alias("opening"), "e1", "e2",
                           F.size(words_of(F.col("text"))).cast("long").alias("words"))
    ordered = narrow.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "opening", "e1", "e2")
    stored = written(ordered.mapInArrow(_products, "conv_id long, place long, a long, b long, pa long, pb long, e1 long, e2 long, words long"), "turn-products")

    base = stored.withColumnRenamed("conv_id", "ref")
    heads = recipes.join(base, (F.col("base_id") == F.col("ref")) & (F.col("place") <= F.col("head"))).withColumnRenamed("place", "depth")
    opened = heads.groupBy("conv_id").agg(F.max("depth").alias("opened"), F.max_by(F.struct("a", "b"), "depth").alias("opening"))
    own = stored.join(recipes, "conv_id").where("place > head")
    cut = own.where("place = head + 1").select("conv_id", F.col("pa").alias("cut_a"), F.col("pb").alias("cut_b"))
    parts = own.join(cut, "conv_id").join(opened, "conv_id", "left").select(
        "conv_id", "head", F.coalesce("opened", F.lit(0)).alias("opened"), F.coalesce("opening.a", F.lit(0)).alias("opening_a"),
        F.coalesce("opening.b", F.lit(0)).alias("opening_b"), "cut_a", "cut_b", "a", "b", "pa", "pb", "e1", "e2", "words", F.col("conv_id").alias("ref"), "place")
    parts = parts.withColumn("depth", F.col("opened") + F.col("place") - F.col("head")).drop("place")
    names = [c.split()[0] for c in MEMBER.split(", ")]
    root = recipes.select("conv_id", *[F.lit(None if n == "ref" else 0).cast("long").alias(n) for n in names[1:]])
    return written(root.unionByName(heads.select(names)).unionByName(parts.mapInArrow(_joined, MEMBER)), "rebuilt-prefixes")


def _is_right(nodes: DataFrame, hashed: DataFrame) -> bool:
    """Whether all conversations of each node hold equal turns: their last turns' hashes and earlier products agree, and so do the stored texts behind shared hashes."""
    if nodes.where("low != high").limit(1).count():
        return False
    shared = nodes.where("first_ref != last_ref").select("low.e1", "low.e2").distinct()
    texts = hashed.join(shared, ["e1", "e2"], "left_semi").groupBy("e1", "e2").agg(
        F.min(F.struct("role", "text")).alias("low"), F.max(F.struct("role", "text")).alias("high"))
    return texts.where("low != high").limit(1).count() == 0


def prefix_tree(turns: DataFrame, recipes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of all prefixes of rebuilt conversations, and the node where each of them ends.

    ``turns(conv_id, turn, role, text)`` are the stored conversations; other
    columns are not used. ``recipes(conv_id, base_id, head)`` has a row for
    each conversation to rebuild: the first ``head`` turns of ``base_id`` (all
    if it has fewer, none if there is no such conversation), then those of
    ``conv_id`` after its first ``head``. Turns are ordered by ``turn``, nulls
    first; equal ones by role and the start of their text. A null role or text
    is empty, and rows without a ``conv_id`` are left out.

    The first result has a row for each distinct prefix, the empty one
    included: ``depth`` and the product ``a, b`` as its key; ``conv_id``, the
    smallest of its ``n_convs`` conversations; ``parent_conv_id``;
    ``n_children``; and, over all prefixes that start with it, ``n_leaves``
    (those that nothing extends) and ``saved_tokens``, the words that need not
    be stored or computed again when conversations share their prefixes. The
    second has ``conv_id`` and the key of its last node.
    """
    recipes = recipes.where("conv_id is not null").selectExpr("cast(conv_id as long)", "cast(base_id as long)", "cast(head as long)")
    for salt in count():
        hashed = _hashed_turns(turns, salt)
        members = _members(hashed, recipes)
        key = F.struct("e1", "e2", "pa", "pb")
        nodes = written(members.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
            F.min(key).alias("low"), F.max(key).alias("high"), F.min("ref").alias("first_ref"), F.max("ref").alias("last_ref")), "prefix-nodes")
        if _is_right(nodes, hashed):
            break
    parent = [(F.col("depth") - 1).alias("depth"), F.col("low.pa").alias("a"), F.col("low.pb").alias("b")]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).withColumn("leaf", (F.col("n_children") == 0).cast("long"))
    # A conversation that is the smallest of a node is also the smallest of all later nodes on its way. These
    # nodes form its chain, so each subtree is a part of one chain and the whole chains that hang from it.
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = written(nodes.withColumn("chain_saved", F.sum("saved").over(below)).withColumn("chain_leaves", F.sum("leaf").over(below)), "prefix-chains")
    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    hanging = members.select("conv_id", *NODE).join(chains, "conv_id").where("depth < top").groupBy(*NODE).agg(
        F.sum("saved").alias("hanging_saved"), F.sum("leaves").alias("hanging_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(hanging, NODE, "left").withColumn("pa", F.col("low.pa")).withColumn("pb", F.col("low.pb")).join(parents, ["depth", "pa", "pb"], "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", "n_children",
        (F.col("chain_leaves") + F.coalesce("hanging_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("chain_saved") + F.coalesce("hanging_saved", F.lit(0))).alias("saved_tokens"))
    last = members.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("conv_id", "last.*")
    return tree, last
