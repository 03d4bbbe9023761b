"""Near-duplicate documents by ProbMinHash signatures, banding and verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.common import read_documents, set_aside, written
from kestrel.llm.components import connected_components
from kestrel.llm.words import Words, mix, shingles, text_chunks, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 16, 4
# Slots of the filter that keeps most texts out of a shuffle: at most 2**20 words of 64.
FILTER_SLOTS = 1 << 26
# Fine signatures keep two bits of each of 1,024 registers. Texts of a similarity of 0.8 agree in
# about 870 of them, and fewer than one pair in 5,000 in less than 828.
REGISTERS, ALIKE_REGISTERS = 1024, 828
MARKS = [f"mark_{i}" for i in range(2 * REGISTERS // 64)]
# Rows on each side of one block of comparisons within a bucket.
BLOCK_ROWS = 1_000


def prob_min_hash(elements: np.ndarray, owners: np.ndarray, weights: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """ProbMinHash signatures (Ertl, 2020) of weighted sets, one row for each set.

    Each element throws points in time, a Poisson process whose rate is its
    weight, and each point falls on a random signature register. A register
    keeps the element of its earliest point. An element stops as soon as its
    next point is later than every register of its set, so most elements
    throw only one. Registers of two sets agree with a probability equal to
    the sets' probability Jaccard similarity.
    """
    earliest = np.full(n_sets * size, np.inf)
    signature = np.zeros(n_sets * size, np.uint64)
    live, time, throw = np.arange(len(elements)), np.zeros(len(elements)), 0
    while len(live):
        throw += 1
        draw = mix(elements[live] + np.uint64(throw * 0xA0761D6478BD642F & (1 << 64) - 1))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights[live]
        register = owners[live] * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        signature[register[won]] = elements[live[won]]
        going = time < earliest.reshape(n_sets, size).max(axis=1)[owners[live]]
        live, time = live[going], time[going]
    return signature.reshape(n_sets, size)


def _distinct_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, their texts and equal weights, as links don't count repeats either."""
    found, owner = shingles(words, SHINGLE_WORDS)
    _, first = np.unique(mix(found + owner.astype(np.uint64)), return_index=True)
    return found[first], owner[first], np.ones(len(first))


def _content_keys(words: Words) -> list[bytes]:
    """A 16-byte key of each text's word sequence."""
    halves = []
    for base in (0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F):
        place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], words.counts)
        terms = mix(words.hashes ^ mix(place.astype(np.uint64) * np.uint64(base)))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        halves.append(mix(total[words.bounds[1:]] - total[words.bounds[:-1]] + words.counts.astype(np.uint64)))
    return [row.tobytes() for row in np.stack(halves, axis=1)]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_chunks(batch):
            words = words_of(part["text"])
            rows = prob_min_hash(*_distinct_shingles(words), part.num_rows, BANDS * BAND_ROWS)
            bands = np.zeros((part.num_rows, BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(31) + rows[:, k::BAND_ROWS])
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(_content_keys(words), pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
            ], ["doc_id", "content", "bands"])


def _fine_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two bits of each register of longer signatures."""
    for batch in batches:
        for part in text_chunks(batch):
            rows = prob_min_hash(*_distinct_shingles(words_of(part["text"])), part.num_rows, REGISTERS)
            # Short texts have one shingle in many registers; its bits must differ between them.
            rows = mix(rows ^ mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)))
            bits = np.concatenate([rows & np.uint64(1), rows >> np.uint64(1) & np.uint64(1)], axis=1).astype(np.uint8)
            marks = np.packbits(bits, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["content"], *(pa.array(m) for m in marks.T)], ["content", *MARKS])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_chunks(batch):
            yield pa.RecordBatch.from_arrays([pa.array(_content_keys(words_of(part["text"])), pa.binary()), part["text"]],
                                             ["content", "text"])


def _with_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_chunks(batch):
            yield pa.RecordBatch.from_arrays([part["row"], pa.array(_content_keys(words_of(part["text"])), pa.binary())],
                                             ["row", "content"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose sets of distinct shingles have a Jaccard similarity of ``SIMILARITY``."""
    for batch in batches:
        for part in text_chunks(batch, "text_a"):
            sides = [shingles(words_of(part[c]), SHINGLE_WORDS) for c in ("text_a", "text_b")]
            sets = [np.unique(mix(s + o.astype(np.uint64)), return_index=True) for s, o in sides]
            sizes = [np.bincount(o[i], minlength=part.num_rows) for (_, i), (_, o) in zip(sets, sides)]
            _, at, _ = np.intersect1d(sets[0][0], sets[1][0], assume_unique=True, return_indices=True)
            shared = np.bincount(sides[0][1][sets[0][1][at]], minlength=part.num_rows)
            alike = shared >= SIMILARITY * (sizes[0] + sizes[1] - shared) - 1e-9
            yield pa.RecordBatch.from_arrays([part["a"], part["b"]], ["a", "b"]).filter(pa.array(alike))


def _sift(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose doc_id may be among ``ids(id)`` and rows whose doc_id is not.

    A bit for each hashed id decides, so only the first part needs an exact
    join. The bits are broadcast: a million rows at most.
    """
    word = lambda c: F.floor(F.pmod(F.xxhash64(c), F.lit(FILTER_SLOTS)) / 64).cast("int")
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(c), F.lit(64)).cast("int"))
    bits = written(ids.groupBy(word("id").alias("word")).agg(F.bit_or(bit("id")).alias("bits")), "filter")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("key"))
    keyed = keyed.join(F.broadcast(bits), word("key") == F.col("word"), "left")
    may = F.coalesce(F.col("bits").bitwiseAND(bit("key")) != 0, F.lit(False))
    return keyed.where(may).select("row.*"), keyed.where(~may).select("row.*")


def _texts(contents: DataFrame, nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """``content, text`` of the distinct nodes in ``contents(content)``."""
    ids = nodes.join(contents, "content", "left_semi").select(F.col("doc_id").alias("id")).distinct()
    texts = _sift(rows, ids)[0].join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    texts = texts.mapInArrow(_contents, "content binary, text string").groupBy("content").agg(F.first("text").alias("text"))
    return written(texts, "compared-texts")


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` of nodes whose texts are near duplicates."""
    compared = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return compared.mapInArrow(_verify, "a binary, b binary")


def _pivot_pairs(entries: DataFrame) -> DataFrame:
    """Pairs of each node with three nodes of each of its buckets."""
    # A text that others were edited from meets more texts than any of its edits does.
    met = entries.groupBy("content").agg(F.sum("texts").alias("met"))
    order = F.struct(F.xxhash64("content", F.col("band") % 2), "content")
    pivots = entries.join(met, "content").groupBy("band", "key").agg(
        F.min(order).alias("low"), F.max(order).alias("high"), F.max(F.struct("met", "content")).alias("centre"))
    pairs = entries.join(pivots, ["band", "key"]).select(
        "content", F.explode(F.array("low.content", "high.content", "centre.content")).alias("other")).where("content != other")
    return pairs.select(F.greatest("content", "other").alias("a"), F.least("content", "other").alias("b")).distinct()


def _open_entries(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Entries of buckets whose nodes are in different components of ``nodes(content, component)``."""
    placed = entries.select("content", "band", "key").join(nodes.select("content", "component"), "content")
    parts = placed.groupBy("band", "key", "component").agg(F.count("*").alias("n"))
    buckets = parts.groupBy("band", "key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"),
                                               F.count("*").alias("parts")).where("parts > 1")
    return placed.join(buckets, ["band", "key"]).select(
        "band", "key", "content", "component", (F.col("component") != F.col("main.component")).alias("outside"),
        F.ceil((F.col("all") - F.col("main.n")) / BLOCK_ROWS).cast("int").alias("blocks_a"),
        F.ceil(F.col("all") / BLOCK_ROWS).cast("int").alias("blocks_b"))


def _open_pairs(placed: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs of a bucket that are in different components and whose fine signatures are alike.

    Nodes outside a bucket's largest component meet all others of the bucket,
    in blocks, so that neither a large component nor a large bucket lands in one task.
    """
    placed = placed.join(signatures, "content")

    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("content"), F.col(f"blocks_{own}")).cast("int").alias(f"block_{own}")
        return rows.select("band", "key", "content", "component", "bands", *MARKS, "outside", mine,
                           F.explode(F.sequence(F.lit(0), F.col(f"blocks_{other}") - 1)).alias(f"block_{other}"))

    a, b = side(placed.where("outside"), "a", "b").alias("a"), side(placed, "b", "a").alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("band", "key", "block_a", "block_b")]
    differs = [F.col(f"a.{m}").bitwiseXOR(F.col(f"b.{m}")) for m in MARKS]
    half = len(MARKS) // 2
    differing = sum((F.bit_count(x.bitwiseOR(y)) for x, y in zip(differs[:half], differs[half:])), F.lit(0))
    once = ~F.col("b.outside") | (F.col("a.content") > F.col("b.content"))
    alike = differing <= REGISTERS - ALIKE_REGISTERS
    # Nodes that share several buckets meet in the first one.
    first = F.array_position(F.zip_with("a.bands", "b.bands", lambda x, y: x == y), True) == F.col("a.band") + 1
    met = a.join(b, [*same, F.col("a.component") != F.col("b.component"), once, alike, first])
    return met.select(F.greatest("a.content", "b.content").alias("a"), F.least("a.content", "b.content").alias("b"))


def _with_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with their components merged along ``links(a, b)`` between components."""
    member = connected_components(links).toDF("component", "merged")
    return nodes.join(member, "component", "left").withColumn("component", F.coalesce("merged", "component")).drop("merged")


def _classes(docs: DataFrame) -> DataFrame:
    """``doc_id, content`` of every row with its class's ``first`` (doc_id, content) and the ``copies`` of its words."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = written(rows.mapInArrow(_signatures, "doc_id long, content binary, bands array<long>"), "signatures")
    nodes = signed.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                          F.first("bands").alias("bands"))
    nodes = written(nodes, "texts")
    entries = nodes.select("content", F.posexplode("bands").alias("band", "key"))
    shared = entries.groupBy("band", "key").agg(F.count("*").alias("texts")).where("texts > 1")
    entries = written(entries.join(shared, ["band", "key"]), "buckets")
    bands, nodes = nodes.select("content", "bands"), nodes.drop("bands").withColumn("component", F.col("content"))

    tried = written(_pivot_pairs(entries), "candidates")
    texts = _texts(tried.select(F.explode(F.array("a", "b")).alias("content")).distinct(), nodes, rows)
    nodes = written(_with_component(nodes, _links(tried, texts)), "components")

    placed = written(_open_entries(entries, nodes), "open-buckets")
    texts = _texts(placed.select("content").distinct(), nodes, rows)
    fine = texts.mapInArrow(_fine_signatures, "content binary, " + ", ".join(f"{m} long" for m in MARKS))
    rest = written(_open_pairs(placed, written(fine.join(bands, "content"), "fine-signatures")).join(tried, ["a", "b"], "left_anti"),
                   "candidates")
    component = nodes.select("content", "component")
    links = _links(rest, texts).join(component.toDF("a", "component_a"), "a").join(component.toDF("b", "component_b"), "b")
    classes = _with_component(nodes, links.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))

    key = F.struct(F.col("doc_id").isNull(), "doc_id", "content")
    smallest = classes.groupBy("component").agg(F.min(key).alias("first"))
    classes = classes.join(smallest, "component").select("content", F.struct("first.doc_id", "first.content").alias("first"), "copies")
    return signed.select("doc_id", "content").join(classes, "content")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every row of ``docs(doc_id, text)``.

    Two texts are linked when their sets of five-word runs have a Jaccard
    similarity of 0.8 or more; classes are the connected components. Returns
    ``doc_id, class_id, copies``: the smallest doc_id of the class and the
    number of rows whose words are the same.

    Texts with the same words are one node from the start. Signatures band
    the nodes into buckets. In a bucket each node is first compared with the
    two ends of a random order, which alternates between bands, and with the
    node that shares buckets with the most others; this joins most edits of a
    text without comparing them with each other. Nodes of a bucket that are
    still in different components are then compared with each other, so no
    bucket leaves a link out.

    Every row returns once, repeated doc_ids included. Null and empty texts
    and texts without words are copies of each other; a null doc_id counts
    as the largest, and a class of nulls alone has the class_id null.
    """
    return _classes(docs).select("doc_id", F.col("first.doc_id").alias("class_id"), "copies")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate class of ``docs``, with all its columns: the one with the smallest doc_id.

    A null doc_id counts as the largest.
    """
    docs, restored = set_aside(docs, "doc_id", "text")
    members = written(_classes(docs), "classes")
    first = members.select("first.*").distinct()
    id_ = F.col("doc_id").cast("long")
    repeated = members.groupBy(F.col("doc_id").alias("id")).count().where("count > 1 or id is null").select("id")
    stay = first.select(F.col("doc_id").alias("id")).join(repeated, "id", "left_anti")
    leave = members.select(F.col("doc_id").alias("id")).distinct().join(stay, "id", "left_anti")
    doubtful, certain = _sift(docs, leave)
    unique = certain.unionByName(doubtful.join(stay, id_ == F.col("id"), "left_semi"))
    # Rows that share a doc_id are told apart by their words.
    shared = doubtful.join(repeated, id_.eqNullSafe(F.col("id")), "left_semi").select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    shared = shared.mapInArrow(_with_content, T.StructType([shared.schema["row"], T.StructField("content", T.BinaryType())]))
    first = first.select(F.col("doc_id").alias("id"), F.col("content").alias("words"))
    chosen = shared.join(first, (F.col("content") == F.col("words")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("id")), "left_semi")
    return unique.unionByName(chosen.dropDuplicates(["content"]).select("row.*")).select(restored)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, data_dir, "doc_id", "text"))
