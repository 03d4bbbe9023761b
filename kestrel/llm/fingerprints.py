"""Order MinHash fingerprints, which tell apart texts that share words in another order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_documents
from kestrel.llm.words import mix, prefix_hashes, span_hashes

KMER, PARTS, CHOSEN = 8, 32, 2


def order_min_hash(text: str) -> np.ndarray:
    """An Order MinHash fingerprint (Marcais et al., 2019): one number for each of ``PARTS`` parts.

    Each run of ``KMER`` characters is numbered by its occurrence, so repeats
    count. A hash deals the numbered runs to parts, and each part keeps its
    ``CHOSEN`` smallest. Their order in the text goes into the part's number,
    so that moved text changes it. A part without runs is 0; a shorter text
    is one run, and an empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.zeros(PARTS, np.uint32)
    if not len(codes):
        return out
    starts = np.arange(max(1, len(codes) - KMER + 1))
    runs = span_hashes(prefix_hashes(codes), starts, np.minimum(starts + KMER, len(codes)))
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    numbered = np.empty_like(runs)
    place = np.arange(len(runs))
    numbered[order] = mix(ranked + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    # The smallest of every part are nearly always among the smallest of all.
    few = np.flatnonzero(numbered < np.uint64(min(1.0, 24 * PARTS / len(runs)) * (2**64 - 2**12)))
    if np.bincount(numbered[few] % np.uint64(PARTS), minlength=PARTS).min() < CHOSEN:
        few = place
    few = few[np.argsort(numbered[few])]
    part = (numbered[few] % np.uint64(PARTS)).astype(np.uint8)
    grouped = np.argsort(part, kind="stable")
    part, few = part[grouped], few[grouped]
    first = np.searchsorted(part, np.arange(PARTS))
    size = np.minimum(np.bincount(part, minlength=PARTS), CHOSEN)
    chosen = np.full((PARTS, CHOSEN), len(runs))
    for k in range(CHOSEN):
        has = size > k
        chosen[has, k] = few[first[has] + k]
    chosen.sort(axis=1)
    values = np.zeros(PARTS, np.uint64)
    padded = np.append(runs, np.uint64(0))
    for k in range(CHOSEN):
        values = mix(values * np.uint64(31) + padded[chosen[:, k]])
    return np.where(size > 0, (values >> np.uint64(32)).astype(np.uint32) | np.uint32(1), 0).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of parts that agree, of those that either text has; 1 for two empty texts."""
    either = (a > 0) | (b > 0)
    return float(((a == b) & either).sum() / either.sum()) if either.any() else 1.0


def with_next(docs: DataFrame) -> DataFrame:
    """Deal ``docs(doc_id, text)`` out in blocks, each in descending doc_id and followed by the next block's first row.

    The last row of all is followed by the first. Adds ``block`` and
    ``follower`` (1 for the borrowed rows, which end each block). Only one row
    for each block is copied, so no window over the whole table is needed.
    Ties go by text; null ids come last.
    """
    blocks = docs.rdd.getNumPartitions()
    at = [k / blocks for k in range(1, blocks)]
    cuts = docs.agg(F.percentile_approx("doc_id", at, 20 * blocks)).first()[0] if at else []
    splits = [-float("inf"), *sorted({float(c) for c in cuts or [0]}), float("inf")]
    keyed = docs.withColumn("key", F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf"))))
    keyed = Bucketizer(splits=splits, inputCol="key", outputCol="block").transform(keyed).withColumn("block", F.col("block").cast("int"))
    heads = sorted((r["block"], r["head"]) for r in keyed.groupBy("block").agg(F.max("key").alias("head")).collect())
    # The first row of a block follows the next higher one; the first of all follows the lowest.
    to = [(head, heads[(k + 1) % len(heads)][0]) for k, (_, head) in enumerate(heads)]
    follow = docs.sparkSession.createDataFrame(to, "head double, other int")
    copies = keyed.join(F.broadcast(follow), F.col("key") == F.col("head"), "left")
    places = F.array_compact(F.array(F.struct("block", F.lit(0).alias("follower")),
                                     F.when(F.col("other").isNotNull(), F.struct(F.col("other").alias("block"), F.lit(1).alias("follower")))))
    dealt = copies.select("doc_id", "text", F.inline(places))
    return dealt.repartition(blocks, "block").sortWithinPartitions("block", "follower", F.desc_nulls_last("doc_id"), "text")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    before, block, done = None, None, False
    for batch in batches:
        rows = []
        columns = (batch[c].to_pylist() for c in ("doc_id", "text", "block", "follower"))
        for doc_id, text, own_block, follower in zip(*columns):
            if own_block != block:
                before, block, done = None, own_block, False
            if done:
                continue
            text = text or ""
            prints = order_min_hash(text)
            if before is not None:
                last_id, last, last_prints = before
                cut = len(last) // 3
                edited = last[:len(last) - cut] + text[:cut]
                edited_prints = order_min_hash(edited)
                rows.append((last_id, len(last), hashlib.sha256(edited.encode()).hexdigest(), last_prints.astype(">u4").tobytes().hex(),
                             edited_prints.astype(">u4").tobytes().hex(), likeness(last_prints, edited_prints), likeness(last_prints, prints)))
            before, done = (doc_id, text, prints), bool(follower)
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs(doc_id, text)`` and measure how it reacts to an edit.

    The edit replaces the last third of a text by the start of the next one
    in descending doc_id (after the last: the first). Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``, a row for each input row: the fingerprints as hexadecimal
    text, and the likeness of a text's own to the edited and the next text's.
    Null texts are empty. A single row is its own next.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return with_next(rows).mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return compare_with_next(read_documents(spark, data_dir, "doc_id", "text"))
