"""Cross-entropy difference between a target and a background n-gram model.

The model has an entry for every distinct word, context and pair of the
corpus, and no machine holds it whole. Texts are dealt into blocks and n-grams
into buckets, both of bounded size and in numbers that grow with the corpus. A
block sends each bucket its distinct n-grams once, with its own counts, and
gets the corpus's counts back in the same order. A common n-gram therefore
costs one entry a block, however many texts have it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_documents
from kestrel.llm.words import Words, mix, text_chunks, words_of
from kestrel.sources.tables import read_table

BLOCK_BYTES = 4 << 20
PAIR_WEIGHT, ADDED = 0.7, 0.5
CONTEXT_SALT, ONE = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(1)


def ngram_keys(words: Words) -> np.ndarray:
    """Keys of each word, of the word before it (texts start with a mark) and of the pair; only words have odd keys."""
    before = np.zeros(len(words.hashes), np.uint64)
    before[1:] = words.hashes[:-1]
    before[words.bounds[:-1][words.counts > 0]] = 0
    return np.stack([words.hashes | ONE, mix(before ^ CONTEXT_SALT) & ~ONE, mix(mix(before) + words.hashes) & ~ONE])


def _block_ngrams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a block in order, the places of each word's three keys in them, each word's row, and words per row."""
    keys, counts = [np.zeros((3, 0), np.uint64)], [np.zeros(0, np.int64)]
    for batch in texts.select(["text"]).combine_chunks().to_batches():
        for part in text_chunks(batch):
            words = words_of(part["text"])
            keys.append(ngram_keys(words))
            counts.append(words.counts)
    keys, counts = np.concatenate(keys, axis=1), np.concatenate(counts)
    distinct, at = np.unique(keys.ravel(), return_inverse=True)
    return distinct, at.reshape(keys.shape), np.repeat(np.arange(len(counts)), counts), counts


def _flags(texts: pa.Table) -> np.ndarray:
    return texts["target"].to_numpy().astype(bool)


def _marked(rows: pa.Table) -> pa.Table:
    """The texts of a block, marked as target if a row without a text names their ``doc_id``."""
    named = rows.filter(rows["named"])["doc_id"]
    texts = rows.filter(pc.invert(rows["named"]))
    target = pc.or_(texts["target"], pc.is_in(texts["doc_id"], named.combine_chunks().drop_null()))
    return texts.set_column(texts.schema.get_field_index("target"), "target", target)


def pack(*columns: np.ndarray) -> bytes:
    """Equally long columns of whole numbers, compressed by byte position, as most high bytes are 0."""
    values = np.stack([c.astype(np.uint64) for c in columns])
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, columns: int, n: int) -> np.ndarray:
    raw = pa.decompress(data, decompressed_size=8 * columns * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).reshape(columns, n)


def _count(asked: pa.Table) -> pa.Table:
    """Corpus counts of a bucket's n-grams for each block that has them, and the bucket's share of the corpus totals."""
    sizes = asked["n"].to_numpy()
    parts = [unpack(data.as_py(), 3, n) for data, n in zip(asked["ngrams"], sizes)]
    keys, at = np.unique(np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in parts]), return_inverse=True)
    counts = np.stack([np.bincount(at, np.concatenate([p[side] for p in parts]), len(keys)) for side in (1, 2)])
    is_word = keys & ONE == ONE
    totals = [int(is_word.sum()), *(int(c[is_word].sum()) for c in counts)]
    ends = np.cumsum(sizes)
    replies = [pack(*counts[:, at[end - n:end]]) for end, n in zip(ends, sizes)]
    return pa.table({"block": asked["block"], "bucket": asked["bucket"], "n": asked["n"], "counts": pa.array(replies, pa.binary()),
                     **{name: pa.array([total] * len(sizes), pa.int64()) for name, total in zip(("vocabulary", "target_words", "background_words"), totals)}})


def _losses(counts: np.ndarray, own: np.ndarray, n_words: float, vocabulary: int, scale: float) -> np.ndarray:
    """Loss of each word, in nats, by the counts of it, its context and the pair; ``own`` words are part of them and scored without themselves."""
    word, seen, paired = np.maximum(counts - own, 0) * scale
    alone = (word + ADDED) / (max((n_words - 1) * scale, 1.0) + ADDED * max(vocabulary, 1))
    # A context seldom seen leaves more to the single word.
    trust = PAIR_WEIGHT * seen / (seen + 1)
    return -np.log(trust * np.minimum(paired / np.maximum(seen, 1e-9), 1) + (1 - trust) * alone)


def _score(texts: pa.Table, told: pa.Table) -> pa.Table:
    """Losses of a block's texts by the counts that all buckets sent back."""
    texts, told = _marked(texts), told.sort_by("bucket")
    counts = np.concatenate([unpack(data.as_py(), 2, n) for data, n in zip(told["counts"], told["n"].to_numpy())], axis=1).astype(np.float64)
    vocabulary, *sizes = (int(told[name].to_numpy().sum()) for name in ("vocabulary", "target_words", "background_words"))
    sizes = np.maximum(sizes, 1)
    _, at, owner, n_words = _block_ngrams(texts)
    target = _flags(texts)[owner]
    target_loss, background_loss = (
        np.bincount(owner, _losses(counts[side][at], own, sizes[side], vocabulary, sizes.min() / sizes[side]), len(n_words)) / np.maximum(n_words, 1)
        for side, own in enumerate((target, ~target)))
    return pa.table({"doc_id": texts["doc_id"], "n_words": n_words, "target_loss": target_loss, "background_loss": background_loss,
                     "difference": background_loss - target_loss})


def cross_entropy_difference(docs: DataFrame, block_bytes: int = BLOCK_BYTES, targets: DataFrame | None = None) -> DataFrame:
    """Score every row of ``docs(doc_id, text, target)`` by how much likelier it is as target text.

    ``target`` marks the texts of the target domain; all others are the
    background. Both models are word bigrams mixed with unigrams over one
    vocabulary, all distinct words of the texts. The counts cover all texts,
    and the larger side's are scaled down to the smaller side's size, so both
    smooth alike. Each word is scored without its own occurrence in the
    counts. ``block_bytes`` is the text that one step works on at a time; it
    does not change results.

    Returns ``doc_id, n_words, target_loss, background_loss, difference``: mean
    losses per word, and background less target (positive: like the target).
    A text without words has the losses and the difference 0. A null
    ``target`` is background. Texts whose ids are in ``targets(doc_id)`` are
    of the target domain too; the ids go to the blocks of their texts, which
    saves a join that would move every text once more.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce("target", F.lit(False)).alias("target"), F.lit(False).alias("named"))
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    if targets is not None:
        rows = rows.unionByName(targets.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("target"), F.lit(True).alias("named")))
    # Equal ids meet in one block; texts without an id are spread.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(blocks)))

    def ask(rows: pa.Table) -> pa.Table:
        texts = _marked(rows)
        keys, at, owner, _ = _block_ngrams(texts)
        target = _flags(texts)[owner]
        counts = [np.bincount(at[:, own].ravel(), minlength=len(keys)) for own in (target, ~target)]
        # Every bucket is asked, if only for its share of the totals.
        cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), np.arange(blocks + 1).astype(np.uint64))
        ngrams = [pack(np.diff(keys[a:b], prepend=np.uint64(0)), *(c[a:b] for c in counts)) for a, b in zip(cuts, cuts[1:])]
        return pa.table({"block": pa.array([rows["block"][0].as_py()] * blocks, pa.int64()), "bucket": np.arange(blocks),
                         "n": np.diff(cuts), "ngrams": pa.array(ngrams, pa.binary())})

    asked = dealt.groupBy("block").applyInArrow(ask, "block long, bucket long, n long, ngrams binary")
    told = asked.groupBy("bucket").applyInArrow(
        _count, "block long, bucket long, n long, counts binary, vocabulary long, target_words long, background_words long")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        _score, f"doc_id {kind}, n_words long, target_loss double, background_loss double, difference double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document is like those labelled as of good quality."""
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    docs = read_documents(spark, data_dir, "doc_id", "text").withColumn("target", F.lit(False))
    return cross_entropy_difference(docs, targets=good)


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of low-quality documents of each source, and how unlike good text its documents are on average (lower is better)."""
    labels = read_table(spark, data_dir, "labels").where("quality is not null").select(F.col("doc_id").alias("labelled_id"), "quality")
    scores = quality_scores(spark, data_dir).where("n_words > 0").select(F.col("doc_id").alias("scored_id"), "difference")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    joined = docs.join(labels, F.expr("doc_id = labelled_id"), "left").join(scores, F.expr("doc_id = scored_id"), "left")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_documents"), F.count("quality").alias("n_labelled"),
        F.avg((F.col("quality") == 0).cast("double")).alias("low_quality_share"), F.avg(-F.col("difference")).alias("mean_difference"))
