"""Languages by unigram piece models, summed over all segmentations of each word."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_documents, written
from kestrel.llm.words import IS_WORD, WordTable, prefix_hashes, span_hashes, text_chunks, words_of

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SAMPLE_ROWS = 1_500
# Longer words are learned from in parts of so many bytes; they are scored whole.
PART_BYTES = 24
# Bytes after which sums are scaled, and after which the next pieces are looked up.
SCALE_BYTES, BLOCK_BYTES = 16, 1 << 14
ROUNDS, SMOOTHING = 3, 0.1

_tables: dict[bytes, WordTable] = {}


def load_pieces(path: str) -> list[bytes]:
    """The lower-case pieces of a public rank file that can stand in a word with the space before it; every byte is one."""
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]) for line in file if line.strip()}
    inside = lambda piece: IS_WORD[np.frombuffer(piece, np.uint8)].all()
    return sorted({p for p in pieces if p == p.lower() and inside(p.removeprefix(b" "))} | {bytes([b]) for b in range(256)})


@dataclass
class PieceModel:
    """Piece probabilities of each language over one vocabulary, which has a piece for every byte."""

    pieces: list[bytes]
    languages: list[str]
    probability: np.ndarray  # (pieces, languages)
    keys: np.ndarray = field(init=False)
    rank: np.ndarray = field(init=False)
    sizes: list[int] = field(init=False)

    def __post_init__(self) -> None:
        data = np.frombuffer(b"".join(self.pieces), np.uint8)
        ends = np.cumsum([len(p) for p in self.pieces])
        starts = np.concatenate([[0], ends[:-1]])
        keys = span_hashes(prefix_hashes(data), starts, ends)
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.sizes = sorted({len(p) for p in self.pieces})

    def _arcs(self, texts: list[bytes], first: int, last: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each end from ``first + 1`` to ``last``, the pieces that end there: (text, start, piece), in the order of texts."""
        low = max(first - self.sizes[-1], 0)
        parts = [t[low:last] for t in texts]
        size = np.array([len(p) for p in parts])
        text = np.repeat(np.arange(len(parts)), size)
        place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size) + low
        prefix, found = prefix_hashes(np.frombuffer(b"".join(parts), np.uint8)), []
        left = low + size[text] - place
        for n in self.sizes:
            begin = np.flatnonzero((left >= n) & (place + n > first))
            keys = span_hashes(prefix, begin, begin + n)
            slot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[slot] == keys
            begin = begin[known]
            found.append((place[begin] + n, text[begin], place[begin], self.rank[slot[known]]))
        end, text, start, piece = map(np.concatenate, zip(*found))
        order = np.lexsort((text, end))
        bounds = np.searchsorted(end[order], np.arange(first + 1, first + 2 + max(low + size.max(initial=0) - first, 0)))
        for a, b in pairwise(bounds.tolist()):
            yield text[order[a:b]], start[order[a:b]], piece[order[a:b]]

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language, summed over all segmentations of the whole word."""
        step = max(1_000_000 // max(len(self.languages), 1), 1)
        return np.concatenate([np.zeros((0, len(self.languages))), *(
            self._scores([b" " + w for w in words[i:i + step]]) for i in range(0, len(words), step))])

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        # Only the sums that the longest piece can reach back to are kept.
        ring = self.sizes[-1] + 1
        sums = np.ones((ring, len(texts), len(self.languages)))
        scale, size, end = np.zeros(sums.shape[1:]), np.array([len(t) for t in texts]), 0
        while len(active := np.flatnonzero(size > end)):
            for text, start, piece in self._arcs([texts[i] for i in active], end, end + BLOCK_BYTES):
                end += 1
                firsts = np.flatnonzero(np.diff(text, prepend=-1))
                here = active[text[firsts]]
                now = np.add.reduceat(sums[start % ring, active[text]] * self.probability[piece], firsts)
                sums[end % ring, here] = now
                if end % SCALE_BYTES == 0:
                    sums[:, here] /= now
                    scale[here] += np.log(now)
        return scale + np.log(sums[size % ring, np.arange(len(texts))])

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, given ``counts`` of them in each language."""
        parts = [(t[at:at + PART_BYTES], i) for i, t in enumerate(b" " + w for w in words) for at in range(0, len(t), PART_BYTES)]
        texts, every = [t for t, _ in parts], np.arange(len(parts))
        size, arcs = np.array([len(t) for t in texts], np.int64), list(self._arcs(texts, 0, PART_BYTES)) if texts else []
        ahead = np.zeros((PART_BYTES + 1, len(texts), len(self.languages)))
        ahead[0] = 1
        for end, (text, start, piece) in enumerate(arcs, 1):
            firsts = np.flatnonzero(np.diff(text, prepend=-1))
            ahead[end, text[firsts]] = np.add.reduceat(ahead[start, text] * self.probability[piece], firsts)
        behind = np.zeros_like(ahead)
        behind[size, every] = counts[[i for _, i in parts]] / ahead[size, every]
        expected = np.zeros_like(self.probability)
        for end in range(len(arcs), 0, -1):
            text, start, piece = arcs[end - 1]
            flow = self.probability[piece] * behind[end, text]
            np.add.at(expected, piece, ahead[start, text] * flow)
            behind[start, text] += flow
        return expected

    def word_table(self) -> WordTable:
        """Scores of words already seen, kept between the tasks of a worker process."""
        key = self.probability.tobytes()[:1 << 16]
        if key not in _tables:
            _tables.clear()
            _tables[key] = WordTable(self.word_scores)
        return _tables[key]


def train(labelled: DataFrame, pieces: list[bytes], sample_rows: int = SAMPLE_ROWS) -> PieceModel:
    """Fit piece probabilities to ``labelled(text, lang)`` by expectation maximisation.

    About ``sample_rows`` distinct texts of each language take part. Spark
    sums each language's words and, in every round, the pieces expected in
    them. What reaches the driver is bounded by the vocabulary.
    """
    spark = labelled.sparkSession
    rows = labelled.where("lang is not null and text is not null").select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"), F.xxhash64("text").alias("digest"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    code = spark.createDataFrame([(lang, k, min(1.0, sample_rows / sizes[lang])) for k, lang in enumerate(languages)],
                                 "lang string, code int, share double")
    sample = rows.join(F.broadcast(code), "lang").where(F.pmod("digest", F.lit(1_000_000)) < F.col("share") * 1_000_000)
    sample = sample.dropDuplicates(["digest", "code"]).select("text", "code")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                words = words_of(part["text"])
                lang = part["code"].to_numpy()[words.owners()]
                keys = words.hashes + lang.astype(np.uint64)
                _, first, times = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([words.word(i) for i in first], pa.binary()),
                                                  pa.array(lang[first].astype(np.int32)), pa.array(times)], ["word", "code", "n"])

    seen = sample.mapInArrow(count_words, "word binary, code int, n long").groupBy("word", "code").agg(F.sum("n").alias("n"))
    seen = written(seen.repartition(spark.sparkContext.defaultParallelism), "language-words")
    # Long pieces start likelier than their letters, so that the first round already prefers them.
    start = np.array([2.0 ** len(p) for p in pieces])
    model = PieceModel(pieces, languages, np.repeat((start / start.sum())[:, None], len(languages), axis=1))
    for _ in range(ROUNDS if languages else 0):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value.probability)
            for batch in batches:
                step = max(min(20_000, 400_000 // total.shape[1]), 1)
                for at in range(0, batch.num_rows, step):
                    part = batch.slice(at, step)
                    counts = np.zeros((part.num_rows, total.shape[1]))
                    counts[np.arange(part.num_rows), part["code"].to_numpy()] = part["n"].to_numpy()
                    total += shared.value.expected_counts(part["word"].to_pylist(), counts)
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], ["piece", "code", "n"])

        sums = seen.mapInArrow(expect, "piece long, code long, n double").groupBy("piece", "code").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(model.probability.shape, SMOOTHING)
        counts[sums["piece"], sums["code"]] += sums["n"]
        model = PieceModel(pieces, languages, counts / counts.sum(axis=0))
    return model


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """The likeliest language of every row of ``docs(doc_id, text)``.

    A text's likelihood is the product over its words, each summed over all
    its segmentations into pieces. Returns ``doc_id, lang_pred, score``; the
    score is the language's share of the likelihoods (0 to 1). A text that is
    null or has no letter is ``und`` with score 0. Ties go to the first
    language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, "und"], object)
        table = shared.value.word_table()
        for batch in batches:
            for part in text_chunks(batch):
                words = words_of(part["text"])
                total = np.zeros((part.num_rows, len(names) - 1))
                if len(words.hashes) and total.shape[1]:
                    np.add.at(total, words.owners(), table.lookup(words))
                letters = np.array([any(map(str.isalpha, t or "")) for t in part["text"].to_pylist()], bool)
                if not total.shape[1]:
                    letters[:], total = False, np.zeros((part.num_rows, 1))
                best = total.argmax(axis=1)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()),
                     pa.array(np.where(letters, share, 0.0))], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out() -> F.Column:
    """Every third document, by a checksum of its id, is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Language of every document, by models of those not held out.

    The rank file is by default the one in TOKENIZER_DIR.
    """
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang")
    pieces = load_pieces(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    model = train(docs.where(~held_out()), pieces)
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
