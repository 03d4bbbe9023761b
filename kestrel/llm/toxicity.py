"""Toxic text by compression distance to a toxic and an ordinary dictionary."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.common import read_documents, written
from kestrel.llm.words import WordTable, mix, text_chunks, words_of
from kestrel.sources.tables import read_table

# A window is one word, or a part of a longer one, between a head that both
# dictionaries hold, which pays a frame's fixed costs, and a tail, so that a
# match can reach the word's end. Parts overlap by half.
HEAD, TAIL = b"\x01zq7vk2xj9wf5\x02", b"\x03\x04\x05\x06\x07\x08\x0b\x0c"
WINDOW_BYTES = 256
THRESHOLDS = (1, 2, 3, 4, 5, 6)
SAMPLE_ROWS = 6_000
DICTIONARY_BYTES = 98_304
MIN_EVIDENCE = 20.0

_tables: dict[bytes, WordTable] = {}


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibration of their differences."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None

    def _compressor(self, words: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=17, chain_log=17, search_log=7, min_match=4,
            strategy=zstandard.STRATEGY_LAZY2, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False, write_dict_id=False, write_checksum=False)
        content = zstandard.ZstdCompressionDict(words + HEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)

    def word_table(self) -> WordTable:
        """For each word: how many of its windows the toxic dictionary makes at least 1, 2, ... bytes shorter, and how many it has.

        Kept between the tasks of a worker process.
        """
        key = self.toxic + b"\0" + self.ordinary
        if key not in _tables:
            toxic, ordinary = self._compressor(self.toxic).compress, self._compressor(self.ordinary).compress

            def compare(words: list[bytes]) -> np.ndarray:
                parts = [range(0, max(len(w) - WINDOW_BYTES // 2, 1), WINDOW_BYTES // 2) for w in words]
                owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
                windows = (HEAD + b" " + w[at:at + WINDOW_BYTES] + b" " + TAIL for w, p in zip(words, parts) for at in p)
                saved = np.fromiter((len(ordinary(w)) - len(toxic(w)) for w in windows), np.int16, len(owner))
                counts = [np.bincount(owner[saved >= t], minlength=len(words)) for t in THRESHOLDS]
                return np.stack([*counts, np.bincount(owner, minlength=len(words))], axis=1).astype(np.int32)

            _tables.clear()
            _tables[key] = WordTable(compare)
        return _tables[key]

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text: how many windows save at least 1, 2, ... bytes, and how many it has (log scale)."""
        words = words_of(texts)
        counts, owner = self.word_table().lookup(words), words.owners()
        return np.log1p(np.stack([np.bincount(owner, c, len(texts)) for c in counts.T], axis=1))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _logistic(self.features(texts), self.weights)


def _logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[1:] + weights[0], -30, 30)))


def calibrate(features: np.ndarray, toxic: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the first weight is the intercept."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge] * features.shape[1])
    for _ in range(30):
        p = _logistic(features, weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with a hash of its two neighbours, once for each class and chunk of texts."""
    for batch in batches:
        for part in text_chunks(batch):
            words = words_of(part["text"])
            owner, h = words.owners(), words.hashes
            before, after = np.zeros(len(h), np.uint64), np.zeros(len(h), np.uint64)
            same = owner[1:] == owner[:-1]
            before[1:][same], after[:-1][same] = h[:-1][same], h[1:][same]
            toxic = part["toxic"].to_numpy(zero_copy_only=False).astype(np.uint64)[owner]
            context = mix(mix(before) * np.uint64(3) ^ h ^ after) & ~np.uint64(1) | toxic
            _, first = np.unique(context, return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([words.word(i) for i in first], pa.binary()), pa.array(context[first].view(np.int64)),
                pa.array(toxic[first].astype(np.int32))], ["word", "context", "toxic"])


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn a model from ``labelled(text, toxic)``, from about ``sample_rows`` distinct texts of each label.

    A word counts once for each pair of neighbours it is seen between, so
    copies and repeated lines add nothing. The toxic dictionary holds the
    words that toxic texts use more often than chance allows, the ordinary
    one the commonest other words. Rows without a label teach nothing; if a
    label is missing altogether every text scores the same.
    """
    rows = labelled.where("toxic is not null").select(
        F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"),
        F.xxhash64("text").alias("digest"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = F.coalesce(*[F.when(F.col("toxic") == k, F.lit(min(1.0, sample_rows / n))) for k, n in sizes.items()], F.lit(0.0))
    chosen = F.pmod("digest", F.lit(1_000_000)) < share * 1_000_000
    sample = written(rows.where(chosen).dropDuplicates(["digest", "toxic"]).drop("digest").repartition(
        labelled.sparkSession.sparkContext.defaultParallelism), "toxicity-sample")

    seen = sample.mapInArrow(_contexts, "word binary, context long, toxic int").distinct().groupBy("word").agg(
        F.sum("toxic").alias("k"), F.sum(1 - F.col("toxic")).alias("m"))
    seen = written(seen, "toxicity-words")
    totals = seen.agg(F.coalesce(F.sum("k"), F.lit(0)).alias("n_k"), F.coalesce(F.sum("m"), F.lit(0)).alias("n_m")).first()
    n_k, n_m = totals["n_k"] + 1, totals["n_m"] + 1
    share_k = n_k / (n_k + n_m)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    both = F.col("k") + F.col("m")
    evidence = 2 * (part(F.col("k"), both * share_k) + part(F.col("m"), both * (1 - share_k)))
    toxic_word = (F.col("k") / n_k > 3 * F.col("m") / n_m) & (evidence > MIN_EVIDENCE)
    most = DICTIONARY_BYTES // 6
    toxic = [bytes(r[0]) for r in seen.where(toxic_word).orderBy(evidence.desc(), "word").limit(most).select("word").collect()]
    ordinary = [bytes(r[0]) for r in seen.where(~toxic_word).orderBy(F.desc("m"), "word").limit(most).select("word").collect()]
    # The strongest words stand last, where references to them are shortest.
    pack = lambda words: b" " + b" ".join(reversed(words))[-DICTIONARY_BYTES:] + b" "
    model = ToxicityModel(pack(toxic), pack(ordinary))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                rows = pa.array(model.features(chunk["text"]).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows, chunk["toxic"]], ["features", "toxic"])

    measured = sample.mapInArrow(measure, "features array<double>, toxic int").toPandas()
    features = np.array(measured["features"].tolist()).reshape(len(measured), len(THRESHOLDS) + 1)
    model.weights = calibrate(features, measured["toxic"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``, from the column ``text`` alone.

    Null and empty texts are texts without windows and score as the
    calibration rates no evidence. A column of that name is replaced.
    """
    kept = docs.drop("toxicity")
    schema = T.StructType([*kept.schema, T.StructField("toxicity", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.scores(part["text"]))],
                                                 [*part.schema.names, "toxicity"])

    return kept.mapInArrow(score, schema)


def held_out() -> F.Column:
    """Every fifth document, by a checksum of its id, is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labelled documents that are not held out."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return train(docs.where(~held_out()).select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
