"""From a raw document table to a training corpus, in five stages.

Each stage takes the documents that the one before it kept and returns
documents with the same columns. ``run`` writes every stage's result as
Parquet, so a failed run loses at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import set_aside, written
from kestrel.llm.decontamination import drop_leaking
from kestrel.llm.mixing import sample_mixture
from kestrel.llm.near_duplicates import drop_near_duplicates
from kestrel.llm.secrets import mask_secrets
from kestrel.llm.toxicity import score_toxicity, train_on_labels
from kestrel.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    rows, restored = set_aside(docs, "text")
    return score_toxicity(rows, model).where("toxicity < 0.5").select(restored)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, edited ones included."""
    return drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets that only one source has; the documents stay."""
    masked = mask_secrets(docs, F.col("doc_id"), F.col("source"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    return sample_mixture(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("secrets", mask_live_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
