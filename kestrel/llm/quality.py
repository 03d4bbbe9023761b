"""Quality rules: fixed text statistics, and hashed n-grams that tell trusted text from the raw corpus.

Every step is a DataFrame expression. Words and pairs of words are hashed into
``buckets`` counters, one set for the trusted documents and one for all of
them. A document's score is the mean logarithm of the ratio of the two shares
over its words and pairs, so it does not depend on the length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import read_documents, written
from kestrel.sources.tables import read_table

BUCKETS = 10_000
TRUSTED_SAMPLE = 200_000
KEEP_TRUSTED = 0.995
WINDOW_WORDS, MIN_WORDS, MAX_REPEATED_PERCENT = 8, 20, 30
SYMBOLS = "[#*$%&|<>]"
SCORE_STEPS = 10_000


def words_of(text: Column) -> Column:
    """The pieces of a text between runs of blanks, line breaks included."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a window found twice or more; ``windows`` has a hash for each starting word."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(o: Column) -> Column:
        beside = lambda i: F.get(o, i)["h"]
        twice = F.filter(o, lambda x, i: x["h"].eqNullSafe(beside(i - 1)) | x["h"].eqNullSafe(beside(i + 1)))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    # Each window adds the words that the one before it does not hold.
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
    add = lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW_WORDS), i - a["last"])).alias("n"), i.alias("last"))
    # A list of one lets the ordered windows be named once and used several times.
    covered = F.transform(F.array(ordered), lambda o: F.aggregate(places(o), start, add, lambda a: a["n"]))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered[0]).otherwise(0)


def _with_later(hashes: Column, distance: int) -> Column:
    """A hash of each item and the one ``distance`` places after it."""
    pairs = F.slice(hashes, 1, F.greatest(F.size(hashes) - distance, F.lit(0)))
    return F.transform(pairs, lambda h, i: F.xxhash64(h, F.get(hashes, i + distance)))


def _hashed(docs: DataFrame, *kept: str) -> DataFrame:
    """``text`` without nulls, its words and the hashes of words and pairs of words, beside the kept columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select(*kept, text.alias("text")).withColumn("words", words_of(F.col("text")))
    return words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("pairs", _with_later(F.col("hashes"), 1))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, sample: int = TRUSTED_SAMPLE) -> list[float]:
    """Logarithm of each bucket's share of trusted text over its share of all text, both smoothed by one.

    ``trusted`` holds the ``doc_id`` of trusted documents, of which about
    ``sample`` are read, chosen by a hash; so few ids fit on every executor,
    and no text is moved to its label. The other counts cover every document.
    Only the ``buckets`` ratios reach the driver.
    """
    good = trusted.select(F.col("doc_id").alias("good_id")).where("good_id is not null").distinct()
    share = min(1.0, sample / max(good.count(), 1))
    good = good.where(F.pmod(F.xxhash64("good_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
    marked = docs.select("doc_id", "text").join(F.broadcast(good), F.col("doc_id") == F.col("good_id"), "left")
    grams = _hashed(marked, "good_id").select("good_id", F.explode(F.concat("hashes", "pairs")).alias("gram"))
    counted = grams.groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket")).agg(F.count("good_id").alias("good"), F.count(F.lit(1)).alias("n"))
    every = docs.sparkSession.range(buckets).join(counted, F.col("id") == F.col("bucket"), "left")
    good, n = F.coalesce("good", F.lit(0)) + 1, F.coalesce("n", F.lit(0)) + 1
    whole = Window.partitionBy()
    ratio = F.log(good / F.sum(good).over(whole)) - F.log(n / F.sum(n).over(whole))
    return [r[0] for r in every.select(ratio.alias("ratio"), "id").orderBy("id").select("ratio").collect()]


def describe_quality(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Statistics and score of every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score``. A null or empty text has no words,
    fails the fixed rules and has the score 0.
    """
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    # Pairs of pairs of pairs are windows of eight words.
    hashed = _hashed(docs, "doc_id").withColumn("fours", _with_later(F.col("pairs"), 2)).withColumn("windows", _with_later(F.col("fours"), 4))
    total = lambda grams: F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.get(table, F.pmod(g, F.lit(len(ratios))).cast("int")))
    counted = hashed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"), (total("hashes") + total("pairs")).alias("total"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "score", F.col("total") / F.greatest(2 * F.col("n_words") - 1, F.lit(1))).drop("total")


def trusted_threshold(scores: DataFrame, keep: float = KEEP_TRUSTED) -> float:
    """The highest score, in steps of 1/10,000, that at least the share ``keep`` of the rows reach; without rows, minus infinity."""
    steps = scores.groupBy(F.floor(F.col("score") * SCORE_STEPS).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("step")))
    reached = steps.select("step", above.alias("above"), F.sum("n").over(Window.partitionBy()).alias("all"))
    step = reached.where(F.col("above") >= F.lit(keep) * F.col("all")).agg(F.max("step")).first()[0]
    return float("-inf") if step is None else step / SCORE_STEPS


def rate_quality(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, keep_trusted: float = KEEP_TRUSTED) -> DataFrame:
    """Decide for every row of ``docs(doc_id, text)`` whether it is good enough to train on.

    A document is kept if it passes the fixed rules (at least ``MIN_WORDS``
    words, at most ``MAX_REPEATED_PERCENT`` of them in repeated passages) and scores
    at least as high as the share ``keep_trusted`` of the documents in
    ``trusted(doc_id)`` that pass them too. Equal texts get equal decisions.
    Without trusted documents only the fixed rules count.

    Returns the columns of ``describe_quality`` and ``kept``, a row for each
    input row; other columns are not used.
    """
    rated = written(describe_quality(docs, log_ratios(docs, trusted, buckets)), "quality")
    threshold = trusted_threshold(rated.where(~F.col("base_failed")).join(trusted.select("doc_id"), "doc_id", "left_semi"), keep_trusted)
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(threshold)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document against those that people labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return rate_quality(read_documents(spark, data_dir, "doc_id", "text"), good)
