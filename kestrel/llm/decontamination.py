"""Benchmark passages in documents, by edit distance.

An item with room for k edits is cut into k + 1 runs of words. Edits touch at
most k of them, so every leak holds one run as it is. Places of such runs are
the candidates, and an exact edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_documents
from kestrel.llm.words import mix, text_chunks, words_of
from kestrel.sources.tables import read_table

MAX_EDIT_SHARE = 0.2
ITEMS_PER_BLOCK = 20_000
FILTER_BITS = 22


def longer_runs(runs: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Keys of the runs of ``size`` words from each word on, by the keys of those one word shorter."""
    return mix(runs[:max(len(words) - size + 1, 0)] * np.uint64(0x9FB21C651E98DF25) + words[size - 1:])


def infix_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The fewest word edits that turn ``item`` into some part of ``text``, with that part's start and end."""
    width = len(text) + 1
    cost, begin = np.zeros(width, np.int64), np.arange(width)
    for k, word in enumerate(item):
        changed = np.concatenate([[k + 1], cost[:-1] + (text != word)])
        came = np.concatenate([[0], begin[:-1]])
        dropped = cost + 1
        came = np.where(dropped < changed, begin, came)
        best = np.minimum(changed, dropped)
        # Skipping text words costs one each: a running minimum along the row.
        slack = best - np.arange(width)
        least = np.minimum.accumulate(slack)
        source = np.maximum.accumulate(np.where(slack == least, np.arange(width), 0))
        cost, begin = least + np.arange(width), came[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


@dataclass
class ItemIndex:
    """Hash tables over a block of benchmark items."""

    ids: list[int]
    words: np.ndarray
    bounds: np.ndarray
    sizes: list[int]
    known: np.ndarray
    keys: list[np.ndarray]
    key_items: list[np.ndarray]
    key_offsets: list[np.ndarray]

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> ItemIndex:
        parsed = words_of(pa.array(texts, pa.string()))
        runs = [int(MAX_EDIT_SHARE * n) + 1 for n in parsed.counts]
        item = np.repeat(np.arange(len(texts)), runs)
        size = parsed.counts[item] // np.array(runs, np.int64)[item]
        offset = (np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs)) * size
        sizes = [k for k in np.unique(size).tolist() if k]
        known, keys, items, offsets = np.zeros((len(sizes), 1 << FILTER_BITS), bool), [], [], []
        at = parsed.hashes
        for k in range(1, max(sizes, default=0) + 1):
            at = longer_runs(at, parsed.hashes, k)
            if k in sizes:
                own = np.flatnonzero(size == k)
                found = at[parsed.bounds[item[own]] + offset[own]]
                order = np.argsort(found, kind="stable")
                known[len(keys), found >> np.uint64(64 - FILTER_BITS)] = True
                keys.append(found[order])
                items.append(item[own[order]])
                offsets.append(offset[own[order]])
        return cls(ids, parsed.hashes, parsed.bounds, sizes, known, keys, items, offsets)

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int, int]]:
        """(text, item, edits, item words, first word, end word) of the best match of each text and item."""
        words = words_of(texts)
        places, runs = set(), words.hashes
        for k in range(1, max(self.sizes, default=0) + 1):
            runs = longer_runs(runs, words.hashes, k)
            if k not in self.sizes:
                continue
            n = self.sizes.index(k)
            begin = np.flatnonzero(self.known[n][runs >> np.uint64(64 - FILTER_BITS)])
            owner = np.searchsorted(words.bounds, begin, "right") - 1
            low, high = (np.searchsorted(self.keys[n], runs[begin], side) for side in ("left", "right"))
            # A run must not go on into the next text.
            for w in np.flatnonzero((high > low) & (begin + k <= words.bounds[1:][owner])):
                for i in range(low[w], high[w]):
                    places.add((int(owner[w]), int(self.key_items[n][i]), int(begin[w] - self.key_offsets[n][i])))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        checked: dict[tuple[int, int], int] = {}
        for text, item, start in sorted(places):
            own = self.words[self.bounds[item]:self.bounds[item + 1]]
            slack = int(MAX_EDIT_SHARE * len(own))
            # The stretch searched last covers matches that start up to ``slack`` words later.
            if (text, item) in checked and start <= checked[text, item] + slack:
                continue
            low = max(start - slack, int(words.bounds[text]))
            high = min(start + len(own) + 2 * slack, int(words.bounds[text + 1]))
            checked[text, item] = start
            if np.isin(own, words.hashes[low:high], invert=True).sum() > slack:
                continue  # each word that is missing there needs an edit
            edits, a, b = infix_edits(own, words.hashes[low:high])
            if edits <= slack:
                at = low - int(words.bounds[text])
                best[text, item] = min(best.get((text, item), (edits + 1, 0, 0)), (edits, at + a, at + b))
        return [(t, i, e, int(self.bounds[i + 1] - self.bounds[i]), a, b) for (t, i), (e, a, b) in sorted(best.items())]


def _item_blocks(items: DataFrame, items_per_block: int) -> Iterator[Broadcast]:
    """Indexes of the items, each over a block of bounded size."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where(
        "text is not null").distinct()
    blocks = -(-items.count() // items_per_block)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex.build([r["item_id"] for r in part], [r["text"] for r in part]))


def find_leaks(docs: DataFrame, items: DataFrame, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Items of ``items(item_id, text)`` that stand in texts of ``docs(doc_id, text)``.

    An item leaks when a part of a text differs from it by at most a fifth of
    its words (inserted, dropped or replaced; case and punctuation don't
    count). Every such place is found. Items are taken in blocks of about
    ``items_per_block``, each of which is searched in all documents.

    Returns ``doc_id, item_id, edits, item_words, first_word, end_word``, the
    best place of each item in each row; a repeated row returns its own. Null
    texts, and items that are null or have no words, match nothing.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, edits int, item_words int, first_word long, end_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _item_blocks(items, items_per_block):

        def search(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_chunks(batch):
                    hits = index.value.search(chunk["text"])
                    ids = chunk["doc_id"].take(pa.array([h[0] for h in hits], pa.int64()))
                    values = [[index.value.ids[h[1]] for h in hits], *([h[k] for h in hits] for k in (2, 3, 4, 5))]
                    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, values, kinds)],
                                                     ["doc_id", "item_id", "edits", "item_words", "first_word", "end_word"])

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found


def drop_leaking(docs: DataFrame, items: DataFrame, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds no item, unchanged."""
    for index in _item_blocks(items, items_per_block):

        def keep(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_chunks(batch):
                    clean = np.ones(chunk.num_rows, bool)
                    clean[[h[0] for h in index.value.search(chunk["text"])]] = False
                    yield chunk.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(read_documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "benchmark"))
