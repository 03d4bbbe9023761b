"""Quotes at the list price in force, while requests and price changes both arrive as streams.

Either stream may be ahead, and a correction may come long after the requests
that it applies to. So each product keeps its price changes and its requests
as state. New requests are quoted from the changes known so far, and a new
change quotes the requests of its own period again. Of several quotes of a
request, the latest counts.

Products are dealt over a number of ``groups`` that share their state, since each
key costs some milliseconds in every micro-batch that touches it, whatever its
rows. The requests of a group are dealt over ``parts`` keys, so that a product
with a large share of all requests does not meet in one task; price changes,
which are few, go to all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from kestrel.operators import pricing as P
from kestrel.sources.tables import stream_table
from kestrel.streaming.common import read_latest, start_revised

GROUPS = 256
PARTS = 4
# Requests are stored in blocks of at least so many, in order of arrival.
BLOCK_ROWS = 4096
FOREVER = np.iinfo(np.int64).max
REQUEST = np.dtype([("product", "i8"), ("at", "i8"), ("id", "i8"), ("quantity", "i8")])
CHANGE = np.dtype([("product", "i8"), ("at", "i8"), ("id", "i8"), ("price", "f8")])
BLOCK = np.dtype([("first", "i8"), ("last", "i8"), ("rows", "i8")])
QUOTE = "request_id bigint, at bigint, product_id bigint, quantity bigint, status string, valid_at bigint, list_price double"
COLUMNS = ["request_id", "received_at", "product_id", "quantity", "status", "valid_from", "list_price", "total_price"]


def _records(frame: pd.DataFrame, kind: np.dtype) -> np.ndarray:
    rows = np.empty(len(frame), kind)
    for name in kind.names:
        rows[name] = frame[name]
    return rows


def _unseen(rows: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The rows whose id is new, once each."""
    _, first = np.unique(rows["id"], return_index=True)
    rows = rows[first]
    return rows[~np.isin(rows["id"], known["id"])]


def _in_force(requests: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """The place of each request's price among changes in order of product, time and id; -1 without one."""
    product, at = (np.concatenate([changes[c], requests[c]]) for c in ("product", "at"))
    is_request = np.arange(len(at)) >= len(changes)
    order = np.lexsort([is_request, at, product])
    asks = is_request[order]
    latest = np.maximum.accumulate(np.where(asks, -1, order))
    place = np.empty(len(requests), np.int64)
    place[order[asks] - len(changes)] = latest[asks]
    place[np.append(changes["product"], 0)[place] != requests["product"]] = -1
    return place


def _concerned(blocks: np.ndarray, fresh: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Which blocks have requests from the time of a fresh change to that of its product's next one."""
    if not len(blocks) or not len(fresh):
        return np.zeros(len(blocks), bool)
    periods = pd.DataFrame({"product": changes["product"], "at": changes["at"]}).drop_duplicates()
    periods["until"] = periods.groupby("product")["at"].shift(-1, fill_value=FOREVER)
    periods = periods.merge(pd.DataFrame({"product": fresh["product"], "at": fresh["at"]}).drop_duplicates())
    begin, until = periods["at"].to_numpy(), periods["until"].to_numpy()
    return np.array([((begin <= block["last"]) & (until > block["first"])).any() for block in blocks])


class QuoteProcessor(StatefulProcessor):
    """State of a group of products: their price changes in order, and their requests in blocks with a list of their times.

    Of the blocks, only those are read that a new row may concern.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.products = handle.getValueState("products", "changes binary, blocks binary")
        self.requests = handle.getMapState("requests", "block bigint", "rows binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows), ignore_index=True)
        stored = self.products.get() or (b"", b"")
        changes, blocks = np.frombuffer(stored[0], CHANGE), np.frombuffer(stored[1], BLOCK)
        fresh = _unseen(_records(frame[frame["is_change"]], CHANGE), changes)
        # The largest id of equal times stands last and is the one in force.
        changes = np.concatenate([changes, fresh])
        changes = changes[np.lexsort([changes["id"], changes["at"], changes["product"]])]
        new = _records(frame[~frame["is_change"]], REQUEST)

        concerned = _concerned(blocks, fresh, changes)
        if len(new):
            # A replay has the time of its original. The last block may have room.
            concerned |= (blocks["last"] >= new["at"].min()) & (blocks["first"] <= new["at"].max())
            concerned[-1:] |= blocks["rows"][-1:] < BLOCK_ROWS
        read = {int(n): np.frombuffer(self.requests.getValue((int(n),))[0], REQUEST) for n in np.flatnonzero(concerned)}
        known = np.concatenate([np.empty(0, REQUEST), *read.values()])
        new = _unseen(new, known)
        if len(new):
            n = len(blocks) - 1 if len(blocks) and blocks["rows"][-1] < BLOCK_ROWS else len(blocks)
            block = np.concatenate([read.get(n, np.empty(0, REQUEST)), new])
            self.requests.updateValue((n,), (block.tobytes(),))
            blocks = np.append(blocks[:n], np.array([(block["at"].min(), block["at"].max(), len(block))], BLOCK))
        if len(new) or len(fresh):
            self.products.update((changes.tobytes(), blocks.tobytes()))

        asked = np.concatenate([new, known])
        place = _in_force(asked, changes)
        # Known requests are quoted again if a fresh change is in force for them.
        wanted = np.append(np.isin(changes["id"], fresh["id"]), False)[place]
        wanted[:len(new)] = True
        asked, place = asked[wanted], place[wanted]
        yield pd.DataFrame({
            "request_id": asked["id"], "at": asked["at"], "product_id": asked["product"], "quantity": asked["quantity"], "status": P.OK,
            "valid_at": pd.arrays.IntegerArray(np.append(changes["at"], 0)[place], place < 0), "list_price": np.append(changes["price"], np.nan)[place]})

    def close(self) -> None:
        pass


def quoted_stream(requests: DataFrame, changes: DataFrame, parts: int = PARTS, groups: int = GROUPS) -> DataFrame:
    """Quotes of valid requests, one or more for each, from ``requests(request_id, received_at, product_id, quantity)``
    and ``changes(change_id, product_id, valid_from, list_price)``. Copies of either change nothing."""
    part = F.pmod(F.xxhash64("request_id"), F.lit(parts)).cast("int")
    asked = requests.select(F.col("product_id").alias("product"), part.alias("part"), F.lit(False).alias("is_change"), F.unix_micros("received_at").alias("at"),
                            F.col("request_id").alias("id"), "quantity", F.lit(0.0).alias("price"))
    changed = changes.select(F.col("product_id").alias("product"), F.explode(F.array(*map(F.lit, range(parts)))).alias("part"), F.lit(True).alias("is_change"),
                             F.unix_micros("valid_from").alias("at"), F.col("change_id").alias("id"), F.lit(0).cast("long").alias("quantity"),
                             F.col("list_price").alias("price"))
    group = F.pmod(F.xxhash64("product"), F.lit(groups)).cast("int")
    return asked.unionByName(changed).withColumn("group", group).groupBy("group", "part").transformWithStateInPandas(
        statefulProcessor=QuoteProcessor(), outputStructType=QUOTE, outputMode="Update", timeMode="None")


def start_quotes(spark: SparkSession, requests: str, changes: str, out_path: str, checkpoint: str, parts: int = PARTS, groups: int = GROUPS,
                 max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Follow two folders, of requests and of price changes, and keep the quotes in ``out_path``."""
    parsed = P.check_quantity(P.parse_requests(stream_table(spark, requests, max_files_per_trigger).select("request_id", "received_at", "body")))
    # A generator keeps the filters by status above the parser, which they would otherwise repeat.
    parsed = parsed.select("request_id", "received_at", F.inline(F.array(F.struct("product_id", "quantity", "status"))))
    quotes = quoted_stream(parsed.where(F.col("status") == P.OK), stream_table(spark, changes, max_files_per_trigger), parts, groups)
    rejected = parsed.where(F.col("status") != P.OK).select(
        "request_id", F.unix_micros("received_at").alias("at"), "product_id", "quantity", "status",
        F.lit(None).cast("long").alias("valid_at"), F.lit(None).cast("double").alias("list_price"))
    return start_revised(quotes.unionByName(rejected), out_path, checkpoint, available_now, processing_time)


def read_quotes(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest quote of each request; the price is NULL where none, or an unknown one, is in force."""
    latest = read_latest(spark, out_path, "request_id")
    price = F.when(~F.isnan("list_price"), F.col("list_price"))
    return latest.select("request_id", F.timestamp_micros("at").alias("received_at"), "product_id", "quantity", "status",
                         F.timestamp_micros("valid_at").alias("valid_from"), price.alias("list_price"),
                         (price * F.col("quantity")).alias("total_price")).select(COLUMNS)
