"""Per-key frequency capping: accept at most ``max_calls`` events per sliding period.

An event of a key at time t is accepted when fewer than ``max_calls``
accepted events of that key lie in ``(t - period, t]``. Rejected events use
no quota, so a window count over all events is wrong: each key needs a
sequential fold whose state is at most ``max_calls`` timestamps. Events are
taken in time order, ties broken by an id column.

Distributed plan, built so that no key (a hot client may send a third of
all calls) has to sit whole in one task:

1. Chunks. Time is cut into chunks of some minutes, the same for all keys.
   The accepted events before a chunk matter to it only if its first event
   follows the last one of the chunk before within a period. Only events near
   the edges of chunks are read to find where that is so.
2. States. Where chunks of a key follow each other like that, the state in
   which each starts is found from the times of their events alone (see
   ``cap_events``). All other chunks start empty.
3. Fold. Rows are hash-partitioned by key and chunk -- a hot key's many
   chunks spread over all tasks -- sorted within partitions and folded by
   ``mapInPandas``, which streams Arrow batches with O(max_calls) state.

Several (max_calls, period) settings share one pass: chunks that are
separate for the longest period are so for every shorter one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import run_dir

MICROS = 1_000_000
STATE_TYPE = "array<array<bigint>>"


def accepted_column(max_calls: int, period_seconds: float) -> str:
    period = f"{period_seconds:g}".replace(".", "_")
    return f"accepted_{max_calls}_{period}"


def _chains(rows: DataFrame, key: str, period_us: int, chunk_us: int) -> DataFrame:
    """The chunks ``_c`` with events near an edge, and ``_seg``, the first chunk of the chain that each belongs to.

    A chunk continues the chain of the one before it if less than a period
    lies between their events.
    """
    place = F.col("_t") - F.col("_c") * F.lit(chunk_us)
    at_start, at_end = place < period_us, place >= chunk_us - period_us
    edges = rows.filter(at_start | at_end).groupBy(key, "_c").agg(
        F.min(F.when(at_start, F.col("_t"))).alias("_first"), F.max(F.when(at_end, F.col("_t"))).alias("_last"))
    in_order = Window.partitionBy(key).orderBy("_c")
    follows = (F.lag("_c").over(in_order) == F.col("_c") - 1) & (F.col("_first") - F.lag("_last").over(in_order) < period_us)
    edges = edges.withColumn("_start", F.when(~F.coalesce(follows, F.lit(False)), F.col("_c")))
    return edges.select(key, "_c", F.max("_start").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("_seg"))


def _accept(times: list[int], start: int, end: int, limit: int, period: int, accepted: list[int]) -> tuple[list[int], list[int]]:
    """Fold the sorted ``times[start:end]`` after the ``accepted`` ones.

    Returns the positions that are accepted, and the accepted times that
    still count at the last of these times.
    """
    if limit < 1 or start == end:
        return [], accepted
    accepted, taken, i = list(accepted), [], start
    while i < end:
        if len(accepted) < limit or accepted[-limit] <= times[i] - period:
            accepted.append(times[i])
            taken.append(i)
            i += 1
        else:
            # Nothing is accepted until the oldest accepted call leaves the window.
            i = bisect_left(times, accepted[-limit] + period, i, end)
    return taken, [a for a in accepted[-limit:] if a > times[end - 1] - period]


def _as_lists(state) -> list[list[int]]:
    return [[int(a) for a in accepted] for accepted in state]


def _flag_events(settings: list[tuple[int, int]], key: str, columns: list[str], out_cols: list[str]):
    """Build the ``mapInPandas`` function that flags the sorted rows of each chunk.

    Each chunk starts from its ``_init`` state (one list of accepted times per
    setting; NULL means empty).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, []
        for pdf in batches:
            if pdf.empty:
                continue
            ident = [pdf[c].to_numpy() for c in (key, "_c")]
            starts = np.flatnonzero(np.r_[True, np.logical_or.reduce([v[1:] != v[:-1] for v in ident])])
            ends = np.r_[starts[1:], len(pdf)]
            at, inits = pdf["_t"].to_numpy(), pdf["_init"].to_numpy(dtype=object)
            times, number = at.tolist(), np.repeat(np.arange(len(starts)), ends - starts)
            # From an empty state all events are accepted, unless more than the limit lie within a period.
            # The first and last chunk may go on in another batch.
            busy = pdf["_init"].notna().to_numpy()[starts]
            busy[[0, -1]] = True
            for limit, period in settings:
                before = max(limit, 0)
                earlier = slice(0, max(len(at) - before, 0))
                busy[number[before:][(number[before:] == number[earlier]) & (at[before:] - at[earlier] < period)]] = True
            flags = np.tile(~np.repeat(busy, ends - starts), (len(settings), 1))
            accepted = [[] for _ in settings]
            for start, end in zip(starts[busy].tolist(), ends[busy].tolist()):
                chunk = tuple(v[start] for v in ident)
                if chunk != current:
                    current = chunk
                    state = [[] for _ in settings] if inits[start] is None else _as_lists(inits[start])
                for j, (limit, period) in enumerate(settings):
                    if end - start <= limit and not state[j] and end < len(pdf):
                        accepted[j].extend(range(start, end))
                        continue
                    taken, state[j] = _accept(times, start, end, limit, period, state[j])
                    accepted[j].extend(taken)
            for flag, taken in zip(flags, accepted):
                flag[np.array(taken, dtype=int)] = True
            yield pdf[columns].assign(**dict(zip(out_cols, flags)))

    return run


def _carry_states(settings: list[tuple[int, int]], joined: int, width: int):
    """Build the ``mapInPandas`` function that carries states through runs of ``width`` sorted chunks.

    Before, states are right for runs of ``joined`` chunks that start empty;
    afterwards for runs of ``width``. A run is folded anew only until its
    state is what it was.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, met = [], []
        for pdf in batches:
            states = []
            for c, times, old in zip(pdf["_c"] - pdf["_seg"], pdf["_times"], pdf["_state"]):
                old = None if old is None else _as_lists(old)
                if c % width == 0:
                    state = [[] for _ in settings]
                    met = [old is not None] * len(settings)
                elif c % joined == 0:
                    met = [False] * len(settings)
                times = [] if all(met) else times.tolist()
                state = [old[j] if met[j] else _accept(times, 0, len(times), *settings[j], state[j])[1] for j in range(len(settings))]
                met = [old is not None and state[j] == old[j] for j in range(len(settings))]
                states.append(state)
            yield pdf.assign(_state=states)

    return run


def _incoming_states(rows: DataFrame, chains: DataFrame, key: str, settings: list[tuple[int, int]], longest_chain: int,
                     n: int, work: str) -> DataFrame:
    """The state ``_init`` in which each later chunk of a chain starts."""
    spark = rows.sparkSession
    long = chains.filter(F.col("_c") > F.col("_seg")).select(key, "_seg").distinct()
    chunks = (rows.select(key, "_c", "_t").join(chains.join(long, [key, "_seg"], "left_semi"), [key, "_c"]).groupBy(key, "_seg", "_c")
              .agg(F.sort_array(F.collect_list("_t")).alias("_times")).withColumn("_state", F.lit(None).cast(STATE_TYPE)))
    schema = chunks.schema
    width, passes = 1, 0
    while width <= longest_chain:
        joined, width, passes = width, max(2, width * width), passes + 1
        run = F.floor((F.col("_c") - F.col("_seg")) / F.lit(width))
        (chunks.repartition(n, key, "_seg", run).sortWithinPartitions(key, "_seg", "_c")
         .mapInPandas(_carry_states(settings, joined, width), schema).write.mode("overwrite").parquet(f"{work}/round_{passes}"))
        chunks = spark.read.parquet(f"{work}/round_{passes}")
    # The state after the last chunk of a chain has no chunk to go to.
    following = chains.filter(F.col("_c") > F.col("_seg")).select(key, "_c")
    states = chunks.select(key, (F.col("_c") + 1).alias("_c"), F.col("_state").alias("_init")).join(following, [key, "_c"], "left_semi")
    states.write.mode("overwrite").parquet(f"{work}/states")
    return spark.read.parquet(f"{work}/states")


def cap_events(df: DataFrame, key: str, ts: str, tie: str, settings: list[tuple[int, float]],
               num_partitions: int | None = None, chunk_seconds: float = 600, work_dir: str | None = None) -> DataFrame:
    """Add one boolean ``accepted_<max_calls>_<period>`` column per (max_calls, period_seconds) setting.

    ``df`` must hold one row per event (remove replays first); ``key`` and
    ``ts`` must not be NULL.

    The state in which each chunk of a chain starts is found first, from the
    times alone: runs of chunks are folded from empty state in parallel, then
    joined to ever longer runs (2, 4, 16, 256 chunks, ...) until a run is the
    whole chain. So a handful of passes is enough, however dense the events
    are. Then all rows are flagged in one pass.
    """
    spark = df.sparkSession
    micro = [(int(m), int(round(p * MICROS))) for m, p in settings]
    longest = max(p for _, p in micro)
    # In chunks of at least 20 periods a fold from another state often comes to the same end.
    chunk_us = max(int(round(chunk_seconds * MICROS)), 20 * longest)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = work_dir or run_dir(spark, "frequency_cap")
    out_cols = [accepted_column(m, p) for m, p in settings]

    timed = df.withColumn("_t", F.unix_micros(F.col(ts)))
    timed.withColumn("_c", F.floor(F.col("_t") / F.lit(chunk_us))).write.mode("overwrite").parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    _chains(rows, key, longest, chunk_us).write.mode("overwrite").parquet(f"{work}/chains")
    chains = spark.read.parquet(f"{work}/chains")
    longest_chain = chains.agg(F.max(F.col("_c") - F.col("_seg"))).collect()[0][0] or 0
    if longest_chain:
        started = rows.join(_incoming_states(rows, chains, key, micro, longest_chain, n, work), [key, "_c"], "left")
    else:
        started = rows.withColumn("_init", F.lit(None).cast(STATE_TYPE))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields] + [f"`{c}` boolean" for c in out_cols])
    return (started.repartition(n, key, "_c").sortWithinPartitions(key, "_c", "_t", tie)
            .mapInPandas(_flag_events(micro, key, df.columns, out_cols), schema))


def cap_calls(df: DataFrame, key: str, ts: str, tie: str, max_calls: int = 5, period_seconds: float = 10,
              accepted_col: str = "accepted") -> DataFrame:
    """Frequency-cap one setting; adds ``accepted_col``."""
    name = accepted_column(max_calls, period_seconds)
    return cap_events(df, key, ts, tie, [(max_calls, period_seconds)]).withColumnRenamed(name, accepted_col)

