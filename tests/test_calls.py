"""Frequency capping against a plain sequential fold and reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from kestrel.operators.ratelimit import cap_calls, cap_events
from kestrel.plans import calls as jobs
from tests.oracle import assert_matches_sql, duckdb_frame


def fold(times, max_calls, period):
    """Sequential reference: accept when fewer than max_calls accepted lie in (t - period, t]."""
    accepted, out = [], []
    for t in times:
        live = [a for a in accepted if a > t - period]
        ok = len(live) < max_calls
        if ok:
            live.append(t)
        accepted = live
        out.append(ok)
    return out


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, k, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s)) for i, k, s in rows],
        "event_id long, key string, ts timestamp",
    )


def test_calls_fixture(spark):
    # At most 2 events per 10 seconds; a window count would wrongly reject 10 and 11.
    df = _events(spark, [(1, "a", 0), (2, "a", 1), (3, "a", 2), (4, "a", 10), (5, "a", 10.5), (6, "a", 11)])
    got = {r.event_id: r.accepted for r in cap_calls(df, "key", "ts", "event_id", 2, 10).collect()}
    assert got == {1: True, 2: True, 3: False, 4: True, 5: False, 6: True}


def test_matches_sequential_fold_on_random_bursts(spark):
    rng = random.Random(3)
    rows, i = [], 0
    for key in ["hot", "b", "c", " c", "C"]:
        t = 0.0
        for _ in range(600 if key == "hot" else 80):
            t += rng.choice([0.0, 0.2, 0.5, 1.0, 3.0, 9.99, 10.0, 30.0, 4000.0])
            rows.append((i, key, round(t, 6)))
            i += 1
    df = _events(spark, rows).repartition(6)
    settings = [(2, 1), (5, 10), (3, 60)]
    got = {r.event_id: r for r in cap_events(df, "key", "ts", "event_id", settings).collect()}
    for key in {k for _, k, _ in rows}:
        mine = sorted([(s, e) for e, k, s in rows if k == key])
        times = [round(s * 1_000_000) for s, _ in mine]
        for m, p in settings:
            want = fold(times, m, p * 1_000_000)
            have = [got[e][f"accepted_{m}_{p}"] for _, e in mine]
            assert have == want, (key, m, p)


@pytest.mark.parametrize("name,sql,key", [
    ("cap_client_calls", jobs.CAP_CLIENT_CALLS_SQL, ["request_id"]),
    ("rejected_calls_per_client", jobs.REJECTED_CALLS_PER_CLIENT_SQL, ["client_id"]),
    ("accepted_calls_priced", jobs.ACCEPTED_CALLS_PRICED_SQL, ["request_id"]),
    ("cap_parameter_sweep", jobs.CAP_PARAMETER_SWEEP_SQL, ["max_calls", "period_seconds"]),
])
def test_jobs_match_reference_sql(spark, data_root, name, sql, key):
    data_dir = f"{data_root}/odd"
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir, key)


def test_sweep_is_consistent_with_single_runs(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sweep = {(r.max_calls, r.period_seconds): r for r in jobs.cap_parameter_sweep(spark, data_dir).collect()}
    assert len(sweep) == 9
    for (m, p), r in sweep.items():
        assert r.n_accepted + r.n_rejected == r.n_calls
    single = jobs.cap_client_calls(spark, data_dir, 2, 1)
    assert sweep[(2, 1)].n_rejected == single.filter("NOT accepted").count()


def test_chunked_fold_of_a_key_that_never_pauses(spark, tmp_path):
    rng = random.Random(11)
    rows, t = [], 0.0
    for i in range(4000):
        t += rng.choice([0.0, 0.05, 0.3, 0.9, 1.7, 2.5])
        rows.append((i, "hot", round(t, 6)))
    for i in range(4000, 4300):
        rows.append((i, "calm", (i - 4000) * 3.3))
    df = _events(spark, rows).repartition(5)
    settings = [(5, 10), (2, 1), (10, 60)]
    got = {r.event_id: r for r in cap_events(df, "key", "ts", "event_id", settings, chunk_seconds=0,
                                             work_dir=str(tmp_path / "cap")).collect()}
    assert len(got) == len(rows)
    for key in ("hot", "calm"):
        mine = sorted([(s, e) for e, k, s in rows if k == key])
        times = [round(s * 1_000_000) for s, _ in mine]
        for m, p in settings:
            want = fold(times, m, p * 1_000_000)
            assert [got[e][f"accepted_{m}_{p}"] for _, e in mine] == want, (key, m, p)
    rounds = [d for d in os.listdir(tmp_path / "cap") if d.startswith("round_")]
    assert len(rounds) >= 2
    chunks = spark.read.parquet(str(tmp_path / "cap" / "rows")).select("_c").distinct().count()
    assert chunks > 2


def test_few_rounds_where_the_state_never_forgets_its_start(spark, tmp_path):
    # Evenly spaced calls: a fold that starts elsewhere stays out of step for good.
    rows = [(i, "even", i * 7.0) for i in range(5000)]
    settings = [(2, 60), (3, 10)]
    got = {r.event_id: r for r in cap_events(_events(spark, rows), "key", "ts", "event_id", settings, chunk_seconds=0,
                                             work_dir=str(tmp_path / "cap")).collect()}
    for m, p in settings:
        assert [got[i][f"accepted_{m}_{p}"] for i in range(len(rows))] == fold([s for _, _, s in rows], m, p)
    assert len([d for d in os.listdir(tmp_path / "cap") if d.startswith("round_")]) <= 5


def test_events_are_computed_once_and_only_chained_chunks_carry_state(spark, tmp_path):
    # Chunks are 200 seconds long. "busy" calls across the edge at 400 s; "calm" has calls in the same chunks, a period apart.
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [(i, "busy", 390 + i) for i in range(20)] + [(100 + i, "calm", s) for i, s in enumerate([395, 405, 610])]
    df = _events(spark, rows)
    got = {r.event_id: r.accepted_2_10 for r in cap_events(df.mapInPandas(count, df.schema), "key", "ts", "event_id", [(2, 10)],
                                                           chunk_seconds=0, work_dir=str(tmp_path / "cap")).collect()}
    assert seen.value == len(rows)
    assert [got[i] for i in range(20)] == fold([s for _, k, s in rows if k == "busy"], 2, 10)
    assert all(got[i] for i in (100, 101, 102))
    assert {r.key for r in spark.read.parquet(str(tmp_path / "cap" / "states")).collect()} == {"busy"}


def test_priced_calls_read_and_parse_the_log_once(spark, data_root):
    # What is left to compute comes from the parsed requests, not from the log again.
    files = jobs.accepted_calls_priced(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not any("pricing_requests" in f for f in files)
