"""Statistics of date ranges from stored daily summaries."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from kestrel.operators import summaries
from kestrel.plans import demand


def close(found, values):
    """Compare one range's row with the values themselves."""
    n = len(values)
    assert found["count"] == n
    if not n:
        return all(found[c] is None for c in ("mean", "std", "min", "q25", "q50", "q75", "max"))
    mean = math.fsum(values) / n
    assert (found["min"], found["max"]) == (min(values), max(values)) and found["mean"] == pytest.approx(mean, rel=1e-9)
    if n > 1:
        assert found["std"] == pytest.approx(math.sqrt(math.fsum((v - mean) ** 2 for v in values) / (n - 1)), rel=1e-6, abs=1e-12)
    else:
        assert found["std"] is None
    for q in (0.25, 0.5, 0.75):
        value, rank = found[f"q{q * 100:.0f}"], math.ceil(q * n)
        first, last = sum(v < value for v in values) + 1, sum(v <= value for v in values)
        assert first <= last and first - 0.01 * n <= rank <= last + 0.01 * n
    return True


def test_ranges_of_the_demand_table(spark, sf01_dir):
    table = demand.demand(spark, sf01_dir).select("obs_date", *demand.MEASURES).toPandas()
    found = demand.describe_demand_by_date_range(spark, sf01_dir).collect()
    ends = set(table["obs_date"].dropna())
    assert {(r["range_end"], r["column_name"]) for r in found} == {(d, c) for d in ends for c in demand.MEASURES}
    assert len(found) == len(ends) * len(demand.MEASURES)
    for row in found[::7]:
        inside = (table["obs_date"] <= row["range_end"]) & (table["obs_date"] > row["range_end"] - dt.timedelta(days=28))
        assert close(row, table.loc[inside, row["column_name"]].dropna().astype(float).tolist())


def test_appended_days_and_late_rows(spark, tmp_path):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    first = [(day(0), 1e9 + 1), (day(0), math.nan), (day(1), None), (None, 5.0)]
    later = [(day(0), 1e9 + 2), (day(40), 7.0), (day(40), 7.0)]
    path = str(tmp_path / "summaries")
    for rows in (first, later):
        summaries.add_summaries(spark.createDataFrame(rows, "day date, x double"), "day", ["x"], path)
    ranges = spark.createDataFrame([(day(0), day(1)), (day(1), day(1)), (day(0), day(40)), (day(2), day(9))], "range_start date, range_end date")
    found = {(r["range_start"], r["range_end"]): r for r in summaries.describe_ranges(summaries.read_summaries(spark, path), ranges).collect()}
    assert len(found) == 3
    assert close(found[day(0), day(1)], [1e9 + 1, 1e9 + 2]) and close(found[day(1), day(1)], [])
    assert close(found[day(0), day(40)], [1e9 + 1, 1e9 + 2, 7.0, 7.0])
