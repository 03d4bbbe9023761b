"""Frequency-cap jobs over the pricing-request log.

Every distinct request is a call of its client (replays are one call), in
``received_at`` order with ties broken by ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import pricing as P
from kestrel.operators.ratelimit import accepted_column, cap_calls, cap_events
from kestrel.plans.pricing import PRICED_REQUESTS_SQL_CTE, parsed_requests
from kestrel.session import run_dir
from kestrel.sources.tables import read_table

MAX_CALLS = 5
PERIOD_SECONDS = 10
SWEEP = [(m, p) for m in (2, 5, 10) for p in (1, 10, 60)]
RATE_LIMITED = "rate_limited"


def distinct_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    req = read_table(spark, data_dir, "pricing_requests").select("request_id", "client_id", "received_at")
    return P.distinct_requests(req)


def cap_client_calls(spark: SparkSession, data_dir: str, max_calls: int = MAX_CALLS,
                     period_seconds: float = PERIOD_SECONDS) -> DataFrame:
    """Accept at most ``max_calls`` calls per client in any sliding ``period_seconds``."""
    return cap_calls(distinct_calls(spark, data_dir), "client_id", "received_at", "request_id",
                     max_calls, period_seconds).select("request_id", "client_id", "received_at", "accepted")


def rejected_calls_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: calls, accepted, rejected and the time of the first rejection."""
    capped = cap_client_calls(spark, data_dir)
    return capped.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if("accepted").alias("n_accepted"),
        F.count_if(~F.col("accepted")).alias("n_rejected"),
        F.min(F.when(~F.col("accepted"), F.col("received_at"))).alias("first_rejected_at"),
    )


def cap_parameter_sweep(spark: SparkSession, data_dir: str, settings: list[tuple[int, int]] | None = None) -> DataFrame:
    """Accepted and rejected calls for each (max_calls, period) setting, all folded in one pass."""
    grid = settings or SWEEP
    capped = cap_events(distinct_calls(spark, data_dir), "client_id", "received_at", "request_id", grid)
    per_client = capped.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(~F.col(accepted_column(m, p))).alias(f"r_{i}") for i, (m, p) in enumerate(grid)],
    )
    totals = per_client.agg(
        F.sum("n").alias("n_calls"),
        *[F.sum(f"r_{i}").alias(f"r_{i}") for i in range(len(grid))],
        *[F.count_if(F.col(f"r_{i}") > 0).alias(f"l_{i}") for i in range(len(grid))],
    )
    rows = F.inline(F.array(*[
        F.struct(F.lit(m).cast("int").alias("max_calls"), F.lit(p).cast("int").alias("period_seconds"),
                 F.col(f"r_{i}").alias("n_rejected"), F.col(f"l_{i}").alias("n_clients_limited"))
        for i, (m, p) in enumerate(grid)
    ]))
    return totals.select("n_calls", rows).select(
        "max_calls", "period_seconds", F.col("n_calls").cast("bigint"),
        (F.col("n_calls") - F.col("n_rejected")).cast("bigint").alias("n_accepted"),
        F.col("n_rejected").cast("bigint"), F.col("n_clients_limited").cast("bigint"),
    )


def accepted_calls_priced(spark: SparkSession, data_dir: str, max_calls: int = MAX_CALLS,
                          period_seconds: float = PERIOD_SECONDS) -> DataFrame:
    """The service's call path in bulk: parse, rate-limit parsed calls, check quantity, price.

    Unparseable requests are ``invalid_request`` and use no quota; calls over
    the cap are ``rate_limited``; accepted calls with quantity <= 0 are
    ``invalid_quantity`` (they did use quota); the rest are ``ok`` and priced.
    """
    # Stored, as both the calls and the unparseable requests are taken from it.
    path = f"{run_dir(spark, 'parsed_calls')}/requests"
    parsed_requests(spark, data_dir, ("client_id", "received_at")).select(
        "request_id", "client_id", "received_at", "quantity", "status").write.parquet(path)
    parsed = spark.read.parquet(path)
    valid = parsed.filter(F.col("status") == P.OK).drop("status")
    capped = cap_calls(valid, "client_id", "received_at", "request_id", max_calls, period_seconds)
    ok = F.col("accepted") & (F.col("quantity") > 0)
    decided = capped.select(
        "request_id", "client_id",
        F.when(~F.col("accepted"), F.lit(RATE_LIMITED))
        .when(F.col("quantity") <= 0, F.lit(P.INVALID_QUANTITY))
        .otherwise(F.lit(P.OK)).alias("status"),
        F.when(ok, F.lit(P.DEFAULT_UNIT_PRICE) * F.col("quantity")).alias("total_price"),
    )
    invalid = parsed.filter(F.col("status") != P.OK).select(
        "request_id", "client_id", "status", F.lit(None).cast("double").alias("total_price")
    )
    return decided.unionByName(invalid)


# Reference SQL (DuckDB dialect): a recursive fold per client carrying the
# accepted timestamps of the last period.
def _cap_sql(source: str, max_calls: int, period_us: int, name: str = "") -> str:
    live = f"list_filter(r.acc, lambda x: x > epoch_us(o.received_at) - {period_us})"
    return f"""ordered{name} AS (
    SELECT client_id, request_id, received_at,
           row_number() OVER (PARTITION BY client_id ORDER BY received_at, request_id) AS rn FROM {source}
), fold{name}(client_id, rn, request_id, received_at, acc, accepted) AS (
    SELECT client_id, rn, request_id, received_at, [epoch_us(received_at)], true FROM ordered{name} WHERE rn = 1
    UNION ALL
    SELECT o.client_id, o.rn, o.request_id, o.received_at,
           CASE WHEN len({live}) < {max_calls} THEN list_append({live}, epoch_us(o.received_at)) ELSE {live} END,
           len({live}) < {max_calls}
    FROM fold{name} r JOIN ordered{name} o ON o.client_id = r.client_id AND o.rn = r.rn + 1
)"""


_DISTINCT_CALLS = """(SELECT request_id, any_value(client_id) AS client_id, any_value(received_at) AS received_at
 FROM pricing_requests GROUP BY request_id)"""

CAP_CLIENT_CALLS_SQL = f"""WITH RECURSIVE {_cap_sql(_DISTINCT_CALLS, 5, 10_000_000)}
SELECT request_id, client_id, received_at, accepted FROM fold"""

REJECTED_CALLS_PER_CLIENT_SQL = f"""WITH RECURSIVE {_cap_sql(_DISTINCT_CALLS, 5, 10_000_000)}
SELECT client_id, count(*) AS n_calls, count(*) FILTER (WHERE accepted) AS n_accepted,
       count(*) FILTER (WHERE NOT accepted) AS n_rejected, min(received_at) FILTER (WHERE NOT accepted) AS first_rejected_at
FROM fold GROUP BY client_id"""

ACCEPTED_CALLS_PRICED_SQL = f"""WITH RECURSIVE {PRICED_REQUESTS_SQL_CTE},
valid AS (SELECT request_id, client_id, received_at, quantity FROM parsed WHERE status <> 'invalid_request'),
{_cap_sql('valid', 5, 10_000_000)}
SELECT f.request_id, f.client_id,
       CASE WHEN NOT f.accepted THEN 'rate_limited' WHEN v.quantity <= 0 THEN 'invalid_quantity' ELSE 'ok' END AS status,
       CASE WHEN f.accepted AND v.quantity > 0 THEN 10.0 * v.quantity END AS total_price
FROM fold f JOIN valid v USING (request_id)
UNION ALL
SELECT request_id, client_id, status, NULL AS total_price FROM parsed WHERE status = 'invalid_request'"""

CAP_PARAMETER_SWEEP_SQL = "WITH RECURSIVE " + ",\n".join(
    _cap_sql(_DISTINCT_CALLS, m, p * 1_000_000, f"_{m}_{p}") for m, p in SWEEP
) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT CAST({m} AS INTEGER) AS max_calls, CAST({p} AS INTEGER) AS period_seconds, count(*) AS n_calls,
       count(*) FILTER (WHERE accepted) AS n_accepted, count(*) FILTER (WHERE NOT accepted) AS n_rejected,
       count(DISTINCT client_id) FILTER (WHERE NOT accepted) AS n_clients_limited FROM fold_{m}_{p}"""
    for m, p in SWEEP
)
