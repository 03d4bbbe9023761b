"""Secrets in texts, told apart from published examples by who owns the copies."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.common import read_documents, set_aside, written
from kestrel.llm.words import text_chunks

# Kinds in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIN_ENTROPY = 3.0
MAX_OWNERS = 1

SPAN = "array<struct<start:int,end:int,kind:int,secret:string>>"


def _entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def find_spans(text: str) -> list[dict]:
    """Candidate secrets of a text, with the digest of the value that is secret."""
    found = [(m.start(), m.end(), 0, m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1, m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text)]
    taken = sorted(found)
    starts, reach = [s[0] for s in taken], list(accumulate((s[1] for s in taken), max))
    for m in TOKEN.finditer(text):
        value = m[0]
        if (any(c.isdigit() for c in value) and any(c.isalpha() for c in value) and _entropy(value) >= MIN_ENTROPY
                and not ((before := bisect_left(starts, m.end())) and reach[before - 1] > m.start())):
            found.append((m.start(), m.end(), 3, value))
    return [{"start": a, "end": b, "kind": k, "secret": hashlib.sha256(v.encode()).hexdigest()} for a, b, k, v in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the spans of the column ``text`` to each row."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("secret", pa.string())]))
    for batch in batches:
        for part in text_chunks(batch):
            spans = pa.array([find_spans(t or "") for t in part["text"].to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([*part.columns, spans], [*part.schema.names, "spans"])


def _scanned(docs: DataFrame, repository: Column, owner: Column) -> tuple[DataFrame, list[Column]]:
    """``docs`` with ``row_id, repository, owner, spans``, and a selection that restores its own columns."""
    rows, restored = set_aside(docs.withColumn("text", F.col("text").cast("string")), "text", row_id=F.monotonically_increasing_id(),
                               repository=F.xxhash64(repository), owner=F.xxhash64(owner))
    return rows.mapInArrow(_scan, T.StructType([*rows.schema, T.StructField("spans", T._parse_datatype_string(SPAN))])), restored


def _judged(found: DataFrame, max_owners: int) -> DataFrame:
    """``row_id, spans`` of the rows that have spans, with each secret's repositories and owners."""
    each = found.where("size(spans) > 0").select("row_id", "repository", "owner", F.inline("spans"))
    # Reduced step by step, so that a value which most of the corpus holds never meets in one task.
    shares = (each.select("secret", "owner", "repository").distinct()
              .groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    return each.join(shares, "secret").groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct(
        "start", "end", "kind", "secret", "repositories", "owners", (F.col("owners") <= max_owners).alias("live")))).alias("spans"))


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, max_owners: int = MAX_OWNERS) -> DataFrame:
    """Candidate secrets of every row of ``docs(doc_id, text)`` and how the corpus shares them.

    Base kinds are assignments (``password = ...``), access keys and long hex
    strings. Other long, random-looking tokens are candidates too. Each
    candidate's digest is counted by distinct repository and owner over the
    whole corpus: one that more than ``max_owners`` owners have is a copied
    example, others are ``live``.

    Returns ``doc_id, spans``, one row for each input row; each span has
    ``start, end`` (code points, end exclusive), ``kind`` (an index into
    ``KINDS``), ``secret`` (SHA-256 of the value), ``repositories``,
    ``owners`` and ``live``. Null texts are empty and have no spans. A null
    repository or owner is one unknown repository or owner.
    """
    scanned, restored = _scanned(docs, repository, owner)
    doc_id = restored[docs.columns.index("doc_id")]
    found = written(scanned.select("row_id", doc_id, "repository", "owner", "spans"), "secrets")
    judged = _judged(found, max_owners)
    none = F.array().cast(judged.schema["spans"].dataType)
    return found.select("row_id", "doc_id").join(judged, "row_id", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def mask_secrets(docs: DataFrame, repository: Column, owner: Column, max_owners: int = MAX_OWNERS, mask: str = "[secret]") -> DataFrame:
    """``docs`` with ``mask`` in the place of each live secret; copied examples and all other columns stay."""
    scanned, restored = _scanned(docs, repository, owner)
    found = written(scanned.where("size(spans) > 0"), "secrets")
    live = _judged(found, max_owners).select("row_id", F.filter("spans", lambda s: s["live"]).alias("live"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                texts = []
                for text, spans in zip(part["text"].to_pylist(), part["live"].to_pylist()):
                    parts, at = [], 0
                    for s in spans:
                        if s["start"] >= at:
                            parts += [text[at:s["start"]], mask]
                        at = max(at, s["end"])
                    texts.append("".join(parts) + text[at:])
                yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    hit = found.drop("spans", "repository", "owner").join(live, "row_id")
    return scanned.where("size(spans) = 0").select(restored).union(hit.mapInArrow(cut, hit.schema).select(restored))


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end`` by start, then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; a source stands for an owner and a document for a repository.

    ``spans`` lists the base spans and the other random-looking tokens that
    only one owner has. ``n_live`` and ``n_examples`` count the candidates
    that one owner and several owners have.
    """
    docs = read_documents(spark, data_dir, "doc_id", "text", "source")
    found = scan_secrets(docs, F.col("doc_id"), F.col("source"))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.filter("spans", lambda s: (s["kind"] < 3) | s["live"])).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("n_examples"))
