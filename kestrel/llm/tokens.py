"""Tokens of documents, attributed to their sections."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.common import read_documents
from kestrel.llm.words import text_chunks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
RULES = ("start", "end", "split")
# The split pattern looks ahead from white space, which overflows its stack on runs of a million.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")

_encoders: dict[int, tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]] = {}


def encoder(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """A tokenizer from the text of its rank file, one for white space alone, and each token's bytes; made once in each process."""
    if hash(ranks) not in _encoders:
        pieces = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        sizes = np.zeros(max(pieces.values()) + 1, np.int64)
        sizes[list(pieces.values())] = [len(p) for p in pieces]
        text, blank = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=pieces, special_tokens={})
                       for name, pattern in (("text", SPLIT_PATTERN), ("blank", r"\s+")))
        _encoders[hash(ranks)] = text, blank, sizes
    return _encoders[hash(ranks)]


def encode(text: str, ranks: bytes) -> list[int]:
    """The tokens of a text, long runs of white space encoded by themselves."""
    whole, blank, _ = encoder(ranks)
    tokens, at = [], 0
    for run in LONG_BLANK.finditer(text):
        # The last blank before a word belongs to the word.
        end = run.end() - (run.end() < len(text))
        tokens += whole.encode_ordinary(text[at:run.start()]) + blank.encode_ordinary(text[run.start():end])
        at = end
    return tokens + whole.encode_ordinary(text[at:])


def token_spans(text: str, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each token in code points; a token that holds a part of a character spans it."""
    ends = np.cumsum(encoder(ranks)[2][encode(text, ranks)])
    begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    first_bytes = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    character = np.cumsum(first_bytes) - 1
    return character[begins], character[ends - 1] + 1


def attribute(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens in each of the adjoining sections ``bounds[i]:bounds[i + 1]``.

    A token across a boundary counts where it starts (``start``), where it
    ends (``end``), or by its share of characters in each section (``split``).
    """
    n = len(bounds) - 1
    if rule == "start":
        return np.bincount(np.searchsorted(bounds, starts, "right") - 1, minlength=n).astype(float)
    if rule == "end":
        return np.bincount(np.searchsorted(bounds, ends - 1, "right") - 1, minlength=n).astype(float)
    if rule != "split":
        raise ValueError(f"rule must be one of {RULES}: {rule}")
    # Tokens that start before each bound, less the part of the last one that lies behind it.
    before = np.searchsorted(starts, bounds, "left")
    last = np.maximum(before, 1) - 1
    behind = np.clip(ends[last] - bounds, 0, None) / (ends[last] - starts[last])
    return np.diff(before - np.where(before > 0, behind, 0))


def line_bounds(text: str) -> np.ndarray:
    """Where lines start, line breaks being the ends of their lines, and the end of the text."""
    lines = text.splitlines(keepends=True)
    return np.cumsum([0, *map(len, lines)]) if lines else np.array([0, 0])


def attribute_tokens(docs: DataFrame, ranks_path: str, rule: str = "start") -> DataFrame:
    """Count the tokens of each section of ``docs(doc_id, text)``.

    A whole text is encoded once, and each token goes to the section that
    holds its characters by ``rule`` (see ``attribute``). Sections are the
    text's lines, or the stretches that start at the code points in an
    ``array<int>`` column ``sections``. Returns ``doc_id, section, start, end,
    tokens``, one row for each section. Counts of a text add up to its tokens.
    Null and empty texts have one empty section. ``ranks_path`` names the
    tokenizer's rank file.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    own = "sections" in docs.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                given = part["sections"].to_pylist() if own else [None] * part.num_rows
                rows, found = [], []
                for i, (text, cuts) in enumerate(zip(part["text"].to_pylist(), given)):
                    text = text or ""
                    bounds = line_bounds(text)
                    if cuts is not None:
                        bounds = np.array([0, *sorted({c for c in cuts if c and 0 < c < len(text)}), len(text)])
                    tokens = attribute(*token_spans(text, ranks.value), bounds, rule) if text else np.zeros(1)
                    rows += [i] * len(tokens)
                    found.append(np.stack([np.arange(len(tokens)), bounds[:-1], bounds[1:], tokens]))
                table = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows)), *(pa.array(table[k].astype(np.int64)) for k in range(3)), pa.array(table[3])],
                    ["doc_id", "section", "start", "end", "tokens"])

    columns = ["doc_id", "text", *(["sections"] if own else [])]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(columns).mapInArrow(count, f"doc_id {kind}, section long, start long, end long, tokens double")


def tokens_by_line(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every line of every document; the rank file is by default the one in TOKENIZER_DIR."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return attribute_tokens(read_documents(spark, data_dir, "doc_id", "text"), path)
