"""Licence notices found by templates with optional and replaceable wording."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_documents
from kestrel.llm.words import Words, text_chunks, words_of

# Phrases that count wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Short notices by label. [ ] encloses wording that may be missing, <n> stands for up to n words of any kind.
NOTICES = {
    "apache-2.0": ["[this <2> is] licensed under the apache license [,] version 2.0 [the license]"],
    "cc-by": ["[this <2> is] licensed under [a] cc by <2>",
              "[this <2> is] licensed under a creative commons attribution <1> [international] license"],
    "cc-by-nc": ["[this <2> is] licensed under [a] cc by nc <2>"],
    "gpl": ["[this <2> is] licensed under the [gnu] general public license [version <2>]"],
    "mit": ["[this <2> is] released under the mit license", "[this <2> is] licensed under the mit license"],
    "reserved": ["[copyright <6>] all rights reserved"],
}

# Whole licence texts, and the notice that the GPL asks for in each file.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <12> BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
[1.] Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
[2.] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
[[3.] Neither the name of <12> nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.]
THIS SOFTWARE IS PROVIDED BY <12> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <12> BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ISC = """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <12> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <12> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

GPL = """This <3> is free software[:] you can redistribute it and/or modify it under the terms of the GNU General Public License as
published by the Free Software Foundation[, either] version <1> of the License[, or (at your option) any later version].
[This] <3> is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""

TEMPLATES = {label: [*NOTICES.get(label, []), *texts] for label, texts in
             {**dict.fromkeys(NOTICES, []), "mit": [MIT], "bsd": [BSD], "isc": [ISC], "gpl": [GPL]}.items()}


class Template:
    """A token automaton; ``edges[state]`` maps a word (None: any word) to the next states."""

    def __init__(self, label: str, text: str):
        self.label = label
        self.edges: list[dict[int | None, set[int]]] = [{}]
        ends, opened = {0}, []
        for piece in re.findall(r"\[|\]|<\d+>|[a-z0-9]+", text.lower()):
            if piece == "[":
                opened.append(ends)
            elif piece == "]":
                ends = ends | opened.pop()
            elif piece[0] == "<":
                skipped = set(ends)
                for _ in range(int(piece[1:-1])):
                    ends = self._step(ends, None)
                    skipped |= ends
                ends = skipped
            else:
                ends = self._step(ends, int(words_of(pa.array([piece])).hashes[0]))
        self.accepting = ends

    def _step(self, states: set[int], word: int | None) -> set[int]:
        self.edges.append({})
        new = len(self.edges) - 1
        for state in states:
            self.edges[state].setdefault(word, set()).add(new)
        return {new}

    def openings(self) -> set[tuple[int, int | None]]:
        """The first two words of every text that it accepts; None stands for any second word."""
        return {(a, b) for a, nexts in self.edges[0].items() for state in nexts for b in self.edges[state]}

    def accepts(self, words: list[int]) -> bool:
        """Whether the words begin with a text of the template."""
        states = {0}
        for word in words:
            states = {n for s in states for key in (word, None) for n in self.edges[s].get(key, ())}
            if states & self.accepting or not states:
                break
        return bool(states & self.accepting)


class LicenseScanner:
    """Finds phrases and templates in the words of many texts at once."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        self.phrases = [(words_of(pa.array([p])).hashes, label) for p, label in phrases.items()]
        self.templates = [Template(label, t) for label, texts in templates.items() for t in texts]
        self.longest = max((len(t.edges) for t in self.templates), default=0)
        self.by_opening: dict[tuple[int, int | None], list[Template]] = {}
        for template in self.templates:
            for opening in template.openings():
                self.by_opening.setdefault(opening, []).append(template)
        self.first = np.array(sorted({a for a, _ in self.by_opening}), np.uint64)

    def phrase_places(self, words: Words) -> list[tuple[np.ndarray, str]]:
        """Where each phrase starts, as indexes into all words."""
        found, ends = [], words.bounds[1:]
        for phrase, label in self.phrases:
            n = len(words.hashes) - len(phrase) + 1
            at = np.flatnonzero(words.hashes[:max(n, 0)] == phrase[0])
            for k in range(1, len(phrase)):
                at = at[words.hashes[at + k] == phrase[k]]
            inside = at + len(phrase) <= ends[np.searchsorted(words.bounds, at, "right") - 1]
            found.append((at[inside], label))
        return found

    def template_places(self, words: Words) -> list[tuple[int, str]]:
        """(text, label) of each template that a text holds somewhere."""
        found = []
        slot = np.minimum(np.searchsorted(self.first, words.hashes), len(self.first) - 1)
        for at in np.flatnonzero(self.first[slot] == words.hashes).tolist():
            second = int(words.hashes[at + 1]) if at + 1 < len(words.hashes) else 0
            own = self.by_opening.get((int(words.hashes[at]), second), []) + self.by_opening.get((int(words.hashes[at]), None), [])
            if own:
                text = int(np.searchsorted(words.bounds, at, "right")) - 1
                ahead = words.hashes[at:min(at + self.longest, words.bounds[text + 1])].tolist()
                found += [(text, t.label) for t in own if t.accepts(ahead)]
        return found


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence phrases and notices of every row of ``docs(doc_id, text)``.

    Words are compared without case and punctuation. A template's mandatory
    words must match exactly and in order; its optional wording may be
    missing and its gaps hold any words. Returns ``doc_id, n_words, n_base,
    first_word, last_word, base_labels, labels, score``: the places of
    phrases, the first and last one's word index (else null), the labels of
    phrases and of phrases and templates (sorted, joined by commas), and how
    sure a licence is: 1 for a template, 0.5 for a phrase only, else 0. Null
    texts are empty; a row returns for each input row.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates)
        for batch in batches:
            for part in text_chunks(batch):
                words, n = words_of(part["text"]), part.num_rows
                count, first, last = np.zeros(n, np.int64), [None] * n, [None] * n
                base, labels = [set() for _ in range(n)], [set() for _ in range(n)]
                for places, label in scanner.phrase_places(words):
                    for at in places.tolist():
                        text = int(np.searchsorted(words.bounds, at, "right")) - 1
                        place = at - int(words.bounds[text])
                        count[text] += 1
                        first[text] = place if first[text] is None else min(first[text], place)
                        last[text] = place if last[text] is None else max(last[text], place)
                        base[text].add(label)
                for text, label in scanner.template_places(words):
                    labels[text].add(label)
                join = lambda sets: pa.array([",".join(sorted(s)) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words.counts), pa.array(count), pa.array(first, pa.int64()), pa.array(last, pa.int64()),
                     join(base), join([a | b for a, b in zip(base, labels)]),
                     pa.array([1.0 if t else 0.5 if b else 0.0 for b, t in zip(base, labels)])],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
                           "base_labels string, labels string, score double")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording of every document."""
    return scan_licenses(read_documents(spark, data_dir, "doc_id", "text"))
