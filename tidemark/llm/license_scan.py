"""Licenses and rights notices that a text names, by ordered signature rules.

Rules stand in order of priority. A rule's expression runs only on texts that have one
of its gate words, so most texts cost no more than splitting them into words. Gate words
are runs of letters: "MPL2.0" has the word "mpl", and quotes or dashes never belong to one. Where
detections overlap, one that lies within the span of an earlier rule's is dropped:
"GNU General Public License, version 3" is one license, not three.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.license_rules import RULES, Rule, expression

_FOUND_TYPE = (
    "n_words bigint, phrases array<struct<label: string, word: bigint>>, "
    "detections array<struct<label: string, start: int, end: int, confidence: double>>"
)
_GATE_WORD = re.compile(r"[^\W\d_]+|©")


def gate_words(body: str) -> set[str]:
    """Runs of letters in a lower-cased text, and the copyright sign if it has one."""
    return set(_GATE_WORD.findall(body))


def _undominated(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Detections (rule, start, end) that do not lie within one of an earlier or the same rule."""
    kept: list[tuple[int, int, int]] = []
    # Kept spans that lie in no other one, so that starts and ends both rise.
    starts: list[int] = []
    ends: list[int] = []
    for rule, start, end in sorted(found, key=lambda x: (x[0], x[1], -x[2])):
        after = bisect_right(starts, start)
        if after and ends[after - 1] >= end:
            continue
        kept.append((rule, start, end))
        first, last = bisect_left(starts, start), bisect_right(ends, end)
        starts[first:last], ends[first:last] = [start], [end]
    return sorted(kept, key=lambda x: x[1:])


def scan(text: str | Column, phrases: dict[str, str], rules: Sequence[Rule] = RULES) -> Column:
    """Words, fixed phrases and rule detections of a text.

    ``phrases`` maps phrases to labels; a phrase is found wherever its words stand
    next to each other, and ``word`` is the place of its first word. Detections
    have character offsets in the text. Letters A-Z match in either case. Null and
    empty texts have no words and nothing is found.
    """
    sequences = [(tokens.word_hashes(phrase), label) for phrase, label in phrases.items()]
    gates: dict[str, list[int]] = {}
    for number, rule in enumerate(rules):
        for word in rule.gate:
            gates.setdefault(word, []).append(number)
    patterns = [expression(rule) for rule in rules]

    def licenses(texts: pa.Array) -> pa.Array:
        compiled: dict[int, re.Pattern] = {}
        lowered = pa.compute.ascii_lower(texts)
        counts, places, detections = [], [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
        for rows in tokens.tokenised(texts):
            words, row, border = rows.words.hash, rows.words.row, rows.word_borders()
            counts.append(np.diff(border))
            for sequence, label in sequences:
                at = np.flatnonzero(words == sequence[0])
                at = at[at + len(sequence) <= len(words)]
                for k, word in enumerate(sequence[1:], 1):
                    at = at[(words[at + k] == word) & (row[at + k] == row[at])]
                for k in at:
                    places[rows.first + row[k]].append({"label": label, "word": k - border[row[k]]})
            for k in range(rows.count):
                body = lowered[rows.first + k].as_py() or ""
                found = []
                for number in {n for word in gate_words(body).intersection(gates) for n in gates[word]}:
                    if number not in compiled:
                        compiled[number] = re.compile(patterns[number])
                    found += [(number, *match.span()) for match in compiled[number].finditer(body)]
                for number, start, end in _undominated(found):
                    hit = {"label": rules[number].label, "start": start, "end": end}
                    detections[rows.first + k].append(hit | {"confidence": rules[number].confidence})
        place = pa.struct([("label", pa.string()), ("word", pa.int64())])
        span = [("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("confidence", pa.float64())]
        n_words = pa.array(np.concatenate(counts) if counts else [], pa.int64())
        columns = [n_words, pa.array(places, pa.list_(place)), pa.array(detections, pa.list_(pa.struct(span)))]
        return pa.StructArray.from_arrays(columns, ["n_words", "phrases", "detections"])

    return F.arrow_udf(licenses, _FOUND_TYPE)(text)
