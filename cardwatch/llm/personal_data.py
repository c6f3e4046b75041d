"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Numbers in the common written forms are found by patterns and checks. A
semi-Markov model then reads all other runs of digits and adds numbers written
in other ways, such as phone numbers without a country code.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.segments import best_segments, is_octet, passes_luhn, trained

KINDS = ["email", "ip", "card", "phone"]  # in order of precedence at one place
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")  # tries each run of digits once
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9][0-9().\x20-]{5,}[0-9]")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_DDL = "array<struct<kind: string, start: bigint, end: bigint>>"

Span = tuple[int, int, str]


def emails(text: str) -> list[Span]:
    """The longest local part in front of each @ that a domain follows."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last, "email"))
        at = text.find("@", max(at + 1, last))
    return found


def base_spans(text: str) -> list[Span]:
    """What the patterns find and the checks keep, by start and then in the order of ``KINDS``."""
    found = emails(text)
    for m in IP.finditer(text):
        if all(is_octet(part) for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() < 40 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def more_spans(text: str, base: list[Span], weights: np.ndarray) -> list[Span]:
    """What the model finds in runs of digits that stand alone and overlap no base span."""
    found, starts = [], [start for start, _, _ in base]
    reached = [0, *accumulate((end for _, end, _ in base), max)]  # by the base spans before each
    for m in DIGITS.finditer(text):
        start, end = m.span()
        before = text[start - 1] if start else " "
        if before == "(":
            start -= 1
            before = text[start - 1] if start else " "
        after = text[end] if end < len(text) else " "
        if before.isalnum() or before in "@._=/-#" or after.isalnum() or after in "@_=/":
            continue
        for a, b, kind in best_segments(text[start:end], before, weights):
            plus = kind == "phone" and text.startswith("+", max(0, a + start - 1))
            if reached[bisect_left(starts, b + start)] <= a + start:
                found.append((a + start - plus, b + start, kind))
    return found


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Base spans, and all spans; both in order."""
    base = base_spans(text)
    both = base + more_spans(text, base, weights)
    return base, sorted(both, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base`` and ``spans``, lists of (kind, start, end), to every document.

    ``base`` holds what patterns find, ``spans`` also what the model adds.
    Offsets count code points, the end is exclusive, and whole texts are read.
    Spans of different kinds may overlap. Null and empty texts have empty
    lists. Added columns replace input columns of the same names.
    """

    weights = trained()  # on the driver, once

    @F.arrow_udf(f"struct<base: {SPANS_DDL}, spans: {SPANS_DDL}>")
    def find(texts: pa.Array) -> pa.Array:
        found = [all_spans(t.as_py() or "", weights) for t in texts]
        lists = [[[{"kind": k, "start": s, "end": e} for s, e, k in f[i]] for f in found] for i in (0, 1)]
        return pa.StructArray.from_arrays([pa.array(column, SPANS) for column in lists], ["base", "spans"])

    kept = documents.drop("base", "spans")
    found = kept.withColumn("_found", find(F.col(f"`{text}`")))
    return found.select(*[F.col(f"`{c}`") for c in kept.columns], "_found.base", "_found.spans")


def redacted(text: str, weights: np.ndarray) -> str:
    """The text with each stretch of personal data replaced by its kind in angle brackets."""
    parts, last = [], 0
    for start, end, kind in all_spans(text, weights)[1]:
        if start >= last:
            parts += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def redact_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in the text column; null stays null, and no row is dropped."""

    weights = trained()

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redacted(t, weights) for t in texts.to_pylist()], pa.string())

    return documents.withColumn(text, redact(F.col(f"`{text}`")))
