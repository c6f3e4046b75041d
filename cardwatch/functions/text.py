"""Token matching for the analysed text fields (merchant name, city).

A token is a maximal run of Unicode letters and digits, compared lower-cased
and without accent folding. There is no relevance ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text column, empty pieces removed.

    Lower-casing comes last: it writes some letters with a combining mark,
    which would split the token.
    """
    parts = F.filter(F.split(text, TOKEN_SPLIT), lambda t: t != F.lit(""))
    return F.transform(parts, F.lower)


def normalise_terms(terms: Sequence[str]) -> list[str]:
    """Search terms as compared: trimmed, lower-cased, sorted, unique."""
    return sorted({t.strip().lower() for t in terms if t and t.strip()})


def matched_terms(text: Column, terms: Sequence[str]) -> Column:
    """The search terms that equal a token of ``text``, in ascending order."""
    wanted = F.array(*[F.lit(t) for t in normalise_terms(terms)])
    return F.array_sort(F.array_intersect(wanted, tokens(text)))
