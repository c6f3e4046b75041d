"""Card-number masking.

Two masks exist because two stages mask: enrichment keeps the first and last
four characters, storage keeps the issuer prefix (first six) and last four.
Stored rows carry both; no detector ever groups on a mask.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of this many ASCII digits is treated as a full card number (PAN).
PAN_DIGITS = 13
PAN_PATTERN = r"[0-9]{13,}"


def mask_card(card: Column) -> Column:
    """First 4 and last 4 characters, X in between; 'XXXX' below 8 characters.

    A null card masks like an empty one.
    """
    s = F.coalesce(card, F.lit(""))
    n = F.length(s)
    return F.when(
        n >= 8,
        F.concat(F.substring(s, 1, 4), F.repeat(F.lit("X"), n - 8), F.substring(s, -4, 4)),
    ).otherwise(F.lit("XXXX"))


def mask_card_bin(card: Column) -> Column:
    """First 6 and last 4 characters, X in between; 10 characters or fewer unchanged.

    Null stays null, and the output of :func:`mask_card` passes unchanged.
    """
    n = F.length(card)
    return F.when(
        n > 10,
        F.concat(F.substring(card, 1, 6), F.repeat(F.lit("X"), n - 10), F.substring(card, -4, 4)),
    ).otherwise(card)


def holds_pan(value: Column) -> Column:
    """True when a string holds 13 or more consecutive ASCII digits."""
    return F.coalesce(value.rlike(PAN_PATTERN), F.lit(False))
