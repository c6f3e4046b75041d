"""Tokens that stand for card numbers and cannot be traced back without a secret."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens have letters only, so no audit takes one for a card number.
LETTERS = str.maketrans("0123456789abcdef", "abcdefghijklmnop")


def card_tokens(secret: bytes) -> Callable[[Column], Column]:
    """A function that gives each text its token, a keyed hash of 128 bits; null stays null.

    The hash runs in Python because a key inside a column expression would
    appear in query plans and event logs.
    """
    key = hashlib.blake2b(secret, digest_size=32).digest()

    @F.pandas_udf("string")
    def token(cards: pd.Series) -> pd.Series:
        places, distinct = pd.factorize(cards)  # a null has place -1
        hashed = [hashlib.blake2b(c.encode(), key=key, digest_size=16).hexdigest().translate(LETTERS) for c in distinct]
        return pd.Series([hashed[i] if i >= 0 else None for i in places], dtype=object)

    return token


@cache
def passing_secret() -> bytes:
    """A random secret that is kept nowhere and lasts as long as this process."""
    return secrets.token_bytes(32)
