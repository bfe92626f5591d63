"""Bounded samples for fitting small models on the driver."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draw(rows: DataFrame, most: int, key: str, seed: int = 0) -> DataFrame:
    """At most ``most`` rows, drawn by a hash of ``key``; all rows if there are no more.

    The hash is compared with a bound that follows from the row count, so tasks
    send drawn rows only, however many tasks there are.
    """
    total = rows.count()
    if total <= most:
        return rows
    share = max(most - 4 * sqrt(most), 1) / total
    return rows.where(F.xxhash64(key, F.lit(seed)) < int((2 * share - 1) * 2**63)).limit(most)


def drawn_part(text: Column, most: int) -> Column:
    """``most`` characters of a text from a place drawn by its hash; the whole text if it is no longer."""
    return F.substring(text, (F.pmod(F.xxhash64(text), F.greatest(F.length(text) - most, F.lit(0)) + 1) + 1).cast("int"), F.lit(most))
