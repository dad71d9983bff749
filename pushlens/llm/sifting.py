"""Sifting large rows by key before an exact join, so that rows without a match are not shuffled.

The keys are hashed to the places of a table of PLACES bits, which is broadcast. Its size does not grow with
the keys: from some ten million on, it lets more and more other rows pass, and the exact join has more to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 24


def _sifted(rows: DataFrame, columns: list[str], keys: DataFrame, how: str) -> DataFrame:
    place = F.pmod(F.xxhash64(*columns), F.lit(PLACES))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    bits = keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    bits = bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(bits), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), how)


def perhaps_among(rows: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """All rows whose `columns` equal those of one of the keys, nulls included, and a few others."""
    return _sifted(rows, columns, keys, "left_semi")


def surely_not_among(rows: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """The rows that `perhaps_among` leaves out."""
    return _sifted(rows, columns, keys, "left_anti")
