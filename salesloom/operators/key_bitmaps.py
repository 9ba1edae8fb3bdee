"""Telling rows whose key may be in a set from rows whose key surely isn't.

Each key of the set turns on one bit of a bitmap, at a place given by its hash.
The bitmap has a fixed greatest size, so every task can hold it, however many keys
there are, and rows are sorted out where they lie. Only the few that may be in the
set then need an exact join, so a large table needn't be shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in a bitmap.
WORDS = 1 << 18


def _word(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(WORDS))


def _bit(keys: Sequence[str]) -> Column:
    place = F.shiftrightunsigned(F.xxhash64(*keys), 58).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def with_possible_members(df: DataFrame, members: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """``df`` with a boolean column: whether a row's ``keys`` may be in ``members``.

    False is certain. Both sides have the key columns under the same names and of
    the same types; a null is a value like others.
    """
    bitmap = members.groupBy(_word(keys).alias("_word")).agg(F.bit_or(_bit(keys)).alias("_bits"))
    # At most WORDS rows of two numbers.
    marked = df.withColumn("_word", _word(keys)).join(F.broadcast(bitmap), "_word", "left")
    held = F.coalesce(F.col("_bits"), F.lit(0)).bitwiseAND(_bit(keys)) != 0
    return marked.withColumn(flag, held).drop("_word", "_bits")
