"""Suggests the town meant by a name that no town carries.

Names are compared in lower case with umlauts written out.  A name within two
edits of another leaves at least one of its three parts unchanged, at most two
places further left or right.  So candidates meet in an equality join on such
parts, and the exact distance is computed for those alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
# How German umlauts and the sharp s are written without them.
TRANSLITERATIONS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}


def plain_name(name: Column) -> Column:
    """Lower case, without blanks at the ends and with umlauts written out."""
    plain = F.lower(F.trim(name))
    for letter, text in TRANSLITERATIONS.items():
        plain = F.replace(plain, F.lit(letter), F.lit(text))
    return plain


def _part(text: Column, length: Column, index: Column, shift: Column) -> Column:
    """Part ``index`` of a name of ``length`` letters, looked for ``shift`` places on in ``text``; NULL outside it."""
    parts = F.lit(MOST_EDITS + 1)
    start = F.floor(index * length / parts).cast("int")
    size = F.floor((index + 1) * length / parts).cast("int") - start
    inside = (start + shift >= 0) & (start + shift + size <= F.length(text))
    return F.when(inside, F.struct(length.alias("length"), index.alias("index"), F.substring(text, start + shift + 1, size).alias("text")))


def _with_parts(names: DataFrame, text: str, spread: int) -> DataFrame:
    """A row per part that a name of up to ``spread`` letters more or less could share with ``text``."""
    steps = F.array(*[F.lit(i) for i in range(-spread, spread + 1)])
    parts = F.array(*[F.lit(i) for i in range(MOST_EDITS + 1)])
    every = F.flatten(F.transform(steps, lambda more: F.flatten(F.transform(parts, lambda index: F.transform(
        steps, lambda shift: _part(F.col(text), F.length(text) + more, index, shift))))))
    return names.select("*", F.explode(F.array_distinct(every)).alias("part")).where(F.col("part").isNotNull())


def suggest_names(asked: DataFrame, cities: DataFrame) -> DataFrame:
    """``city_key, suggestion, distance, n_requests`` for every name in ``asked.city_key``.

    The nearest town name wins; then the one that more towns carry, then the first
    in code point order.  Beyond two edits there is no suggestion.
    """
    keys = asked.groupBy("city_key").agg(F.count(F.lit(1)).alias("n_requests"))
    wanted = keys.select("city_key", plain_name(F.col("city_key")).alias("plain_key"))
    names = cities.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("towns"))
    names = names.withColumn("plain", plain_name(F.col("name")))
    near = _with_parts(wanted, "plain_key", MOST_EDITS).join(_with_parts(names, "plain", 0), "part")
    near = near.withColumn("distance", F.levenshtein("plain_key", "plain")).where(F.col("distance") <= MOST_EDITS)
    best = near.groupBy("city_key").agg(F.min(F.struct("distance", (-F.col("towns")).alias("_order"), "name")).alias("_best"))
    return keys.join(best, "city_key", "left").select(
        "city_key", F.col("_best.name").alias("suggestion"), F.col("_best.distance").alias("distance"), "n_requests"
    )
