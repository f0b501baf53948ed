"""Pairs of similar texts in crowded places, such as a band or an n-gram that many texts share.

A join would make a row for each pair of texts in a place, far more than there are
texts.  Here each text comes with an outline of its set, and the outlines of a place
are compared in arrays.  An outline has a bit for each remainder of the n-gram
hashes, set if an odd number of them have it.  Two sets differ by at least as many
n-grams as their outlines by bits, so no similar pair is lost.  Large places are cut
into pieces, and every two pieces meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A place of more texts is crowded; in others, a row per pair costs little.
FEW = 8
# Bits of an outline, and texts in a piece of a place.
BITS, PIECE = 4096, 4096


def outline(found: np.ndarray) -> np.ndarray:
    """The outline of a set of n-gram hashes, as 64-bit words."""
    odd = np.bincount((found % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def outlines(texts: DataFrame, shingles: Callable[[str | None, int], np.ndarray], width: int) -> DataFrame:
    """``node``, ``size`` of the set and ``outline`` of each ``text``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bits = [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), width)
                sizes.append(len(found))
                bits.append(outline(found).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(bits, pa.binary())], names=["node", "size", "outline"])

    kind = texts.schema["node"].dataType.simpleString()
    return texts.select("node", "text").mapInArrow(describe, f"node {kind}, size long, outline binary")


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one key at a time, from rows in the order of their keys."""
    rest = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        ends = np.flatnonzero(np.diff(rest["key"].to_numpy())) + 1
        for start, end in zip([0, *ends], ends):
            yield rest.slice(start, end - start)
        rest = rest.slice(ends[-1]) if len(ends) else rest
    if rest is not None:
        yield rest


def crowd_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of a place that are in different groups and whose outlines allow the similarity.

    ``members`` has ``place``, ``texts`` (how many the place has), ``node`` and
    ``component``; ``sets`` is what ``outlines`` returns.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_key(batches):
            piece, alone, sizes = (table[c].to_numpy() for c in ("piece", "alone", "size"))
            groups = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
            bits = np.frombuffer(b"".join(table["outline"].to_pylist()), np.uint64).reshape(len(table), -1)
            left, right = [], []
            for i in range(1, len(table)):
                fits = np.minimum(sizes[:i], sizes[i]) * 100 >= np.maximum(sizes[:i], sizes[i]) * percent
                others = np.flatnonzero(fits & (groups[:i] != groups[i]) & (alone[i] | (piece[:i] != piece[i])))
                apart = np.bitwise_count(bits[others] ^ bits[i]).sum(1, dtype=np.int64)
                others = others[apart * (100 + percent) <= (sizes[others] + sizes[i]) * (100 - percent)]
                left.append(others)
                right.append(np.full(len(others), i))
            if left:
                nodes = table["node"].combine_chunks()
                yield pa.RecordBatch.from_arrays([nodes.take(pa.array(np.concatenate(side))) for side in (left, right)], names=["a", "b"])

    dealt = (
        members.withColumn("pieces", F.ceil(F.col("texts") / PIECE))
        .withColumn("piece", F.pmod(F.xxhash64("node"), "pieces"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
        .withColumn("alone", F.col("piece") == F.col("other"))
        .withColumn("key", F.xxhash64("place", F.least("piece", "other"), F.greatest("piece", "other")))
    )
    rows = dealt.select("key", "piece", "alone", "node", "component").join(sets, "node")
    kind = members.schema["node"].dataType.simpleString()
    pairs = rows.repartition("key").sortWithinPartitions("key").mapInArrow(compare, f"a {kind}, b {kind}")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
