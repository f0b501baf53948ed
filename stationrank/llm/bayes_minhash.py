"""Near copies by min-hash signatures, compared batch by batch as long as a pair may still be similar.

A signature holds the smallest value of many hash functions over a text's set of
word n-grams; two texts agree in one with the probability of their sets' Jaccard
similarity.  Texts that agree in a whole band of values are candidates.  Their
signatures are compared a batch at a time: after each, the posterior of the
similarity says how likely it still reaches the limit, and a pair below the
chosen miss probability is dropped.  The pairs that survive all batches are
compared by their full sets, so every link is exact.

Texts with equal sets count as one.  In a band that many texts share, each is
first compared with one of them, and then only texts of different groups are:
in pairs where few texts share the band, and in arrays where it is crowded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationrank.llm.components import components
from stationrank.llm.crowds import FEW, crowd_pairs, outlines
from stationrank.llm.jaccard_join import shingles
from stationrank.llm.storage import stored

WIDTH, PERCENT = 5, 80
# A pair with a similarity of 0.8 shares none of the bands with a probability of 0.000005.
BANDS, ROWS = 40, 6
# Values that are compared at a time, and the probability at which a pair is given up.
BATCH, MISS = 24, 1e-6
SETS = "doc_id long, text_key long, n_shingles long, node binary, signature binary, bands array<long>"
# N-grams whose hashes are in memory at a time.
AT_ONCE = 2048

_random = np.random.default_rng(20_240)
_FACTORS = _random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FOLD = _random.integers(0, 2**62, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_hashes(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of n-gram hashes."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(short), AT_ONCE):
        np.minimum(least, (_FACTORS[:, None] * short[start : start + AT_ONCE]).min(1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; bands at different places have different keys."""
    values = least.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    keys = (values * _FOLD).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def least_matches(percent: int, miss: float = MISS, batch: int = BATCH, hashes: int = BANDS * ROWS) -> np.ndarray:
    """How many equal values a pair needs after 1, 2, ... batches to be compared further.

    All similarities are equally likely at first.  One byte of a value is
    compared, so values that differ still seem equal once in 256 cases.
    """
    similarity = (np.arange(20_000) + 0.5) / 20_000
    equal = similarity + (1 - similarity) / 256
    needed = []
    for n in range(batch, hashes + 1, batch):
        for matches in range(n + 1):
            likely = matches * np.log(equal) + (n - matches) * np.log1p(-equal)
            likely = np.exp(likely - likely.max())
            if likely[similarity >= percent / 100].sum() >= miss * likely.sum():
                break
        needed.append(matches)
    return np.array(needed)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Size, digest, signature and band keys of every document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, short, bands = [], [], [], []
            for text in batch.column(2):
                found = shingles(text.as_py(), width)
                least = min_hashes(found)
                sizes.append(len(found))
                nodes.append(xxhash.xxh3_128_digest(found.tobytes()))
                short.append(least.astype(np.uint8).tobytes() if len(found) else b"")
                bands.append(band_keys(least) if len(found) else np.zeros(0, np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(short, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "text_key", "n_shingles", "node", "signature", "bands"])

    return _texts(docs).mapInArrow(describe, SETS)


def _texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _sized(n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` n-grams can be similar enough."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def still_likely(pairs: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that no batch of their signatures rules out."""
    needed = least_matches(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1) for c in (2, 3))
            left, matches = np.arange(len(batch)), np.zeros(len(batch), int)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches + (a[left, part] == b[left, part]).sum(1)
                left, matches = left[matches >= least], matches[matches >= least]
            yield pa.RecordBatch.from_arrays([c.take(pa.array(left)) for c in batch.columns[:2]], names=["a", "b"])

    side = lambda name: heads.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "signature_a", "signature_b")
    return joined.mapInArrow(compare, "a binary, b binary")


def texts_of(nodes: DataFrame, heads: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and a text of each of the ``nodes``."""
    wanted = heads.join(nodes, "node", "left_semi").select("node", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    texts = _texts(docs).join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    return texts.select("node", "text").dropDuplicates(["node"])


def linked(pairs: DataFrame, heads: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    nodes = pairs.select("a").union(pairs.select("b")).distinct().toDF("node")
    texts = texts_of(nodes, heads, docs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, np.zeros(0, np.uint64)
        for batch in batches:
            similar = []
            for a, x, y in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if a != last:
                    last, kept = a, shingles(x.as_py(), width)
                other = shingles(y.as_py(), width)
                both = len(np.intersect1d(kept, other, assume_unique=True))
                similar.append(100 * both >= percent * (len(kept) + len(other) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    side = lambda name: texts.toDF(name, f"text_{name}")
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def with_first(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each text in a band with the smallest one of about its size there."""
    size = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent)))
    members = members.withColumn("size", size)
    firsts = members.groupBy("band", "size").agg(F.min(F.struct("n", "node")).alias("first"))
    pairs = members.join(firsts, ["band", "size"]).where((F.col("node") != F.col("first.node")) & _sized(F.col("n"), F.col("first.n"), percent))
    return pairs.select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()


def of_several_groups(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members of bands in which groups meet, with the band's largest group and its number of texts."""
    members = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("band").agg(
        F.max(F.struct("size", "component")).alias("top"), F.count(F.lit(1)).alias("groups"), F.sum("size").alias("texts")
    )
    return members.join(largest.where("groups > 1").select("band", F.col("top.component").alias("largest"), "texts"), "band")


def between_groups(mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a band but no group yet; the largest group of a band is not compared with itself."""
    a, b = mixed.where("component != largest").alias("a"), mixed.alias("b")
    return (
        a.join(b, "band")
        .where("a.component != b.component and (b.component = b.largest or a.node < b.node)")
        .where(_sized(F.col("a.n"), F.col("b.n"), percent))
        .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
        .distinct()
    )


def group_near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and the
    document that has it is kept.  Two documents are linked if their sets'
    intersection has at least ``percent`` hundredths of their union's size.  A
    null text and one without words have an empty set and no link.  Rows with a
    null or a shared ``doc_id`` are linked by their own texts; a group in which
    no row has a ``doc_id`` has a null ``component_id`` and ``kept``.
    """
    sets = stored(signatures(docs, width), "signatures")
    heads = stored(sets.where("n_shingles > 0").dropDuplicates(["node"]), "heads")
    members = heads.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").count().where("count > 1").select("band")
    members = stored(members.join(shared, "band", "left_semi"), "bands")

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = stored(still_likely(pairs, heads, percent), "likely")
        return stored(linked(likely, heads, docs, width, percent), "links")

    links = confirmed(with_first(members, percent))
    found = stored(components(links), "groups")
    mixed = stored(of_several_groups(members, found), "mixed")
    crowded = mixed.where(F.col("texts") > FEW).withColumnRenamed("band", "place")
    sides = outlines(texts_of(crowded.select("node").distinct(), heads, docs), shingles, width)
    pairs = between_groups(mixed.where(F.col("texts") <= FEW), percent).unionByName(crowd_pairs(crowded, sides, percent))
    more = confirmed(pairs.distinct())
    if not more.isEmpty():
        found = stored(components(links.unionByName(more)), "groups")

    smallest = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least")).join(found, "node", "left")
    smallest = stored(smallest.withColumn("component", F.coalesce("component", "node")), "smallest")
    component = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    members = smallest.join(component, "component").select("node", "component_id")
    return (
        sets.select("doc_id", "n_shingles", "node")
        .join(members, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
