"""Links documents whose word n-grams have a high Jaccard similarity, and finds their groups.

Under any fixed order of all n-grams, two sets that are similar enough share one
among their first few.  The join runs on such prefixes under an order that puts
frequent n-grams last.  A candidate pair must also share a prefix n-gram under
further, independent orders before the texts themselves are compared.

Texts with the same set count as one, by their smallest ``doc_id``.  Large groups
of near copies are not compared pair by pair: the members of a prefix n-gram are
first compared with one of them, and then only pairs between groups that are not
linked yet, in arrays where many texts share the n-gram.  This finds the same
groups as comparing all pairs.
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
from stationrank.llm.storage import stored

# Words of an n-gram and the similarity, in hundredths, of linked documents.
WIDTH, PERCENT = 5, 80
# Counters of the frequency sketch, and how many of them one row carries.
COUNTERS, COUNTERS_PER_ROW = 1 << 18, 1 << 10
# Seeds of the orders: the join runs on the first, the others filter.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
SETS = "doc_id long, n_shingles long, digest binary, prefix array<long>, second array<int>, third array<int>"


def _mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A bijection of 64-bit integers that spreads them evenly."""
    x = (x ^ np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Distinct hashes of all ``width`` words in a row, ascending.

    Words lie between ASCII white space, A to Z in lower case.  A text of fewer
    words has one n-gram, all of them; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        joined = _mixed(joined + hashes[k : len(words) - size + 1 + k], ORDERS[0])
    return np.unique(joined)


def needed(n: int, percent: int) -> int:
    """Smallest size of a set that can be similar enough to one of ``n``."""
    return -(-percent * n // 100)


def frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent the n-grams of each counter are, on a logarithmic scale, over all texts.

    The sketch has a fixed size.  N-grams that share a counter share its level,
    which affects the speed of the join and not its result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            found = [shingles(t.as_py(), width) for t in batch.column(0)]
            joined = np.concatenate([*found, np.zeros(0, np.uint64)])
            sums += np.bincount((joined % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        rows = np.minimum(sums, 2**32 - 1).astype("<u4").reshape(-1, COUNTERS_PER_ROW)
        yield pa.record_batch([pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows])], names=["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS_PER_ROW)
        for batch in batches:
            total += sum(np.frombuffer(c.as_buffer(), "<u4").astype(float) for c in batch.column("counts"))
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], names=["part", "counts"])

    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "part int, counts binary")
    rows = parts.groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    total = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW))
    for row in rows:
        total[row["part"]] = np.frombuffer(row["counts"])
    total = total.ravel()
    usual = max(1.0, float(np.median(total)))
    excess = np.maximum(total - usual - 4 * np.sqrt(usual), 0)
    return np.floor(np.log2(excess + 1)).astype(np.uint8)


def shingle_sets(docs: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """Size and digest of every document's set, and its prefixes under the three orders."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, prefixes = [], [], ([], [], [])
            for text in batch.column(1):
                found = shingles(text.as_py(), width)
                rare = levels[(found % np.uint64(COUNTERS)).astype(np.int64)]
                length = len(found) - needed(len(found), percent) + (len(found) > 0)
                for seed, prefix in zip(ORDERS, prefixes):
                    prefix.append(found[np.lexsort((_mixed(found, seed), rare))[:length]].view(np.int64))
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            short = [[(_mixed(p.view(np.uint64), 1) >> np.uint64(33)).astype(np.int32) for p in prefix] for prefix in prefixes[1:]]
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(prefixes[0], pa.list_(pa.int64())), *(pa.array(s, pa.list_(pa.int32())) for s in short)]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "digest", "prefix", "second", "third"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(describe, SETS)


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that share a prefix under all orders and whose whole texts are similar enough."""
    filters = sets.select("doc_id", "second", "third")
    side = lambda df, name: df.toDF(*[name if c == "doc_id" else f"{c}_{name}" for c in df.columns])
    pairs = pairs.join(side(filters, "a"), "a").join(side(filters, "b"), "b")
    pairs = stored(pairs.where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")).select("a", "b"), "candidates")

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

    joined = pairs.join(side(texts, "b"), "b").join(side(texts, "a"), "a").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, "a long, b long")


def _fits(n: Column, m: Column, rank: Column, other: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` n-grams can be similar enough, given the ranks of one that they share first."""
    least = F.ceil((n + m) * percent / (100 + percent) - 1e-6)
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (F.least(n - rank, m - other) >= least)


def link_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to, of every document.

    Two documents are linked if their sets' intersection has at least ``percent``
    hundredths of their union's size.  Null texts and those without words have an
    empty set and no link.  Rows that share a ``doc_id`` stay separate rows of one document.
    """
    levels = frequency_levels(docs, width)
    sets = stored(shingle_sets(docs, levels, width, percent), "sets")
    groups = stored(sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "groups")
    heads = stored(sets.join(groups.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "heads")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(groups.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")

    tokens = heads.select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("rank", "token"))
    # A similar pair shares an n-gram within the shorter prefix that holds among sets of equal size.
    leads = F.col("rank") <= F.floor(F.col("n") - F.col("n") * 2 * percent / (100 + percent) + 1e-6)
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent))).cast("int")
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("_c"), F.max(leads).alias("_l")).where("_c > 1 and _l").select("token")
    tokens = stored(tokens.withColumn("band", band).withColumn("leads", leads).join(counts, "token", "left_semi"), "tokens")

    heads_of = tokens.where("leads").groupBy("token", "band").agg(F.min(F.struct("rank", "doc_id", "n")).alias("lead"))
    pairs = (
        tokens.join(heads_of, ["token", "band"])
        .where((F.col("doc_id") != F.col("lead.doc_id")) & _fits(F.col("n"), F.col("lead.n"), F.col("rank"), F.col("lead.rank"), percent))
        .select(F.col("lead.doc_id").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
    )
    links = stored(verified(pairs, heads, texts, width, percent), "links")
    found = stored(components(links), "components")

    mixed = stored(of_several_groups(tokens, found), "mixed")
    crowded = mixed.where(F.col("texts") > FEW).select(F.col("token").alias("place"), "texts", F.col("doc_id").alias("node"), "component")
    sides = outlines(texts.withColumnRenamed("doc_id", "node").join(crowded.select("node").distinct(), "node", "left_semi"), shingles, width)
    pairs = between_groups(mixed.where(F.col("texts") <= FEW), percent).unionByName(crowd_pairs(crowded, sides, percent))
    more = stored(verified(pairs.distinct(), heads, texts, width, percent), "links")
    if not more.isEmpty():
        found = stored(components(links.unionByName(more)), "components")

    members = groups.join(found.withColumnRenamed("node", "first"), "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    return (
        sets.select("doc_id", "n_shingles", "digest")
        .join(members, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def of_several_groups(tokens: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of prefix n-grams at which groups meet, with the largest group and the number of texts."""
    labelled = tokens.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = labelled.groupBy("token", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("token").agg(
        F.max(F.struct("size", "component")).alias("top"), F.count(F.lit(1)).alias("groups"), F.sum("size").alias("texts")
    )
    return labelled.join(largest.where("groups > 1").select("token", F.col("top.component").alias("largest"), "texts"), "token")


def between_groups(mixed: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs that share a prefix n-gram but no group yet.

    Of the groups that meet at an n-gram, the largest is not compared with itself:
    each pair has a member of another one.
    """
    a, b = mixed.where("component != largest").alias("a"), mixed.alias("b")
    return (
        a.join(b, "token")
        .where("a.component != b.component and (a.leads or b.leads) and (b.component = b.largest or a.doc_id < b.doc_id)")
        .where(_fits(F.col("a.n"), F.col("b.n"), F.col("a.rank"), F.col("b.rank"), percent))
        .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))
        .distinct()
    )


def keep_first(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns, of one document of each group: that with the smallest ``doc_id``."""
    others = link_documents(docs, width, percent).where("component_id <> doc_id").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, F.col("doc_id") == F.col("_other"), "left_anti")
