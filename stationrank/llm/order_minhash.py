"""Fingerprints of documents that follow their edit distance: order min-hash.

A text's word k-mers are numbered by occurrence, so that the second time a
k-mer appears it is another element.  A hash deals the elements over bins.  Each
bin keeps its few minimal elements, puts them back into the order they have in
the text, and the hash of that tuple is the bin's part of the fingerprint.  Two
texts agree in a bin only if they share those k-mers in the same order, so moved
passages lower the likeness as well as changed ones.

Everything runs as built-in expressions over one array per text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationrank.llm.ordering import in_ranges, with_following
from stationrank.llm.storage import stored

# Words of a k-mer, log2 of the number of bins, and elements that a bin keeps.
WORDS = 3
BIN_BITS = 6
KEPT = 2
# Bits that hold an element's place in the text; the others hold its hash.
PLACE_BITS = 24


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _bin(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - BIN_BITS)


def _numbered_kmers(text: Column) -> Column:
    """One long per k-mer: the hash of it and its occurrence number above its place in the text."""
    padded = F.split(F.concat(F.translate(text, "\n\t\r", "   "), F.lit(" " * (WORDS - 1))), " ")
    kmers = _let(
        padded,
        lambda words: F.transform(
            F.sequence(F.lit(0), F.size(words) - WORDS),
            lambda i: F.shiftleft(F.xxhash64(*[words[i + k] for k in range(WORDS)]), PLACE_BITS).bitwiseOR(i.cast("long")),
        ),
    )

    def number(ordered: Column) -> Column:
        """Equal k-mers are neighbours here, in text order; each run of them counts from 0."""
        same = lambda a, b: F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)
        starts = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: (i == 0) | ~same(ordered[i], ordered[i - 1]))
        counts = _let(
            F.concat(starts, F.array(F.size(ordered))),
            lambda s: F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size(s) - 2),
                    lambda r: F.when(s[r + 1] - s[r] == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), s[r + 1] - s[r] - 1)),
                )
            ),
        )
        place = F.lit((1 << PLACE_BITS) - 1).cast("long")
        return _let(
            counts,
            lambda c: F.transform(
                ordered,
                lambda x, i: F.shiftleft(F.xxhash64(F.shiftright(x, PLACE_BITS), c[i]), PLACE_BITS).bitwiseOR(x.bitwiseAND(place)),
            ),
        )

    return _let(F.sort_array(kmers), number)


def fingerprint(text: Column) -> Column:
    """The bins in use as ascending longs: the bin's number above 32 bits of its tuple's hash."""
    hash_bits = 64 - BIN_BITS - PLACE_BITS
    low = lambda x, bits: x.bitwiseAND(F.lit((1 << bits) - 1).cast("long"))

    def minimal(elements: Column) -> Column:
        return F.filter(elements, lambda x, i: (i < KEPT) | (_bin(x) != _bin(elements[i - KEPT])))

    def in_text_order(x: Column) -> Column:
        """The same element with its place above its hash."""
        return (
            F.shiftleft(_bin(x), 64 - BIN_BITS)
            .bitwiseOR(F.shiftleft(low(x, PLACE_BITS), hash_bits))
            .bitwiseOR(low(F.shiftrightunsigned(x, PLACE_BITS), hash_bits))
        )

    def tuples(kept: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(0), F.size(kept) - 1), lambda i: (i == F.size(kept) - 1) | (_bin(kept[i]) != _bin(F.get(kept, i + 1))))
        parts = lambda i: [
            F.when((i >= k) & (_bin(F.get(kept, i - k)) == _bin(kept[i])), low(F.get(kept, i - k), hash_bits)) for k in reversed(range(KEPT))
        ]
        return F.transform(ends, lambda i: F.shiftleft(_bin(kept[i]), 32).bitwiseOR(low(F.xxhash64(*parts(i)), 32)))

    kept = _let(F.sort_array(_numbered_kmers(text)), minimal)
    return F.sort_array(_let(F.sort_array(F.transform(kept, in_text_order)), tuples))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins in use by either fingerprint in which both agree, from 0 to 1."""
    bins = lambda x: F.transform(x, lambda v: F.shiftright(v, 32))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits, ten for each bin in use."""
    return F.array_join(F.transform(print_, lambda v: F.lpad(F.hex(v), 10, "0")), "")


def packed(print_: Column) -> Column:
    """A fingerprint in five bytes for each bin in use, to store and to shuffle."""
    return F.unhex(as_text(print_))


def unpacked(stored_print: Column) -> Column:
    """The fingerprint that ``packed`` was given."""
    digits = lambda i: F.substring(F.hex(stored_print), i * 10 + 1, F.lit(10))
    return F.transform(F.sequence(F.lit(0), (F.octet_length(stored_print) / 5).cast("int") - 1), lambda i: F.conv(digits(i), 16, 10).cast("long"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every document and an edited copy of it, and compares them.

    In the copy, the last half of the characters (rounded down) gives way to as
    many from the start of the next document by ``doc_id``; after the last comes
    the first.  A null text is empty.  Rows that share a ``doc_id`` count once,
    with their smallest text; rows without one have no place in the order.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sizes = in_ranges(texts.select("doc_id", F.char_length("text").alias("n_chars")), "doc_id", "sizes")
    if not sizes.groupBy("doc_id").count().where("count > 1").isEmpty():
        texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
        sizes = in_ranges(texts.select("doc_id", F.char_length("text").alias("n_chars")), "doc_id", "sizes")
    order = stored(with_following(sizes, "doc_id", "next_id"), "order")
    before = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("_before"), F.floor(F.col("n_chars") / 2).cast("int").alias("_taken"))
    placed = texts.join(before, "doc_id")
    starts = placed.select(F.col("_before").alias("doc_id"), F.substring("text", F.lit(1), F.col("_taken")).alias("_start"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    both = placed.join(starts, "doc_id").select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        "text",
        F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), "_start").alias("edited"),
    )
    own, other = fingerprint(F.col("text")), fingerprint(F.col("edited"))
    prints = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), own.alias("own"), other.alias("other"))
    prints = stored(
        prints.select(
            "doc_id",
            "n_chars",
            F.unhex("edited_sha256").alias("edited_sha256"),
            packed(F.col("own")).alias("own"),
            packed(F.col("other")).alias("other"),
            likeness(F.col("own"), F.col("other")).alias("near_edited"),
        ),
        "fingerprints",
    )
    following = order.select("doc_id", "next_id").join(prints.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following")), "next_id")
    return prints.join(following.drop("next_id"), "doc_id").select(
        "doc_id",
        "n_chars",
        F.lower(F.hex("edited_sha256")).alias("edited_sha256"),
        F.hex("own").alias("fingerprint"),
        F.hex("other").alias("edited_fingerprint"),
        "near_edited",
        likeness(unpacked(F.col("own")), unpacked(F.col("following"))).alias("near_next"),
    )
