"""Finds each language's strongest collocations: phrases seen more often than their parts suggest.

A phrase's score is that of its weakest cut into two parts.  It never exceeds the
number of all words over the count of the phrase's first word, or of its last:
that bounds every phrase which grows from a word.  Growth starts at the words
with the highest bounds and adds a word at a time to phrases that stay frequent.
Once enough phrases are known, only words whose bound reaches the last of them
can still matter, and growth goes on with these until no others are left.

Texts are stored once as blocks of word numbers, each with its own word list, so
no task needs the vocabulary.  What a scan must know of frequent phrases is a bit
field of fixed size; phrases that share a bit are only counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationrank.llm.storage import stored

MOST_WORDS, LEAST_COUNT, FIRST = 5, 100, 2000
# Words of a block, and the share of all words that the first growth starts from.
BLOCK_WORDS, FIRST_SHARE = 1 << 20, 0.25
# log2 of the bits that mark frequent phrases; the bits by which a phrase's hash turns with each word.
MARK_BITS, TURN = 26, 13
UNKNOWN = "und"
# Marks between pieces become line feeds, and tabs become blanks.
_BREAKS = bytes.maketrans(b".,;:!?\r\x0b\x0c\t", b"\n\n\n\n\n\n\n\n\n ")


def _block(lang: str, texts: list[bytes]) -> tuple[str, list[str], list[int], bytes]:
    """A language, the words of its texts with their counts, and all places in order: 0 for a break, else a word's number."""
    spaced = b"\n".join(texts).lower().translate(_BREAKS).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([spaced], pa.large_binary()), b" ").values.dictionary_encode()
    found, codes = words.dictionary, words.indices.to_numpy()
    counts = np.bincount(codes, minlength=len(found))
    is_word = np.array([w not in (b"", b"\n") for w in found.to_pylist()], bool)
    numbers = np.where(is_word, np.cumsum(is_word), 0).astype("<i4")
    empty = found.index(b"").as_py()
    codes = numbers[codes[codes != empty] if empty >= 0 else codes]
    kept = found.filter(pa.array(is_word)).cast(pa.large_string()).to_pylist()
    return lang, kept, counts[is_word].tolist(), zstandard.compress(codes.tobytes(), 1)


def text_blocks(docs: DataFrame) -> DataFrame:
    """All texts as blocks of one language each, with a hash of every listed word in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, texts in waiting.items():
                row = _block(lang, texts)
                types = [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
                yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names=["lang", "words", "counts", "places"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.setdefault(lang, []).append(text.as_py().encode())
                size += len(waiting[lang][-1])
                if size > 6 * BLOCK_WORDS:
                    yield from flush()
                    waiting, size = {}, 0
        yield from flush()

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)), F.col("text").cast("string")).where("text is not null")
    blocks = stored(texts.mapInArrow(run, "lang string, words array<string>, counts array<long>, places binary"), "blocks")
    return blocks.withColumn("ids", F.transform("words", lambda w: F.xxhash64("lang", w)))


def grown(phrase: Column, word: Column) -> Column:
    """Hash of a phrase with one more word."""
    return F.shiftleft(phrase, TURN).bitwiseOR(F.shiftrightunsigned(phrase, 64 - TURN)).bitwiseXOR(word)


def _grown(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    return ((phrase << np.uint64(TURN)) | (phrase >> np.uint64(64 - TURN))) ^ word


def marks(ids: DataFrame) -> np.ndarray:
    """Bit field of fixed size in which the hashes of the one column of ``ids`` are set."""
    slot = F.col(ids.columns[0]).bitwiseAND(F.lit((1 << MARK_BITS) - 1).cast("long"))
    bits = ids.select(F.shiftright(slot, 6).alias("place"), F.expr("1L").alias("one"), slot.bitwiseAND(F.lit(63).cast("long")).cast("int").alias("bit"))
    found = bits.groupBy("place").agg(F.expr("bit_or(shiftleft(one, bit))").alias("bits")).toArrow()
    field = np.zeros(1 << (MARK_BITS - 6), np.int64)
    field[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return field.view(np.uint64)


def _marked(field: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = ids & np.uint64((1 << MARK_BITS) - 1)
    return (field[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def count_phrases(blocks: DataFrame, length: int, frequent: np.ndarray, frontier: np.ndarray, shorter: np.ndarray) -> DataFrame:
    """Counts of the phrases of ``length`` words that start or end with a frontier word.

    The part before the last word, and that after the first, must be marked in
    ``shorter`` where it has a frontier word at its own end and so was counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, places in zip(batch.column(0), batch.column(1)):
                ids = np.concatenate([[0], ids.values.to_numpy()]).astype(np.int64).view(np.uint64)
                codes = np.frombuffer(zstandard.decompress(places.as_py()), "<i4")
                usable, leads = _marked(frequent, ids), _marked(frontier, ids)
                usable[0] = leads[0] = False
                count = max(0, len(codes) - length + 1)
                alive = leads[codes[:count]] | leads[codes[length - 1 :]]
                for k in range(length):
                    alive &= usable[codes[k : k + count]]
                at = np.flatnonzero(alive)
                words = [ids[codes[at + k]] for k in range(length)]
                prefix, suffix = words[0], words[1]
                for k in range(1, length - 1):
                    prefix, suffix = _grown(prefix, words[k]), _grown(suffix, words[k + 1])
                if length > 2:
                    kept = (_marked(shorter, prefix) | ~leads[codes[at]]) & (_marked(shorter, suffix) | ~leads[codes[at + length - 1]])
                    prefix, suffix, words = prefix[kept], suffix[kept], [w[kept] for w in words]
                whole, first, n = np.unique(_grown(prefix, words[-1]), return_index=True, return_counts=True)
                columns = [pa.array(x[first].view(np.int64)) for x in (prefix, suffix, words[-1])]
                yield pa.record_batch([*columns, pa.array(n)], names=["prefix", "suffix", "word", "n"])

    parts = blocks.select("ids", "places").mapInArrow(run, "prefix long, suffix long, word long, n long")
    return parts.groupBy("prefix", "suffix", "word").agg(F.sum("n").alias("n"))


def grow(blocks: DataFrame, words: DataFrame, most_words: int, least_count: int) -> list[DataFrame]:
    """Frequent phrases by length that start or end with a word of which ``leads`` is true.

    ``lefts`` has the counts of the phrase's beginnings, the shortest first, and
    is null unless it starts with such a word; ``rights`` has those of its ends,
    the longest first, and is null unless it ends with one.
    """
    frequent, frontier = marks(words.select("id")), marks(words.where("leads").select("id"))
    own = F.when(F.col("leads"), F.array("n"))
    level = words.select("lang", "id", "n", F.col("word").alias("phrase"), own.alias("lefts"), own.alias("rights"))
    last_words = words.select(F.col("id").alias("word"), F.col("word").alias("last"))
    levels, shorter = [level], frequent
    for length in range(2, most_words + 1):
        counted = stored(count_phrases(blocks, length, frequent, frontier, shorter).where(F.col("n") >= least_count), "counted")
        before = level.where("lefts is not null").select("lang", F.col("id").alias("prefix"), "phrase", "lefts")
        after = level.where("rights is not null").select(F.col("id").alias("suffix"), F.col("lang").alias("other"), "rights")
        level = (
            counted.join(before, "prefix", "left")
            .join(after, "suffix", "left")
            .where("lefts is not null or rights is not null")
            .join(last_words, "word")
            .select(
                F.coalesce("lang", "other").alias("lang"),
                grown(F.col("prefix"), F.col("word")).alias("id"),
                "n",
                F.concat_ws(" ", "phrase", "last").alias("phrase"),
                F.concat("lefts", F.array("n")).alias("lefts"),
                F.concat(F.array("n"), "rights").alias("rights"),
                "prefix",
                "suffix",
            )
        )
        level = stored(level, "phrases")
        levels.append(level)
        shorter = marks(level.select("id"))
    return levels


def weakest_cut(total: Column) -> Column:
    """Score and place of the lowest-scoring cut of a phrase, the first of equal ones; decimals keep it exact."""
    exact = lambda x: x.cast("decimal(18,0)")

    def cut(k: Column) -> Column:
        parts = exact(F.col("lefts")[k - 1]) * exact(F.col("rights")[k])
        return F.struct(F.call_function("div", exact(F.col("n")) * exact(total * 1000), parts).alias("score"), k.alias("k"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("lefts") - 1), cut))


def strongest(levels: list[DataFrame], languages: DataFrame, first: int) -> DataFrame:
    """The first phrases of each language by score, count and text, of those that start and end with a frontier word.

    A phrase is left out if a longer one that holds it is as frequent; then one
    with a single word more is, too.
    """
    found = []
    for level, longer in zip(levels[1:], [*levels[2:], None]):
        scored = level.where("lefts is not null and rights is not null").select("lang", "id", "phrase", "n", "lefts", "rights")
        if longer is not None:
            held = longer.select(F.col("prefix").alias("id"), "n").union(longer.select("suffix", "n"))
            scored = scored.join(held, ["id", "n"], "left_anti")
        found.append(scored.select("lang", "phrase", "n", "lefts", "rights"))
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    scored = union.join(F.broadcast(languages.select("lang", "total")), "lang").withColumn("cut", weakest_cut(F.col("total")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= first)
        .select(
            "lang",
            F.col("rank").cast("long").alias("rank"),
            "phrase",
            F.col("n").alias("a"),
            F.col("lefts")[F.col("cut.k") - 1].alias("l"),
            F.col("rights")[F.col("cut.k")].alias("r"),
            F.col("total").alias("n"),
            F.col("cut.score").alias("score"),
        )
    )


def first_frontier(words: DataFrame, totals: DataFrame) -> DataFrame:
    """``most``, up to which count words are in the first frontier of their language, and ``top``, its highest count.

    Counts are taken by powers of two, from the rarest words on, up to a fixed share of all words.
    """
    classes = words.groupBy("lang", F.floor(F.log2("n")).alias("class")).agg(F.sum("n").alias("mass"), F.max("n").alias("top"))
    so_far = F.sum("mass").over(Window.partitionBy("lang").orderBy("class"))
    within = F.when(F.col("so_far") <= FIRST_SHARE * F.col("total"), F.col("top"))
    sums = classes.withColumn("so_far", so_far).join(F.broadcast(totals), "lang")
    return sums.groupBy("lang", "total").agg(F.coalesce(F.max(within), F.min("top")).alias("most"), F.max("top").alias("top"))


def find_collocations(docs: DataFrame, first: int = FIRST, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The ``first`` collocations of each language, by falling score.

    Words lie between blanks and tabs, A to Z in lower case; phrases don't cross
    line ends or the marks ``.,;:!?``.  A phrase has 2 to ``most_words`` words
    and at least ``least_count`` occurrences.  ``a``, ``l`` and ``r`` count the
    phrase and the parts of its weakest cut, ``n`` all words of the language,
    and the score is ``1000 a n / (l r)``, rounded down.  Documents without a
    language share ``und``; null and empty texts have no words.
    """
    blocks = text_blocks(docs)
    each = F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)
    totals = blocks.groupBy("lang").agg(F.sum(each).alias("total"))
    listed = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("entry"))
    words = listed.groupBy("lang", F.col("entry.words").alias("word")).agg(F.sum("entry.counts").alias("n")).where(F.col("n") >= least_count)
    words = stored(words.withColumn("id", F.xxhash64("lang", "word")), "words")
    open_ = stored(first_frontier(words, totals), "frontier")
    results = None
    while results is None or not open_.isEmpty():
        here = blocks.join(F.broadcast(open_.select("lang")), "lang", "left_semi")
        known = words.join(F.broadcast(open_), "lang").withColumn("leads", F.col("n") <= F.col("most")).select("lang", "word", "n", "id", "leads")
        ranked = stored(strongest(grow(here, known, most_words, least_count), open_, first), "collocations")
        last = ranked.groupBy("lang").agg(F.max("rank").alias("found"), F.min("score").alias("score"))
        last = open_.join(F.broadcast(last), "lang", "left").withColumn("reach", F.when(F.col("found") >= first, F.col("score")))
        bound = F.floor(F.col("total") * 1000 / (F.col("most") + 1))
        settled = (F.col("most") >= F.col("top")) | F.coalesce(F.col("reach") > bound, F.lit(False))
        last = stored(last.withColumn("settled", settled), "reached")
        done = ranked.join(F.broadcast(last.where("settled").select("lang")), "lang", "left_semi")
        results = done if results is None else results.unionByName(done)
        wider = F.when(F.col("reach") > 0, F.least("top", F.ceil(F.col("total") * 1000 / F.col("reach")))).otherwise(F.col("top"))
        open_ = last.where("not settled").select("lang", "total", wider.alias("most"), "top")
    return results
