"""Finds training documents that hold test items of a benchmark.

The test items form an inverted index with BM25 weights.  Its terms are pairs of
neighbouring words, as single words of an item occur all over a large corpus.
Every passage of every document is a query against it.  Block-max WAND returns all
items that reach the threshold and skips the others by upper bounds, so no item
above it is missed.  Its first step, the sum of the upper bounds of a passage's
terms, is taken for all passages of a text at once; it looks at no item, so its
time hardly grows with the benchmark.  An item counts as leaked if the passage also holds most
of the word sequences of its question and of its answer.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.llm.filtering import keep_rows
from stationrank.llm.storage import stored

# Items whose index is sent to the executors at once; more are searched block by block.
ITEMS_PER_INDEX = 50_000
# An item is retrieved if a passage reaches this share of the item's score for itself.
THRESHOLD = 0.4
# Words of a compared sequence, and the shares of the question's and the answer's that must occur.
SEQUENCE, QUESTION_SHARE, ANSWER_SHARE = 3, 0.7, 0.5
K1, B = 1.2, 0.75
BLOCK = 64
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def question_length(text: str) -> int:
    """Words of an item before its last sentence, which counts as the answer; one sentence is cut after two thirds."""
    head, _, tail = text.strip().rstrip(".?!\n ").rpartition(". ")
    return len(words(head)) if words(head) and words(tail) else -(-2 * len(words(text)) // 3)


def _sequences(found: list[str], length: int = SEQUENCE) -> list[tuple[str, ...]]:
    return [tuple(found[i : i + length]) for i in range(max(1, len(found) - length + 1))]


def _parts(text: str) -> tuple[set[tuple[str, ...]], set[tuple[str, ...]]]:
    """Word sequences that lie in an item's question, and those that reach into its answer."""
    sequences = _sequences(words(text))
    cut = max(1, question_length(text) - SEQUENCE + 1)
    return set(sequences[:cut]), set(sequences[cut:])


def overlap(part: set[tuple[str, ...]], passage: set[tuple[str, ...]]) -> float:
    """Share of the part's word sequences that the passage has; an empty part is always there."""
    return len(part & passage) / len(part) if part else 1.0


def terms_of(text: str | None) -> list[str]:
    """Pairs of neighbouring words; a text of one word has that word as its term."""
    found = words(text)
    return [f"{a} {b}" for a, b in itertools.pairwise(found)] if len(found) > 1 else found


@dataclass(frozen=True)
class ItemStatistics:
    """Figures over all items, which keep weights the same however the items are split."""

    items: int
    mean_length: float
    holders: dict[str, int]

    @classmethod
    def of(cls, texts: list[str]) -> ItemStatistics:
        found = [t for t in map(terms_of, texts) if t]
        return cls(len(found), sum(map(len, found)) / max(1, len(found)), Counter(t for terms in found for t in set(terms)))


class ItemIndex:
    """Inverted index of test items; weights are shares of an item's score for itself."""

    def __init__(self, items: list[tuple[int, str]], figures: ItemStatistics | None = None):
        items = [(i, t) for i, t in items if words(t)]
        figures = figures or ItemStatistics.of([t for _, t in items])
        self.ids = [i for i, _ in items]
        self.parts = [_parts(t) for _, t in items]
        sizes = [len(words(t)) for _, t in items]
        # Items shorter than a sequence are compared with sequences of their own length.
        self.lengths = {min(SEQUENCE, n) for n in sizes}
        self.longest = max(sizes, default=1)
        postings: dict[str, list[tuple[int, float]]] = {}
        for number, (_, text) in enumerate(items):
            bag = Counter(terms_of(text))
            norm = K1 * (1 - B + B * sum(bag.values()) / figures.mean_length)
            weights = {t: _rarity(figures, t) * n * (K1 + 1) / (n + norm) for t, n in bag.items()}
            own = sum(weights.values())
            for term, weight in weights.items():
                postings.setdefault(term, []).append((number, weight / own))
        self.vocabulary = {w: n + 1 for n, w in enumerate(sorted({w for t in postings for w in t.split(" ")}))}
        keys = {t: self._key(*t.split(" ")) for t in postings}
        ordered = sorted(postings, key=keys.__getitem__)
        self.terms = np.array([keys[t] for t in ordered], np.int64)
        self.has_single_words = any(" " not in t for t in ordered)
        self.postings = [([], [], [])] + [
            ([n for n, _ in p], [w for _, w in p], [max(w for _, w in p[i : i + BLOCK]) for i in range(0, len(p), BLOCK)]) for p in map(postings.__getitem__, ordered)
        ]
        self.upper = np.array([0.0] + [max(p[2]) for p in self.postings[1:]])

    def _key(self, first: str, second: str = "") -> int:
        """Number of a pair, made of those of its words; a single word stands before a 0."""
        return self.vocabulary[first] * (len(self.vocabulary) + 1) + self.vocabulary.get(second, 0)

    def find_terms(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places and numbers of the index's terms in a text's words, by place."""
        ids = np.fromiter(map(self.vocabulary.get, found, itertools.repeat(0)), np.int64, len(found))
        places = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        keys = ids[places] * (len(self.vocabulary) + 1) + ids[places + 1]
        if self.has_single_words:
            single = np.flatnonzero(ids)
            places, keys = np.concatenate([places, single]), np.concatenate([keys, ids[single] * (len(self.vocabulary) + 1)])
        at = np.minimum(np.searchsorted(self.terms, keys), len(self.terms) - 1)
        known = self.terms[at] == keys
        places, at = places[known], at[known]
        order = np.argsort(places, kind="stable")
        return places[order], at[order] + 1

    def promising(self, places: np.ndarray, terms: np.ndarray, threshold: float) -> list[tuple[int, set[int]]]:
        """First word and terms of every passage whose terms' upper bounds reach ``threshold`` together.

        Passages are two steps long and a step apart; a step is as long as the
        longest item, so each item lies whole within a passage.
        """
        if not len(places):
            return []
        steps, numbers = np.divmod(np.unique(places // self.longest * len(self.postings) + terms), len(self.postings))
        bounds = np.bincount(steps, self.upper[numbers])
        bounds[:-1] += bounds[1:]
        starts = np.flatnonzero(bounds >= threshold - 1e-9)
        ends = np.searchsorted(steps, starts + 2)
        return [(s * self.longest, set(numbers[a:b].tolist())) for s, a, b in zip(starts.tolist(), np.searchsorted(steps, starts).tolist(), ends.tolist())]

    def above(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose summed weights over ``terms`` reach ``threshold``, by block-max WAND."""
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]
        found = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for k, (_, _, term) in enumerate(cursors):
                bound += self.upper[term]
                if bound >= threshold - 1e-9:
                    pivot = k
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            behind = cursors[: pivot + 1]
            blocks = [bisect.bisect_left(self.postings[t][0], item, at) // BLOCK for _, at, t in behind]
            bounds = [self.postings[t][2][b] if b < len(self.postings[t][2]) else 0.0 for (_, _, t), b in zip(behind, blocks)]
            if sum(bounds) < threshold - 1e-9:
                ends = [self.postings[t][0][min((b + 1) * BLOCK, len(self.postings[t][0])) - 1] + 1 for (_, _, t), b in zip(behind, blocks)]
                after = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else math.inf
                target = max(item + 1, min(*ends, after) if len(ends) > 1 or after < math.inf else ends[0])
            else:
                total = 0.0
                for _, at, term in behind:
                    at = bisect.bisect_left(self.postings[term][0], item, at)
                    if at < len(self.postings[term][0]) and self.postings[term][0][at] == item:
                        total += self.postings[term][1][at]
                if total >= threshold - 1e-9:
                    found.append((item, total))
                target = item + 1
            for cursor in behind:
                numbers = self.postings[cursor[2]][0]
                cursor[1] = bisect.bisect_left(numbers, target, cursor[1])
                cursor[0] = numbers[cursor[1]] if cursor[1] < len(numbers) else math.inf
            cursors = [c for c in cursors if c[0] != math.inf]
        return found


def _rarity(figures: ItemStatistics, term: str) -> float:
    return math.log(1 + (figures.items - figures.holders[term] + 0.5) / (figures.holders[term] + 0.5))


def leaked_items(texts: list[str | None], index: ItemIndex, threshold: float = THRESHOLD) -> Iterator[tuple[int, int, tuple[float, float, float]]]:
    """Number of the text, id of the item, best score and overlaps for each item that some passage of a text holds."""
    for number, text in enumerate(texts if index.ids else []):
        found = words(text)
        leaks: dict[int, tuple[float, float, float]] = {}
        for start, terms in index.promising(*index.find_terms(found), threshold):
            retrieved = index.above(terms, threshold)
            passage = {s for n in index.lengths for s in _sequences(found[start : start + 2 * index.longest], n)} if retrieved else set()
            for item, score in retrieved:
                question, answer = (overlap(part, passage) for part in index.parts[item])
                if question >= QUESTION_SHARE and answer >= ANSWER_SHARE:
                    leaks[item] = max(leaks.get(item, (0.0, 0.0, 0.0)), (min(1.0, score), question, answer))
        yield from ((number, index.ids[item], figures) for item, figures in leaks.items())


def _with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [terms_of(t) for t in batch.column(1).to_pylist()]
        yield pa.record_batch([*batch.columns, pa.array(found, pa.list_(pa.string()))], names=["item_id", "text", "terms"])


def item_indexes(benchmark: DataFrame, most: int = ITEMS_PER_INDEX) -> Iterator[ItemIndex]:
    """Indexes that together hold every item with a word, each of about ``most`` items, one at a time.

    Spark counts in how many items each term occurs, over all items.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    items = stored(items.mapInArrow(_with_terms, "item_id long, text string, terms array<string>").where(F.size("terms") > 0), "benchmark-items")
    total, mean = items.agg(F.count(F.lit(1)), F.avg(F.size("terms"))).first()
    holders = items.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    blocks = max(1, -(-total // most))
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        counts = holders.join(block.select(F.explode("terms").alias("term")), "term", "left_semi").collect()
        rows = [(r["item_id"] if r["item_id"] is not None else -1, r["text"]) for r in block.select("item_id", "text").collect()]
        yield ItemIndex(sorted(rows), ItemStatistics(total, mean or 1.0, {r["term"]: r["n"] for r in counts}))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """A row for each document and test item that it holds: ``doc_id``, ``item_id``, ``score`` and both overlaps.

    Items without a word are left out, and a null text holds none.  Repeated
    documents have their rows each; a repeated item is found under each of its
    ids, and one without an id under -1.
    """

    def search(index: ItemIndex, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [(ids[n], item, *figures) for n, item, figures in leaked_items(batch.column(1).to_pylist(), index, threshold)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3)], names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = [stored(texts.mapInArrow(functools.partial(search, index), FOUND), "benchmark-leaks") for index in item_indexes(benchmark)]
    return functools.reduce(DataFrame.unionByName, found)


def keep_unleaked(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no test item."""

    def free(index: ItemIndex, texts: list[str | None]) -> list[bool]:
        leaking = {n for n, _, _ in leaked_items(texts, index, threshold)}
        return [n not in leaking for n in range(len(texts))]

    for index in item_indexes(benchmark):
        docs = keep_rows(docs, functools.partial(free, index))
    return docs
