"""Packs tokenized documents into as few fixed-length training sequences as it can.

The plan is made from the number of pieces of each length alone, so its cost
depends on the sequence length and not on the corpus:

1. Large lengths are put in order and cut into groups of equal cardinality;
   each counts as the largest length of its group (linear grouping).
2. With those few sizes, the cheapest mix of configurations, that is of
   multisets of sizes that fit one sequence, is found by a linear programme
   whose columns are generated by a knapsack.
3. The real pieces take the places of the rounded ones, which leaves room.
4. Small pieces, and the few large ones that rounding down the mix leaves over,
   go where they fit best, the largest first.

Spark then numbers the pieces of each length and looks up each one's place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.llm.ordering import numbered
from stationrank.llm.storage import stored
from stationrank.llm.token_ids import text_encoder

CAPACITY = 2048
# Lengths above capacity / SMALL_SHARE are large.
SMALL_SHARE = 3
GROUPS = 320
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document with its end id; only the first may be shorter.

    A null text counts as empty and has one piece, the end id.  Repeated rows
    are separate documents.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                size = len(ids) // 4
                stop = (size - 1) % capacity + 1
                start = number = 0
                while start < size:
                    rows.append((doc_id, number, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, number = stop, stop + capacity, number + 1
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


@dataclass
class Sequences:
    """``count`` sequences that all hold pieces of the same lengths."""

    count: int
    free: int
    lengths: tuple[int, ...] = field(default=())


def cheapest_mix(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations of ``sizes`` and how often to use each, none more often than ``demand`` allows."""
    w, d = np.array(sizes), np.array(demand, float)
    basis = np.diag((capacity // w).astype(float))
    for _ in range(40 * len(w)):
        price = np.linalg.solve(basis.T, np.ones(len(w)))
        column, worth = _best_configuration(w, price, capacity)
        if worth <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(basis, d), np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratios))] = column
    amounts = np.floor(np.maximum(np.linalg.solve(basis, d), 0) + 1e-6).astype(int)
    mix, left = [], np.array(demand)
    for column, amount in zip(basis.T.round().astype(int), amounts.tolist()):
        used = column > 0
        amount = min(amount, int((left[used] // column[used]).min()))
        if amount:
            mix.append((column, amount))
            left -= column * amount
    return mix


def _best_configuration(w: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The configuration of the highest total price that fits, by an unbounded knapsack."""
    best, taken = np.zeros(capacity + 1), []
    for size, worth in zip(w.tolist(), price.tolist()):
        count = np.zeros(capacity + 1, int)
        if worth > 0:
            before = best.copy()
            for k in range(1, capacity // size + 1):
                tried = before[: capacity + 1 - k * size] + k * worth
                better = tried > best[k * size :] + 1e-12
                best[k * size :][better] = tried[better]
                count[k * size :][better] = k
        taken.append(count)
    column, room = np.zeros(len(w)), capacity
    for i in range(len(w) - 1, -1, -1):
        column[i] = taken[i][room]
        room -= int(taken[i][room]) * int(w[i])
    return column, float(best[capacity])


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Sequences]:
    """Kinds of sequences that hold ``counts[length]`` pieces of each length exactly once."""
    large = sorted((n for n in counts if n * SMALL_SHARE > capacity), reverse=True)
    left = {n: c for n, c in counts.items() if c and n * SMALL_SHARE <= capacity}
    kinds: list[Sequences] = []
    total, seen = sum(counts[n] for n in large), 0
    members: dict[int, list[list[int]]] = defaultdict(list)
    rounded, group = 0, -1
    for n in large:
        count = counts[n]
        while count:
            at = seen * groups // total
            if at != group:
                group, rounded = at, n
            take = min(count, -(-(at + 1) * total // groups) - seen)
            members[rounded].append([n, take])
            seen, count = seen + take, count - take
    sizes = list(members)
    if sizes:
        for column, amount in cheapest_mix(sizes, [sum(c for _, c in members[s]) for s in sizes], capacity):
            kinds += _substitute([s for s, k in zip(sizes, column) for _ in range(k)], amount, members, capacity)
    for runs in members.values():
        for n, count in runs:
            if count:
                left[n] = left.get(n, 0) + count
    return _best_fit(kinds, left, capacity)


def _substitute(slots: list[int], amount: int, members: dict[int, list[list[int]]], capacity: int) -> list[Sequences]:
    """Real pieces, the largest of each group first, in ``amount`` sequences of one configuration."""
    runs = []
    for size in slots:
        needed, run = amount, []
        while needed:
            n, count = members[size][0]
            take = min(needed, count)
            run.append([n, take])
            needed -= take
            members[size][0][1] -= take
            if take == count:
                members[size].pop(0)
        runs.append(run)
    kinds = []
    while amount:
        step = min(run[0][1] for run in runs)
        lengths = tuple(run[0][0] for run in runs)
        kinds.append(Sequences(step, capacity - sum(lengths), lengths))
        amount -= step
        for run in runs:
            run[0][1] -= step
            if not run[0][1]:
                run.pop(0)
    return kinds


def _best_fit(kinds: list[Sequences], left: dict[int, int], capacity: int) -> list[Sequences]:
    """Puts the rest, largest first, where the least room stays free; sequences of one kind move together."""
    by_room: dict[int, list[Sequences]] = defaultdict(list)
    for kind in kinds:
        by_room[kind.free].append(kind)
    for n in sorted(left, reverse=True):
        count, room = left[n], n
        while count:
            while room <= capacity and not by_room.get(room):
                room += 1
            kind = by_room[room].pop() if room <= capacity else Sequences(count, capacity)
            each = min(kind.free // n, count)
            used = min(kind.count, count // each)
            if kind.count > used and kind.lengths:
                by_room[kind.free].append(Sequences(kind.count - used, kind.free, kind.lengths))
            by_room[kind.free - each * n].append(Sequences(used, kind.free - each * n, kind.lengths + (n,) * each))
            count -= used * each
            room = n
    return [kind for same in by_room.values() for kind in same]


def pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` is read three times and so should be stored.  Places in a
    sequence follow each other without gaps.  Pieces of one length are
    interchangeable; which takes which place follows their ids.
    """
    counts = {int(r["length"]): int(r["n"]) for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs, used, first = [], defaultdict(int), 0
    for kind in plan_sequences(counts, capacity, groups):
        offset = 0
        for n in kind.lengths:
            runs.append((n, used[n], first - used[n], offset))
            used[n] += kind.count
            offset += n
        first += kind.count
    runs.sort()
    table = np.array(runs, np.int64).reshape(-1, 4)
    width = max([1, *counts.values()]) + 1
    starts = table[:, 0] * width + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, length.to_numpy() * width + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": table[run, 2] + number.to_numpy(), "offset": table[run, 3]})

    return (
        numbered(pieces, "length", ["doc_id", "piece"], "_number", sum(counts.values()))
        .withColumn("_place", place("length", "_number"))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their places; see ``token_pieces`` and ``pack``."""
    return pack(stored(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)
