"""Near copies by min-hash signatures against comparing all sets."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from stationrank.llm import bayes_minhash
from stationrank.llm.jaccard_join import shingles
from tests.llm.rows import DOCS, ODD, documents, prose


def expected_groups(texts, width, percent):
    sets = [set(shingles(t, width).tolist()) for t in texts]
    first = list(range(len(sets)))
    pairs = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in pairs:
            first[a] = first[b] = min(first[a], first[b])
    return {(i, len(s), first[i], first[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(4, 80), (1, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    rng, texts = random.Random(width), list(ODD)
    for seed in range(5):
        words = prose(seed, 120).split()
        for _ in range(9):  # near copies on both sides of the limit, which link in chains
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 2, 5])):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
    texts += [f"{prose(99, 40)} {prose(i, 20)}" for i in range(100, 120)]  # a passage that many share
    found = bayes_minhash.group_near_copies(documents(spark, texts), width, percent).collect()
    assert {tuple(r) for r in found} == expected_groups(texts, width, percent) and len(found) == len(texts)


def test_rows_without_or_with_the_same_id(spark):
    one, other = prose(1, 60), prose(2, 60)
    rows = [(None, one), (7, one), (7, other), (3, other + " more"), (None, prose(3, 60)), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", None, None, "d", 1, "s", "l") for i, t in rows], DOCS)
    found = sorted(map(tuple, bayes_minhash.group_near_copies(docs, 4, 80).collect()), key=str)
    assert found == sorted(
        [(None, 57, 7, None), (7, 57, 7, True), (7, 57, 3, False), (3, 58, 3, True), (None, 57, None, None), (5, 0, 5, True)], key=str
    )
    assert bayes_minhash.group_near_copies(docs.where("false")).isEmpty()


def test_batches_keep_similar_pairs_and_drop_others():
    rng, needed = np.random.default_rng(3), bayes_minhash.least_matches(80)
    ends = np.arange(1, len(needed) + 1) * bayes_minhash.BATCH
    kept = lambda likeness: (np.cumsum(rng.random((20_000, ends[-1])) < likeness, 1)[:, ends - 1] >= needed).all(1).mean()
    assert kept(0.8) > 0.9995 and kept(0.4) < 0.001 and (np.diff(needed) > 0).all()
