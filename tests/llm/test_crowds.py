"""Crowded places: no similar pair is lost, and pairs that differ too much cost no row."""

from __future__ import annotations

import itertools
import random

import pytest

from stationrank.llm import bayes_minhash, crowds, jaccard_join
from stationrank.llm.jaccard_join import shingles
from tests.llm.rows import documents, prose


def edited(count: int, edits: tuple[int, int]) -> list[str]:
    """Copies of one made-up text, each with some words replaced."""
    rng, base, texts = random.Random(5), prose(1, 160).split(), []
    for _ in range(count):
        words = list(base)
        for place in rng.sample(range(len(words)), rng.randint(*edits)):
            words[place] = f"edit{rng.random()}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("piece", [4096, 7])
def test_pairs_of_a_place_hold_all_similar_ones(spark, monkeypatch, piece):
    monkeypatch.setattr(crowds, "PIECE", piece)
    texts = edited(30, (1, 6))
    members = spark.createDataFrame([(p, 30, i, i // 2) for p in (1, 2) for i in range(30)], "place long, texts long, node long, component long")
    sides = crowds.outlines(spark.createDataFrame(list(enumerate(texts)), "node long, text string"), shingles, 4)
    found = crowds.crowd_pairs(members, sides, 80).collect()
    sets = [set(shingles(t, 4).tolist()) for t in texts]
    similar = {(a, b) for a, b in itertools.combinations(range(30), 2) if a // 2 != b // 2 and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    pairs = {tuple(r) for r in found}
    assert similar <= pairs and len(found) == len(pairs) and 0 < len(similar) and len(pairs) < 1.2 * len(similar) + 5


@pytest.mark.parametrize(("module", "step", "group"), [(bayes_minhash, "linked", "group_near_copies"), (jaccard_join, "verified", "link_documents")])
def test_texts_just_below_the_limit_are_not_compared_pair_by_pair(spark, monkeypatch, module, step, group):
    compared, compare = [], getattr(module, step)

    def counted(pairs, *others):
        compared.append(pairs.count())
        return compare(pairs, *others)

    monkeypatch.setattr(module, step, counted)
    found = getattr(module, group)(documents(spark, edited(80, (5, 5))), 4, 80).collect()
    assert len(found) == 80 and len({r.component_id for r in found}) > 60
    assert sum(compared) < 10 * 80
