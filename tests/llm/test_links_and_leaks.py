"""The Jaccard join, components and benchmark leaks against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from stationrank.llm import decontamination, jaccard_join
from stationrank.llm.components import components
from tests.llm.rows import ODD, documents, prose


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(40, 50)] + [(60, 61), (61, 62), (62, 60), (60, 60), (61, 60)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable({n for link in links for n in link}, links)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_join_finds_the_groups_of_brute_force(spark, width, percent):
    rng, texts = random.Random(width), list(ODD)
    for seed in range(6):
        words = prose(seed, 150).split()
        for _ in range(9):  # near copies on both sides of the limit, which link in chains
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 2, 4])):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
    texts += [f"{prose(99, 12)} {prose(i, 20)}" for i in range(100, 130)]  # a passage that many share
    sets = [set(jaccard_join.shingles(t, width).tolist()) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = jaccard_join.link_documents(documents(spark, texts), width, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(range(len(texts)), links)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}


def test_first_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, ["a b c d e f", "A B  C d e f", None, "", "other words here"])
    kept = jaccard_join.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert jaccard_join.keep_first(docs.limit(0)).count() == 0


def test_pruned_search_returns_what_full_scoring_returns():
    index = decontamination.ItemIndex([(i, prose(i, 5 + i % 40, "abcd")) for i in range(300)])
    rng = random.Random(1)
    for _ in range(200):
        terms, threshold = set(rng.sample(range(1, len(index.terms) + 1), rng.choice([3, 30, 300]))), rng.choice([0.05, 0.2, 0.5])
        full = Counter()
        for term in terms:
            for item, weight in zip(*index.postings[term][:2]):
                full[item] += weight
        assert {i for i, s in full.items() if s >= threshold} == {i for i, _ in index.above(terms, threshold)}


def test_leaks_are_found_wherever_they_stand(spark):
    items = [f"{prose(i, 8 + 3 * i).capitalize()}. {prose(50 + i, 1 + i % 3)}." for i in range(12)]
    texts = [f"{prose(200 + i, 37 * i)}\n{items[i].upper()} {prose(300 + i, 11 * i)}" for i in range(12)]
    clean = [prose(400 + i, 300) for i in range(10)] + [items[11][: len(items[11]) // 3]]
    docs = documents(spark, texts + clean + ODD)
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(99, None), (98, ""), (97, "?!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(12)}
    kept = decontamination.keep_unleaked(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(clean + ODD)
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_items_of_one_or_two_words_are_found():
    index = decontamination.ItemIndex([(1, "Quagga"), (2, "blue whale"), (3, "one item of several more words")])
    texts = ["here a quagga stands by the river", "the blue whale swims", "a whale that is blue", "one item of several more words"]
    assert {(n, item) for n, item, _ in decontamination.leaked_items(texts, index)} == {(0, 1), (1, 2), (3, 3)}


def test_search_equals_scoring_every_item_in_every_passage():
    items = [(i, prose(i, 1 + i % 9, "abc")) for i in range(60)]
    index = decontamination.ItemIndex(items)
    texts = [f"{prose(900 + i, 30, 'abc')} {items[i][1]} {prose(700 + i, i, 'abc')}" for i in range(40)] + ["", None, "a"]
    expected = set()
    for n, text in enumerate(texts):
        found = decontamination.words(text)
        for start in range(0, len(found), index.longest):
            passage = found[start : start + 2 * index.longest]
            terms = set(passage) | {" ".join(p) for p in itertools.pairwise(found[start : start + 2 * index.longest + 1])}
            sequences = {tuple(passage[i : i + k]) for k in (1, 2, 3) for i in range(len(passage) - k + 1)}
            for number, (item, wording) in enumerate(items):
                held = {t for t in decontamination.terms_of(wording) if t in terms}
                score = sum(w for t in held for i, w in zip(*index.postings[np.searchsorted(index.terms, index._key(*t.split(" "))) + 1][:2]) if i == number)
                question, answer = (decontamination.overlap(p, sequences) for p in decontamination._parts(wording))
                if score >= decontamination.THRESHOLD and question >= decontamination.QUESTION_SHARE and answer >= decontamination.ANSWER_SHARE:
                    expected.add((n, item))
    assert {(n, item) for n, item, _ in decontamination.leaked_items(texts, index)} == expected and len(expected) > 40


def test_splitting_the_items_changes_no_score(spark):
    items = [prose(i, 6 + i % 20) for i in range(30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(100 + i, 20)} {t.rsplit(maxsplit=1)[0]} {prose(200 + i, 9)}" for i, t in enumerate(items)]  # without the last word
    whole, split = ({(n, i): f for index in decontamination.item_indexes(benchmark, most) for n, i, f in decontamination.leaked_items(texts, index)} for most in (1000, 7))
    assert whole.keys() == split.keys() == {(i, i) for i in range(30)}
    assert all(whole[k] == pytest.approx(split[k]) for k in whole)
