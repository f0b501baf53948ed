"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from stationrank.llm.collocations import find_collocations
from tests.llm.rows import ODD, documents


def by_hand(texts, langs, first, most_words, least_count):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs):
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, most_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if a >= least_count and len(p) > 1}
        within = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        rows = []
        for p, a in frequent.items():
            if any(within(p, q) and frequent[q] >= a for q in frequent):
                continue
            score, k = min((1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:first], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize(("first", "most_words", "least_count"), [(2000, 5, 4), (7, 5, 3), (3, 3, 6), (1, 2, 2)])
def test_same_as_counting_every_phrase(spark, first, most_words, least_count):
    rng, texts, langs = random.Random(first), list(ODD), [None] * len(ODD)
    common, rare = "the of and to a in".split(), [f"w{i}" for i in range(25)]
    fixed = ["New York city", "w1 w2 w3 w4 w5 w6", "é è", "again again again again", "of the w9"]
    for i in range(160):
        parts = rng.choices(common, k=9) + rng.choices(rare, k=6) + rng.choices(fixed, k=3)
        rng.shuffle(parts)
        texts.append("".join(p + rng.choice(["  ", " ", " ", "\t", ", ", ".", "\r\n"]) for p in parts))
        langs.append(rng.choice(["en", "fr", "", None]))
    found = find_collocations(documents(spark, texts, langs), first, most_words, least_count).collect()
    assert sorted(map(tuple, found)) == sorted(by_hand(texts, langs, first, most_words, least_count))


def test_tables_without_phrases(spark):
    assert find_collocations(documents(spark, [None, "", " , ", "one two"])).isEmpty()
    assert find_collocations(documents(spark, ["x"]).where("false")).isEmpty()
