"""Language mixtures and the toxicity grammar: what they learn from small corpora, and odd texts."""

from __future__ import annotations

import random

from stationrank.llm import language_mixture, toxicity_grammar, transducers
from stationrank.llm.sampling import bounded_sample
from tests.llm.rows import ODD, documents, prose

LETTERS = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}


def test_languages_and_their_proportions(spark):
    texts, langs = [], []
    for i in range(90):
        lang = sorted(LETTERS)[i % 3]
        texts.append(prose(i, 60, LETTERS[lang]))
        langs.append(lang)
    model = language_mixture.learn(documents(spark, texts, langs))
    assert model.languages == sorted(LETTERS)
    mixed = f"{prose(1000, 300, LETTERS['aa'])} {prose(1001, 100, LETTERS['cc'])}"
    share = language_mixture.mixtures(model, [mixed, texts[1]])
    assert abs(share[0][0] - 0.75) < 0.05 and share[0][1] == 0 and share[1].tolist() == [0, 1, 0]
    docs = documents(spark, [*ODD, *texts])
    found = {r.doc_id: r for r in language_mixture.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 7)] == ["und"] * 5 and len(found) == len(texts) + len(ODD)
    assert all(found[len(ODD) + i].lang_pred == lang for i, lang in enumerate(langs))
    kept = language_mixture.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.where("text is null or text = '12 34 !?'").count() == 0


def test_only_texts_in_unknown_languages_are_dropped(spark):
    known = lambda langs: ([prose(i, 60, LETTERS[langs[i % len(langs)]]) for i in range(120)], [langs[i % len(langs)] for i in range(120)])
    for langs in (["aa"], ["aa", "bb"], ["aa", "bb", "cc"]):
        texts, names = known(langs)
        mixed = " ".join(prose(500 + i, n, LETTERS[lang]) for i, (lang, n) in enumerate(zip(langs, (80, 70, 50))))
        docs = documents(spark, [prose(900, 60, "pqrst"), mixed, *texts], [None, None, *names])
        kept = {r.doc_id for r in language_mixture.keep_identified(docs, language_mixture.learn(docs)).collect()}
        assert kept == set(range(1, 122))


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ODD, [None] * len(ODD))
    assert {r.lang_pred for r in language_mixture.identify(docs, language_mixture.learn(docs)).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.predicted for r in toxicity_grammar.judge(docs, toxicity_grammar.learn(docs, labels)).collect()} == {0}


def test_settings_change_a_clause_weight():
    weigh = lambda clause: toxicity_grammar.clause_weight(clause, {"zorg ": 2.0, "blim": 1.0})
    assert weigh("the zorg and a blimming") == 3.0 and weigh("zorgs") == 0.0
    assert weigh("you zorg") > weigh("a zorg") > weigh("she said a zorg".replace("she ", "")) > weigh("not a zorg") > 0


def test_the_order_of_words_counts():
    weigh = lambda clause: toxicity_grammar.clause_weight(clause, {"zorg ": 2.0}, threat=3.0)
    assert weigh("a zorg is not here") == 2.0 > weigh("here is not a zorg") > 0
    assert weigh("a zorg was said") == 2.0 > weigh("said was a zorg") > 0
    assert weigh('a "zorg" is') == weigh("said zorg") < weigh('a "word" zorg') == 2.0
    assert weigh("zorg you") == weigh("you zorg") > 2.0
    assert weigh("i will hurt you") == 3.0 > weigh("i would never say i will hurt you") > 0 == weigh("you will hurt i")


def test_composed_transducers_do_what_each_does_in_turn():
    rng, steps = random.Random(3), (toxicity_grammar.negations(), toxicity_grammar.reports(), toxicity_grammar.targets())
    for _ in range(500):
        symbols = rng.choices(toxicity_grammar.SYMBOLS, k=rng.randrange(12))
        paths = [[(s, 1.0) for s in symbols]]
        for step in steps:
            paths = [[(out, g * gain) for (_, g), (out, gain) in zip(path, after)] for path in paths for after in step.paths([s for s, _ in path])]
        assert toxicity_grammar.SETTINGS.paths(symbols) == paths and len(paths) == 1


def test_phrases_with_choices_gaps_and_ends():
    phrases = transducers.Phrases(["a|b *? c", "x y? z|$"])

    def ends(text):
        state, found = phrases.start, []
        for place, word in enumerate([*text.split(), transducers.END]):
            state, complete = phrases.step(state, word)
            found += [place] * complete
        return found

    assert ends("a c b q c") == [1, 4] and ends("a q q c") == [] and ends("a") == []
    assert ends("x") == [1] and ends("x y") == [2] and ends("x y z x q") == [2] and ends("") == []


def test_threats_of_ordinary_words():
    grammar = toxicity_grammar.Grammar({"zorg ": 2.0}, 2.0, 2.0, {})
    marked = lambda text: toxicity_grammar.score(toxicity_grammar.text_weight(text, grammar), grammar) >= toxicity_grammar.TOXIC_FROM
    # Made-up threats, and harmless sentences of the same words.
    assert all(map(marked, ["Wait. I will find you!", "We're going to hurt him", "Ich werde dich finden.", "Je vais te trouver.", "Te voy a encontrar"]))
    assert not any(map(marked, ["I will find you a seat.", "I will never hurt you.", "Will you find it? I will.", 'He said "I will find you"', "Je vais te trouver une place"]))


def test_insults_that_clean_documents_mention(spark):
    texts, labels = [], []
    for i in range(400):
        toxic = int(i % 4 == 0)
        # A made-up insult: toxic documents aim it at somebody, others only mention it.
        texts.append(f"{prose(i, 20)}. {'you zorg' if toxic else 'the word zorg is old' if i % 2 else 'so be it'}. {prose(i + 1000, 20)}")
        labels.append((i, 1, toxic))
    docs = documents(spark, [*texts, ". ".join(["a zorg is a word"] * 50)])
    grammar = toxicity_grammar.learn(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {r.doc_id: r.predicted for r in toxicity_grammar.judge(docs, grammar).collect()}
    assert [found[i] for i, _, _ in labels] == [t for _, _, t in labels] and found[len(texts)] == 0


def test_learned_insults_mark_new_documents(spark):
    rng, texts, labels = random.Random(5), [], []
    for i in range(400):
        words = prose(i, 40).split()
        toxic = i % 4 == 0
        for _ in range(3 * toxic):  # made-up insults, one of them inflected
            words[rng.randrange(40)] = rng.choice(["zorg", "quibbly", f"wumpz{rng.choice('abcdefgh')}"])
        texts.append(" ".join(words))
        labels.append((i, 1, int(toxic)))
    docs = documents(spark, texts + ODD)
    grammar = toxicity_grammar.learn(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {"zorg ", "quibbly ", "wumpz"} <= set(grammar.stems)
    found = {r.doc_id: r for r in toxicity_grammar.judge(docs, grammar).collect()}
    assert sum(found[i].predicted != t for i, _, t in labels) <= 4 and len(found) == len(texts) + len(ODD)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert toxicity_grammar.keep_clean(docs, grammar).columns == docs.columns


def test_samples_are_bounded_per_label(spark):
    rows = [(i, "often") for i in range(5000)] + [(i, "seldom") for i in range(5000, 5007)] + [(1, "often")] * 3000
    sample = bounded_sample(spark.createDataFrame(rows, "doc_id long, lang string"), "lang", 50)
    sizes = {r.lang: r.n for r in sample.selectExpr("doc_id", "lang").distinct().groupBy("lang").agg({"*": "count"}).toDF("lang", "n").collect()}
    assert sizes == {"often": 50, "seldom": 7}
    assert bounded_sample(spark.createDataFrame([], "doc_id long, lang string"), "lang", 50).count() == 0
