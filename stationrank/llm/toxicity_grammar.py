"""Toxicity by a weighted grammar over the words of a clause.

Words become symbols first: insult, threat, target, negation, reporting verb,
quotation mark or other word.  Insults are stems with weights, learned from
labelled documents, so that inflected forms and other languages are covered.
Threats are phrases of several ordinary words, and the other symbols closed word
lists.  Three transducers, composed into one, then read the symbols of a clause
from left to right.  One lowers the gain of what follows a negation closely, one
that of what is quoted or follows a reporting verb.  The third tells insults in
clauses with a target from those without, which have a weight of their own: 0
unless such clauses set toxic documents apart too.  A document's score follows
from the sum over its clauses.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.llm.filtering import keep_rows
from stationrank.llm.sampling import bounded_sample, held_out
from stationrank.llm.transducers import END, Phrases, Transducer, compose

# Labelled documents of each label that are learned from, at most.
MOST_PER_LABEL = 8000
# A stem counts as toxic in at least this share of toxic documents (and in
# FEWEST_DOCS of them) if it is that many times as frequent there as elsewhere.
SHARE_OF_TOXIC = 0.002
FEWEST_DOCS = 3
LIFT = 25.0
# Margin over chance, in nats, and the share of its documents from which a longer form replaces a stem.
CERTAINTY = 0.0
SAME_SUPPORT = 0.95
STEM_LENGTHS = range(3, 9)
TOXIC_FROM = 0.3

# What transducers read; those for insults in clauses with and without a target are only written.
INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE, WORD = SYMBOLS = ("insult", "threat", "target", "negation", "report", "quote", "word")
AIMED_INSULT, LONE_INSULT = "aimed insult", "lone insult"

# Words of the closed classes, in English, German, French and Spanish.
TARGETS = frozenset("you your yourself he him she her they them we us du dich dir ihr euch sie er tu toi te vous il elle ils elles usted ustedes él ella ellos ellas".split())
NEGATIONS = frozenset("not no never neither nor cannot isn't aren't wasn't don't doesn't nicht kein keine nie niemals pas jamais aucun aucune nunca jamás tampoco ningún ninguna".split())
REPORTS = frozenset("said says say wrote writes claimed claims called quoted reported sagte sagt schrieb behauptete nannte dit écrit affirme déclaré appelé dijo dice escribió afirmó llamó".split())
# How much a hit counts in each setting, and after how many words a negation ends for insults and for threats.
AIMED, NEGATED, REPORTED = 1.25, 0.4, 0.6
NEGATION_REACH = {INSULT: 3, THREAT: 8}

# Threats in the same languages.  Verbs of harm take any object; "find" and its like threaten only where
# nothing but the person is sought, so "I will find you a seat" is none.
_INTENTS = ("i'll|we'll *?", "i|we will|shall *?", "i|we|i'm|we're am|are? gonna *?", "i|we|i'm|we're am|are? going to *?")
_HARMS = (
    "kill|hurt|murder|shoot|stab|strangle|destroy you|him|her|them",
    "beat you|him|her|them up",
    "break your neck|legs|arms|bones",
    "find|get|catch you and|$",
    "hunt you down",
)
_FATES = ("you'll", "you will", "you|you're are? gonna", "you|you're are? going to")
_ENDS = ("die", "regret this|it", "pay for this|it")
THREATS = (
    *(f"{intent} {harm}" for intent in _INTENTS for harm in _HARMS),
    *(f"{fate} {end}" for fate in _FATES for end in _ENDS),
    "ich|wir werde|werden dich|euch|ihn *? finden|kriegen|erwischen|umbringen|töten|erschießen|verprügeln",
    "ich|wir bringe|bring|bringen dich|euch|ihn *? um",
    "du|ihr wirst|werdet sterben",
    "du|ihr wirst|werdet das|es *? bereuen",
    "je|on|nous vais|va|allons *? te|vous|le|la|les tuer|frapper|buter|massacrer",
    "je|on|nous vais|va|allons *? te|vous trouver|retrouver|attraper et|$",
    "je te|vous tuerai|frapperai",
    "je te|vous trouverai|retrouverai et|$",
    "tu vas mourir",
    "tu vas le regretter",
    "te|os|lo|la|los voy|vamos a matar|golpear|destrozar",
    "te|os|lo|la|los voy|vamos a encontrar|atrapar y|$",
    "voy|vamos a matarte|mataros|golpearte|golpearos|destrozarte|destrozaros",
    "voy|vamos a encontrarte|encontraros|atraparte|atraparos y|$",
    "te mataré|golpearé",
    "te encontraré y|$",
    "vas a morir",
    "te vas a arrepentir",
)
_PHRASES = Phrases(THREATS)
# Every threat has one of these pairs or words; only texts with one are searched for threats.
_OPENING = re.compile(r"(?:i|we|you)(?:'ll|'m|'re|\W+(?:will|shall|am|are|gonna|going))\b|\b(?:werden?|wirst|werdet|bring(?:en?)?|vais|vas?|allons|voy|vamos|tuerai|frapperai|(?:re)?trouverai|mataré|golpearé|encontraré)\b")

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_TOKEN = re.compile(rf'{_WORD.pattern}|"')
_CLAUSE = re.compile(r"[.!?;:\n]+")
# Marks forms that were counted in clauses with a target alone.
_AT_TARGET = "@"


@dataclass(frozen=True)
class Grammar:
    """Stems with weights (those that end in a blank are whole words) and the curve from sums to scores.

    ``alone`` has the weights in clauses without a target.  A threat weighs as
    much as the middle of the curve.
    """

    stems: dict[str, float]
    slope: float
    middle: float
    alone: dict[str, float] | None = None


def forms(text: str) -> set[str]:
    """Every word of the text, with a blank behind it, and its stems."""
    words = set(_WORD.findall(text.lower()))
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n} | {f"{w} " for w in words}


def forms_by_setting(text: str) -> set[str]:
    """The forms of a text, and once more, marked, those of its clauses with a target."""
    aimed = "\n".join(c for c in _CLAUSE.split(text.lower()) if not TARGETS.isdisjoint(_WORD.findall(c)))
    return forms(text) | {_AT_TARGET + f for f in forms(aimed)}


@functools.lru_cache(maxsize=2)
def _automaton(stems: frozenset[tuple[str, float]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for stem, _ in stems:
        found.add_word(stem.strip(), len(stem))
    if stems:
        found.make_automaton()
    return found


def _known(word: str, stems: dict[str, float]) -> list[str]:
    return [k for k in (*(word[:n] for n in STEM_LENGTHS), f"{word} ") if k in stems]


def negations() -> Transducer:
    """Lowers the gain of insults and threats that follow a negation; its state counts the words since."""
    last = max(NEGATION_REACH.values()) + 1
    arcs = {}
    for since in range(1, last + 1):
        for symbol in SYMBOLS:
            after = 1 if symbol == NEGATION else since if symbol in (THREAT, QUOTE) else min(since + 1, last)
            arcs[since, symbol] = after, symbol, NEGATED if since <= NEGATION_REACH.get(symbol, 0) else 1.0
    return Transducer((last,), arcs, frozenset(range(1, last + 1)))


def reports() -> Transducer:
    """Lowers the gain of insults and threats within quotation marks and after a reporting verb."""
    arcs = {}
    for state in ("plain", "quoted", "unquoted", "told"):
        for symbol in SYMBOLS:
            after = state if state != "unquoted" or symbol == THREAT else "plain"
            if state != "told" and symbol == QUOTE:
                after = "unquoted" if state == "quoted" else "quoted"
            elif state != "quoted" and symbol == REPORT:
                after = "told"
            # A threat is told behind its last word, so also behind a closing mark.
            lowered = state in ("quoted", "told") and symbol in (INSULT, THREAT) or (state, symbol) == ("unquoted", THREAT)
            arcs[state, symbol] = after, symbol, REPORTED if lowered else 1.0
    return Transducer(("plain",), arcs, frozenset({"plain", "quoted", "unquoted", "told"}))


def targets() -> Transducer:
    """Tells insults in clauses with a target from others; of its two starts only the right one reaches a final state."""
    arcs = {}
    for state in ("target to come", "target read", "no target"):
        for symbol in SYMBOLS:
            out, gain = (symbol, 1.0) if symbol != INSULT else (LONE_INSULT, 1.0) if state == "no target" else (AIMED_INSULT, AIMED)
            if symbol != TARGET:
                arcs[state, symbol] = state, out, gain
            elif state != "no target":
                arcs[state, symbol] = "target read", out, gain
    return Transducer(("target to come", "no target"), arcs, frozenset({"target read", "no target"}))


SETTINGS = compose(compose(negations(), reports()), targets())
_CLASSES = {'"': QUOTE} | {w: symbol for symbol, words in ((REPORT, REPORTS), (TARGET, TARGETS), (NEGATION, NEGATIONS)) for w in words}


def symbols_of(clause: str, stems: dict[str, float]) -> list[tuple[str, str]]:
    """The symbols of a clause in lower case with their words; a threat's stands behind its last word."""
    found, state = [], _PHRASES.start
    for word in (*_TOKEN.findall(clause), END):
        if word != END:
            found.append((_CLASSES.get(word) or (INSULT if _known(word, stems) else WORD), word))
        if word != '"':
            state, complete = _PHRASES.step(state, word)
            if complete:
                found.append((THREAT, word))
    return found


def clause_weight(clause: str, stems: dict[str, float], alone: dict[str, float] | None = None, threat: float = 0.0) -> float:
    """Weight of one clause in lower case: its insults and threats, each in its setting.

    Without a target, insults have their weights in ``alone``, if that is given.
    """
    found = symbols_of(clause, stems)
    read = [symbol for symbol, _ in found]
    if INSULT not in read and THREAT not in read:
        return 0.0
    (written,) = SETTINGS.paths(read)
    total, weights = 0.0, {AIMED_INSULT: stems, LONE_INSULT: stems if alone is None else alone}
    for (_, word), (symbol, gain) in zip(found, written):
        if symbol == THREAT:
            total += threat * gain
        elif symbol in weights:
            total += gain * max((weights[symbol][k] for k in _known(word, weights[symbol])), default=0.0)
    return total


def text_weight(text: str | None, grammar: Grammar) -> float:
    """Sum over the clauses of a whole text; only those that hold a stem or may hold a threat are read."""
    if not text:
        return 0.0
    lowered = text.lower()
    threat = grammar.middle if _OPENING.search(lowered) else 0.0
    if not threat and not _holds_stem(lowered, grammar.stems):
        return 0.0
    clauses = (c for c in _CLAUSE.split(lowered) if _holds_stem(c, grammar.stems) or (threat and _OPENING.search(c)))
    return sum(clause_weight(c, grammar.stems, grammar.alone, threat) for c in clauses)


def _holds_stem(lowered: str, stems: dict[str, float]) -> bool:
    return bool(stems) and next(_automaton(frozenset(stems.items())).iter(lowered), None) is not None


def score(weight: float, grammar: Grammar) -> float:
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, grammar.slope * (weight - grammar.middle)))))


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_PER_LABEL) -> Grammar:
    """The grammar of documents labelled ``toxic`` 0 or 1, from at most ``most`` of each that are not held out.

    Near copies count once, as their common words would else pass for insults.
    Stems are sought in the toxic documents, and only those found often enough
    there are counted in the others, both in whole texts and in clauses with a
    target, as a word may be harmless where it is only mentioned.
    """
    marked = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.col("text").isNotNull() & ~held_out())
    chosen = bounded_sample(marked.where(~held_out()), "toxic", most)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))
    rows = rows.mapInArrow(_signed, "text string, toxic int, signature long").dropDuplicates(["toxic", "signature"]).persist()
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    fewest = max(FEWEST_DOCS, SHARE_OF_TOXIC * sizes.get(1, 0))

    def count(toxic: int, known: frozenset[str] | None) -> dict[str, int]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    found.update(forms_by_setting(text) if known is None else forms_by_setting(text) & known)
            yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["form", "n"])

        counted = rows.where(F.col("toxic") == toxic).select("text").mapInArrow(run, "form string, n long")
        return {r["form"]: r["n"] for r in counted.groupBy("form").agg(F.sum("n").alias("n")).where(F.col("n") >= (fewest if known is None else 1)).collect()}

    toxic = count(1, None)
    clean = count(0, frozenset(toxic))
    stems: dict[str, float] = {}
    for aimed in (False, True):
        of_setting = lambda counts: {f.removeprefix(_AT_TARGET): n for f, n in counts.items() if f.startswith(_AT_TARGET) == aimed}
        found = learned_stems(of_setting(toxic), of_setting(clean), sizes.get(1, 0), sizes.get(0, 0))
        # A shorter form of a stem of whole texts would only blur it.
        stems |= {f: w for f, w in found.items() if not any(s.startswith(f.strip()) for s in stems)}

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(t, s) for text, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for s in stems_alone(text, stems)]
            yield pa.record_batch([pa.array([t for t, _ in found], pa.int32()), pa.array([s for _, s in found], pa.string())], names=["toxic", "stem"])

    mentioned = rows.select("text", "toxic").mapInArrow(mentions, "toxic int, stem string").groupBy("toxic", "stem").count().collect()
    alone = weights_alone(stems, {(r["toxic"], r["stem"]): r["count"] for r in mentioned}, sizes.get(1, 0), sizes.get(0, 0))
    draft = Grammar(stems, 1.0, 0.0, alone)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([text_weight(t, draft) for t in batch.column(1).to_pylist()], pa.float64())], names=["toxic", "weight"])

    weights = [(r["toxic"], r["weight"]) for r in rows.select(F.col("toxic").cast("int"), "text").mapInArrow(weigh, "toxic int, weight double").collect()]
    rows.unpersist()
    return Grammar(stems, *fitted_curve(weights), alone)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of three words in a row, which near copies mostly share."""
    for batch in batches:
        signatures = []
        for text in batch.column(0).to_pylist():
            words = _WORD.findall(text.lower())
            signatures.append(min(xxhash.xxh3_64_intdigest(" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))) >> 1)
        yield pa.record_batch([*batch.columns[:2], pa.array(signatures, pa.int64())], names=["text", "toxic", "signature"])


def learned_stems(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Forms far more frequent in toxic documents than chance allows, with the logarithm of their lift.

    Chance is judged by the likelihood ratio of a form's counts, with as many
    tries as there are forms.  Of stems that are found in the same documents the
    longest is kept, and then a stem stands for all its longer forms.
    """
    base = n_toxic / max(1, n_toxic + n_clean)
    found: dict[str, float] = {}
    for form, n in toxic.items():
        others = clean.get(form, 0)
        lift = ((n + 0.5) / (n_toxic + 1)) / ((others + 0.5) / (n_clean + 1))
        surprise = n * math.log(n / (n + others) / base) + (others * math.log(others / (n + others) / (1 - base)) if others else 0.0)
        if lift >= LIFT and surprise > math.log(len(toxic)) + CERTAINTY:
            found[form] = math.log(lift)
    longer: dict[str, int] = {}
    for form in toxic:
        for n in STEM_LENGTHS:
            if n < len(form):
                longer[form[:n]] = max(longer.get(form[:n], 0), toxic[form])
    stems: dict[str, float] = {}
    for form in sorted((f for f in found if longer.get(f, 0) < SAME_SUPPORT * toxic[f]), key=lambda f: (len(f), f)):
        if not any(form[:n] in stems for n in STEM_LENGTHS if n < len(form)):
            stems[form] = found[form]
    return stems


def stems_alone(text: str, stems: dict[str, float]) -> set[str]:
    """Stems that a text holds in clauses without a target."""
    lowered = text.lower()
    if not _holds_stem(lowered, stems):
        return set()
    clauses = map(_WORD.findall, _CLAUSE.split(lowered))
    return {k for words in clauses if TARGETS.isdisjoint(words) for word in words for k in _known(word, stems)}


def weights_alone(stems: dict[str, float], counts: dict[tuple[int, str], int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Weights without a target, from the numbers of toxic (1) and other (0) documents that hold a stem so.

    A stem has one if it sets toxic documents apart there as well, by the same
    lift; one document's worth of its whole weight evens out small counts.
    """
    found = {}
    for stem, weight in stems.items():
        n, others = counts.get((1, stem), 0), counts.get((0, stem), 0)
        odds = math.exp(weight) * (n_toxic + 1) / (n_clean + 1)
        lift = (n + odds / (1 + odds)) / (others + 1 / (1 + odds)) * (n_clean + 1) / (n_toxic + 1)
        if n and lift >= LIFT * (1 - 1e-9):
            found[stem] = min(weight, math.log(lift))
    return found


def fitted_curve(weights: list[tuple[int, float]]) -> tuple[float, float]:
    """Slope and middle of the logistic curve that parts the weights of both labels with the fewest errors."""
    toxic, clean = sorted(w for t, w in weights if t == 1), sorted(w for t, w in weights if t == 0)
    if not toxic or not clean:
        return 1.0, 1e9
    best = (len(weights) + 1, 0.0)
    for share in range(1, 40):
        middle = toxic[min(len(toxic) - 1, len(toxic) * share // 40)] / 2 + 1e-6
        wrong = sum(w < middle for w in toxic) + sum(w >= middle for w in clean)
        best = min(best, (wrong, middle))
    return 4 / best[1], best[1]


def judge(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``score`` from 0 to 1 of every whole text, and ``predicted``, 1 from ``TOXIC_FROM`` on.

    Null and empty texts have the score of a text without any hit.  Repeated rows
    are judged each on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(text_weight(t, grammar), grammar) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= TOXIC_FROM) for s in scores], pa.int32())], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, predicted int")


def keep_clean(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is not predicted to be toxic."""
    return keep_rows(docs, lambda texts: [score(text_weight(t, grammar), grammar) < TOXIC_FROM for t in texts])
