"""Languages of a document as a mixture, found by expectation maximisation.

Each language has a distribution over letter n-grams.  The words of a document
are taken to come each from one of its languages, in unknown proportions.
Expectation maximisation estimates the proportions; a language joins the
document's set only if it raises the likelihood by more than its penalty.  Each
step works on all words of a batch of documents at once.

The proportions always add up to 1, even for a text in none of the languages.
Such a text is told by its fit: the likelihood of its n-grams under its own
mixture is lower than that of nearly all labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.llm.filtering import keep_rows
from stationrank.llm.sampling import bounded_sample, held_out

UNDETERMINED = "und"
# Documents that each language is learned from, at most.
MOST_PER_LANGUAGE = 1500
# Letter n-grams are three bytes long and share this many counters.
COUNTERS = 1 << 16
# Steps of expectation maximisation, and the price of a language in units of log(words).
STEPS = 6
PENALTY = 3.0
# Bytes of text worked on at once.
BATCH_BYTES = 1 << 20
# Share of labelled documents that fit worse than the bound before it is lowered, and by how much of
# its distance from the median it is lowered, for texts rarer than the sample.
WORST_SHARE, ROOM = 0.001, 0.25
# A text's fit is evened out by so many n-grams of the usual fit, as short texts vary more.
USUAL_NGRAMS = 30
_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """Log-probabilities of the n-gram counters, a row per language, and the usual and least fit of known texts."""

    languages: list[str]
    table: np.ndarray
    usual_fit: float = 0.0
    least_fit: float = -np.inf


def ngrams(text: bytes) -> np.ndarray:
    """Counter of the three bytes around each place; the ends count as blanks."""
    b = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    packed = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    return (packed * np.uint32(2654435761)) >> np.uint32(16)


def learn(docs: DataFrame, most: int = MOST_PER_LANGUAGE) -> LanguageModel:
    """A model of every ``lang`` value, from at most ``most`` documents of each that are not held out."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    texts = texts.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & ~held_out())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                key = lang, _half(text)
                sums[key] = sums.get(key, 0) + np.bincount(ngrams(text.lower().encode()), minlength=COUNTERS)
        if sums:
            columns = [pa.array([k[0] for k in sums]), pa.array([k[1] for k in sums], pa.int32()), pa.array([s.astype("<u4").tobytes() for s in sums.values()])]
            yield pa.record_batch(columns, names=["lang", "half", "counts"])

    halves: tuple[dict[str, np.ndarray], ...] = ({}, {})
    sample = bounded_sample(texts, "lang", most).select("lang", "text").repartition(4).persist()
    for row in sample.mapInArrow(count, "lang string, half int, counts binary").collect():
        half = halves[row["half"]]
        half[row["lang"]] = half.get(row["lang"], 0) + np.frombuffer(row["counts"], "<u4").astype(float)
    whole = {lang: halves[0].get(lang, 0) + halves[1].get(lang, 0) for lang in halves[0] | halves[1]}
    model = _model(whole)
    model.usual_fit, model.least_fit = _fit_bounds(sample, [_model(half) for half in halves])
    sample.unpersist()
    return model


def _half(text: str) -> int:
    return zlib.crc32(text.encode()) & 1


def _model(total: dict[str, np.ndarray]) -> LanguageModel:
    languages = sorted(total)
    counts = np.array([total[lang] for lang in languages]).reshape(-1, COUNTERS) + 0.05
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _fit_bounds(sample: DataFrame, halves: list[LanguageModel]) -> tuple[float, float]:
    """Usual and least fit of the labelled texts, each judged by a model of the half that it is not in."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, text) for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if _LETTER.search(text)]
            for number, other in enumerate(reversed(halves)):
                texts = [text for lang, text in rows if _half(text) == number and lang in other.languages]
                for some in _chunks(texts, range(len(texts))):
                    sums, sizes = fits([texts[i] for i in some], mixtures(other, [texts[i] for i in some]), other)
                    yield pa.record_batch([pa.array(sums), pa.array(sizes)], names=["fit", "size"])

    found = np.array([(r["fit"], r["size"]) for r in sample.mapInArrow(measure, "fit double, size long").collect() if r["size"]]).reshape(-1, 2)
    if not len(found):
        return 0.0, -np.inf
    usual = float(np.median(found[:, 0] / found[:, 1]))
    worst = float(np.quantile(_evened(found[:, 0], found[:, 1], usual), WORST_SHARE))
    return usual, worst - ROOM * (usual - worst)


def _evened(sums: np.ndarray, sizes: np.ndarray, usual: float) -> np.ndarray:
    return (sums + USUAL_NGRAMS * usual) / (sizes + USUAL_NGRAMS)


def fits(texts: list[str], shares: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each text's n-grams, and their number; only those around letters count.

    Each word is judged by the language of the text's mixture that fits it best,
    so texts in several languages fit as well as others.
    """
    packed = [t.lower().encode() for t in texts]
    joined = np.frombuffer(b" " + b" ".join(packed) + b" ", np.uint8)
    letter, blank = (joined >= 128) | ((joined >= 97) & (joined <= 122)), joined <= 32
    beside = letter | blank
    places = np.flatnonzero(letter[1:-1] & beside[:-2] & beside[2:])
    starts = blank[:-2] & ~blank[1:-1]
    word, grams = np.cumsum(starts)[places] - 1, ngrams(joined[1:-1].tobytes())[places]
    owner = np.repeat(np.arange(len(texts)), [len(p) + 1 for p in packed])[: len(starts)]
    document, owner = owner[places], owner[starts]
    best = np.full(len(owner), -np.inf)
    for share, row in zip(shares.T, model.table):
        part = share[document] > 0
        sums = np.bincount(word[part], row[grams[part]], len(owner))
        best = np.where(share[owner] > 0, np.maximum(best, sums), best)
    return np.bincount(owner, best, len(texts)), np.bincount(document, minlength=len(texts))


def mixtures(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Proportions of the model's languages in each text, a row per text; every text must hold a letter."""
    packed = [t.lower().encode() for t in texts]
    joined = b" ".join(packed)
    blank = np.frombuffer(joined, np.uint8) <= 32
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    grams = ngrams(joined)
    fit = np.array([np.add.reduceat(row[grams], starts) for row in model.table], np.float64)
    ends = np.cumsum([len(p) + 1 for p in packed])
    first = np.searchsorted(starts, ends - [len(p) + 1 for p in packed])
    words = np.diff(np.append(first, len(starts)))
    document = np.repeat(np.arange(len(texts)), words)

    top = fit.max(axis=0)
    chance = np.exp(fit - top)
    by_document = lambda x: np.add.reduceat(x, first, axis=-1)
    share = _maximise(chance, np.full((len(model.languages), len(texts)), 1 / len(model.languages)), document, words, by_document)[0]
    single = by_document(fit)
    leads = np.arange(len(model.languages))[:, None] == single.argmax(axis=0)
    order = np.argsort(-(share + leads), axis=0, kind="stable")

    chosen = np.zeros_like(share)
    np.put_along_axis(chosen, order[:1], 1.0, axis=0)
    likelihood, open_ = single.max(axis=0) - by_document(top), np.full(len(texts), True)
    for k in range(1, len(model.languages)):
        start = np.zeros_like(share)
        np.put_along_axis(start, order[: k + 1], np.maximum(np.take_along_axis(share, order[: k + 1], axis=0), 1e-3), axis=0)
        tried, reached = _maximise(chance, start / start.sum(axis=0), document, words, by_document)
        open_ &= reached - likelihood > PENALTY * np.log(words + 1)
        if not open_.any():
            break
        chosen[:, open_], likelihood = tried[:, open_], np.where(open_, reached, likelihood)
    return chosen.T


def _maximise(chance, share, document, words, by_document) -> tuple[np.ndarray, np.ndarray]:
    """Proportions after ``STEPS`` steps from ``share``, and the log-likelihood that the last step started from."""
    for _ in range(STEPS):
        weighted = chance * share[:, document]
        whole = np.maximum(weighted.sum(axis=0), 1e-300)
        share = by_document(weighted / whole) / words
    return share, by_document(np.log(whole))


def _chunks(texts: list[str | None], numbers: Sequence[int]) -> Iterator[Sequence[int]]:
    """Cuts the numbers of texts into runs of about ``BATCH_BYTES``."""
    at = 0
    while at < len(numbers):
        size, end = 0, at
        while end < len(numbers) and (size == 0 or size + len(texts[numbers[end]]) <= BATCH_BYTES):
            size, end = size + len(texts[numbers[end]]), end + 1
        yield numbers[at:end]
        at = end


def _with_letters(texts: list[str | None], model: LanguageModel) -> list[int]:
    return [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if model.languages else []


def judge(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """Largest language of each text and its proportion; without a letter that is ``und`` and 0."""
    names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    for some in _chunks(texts, _with_letters(texts, model)):
        for i, share in zip(some, mixtures(model, [texts[i] for i in some])):
            names[i], scores[i] = model.languages[int(share.argmax())], min(1.0, float(share.max()))
    return names, scores


def in_known_languages(texts: list[str | None], model: LanguageModel) -> list[bool]:
    """Whether each text has a letter and fits a mixture of the model's languages, whatever their proportions."""
    known = [False] * len(texts)
    for some in _chunks(texts, _with_letters(texts, model)):
        chosen = [texts[i] for i in some]
        for i, fit in zip(some, _evened(*fits(chosen, mixtures(model, chosen), model), model.usual_fit)):
            known[i] = bool(fit >= model.least_fit)
    return known


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred``, the largest language of each text, and ``score``, its proportion.

    A null text, or one without a letter, is ``und`` with score 0.  Repeated rows
    are judged each on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = judge(batch.column(1).to_pylist(), model)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in known languages, one or several."""
    return keep_rows(docs, lambda texts: in_known_languages(texts, model))
