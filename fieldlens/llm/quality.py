"""Text quality without labels: heuristics, their accuracies, a linear scorer.

Several simple labellers vote good, bad or nothing on every document.
Expectation-maximisation over the counts of all vote patterns estimates how
accurate each labeller is, which turns a pattern into a probability.  These
weak labels train a linear scorer on hashed features, which also judges texts
on which the labellers are silent or divided.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.fitting import Logistic, sample_texts
from fieldlens.llm.tables import arrow_map, column_of, small_batches
from fieldlens.llm.words import BLANK_SPLIT, mix, shingles, utf8, word_hashes

FEATURE_BITS = 8
KEPT_SCORE = 0.75         # how sure the scorer must be to keep a text
#: A labeller says bad above the first value, good below the second.
LABELLERS = {
    "repeated_words": (0.1, 0.03),       # words equal to the one before
    "repeated_runs": (0.3, 0.05),         # runs of three words seen before in the text
    "capitals": (0.3, 0.07),             # letters A-Z that are capitals
    "symbols": (0.04, 0.01),             # bytes that are neither letters, digits, blanks nor , . ' -
    "separators": (0.1, 0.01),           # words without a letter or digit
    "digits": (0.3, 0.1),                # bytes that are digits
    "long_words": (0.1, 0.02),           # words of over 40 bytes
}
_CLASS = np.array([0 if b in b" \t\r" else 1 if b == 10 else 2 if 97 <= b < 123 else 3 if 65 <= b < 91
                   else 4 if 48 <= b < 58 else 5 if b >= 128 else 6 if b in b",.'-" else 7
                   for b in range(256)], np.uint8)


def score_quality(docs: DataFrame, fit_rows: int = 6000) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, weak_label, score, keep``, one row
    per input row; see ``quality_of``."""
    return docs.select("doc_id", quality_of(docs, fit_rows)("text").alias("found")).select("doc_id", "found.*")


def quality_of(docs: DataFrame, fit_rows: int = 6000) -> Callable[[str], Column]:
    """Learn from the texts of ``docs`` and return a function of a text column
    that gives ``weak_label, score, keep``.

    ``weak_label`` is the labellers' probability that the text is good and
    ``score`` that of the linear scorer, which learns from at most
    ``fit_rows`` texts; ``keep`` is a score of at least KEPT_SCORE.  A null
    text and one without words score 0 and are not kept.
    """
    docs = docs.select("doc_id", "text")

    def count(batches):
        for batch in small_batches(batches, "text"):
            pattern, n = np.unique(_patterns(_measures(batch.column("text"))[0]), return_counts=True)
            yield {"pattern": pattern, "n": n}

    counts = arrow_map(docs, count, "pattern int, n long").groupBy("pattern").sum("n").collect()
    weak = pattern_posteriors({r[0]: r[1] for r in counts})
    texts, _ = sample_texts(docs, docs.select("doc_id", F.lit(1).alias("label")), fit_rows)
    shared = docs.sparkSession.sparkContext.broadcast((weak, _fit(texts, weak)))

    def score(text):
        weak, scorer = shared.value
        measures, features, words = _measures(text)
        label = weak[_patterns(measures)]
        value = np.where(words > 0, scorer(features) if scorer else label, 0)
        return {"weak_label": label, "score": value, "keep": pa.array(value >= KEPT_SCORE)}

    return column_of(score, "weak_label double, score double, keep boolean")


def _fit(texts: list[str], weak: np.ndarray) -> Logistic | None:
    if not texts:
        return None
    parts = [_measures(pa.array(texts[i:i + 500])) for i in range(0, len(texts), 500)]
    measures, features, words = (np.concatenate(p) for p in zip(*parts))
    some = words > 0
    return Logistic(features[some], weak[_patterns(measures[some])]) if some.any() else None


def _measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the labellers look at, the hashed features, and the word counts."""
    data, first = utf8(texts)
    n, length = len(texts), np.maximum(1, np.diff(first))
    owner = np.repeat(np.arange(n), np.diff(first))
    kind = _CLASS[data]
    kinds = np.bincount(owner * 8 + kind, minlength=n * 8).reshape(n, 8)

    words, begin = word_hashes(data, first)
    count = np.diff(begin)
    holder = np.repeat(np.arange(n), count)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (holder[1:] == holder[:-1])
    run, run_begin = shingles(words, begin, 3)
    run_holder = np.repeat(np.arange(n), np.diff(run_begin))
    _, new = np.unique(run ^ mix(run_holder.astype(np.uint64)), return_index=True)
    plain = (kind >= 2) & (kind <= 5)
    plain_before = np.concatenate([[0], np.cumsum(plain)])
    word_start, word_end = _word_bounds(data, first)
    bare = plain_before[word_end] == plain_before[word_start]

    def share(flags_by: np.ndarray, total: np.ndarray) -> np.ndarray:
        return flags_by / np.maximum(1, total)

    measures = np.column_stack([
        share(np.bincount(holder, same, minlength=n), count),
        1 - share(np.bincount(run_holder[new], minlength=n), np.diff(run_begin)),
        share(kinds[:, 3], kinds[:, 2] + kinds[:, 3]),
        kinds[:, 7] / length,
        share(np.bincount(holder, bare, minlength=n), count),
        kinds[:, 4] / length,
        share(np.bincount(holder, word_end - word_start > 40, minlength=n), count)])

    shape = np.zeros(len(data), np.int64)
    if len(data) > 2:
        shape[2:] = (kind[:-2].astype(np.int64) * 64 + kind[1:-1] * 8 + kind[2:])
    slot = (mix(np.arange(512, dtype=np.uint64)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    hashed = np.bincount((owner << FEATURE_BITS) + slot[shape], minlength=n << FEATURE_BITS)
    features = np.sqrt(np.column_stack([hashed.reshape(n, -1) / length[:, None], measures[:, :2]]))
    return measures, features, count


def _word_bounds(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word, split at blanks and at text ends."""
    inside = BLANK_SPLIT[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = first[:-1][first[:-1] < len(data)]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = first[1:][first[1:] > 0] - 1
    ends[last] = inside[last]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _patterns(measures: np.ndarray) -> np.ndarray:
    """The votes of a row as one number, in base 3: 0 silent, 1 good, 2 bad."""
    pattern = np.zeros(len(measures), np.int64)
    for value, (bad, good) in zip(measures.T, LABELLERS.values()):
        pattern = pattern * 3 + np.where(value > bad, 2, np.where(value < good, 1, 0))
    return pattern


def pattern_posteriors(counts: dict[int, int], settled: float = 1e-9) -> np.ndarray:
    """Probability of a good text for every possible vote pattern.

    Expectation-maximisation over pattern counts: each labeller has its own
    vote probabilities for good and for bad texts.  It starts from the belief
    that a text with any bad vote is probably bad, and ends when no probability
    moves by more than ``settled``.
    """
    labellers = len(LABELLERS)
    every = np.arange(3 ** labellers)
    votes = every[:, None] // 3 ** np.arange(labellers - 1, -1, -1) % 3
    weight = np.zeros(len(every))
    for pattern, n in counts.items():
        weight[pattern] = n
    good = np.where((votes == 2).any(axis=1), 0.1, 0.9)
    moved = 1.0
    while moved > settled:
        log_odds = np.log((weight @ good + 1) / (weight @ (1 - good) + 1))
        for k in range(labellers):
            by_vote = np.array([[weight[votes[:, k] == v] @ side[votes[:, k] == v] + 1 for v in range(3)]
                                for side in (good, 1 - good)])
            chance = by_vote / by_vote.sum(axis=1, keepdims=True)
            log_odds = log_odds + np.log(chance[0] / chance[1])[votes[:, k]]
        before, good = good, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        moved = float(np.abs(good - before).max())
    return good
