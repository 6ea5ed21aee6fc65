"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on the
fragments that mark toxic text, followed by the same ordinary content.  A
short window of words that compresses better with the toxic dictionary must
have matched such a fragment.  How many windows of a text gain how many
bytes, against thresholds calibrated on labelled texts, gives its score.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from fieldlens.llm.fitting import Logistic, sample_texts
from fieldlens.llm.tables import arrow_map, small_batches

WINDOW_WORDS, OVERLAP = 10, 2
LEVEL = 9
ORDINARY_BYTES = 16_000      # size of the ordinary dictionary
FRAGMENTS = 400              # most fragments in the toxic dictionary
FRAGMENT_Z = 8.0             # how surely a fragment marks toxic text
GAINS = (1, 2, 3, 4)         # window gains, in bytes, that are counted
_WORD = re.compile(rb"[a-z\x80-\xff]+")


def score_toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame, fit_rows: int = 5000) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, score``, one row per input row.

    ``labels(doc_id, label)`` marks rows of ``training`` as toxic (1) or not
    (0); at most ``fit_rows`` of them are learned from.  The score lies
    between 0 and 1, and 0.5 is the cut with the best F1 on these rows.
    Null, empty and blank texts are scored like a text without any toxic
    window.  If only one label occurs, every score is that label.
    """
    texts, marks = sample_texts(training, labels, fit_rows)
    model = docs.sparkSession.sparkContext.broadcast(ToxicityModel(texts, marks))

    def score(batches):
        for batch in small_batches(batches, "text"):
            yield {"doc_id": batch.column("doc_id"), "score": model.value(batch.column("text"))}

    return arrow_map(docs.select("doc_id", "text"), score, "doc_id long, score double")


class ToxicityModel:
    """The two dictionaries and the calibrated combination of window gains."""

    def __init__(self, texts: list[str], marks: list[int]):
        y = np.array(marks, float)
        self.constant = None if 0 < y.sum() < len(y) else float(y.mean() if len(y) else 0)
        if self.constant is not None:
            return
        ordinary = [w for text, mark in zip(texts, marks) if not mark for w in windows(text)]
        base = _trained(ordinary)
        self.dictionaries = base, b" " + b" ".join(marking_fragments(texts, marks)) + b" " + base
        x = self.features(texts)
        self.combine = Logistic(x, y)
        self.combine.centre_on_best_f1(x, y)

    def features(self, texts) -> np.ndarray:
        ordinary, toxic = (_compressor(d) for d in self.dictionaries)
        rows = []
        for text in texts:
            gain = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows(text)] or [0])
            counts = [np.count_nonzero(gain >= g) for g in GAINS]
            rows.append([*(c / len(gain) ** 0.5 for c in counts), np.log(len(gain)), min(6, gain.max()),
                         np.log1p(counts[1]), np.log1p(counts[2])])
        return np.array(rows).reshape(len(rows), len(GAINS) + 4)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        return self.combine(self.features(t.as_py() for t in texts))


def windows(text: str | None) -> list[bytes]:
    """Overlapping runs of lower-case words that cover the whole text."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    step = WINDOW_WORDS - OVERLAP
    return [b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" "
            for i in range(0, max(min(1, len(words)), len(words) - OVERLAP), step)]


def _trained(samples: list[bytes]) -> bytes:
    """Dictionary content for the samples; all of them, if they are few."""
    if sum(map(len, samples)) < 20 * ORDINARY_BYTES:
        return b"".join(samples)[-ORDINARY_BYTES:]
    return zstandard.train_dictionary(ORDINARY_BYTES, samples, k=32, d=6).as_bytes()


def _compressor(content: bytes):
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                    write_checksum=False, write_dict_id=False).compress


def marking_fragments(texts: list[str], marks: list[int]) -> list[bytes]:
    """Parts of words, 4 to 12 bytes, much more common in toxic texts; the
    surest come last, nearest to the text that the dictionary helps with."""
    seen = {0: Counter(), 1: Counter()}
    for text, mark in zip(texts, marks):
        seen[int(bool(mark))].update(set(_WORD.findall(text.lower().encode("utf-8", "replace"))))
    share = sum(map(bool, marks)), len(marks) - sum(map(bool, marks))

    def surplus(toxic: int, other: int) -> float:
        both = (toxic + other) / len(marks) * (1 / share[0] + 1 / share[1])
        return (toxic / share[0] - other / share[1]) / both ** 0.5

    def parts(word: bytes) -> set[bytes]:
        return {word[i:j] for i in range(len(word)) for j in range(i + 4, min(len(word), i + 12) + 1)}

    likely = [w for w, n in seen[1].items() if len(w) >= 4 and n > 2 and surplus(n, seen[0][w]) > 3]
    wanted = set().union(*map(parts, likely)) if likely else set()
    toxic, other = Counter(), Counter()
    for word in seen[1].keys() | seen[0].keys():
        for part in parts(word) & wanted:
            toxic[part] += seen[1][word]
            other[part] += seen[0][word]
    chosen: list[bytes] = []
    value = {part: round(surplus(toxic[part], other[part]), 6) for part in wanted}
    for part in sorted(wanted, key=lambda p: (-value[p], -len(p), p)):
        if value[part] < FRAGMENT_Z or len(chosen) == FRAGMENTS:
            break
        if not any(part in c or c in part for c in chosen):
            chosen.append(part)
    return chosen[::-1]
