"""Language identification with bit-sliced Bloom filters of n-grams.

Every slot of the filter table holds one bit per language, in as many 64-bit
words as they need, so the slots of an n-gram, combined with AND, give all
languages that it is typical of at once.
The bits of each language are counted over the text and corrected for the
n-grams that its filter would let through by chance; the highest count wins.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.fitting import sample_texts
from fieldlens.llm.tables import column_of
from fieldlens.llm.words import mix, utf8

SLOT_BITS = 18               # 2**18 slots: 2 MB for every 64 languages
LEAST_ROWS = 20              # to learn a language from, if it has them
HASHES = 3
MIN_SHARE = 1e-5             # of a language's n-grams, to be typical of it
MIN_RATIO = 0.3              # of the share in the language that has it most
BLOCK = 1 << 18
_LETTER = np.array([32 if b < 128 and not chr(b).isalpha() else b | 32 if b < 128 else b
                    for b in range(256)], np.uint8)


def identify_language(docs: DataFrame, training: DataFrame, fit_rows: int = 4000) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, lang_pred, score, known, share``, one
    row per input row; see ``language_of``."""
    return docs.select("doc_id", language_of(training, fit_rows)("text").alias("found")).select("doc_id", "found.*")


def language_of(training: DataFrame, fit_rows: int = 4000) -> Callable[[str], Column]:
    """Learn languages and return a function of a text column that gives
    ``lang_pred, score, known, share``.

    Learns all languages of ``training(doc_id, text, lang)``, from the same
    number of rows each: ``fit_rows`` in all, or more if a language would get
    under LEAST_ROWS.  The score is the winner's share of all languages'
    counts, ``known`` the share of n-grams typical of the winner, and ``share``
    that among the n-grams typical of any language.  A null text and one
    without a letter get ``und`` with score 0; so does every text if nothing
    was learned.
    """
    spark = training.sparkSession
    labelled = training.filter("lang is not null").select("doc_id", F.col("lang").alias("label"))
    counts = [tuple(r) for r in labelled.groupBy("label").count().orderBy(F.desc("count"), "label").collect()]
    languages = [name for name, _ in counts]
    rows = max(LEAST_ROWS, fit_rows // max(1, len(languages)))
    # The smallest hashes are taken.  All languages are read at once, each up
    # to a hash that leaves about twice the rows wanted.
    order = F.xxhash64("doc_id", F.lit(17))
    bounds = spark.createDataFrame([(name, min(1.0, (2 * rows + 100) / n)) for name, n in counts],
                                   "label string, part double")
    likely = labelled.filter("doc_id is not null").join(F.broadcast(bounds), "label") \
        .filter(order / F.lit(2.0 ** 64) + 0.5 <= F.col("part")).select("label", order.alias("order"), "doc_id")
    taken: dict[str, list] = {}
    for row in sorted(likely.distinct().collect()):
        taken.setdefault(row["label"], []).append((row["doc_id"], row["label"]))
    some = [row for own in taken.values() for row in own[:rows]]
    texts, names = sample_texts(training, spark.createDataFrame(some, "doc_id long, label string"), max(1, len(some)))
    rank = {name: i for i, name in enumerate(languages)}
    order = sorted(range(len(names)), key=lambda i: rank[names[i]])
    texts, names = [texts[i] for i in order], [names[i] for i in order]
    model = training.sparkSession.sparkContext.broadcast(LanguageFilters(texts, names))
    return column_of(lambda text: model.value(text), "lang_pred string, score double, known double, share double")


class LanguageFilters:
    """One Bloom filter for each language, side by side in one table."""

    def __init__(self, texts: list[str], names: list[str]):
        self.names = list(dict.fromkeys(names))     # the first one wins ties
        self.table = np.zeros((max(1, -(-len(self.names) // 64)), 1 << SLOT_BITS), np.uint64)
        data, first = utf8(pa.array(texts, pa.string()))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for name in self.names:
            own = [data[first[i]:first[i + 1]] for i, n in enumerate(names) if n == name]
            grams = [g[g != 0] for part in own for g in [_grams(part)]]
            found.append(np.unique(np.concatenate(grams or [np.zeros(0, np.uint32)]), return_counts=True))
        every = np.unique(np.concatenate([g for g, _ in found])) if found else np.zeros(0, np.uint32)
        most = np.zeros(len(every))
        for gram, count in found:
            at = np.searchsorted(every, gram)
            most[at] = np.maximum(most[at], count / max(1, count.sum()))
        filled = []
        for number, (gram, count) in enumerate(found):
            share, table, bit = count / max(1, count.sum()), self.table[number // 64], np.uint64(1 << number % 64)
            typical = (share >= MIN_SHARE) & (share >= MIN_RATIO * most[np.searchsorted(every, gram)])
            for slot in _slots(gram[typical]):
                np.bitwise_or.at(table, slot, bit)
            filled.append(np.count_nonzero(table & bit))
        self.by_chance = (np.array(filled) / (1 << SLOT_BITS)) ** HASHES

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Corrected n-gram counts by text and language; by text, those typical
        of any language, and all n-grams."""
        data, first = utf8(texts)
        hits = np.zeros((len(texts), len(self.names)))
        total, typical = np.zeros(len(texts)), np.zeros(len(texts))
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))
        for lo in range(0, len(data), BLOCK):
            gram = _grams(data[lo:lo + BLOCK + 3])[:BLOCK]
            at = lo + np.flatnonzero(gram)
            inside = owner[at] == owner[at + 3]        # n-grams do not run into the next text
            row, gram = owner[at[inside]], gram[at[inside] - lo]
            slots = _slots(gram)
            total += np.bincount(row, minlength=len(texts))
            some = np.zeros(len(gram), bool)
            for word, table in enumerate(self.table):
                languages = np.bitwise_and.reduce([table[s] for s in slots])
                some |= languages != 0
                for bit in range(min(64, len(self.names) - 64 * word)):
                    has = (languages >> np.uint64(bit)) & np.uint64(1)
                    hits[:, 64 * word + bit] += np.bincount(row, has, minlength=len(texts))
            typical += np.bincount(row, some, minlength=len(texts))

        def corrected(count, total, by_chance):
            return np.maximum(0, (count - total * by_chance) / (1 - by_chance))

        return (corrected(hits, total[:, None], self.by_chance),
                corrected(typical, total, 1 - np.prod(1 - self.by_chance)), total)

    def __call__(self, texts: pa.Array) -> dict:
        counts, typical, total = self.counts(texts)
        if not self.names:
            counts = np.zeros((len(texts), 1))
        best = counts.argmax(axis=1)
        top, rows = counts.max(axis=1), counts.sum(axis=1)
        has_letter = [bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()]
        named = np.array(has_letter, bool) & bool(self.names)
        return {"lang_pred": [self.names[b] if ok else "und" for b, ok in zip(best, named)],
                "score": np.where(named & (rows > 0), top / np.maximum(rows, 1e-9), 0),
                "known": np.where(named, np.minimum(1, top / np.maximum(total, 1)), 0),
                "share": np.where(named & (top > 0), np.minimum(1, top / np.maximum(typical, 1e-9)), 0)}


def _grams(data: np.ndarray) -> np.ndarray:
    """The 4-byte n-gram at each position, letters in lower case and all else
    as blanks; 0 where it is not usable: at the end, or with three blanks."""
    letters = _LETTER[data]
    gram = np.zeros(len(data), np.uint32)
    if len(data) > 3:
        parts = [letters[i:len(data) - 3 + i] for i in range(4)]
        joined = sum(p.astype(np.uint32) << np.uint32(8 * i) for i, p in enumerate(parts))
        blank = sum((p == 32).astype(np.uint8) for p in parts)
        gram[:len(data) - 3] = np.where(blank < 3, joined, 0)
    return gram


def _slots(gram: np.ndarray) -> list[np.ndarray]:
    value = mix(gram.astype(np.uint64) + np.uint64(1))
    return [((value >> np.uint64(i * 21)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)
            for i in range(HASHES)]
