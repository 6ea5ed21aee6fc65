"""License scan with a positional index of rare license words.

The notices of all licenses are indexed by word and place.  In each file their
rarest words, by document frequency over the scanned corpus, are looked up.
Where enough of them stand in the same places relative to each other as in a
notice, that notice is a candidate, and it counts once its mandatory phrases are
verified there.  Short phrases that name a license by themselves are found in
the same index, word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldlens.llm.license_texts import NOTICES
from fieldlens.llm.tables import arrow_map, small_batches
from fieldlens.llm.words import ALNUM, utf8, word_hash, word_hashes

#: Phrases whose every place is reported, with their labels.
KEY_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further phrases that name a license.
NAMING_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "unless required by applicable law or agreed to in writing software": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "cc0 1 0 universal": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2 0": "apache-2",
    "spdx license identifier gpl 2 0": "gpl-2",
    "spdx license identifier gpl 3 0": "gpl-3",
    "spdx license identifier lgpl": "lgpl",
    "spdx license identifier agpl": "agpl",
    "spdx license identifier mpl": "mpl",
    "spdx license identifier bsd": "bsd",
    "spdx license identifier isc": "isc",
}
RARE = 12                # rarest words looked up for each notice
AGREEING = 8             # of these, how many must stand in their places
SLIP = 8                 # words by which an edited notice may shift a place


def scan_licenses(docs: DataFrame, base: dict[str, str] = KEY_PHRASES, naming: dict[str, str] = NAMING_PHRASES,
                  notices: list[tuple[str, str, list[str]]] = NOTICES) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per input row with ``n_words``,
    ``n_base`` (places of the base phrases), ``first_word`` and ``last_word``
    (smallest and largest start, null without any), ``base_labels``,
    ``labels`` (those of all phrases and notices, sorted, joined by commas) and
    ``score``.

    Words are letters A-Z as a-z, digits and non-ASCII characters.  A notice may
    differ in some words, but not in its mandatory phrases.  The score is 1 with
    a base phrase, 0.9 with only other phrases or notices, else half the share of
    a phrase's words that stand in their relative places, up to 0.5.  Null and
    empty texts have no words, empty labels and score 0.
    """
    docs = docs.select("doc_id", "text")
    index = LicenseIndex(base, naming, notices)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches):
        total = np.zeros(len(index.vocabulary), np.int64)
        for words, first in _words(batches):
            at, word = shared.value.license_words(words)
            row = np.searchsorted(first, at, side="right")
            pairs = np.unique(row * len(total) + word)
            total += np.bincount(pairs % len(total), minlength=len(total))
        yield {"word": np.arange(len(total)), "files": total}

    files = arrow_map(docs, count, "word int, files long").groupBy("word").sum("files").collect()
    index.choose_rarest({r["word"]: r[1] for r in files})
    ranked = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batches):
        for batch in small_batches(batches, "text"):
            yield {"doc_id": batch.column("doc_id"),
                   **ranked.value.scan(*word_hashes(*utf8(batch.column("text")), ALNUM))}

    return arrow_map(docs, scan, "doc_id long, n_words long, n_base long, first_word long, last_word long,"
                                 " base_labels string, labels string, score double")


def _words(batches: Iterator[pa.RecordBatch]):
    for batch in small_batches(batches, "text"):
        yield word_hashes(*utf8(batch.column("text")), ALNUM)


class LicenseIndex:
    """Words of the phrases and notices with their places in each of them."""

    def __init__(self, base: dict[str, str], naming: dict[str, str], notices: list[tuple[str, str, list[str]]]):
        named = [*base.items(), *naming.items()]
        mandatory = [(phrase, None) for _, _, phrases in notices for phrase in phrases]
        hashes = [word_hash(text, ALNUM) for text, _ in named + mandatory]
        notice_hashes = [word_hash(text, ALNUM) for _, text, _ in notices]
        self.labels = [label for _, label in named]
        self.n_base = len(base)
        self.vocabulary = np.unique(np.concatenate(hashes + notice_hashes))
        words = [np.searchsorted(self.vocabulary, h) for h in hashes]
        self.words = words[:len(named)]
        rest = iter(words[len(named):])
        self.notices = [(label, np.searchsorted(self.vocabulary, h), [next(rest) for _ in phrases])
                        for (label, _, phrases), h in zip(notices, notice_hashes)]
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True
        self.choose_rarest({})

    def choose_rarest(self, files: dict[int, int]) -> None:
        """Rank words by rarity, and take each notice's rarest that it holds once."""
        self.files = np.array([files.get(w, 0) for w in range(len(self.vocabulary))])
        self.rare = []
        for _, words, _ in self.notices:
            once = np.flatnonzero(np.bincount(words)[words] == 1)
            self.rare.append(once[np.argsort(self.files[words[once]], kind="stable")][:RARE])

    def license_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where license words stand, and which ones they are."""
        at = np.flatnonzero(self.maybe[(words >> np.uint64(48)).astype(np.int64)])
        word = np.minimum(np.searchsorted(self.vocabulary, words[at]), len(self.vocabulary) - 1)
        known = self.vocabulary[word] == words[at]
        return at[known], word[known]

    def phrase_places(self, own: np.ndarray, postings: list[np.ndarray],
                      first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places where a phrase's rarest word allows a start, the file of each,
        and the share of the phrase's words that stand there."""
        order = np.argsort(self.files[own], kind="stable")
        start = postings[own[order[0]]] - order[0]
        start = start[start >= 0]
        file = np.searchsorted(first, start, side="right") - 1
        inside = start + len(own) <= first[file + 1]
        start, file = start[inside], file[inside]
        agreeing = np.ones(len(start))
        for i in order[1:]:
            agreeing += np.isin(start + i, postings[own[i]], assume_unique=True)
        return start, file, agreeing / len(own)

    def notice_files(self, words: np.ndarray, rare: np.ndarray, mandatory: list[np.ndarray],
                     postings: list[np.ndarray], first: np.ndarray) -> np.ndarray:
        """Files that hold a notice."""
        found = [postings[words[i]] for i in rare]
        start = np.concatenate([p - i for p, i in zip(found, rare)])
        file = np.searchsorted(first, np.concatenate(found), side="right") - 1

        def stands(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """Whether one of the sorted places lies between the bounds, in the same file."""
            low, high = np.maximum(low, first[file]), np.minimum(high, first[file + 1] - 1)
            return np.searchsorted(places, high, side="right") > np.searchsorted(places, low)

        agreeing = np.zeros(len(start), np.int64)
        for places, i in zip(found, rare):
            agreeing += stands(places, start + i - SLIP, start + i + SLIP)
        good = agreeing >= min(AGREEING, len(rare))
        start, file = start[good], file[good]
        for phrase in mandatory:
            if not len(start):
                break
            places, _, share = self.phrase_places(phrase, postings, first)
            there = stands(places[share == 1], start - SLIP, start + len(words) + SLIP)
            start, file = start[there], file[there]
        return np.unique(file)

    def scan(self, words: np.ndarray, first: np.ndarray) -> dict:
        """Results for each file of a batch."""
        n = len(first) - 1
        at, word = self.license_words(words)
        ends = np.cumsum(np.bincount(word, minlength=len(self.vocabulary)))
        postings = np.split(at[np.argsort(word, kind="stable")], ends[:-1])
        count = np.zeros(n, np.int64)
        low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        score = np.zeros(n)
        labels: dict[int, set[str]] = {}
        base_labels: dict[int, set[str]] = {}
        for k, own in enumerate(self.words):
            start, file, share = self.phrase_places(own, postings, first)
            np.maximum.at(score, file, share / 2)
            file, start = file[share == 1], start[share == 1]
            np.maximum.at(score, file, 1.0 if k < self.n_base else 0.9)
            if k < self.n_base:
                count += np.bincount(file, minlength=n)
                np.minimum.at(low, file, start - first[file])
                np.maximum.at(high, file, start - first[file])
            for f in np.unique(file).tolist():
                labels.setdefault(f, set()).add(self.labels[k])
                if k < self.n_base:
                    base_labels.setdefault(f, set()).add(self.labels[k])
        for (label, own, mandatory), rare in zip(self.notices, self.rare):
            for f in self.notice_files(own, rare, mandatory, postings, first).tolist():
                labels.setdefault(f, set()).add(label)
                score[f] = max(score[f], 0.9)
        return {"n_words": np.diff(first), "n_base": count,
                "first_word": pa.array(low, mask=count == 0), "last_word": pa.array(high, mask=count == 0),
                "base_labels": [",".join(sorted(base_labels.get(f, ()))) for f in range(n)],
                "labels": [",".join(sorted(labels.get(f, ()))) for f in range(n)], "score": score}
