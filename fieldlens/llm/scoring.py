"""Language-model scores of texts: a byte model and a word-count baseline.

The byte model is a trie of contexts for prediction by partial matching,
pretrained on counts over all training texts (see ``ppm``).  It keeps every
context and byte that was seen, so it grows with the texts and is never whole
on one machine.  The baseline needs the training count of every word.

What is common, words as well as runs of bytes, is looked up where the texts
are read.  The rest meets its counts by an exchange on parts of the vocabulary
and of the trie, which returns sums for each text; nothing common fills a part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm import ppm
from fieldlens.llm.fitting import sample_texts
from fieldlens.llm.tables import arrow_map, by_key, runs, small_batches
from fieldlens.llm.words import utf8, word_hashes
from fieldlens.session import stored

COMMON_GRAMS = 1_000_000     # most grams that are looked up without an exchange
COMMON_WORDS = 4000
HELD_GRAMS = 2_000_000       # counted in a task before they are passed on
EXCHANGED_BYTES = 8 << 20    # text whose rare words are exchanged together
SAMPLE_ROWS = 3000
_LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], np.uint8)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per input row with ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``training`` marks the rows to learn from.  Letters A-Z count as a-z, and
    tokens are the words between blanks and one end.  ``base_score`` sums
    log10((c+1) / (N+1*(V+1))) over them, c being a token's training count, N
    the count of all and V of distinct tokens; ``n_known`` counts those seen.
    ``score`` is the byte model's log10 probability of the text and its end.
    Null texts are scored as empty.  Without training rows, bytes are equally
    likely.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("train"),
                       F.xxhash64("doc_id", "text").alias("key"))
    context = docs.sparkSession.sparkContext
    grams = _grams(docs.filter("train"))
    common = context.broadcast(_common_words(docs))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exchanged = stored(_exchange(docs, common, grams, parts), "text-sums")
    common_counts = _common_counts(exchanged, len(common.value) + 2)
    rare = exchanged.agg(F.sum("vocabulary")).first()[0] or 0
    ends, tokens = int(common_counts[-2]), int(common_counts[-1] + common_counts[-2])
    distinct = int(rare + np.count_nonzero(common_counts[:-2]) + (ends > 0))
    counts = context.broadcast(np.append(common_counts[:-2], ends))
    scale = np.log10(tokens + distinct + 1)

    def score(batches):
        for batch in small_batches(batches, "text"):
            data, first = utf8(batch.column("text"))
            words, begin = word_hashes(data, first)
            at, found = _find(common.value, words)
            gain = np.where(found, np.log10(counts.value[at] + 1), 0)
            known = found & (counts.value[at] > 0)
            yield {"doc_id": batch.column("doc_id"), "key": batch.column("key"),
                   "n_tokens": np.diff(begin) + 1,
                   "known": _sums(known, begin) + int(ends > 0),
                   "gain": _sums(gain, begin) + np.log10(ends + 1)}

    scored = arrow_map(docs, score, "doc_id long, key long, n_tokens long, known long, gain double")
    return scored.join(_by_text(exchanged), "key", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("rare_gain", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(scale))).alias("base_score"),
        "score")


def _grams(texts: DataFrame) -> DataFrame:
    """``gram, n``: all grams of the training texts with their counts."""
    def count(batches):
        held = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in small_batches(batches, "text"):
            data, first = utf8(batch.column("text"))
            held = ppm.add_counts(*held, *ppm.count_grams(_LOWER[data], first))
            if len(held[0]) > HELD_GRAMS:
                yield {"gram": held[0].view(np.int64), "n": held[1]}
                held = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        yield {"gram": held[0].view(np.int64), "n": held[1]}

    return stored(arrow_map(texts.select("text"), count, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n")), "grams")


def _columns(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = counted.select("gram", "n").toArrow()
    return rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy().astype(np.int64)


def _common_grams(grams: DataFrame) -> ppm.CommonGrams:
    least = -(-(grams.agg(F.sum("n")).first()[0] or 0) // COMMON_GRAMS)
    contexts = grams.groupBy(F.shiftright("gram", 8).alias("gram")).agg(F.sum("n").alias("n"))
    return ppm.CommonGrams(*(column for counted in (grams, contexts)
                             for column in _columns(counted.filter(F.col("n") >= least))))


def _short_levels(grams: DataFrame) -> list[tuple]:
    """The trie's levels for short contexts, which every part of it needs."""
    short = F.col("gram").bitwiseAND(F.lit((1 << 8 * (ppm.SHORT + 1)) - 1))
    return ppm.levels_of(*_columns(grams.groupBy(short.alias("gram")).agg(F.sum("n").alias("n"))),
                         range(ppm.SHORT + 1))


def _common_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that are most common in a sample."""
    texts, _ = sample_texts(docs, docs.select("doc_id", F.lit(1).alias("label")), SAMPLE_ROWS)
    word, n = np.unique(word_hashes(*utf8(pa.array(texts, pa.string())))[0], return_counts=True)
    return np.sort(word[np.argsort(-n, kind="stable")[:COMMON_WORDS]])


def _find(words: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(words):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
    return at, words[at] == wanted


def _sums(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[begin[1:]] - total[begin[:-1]]


def _exchange(docs: DataFrame, common, grams: DataFrame, parts: int) -> DataFrame:
    """What rare words and grams add to the texts that hold them.

    Each batch of texts sends every part of the vocabulary its words there,
    and gets back, in rows with ``part`` from 0 to parts-1, the places of its
    ``texts`` that have such words, with ``known`` tokens and their ``gain``.
    One row of each part has the part's number of distinct training words.
    Parts of the byte model follow from ``parts`` on; their rows have the
    places ``scored`` and a ``score`` for each.  Rows with ``part`` < 0 have the
    ``keys`` of a batch's texts, their scores over common grams, and summed
    training counts of the common words, then of texts and of words.
    """
    context = docs.sparkSession.sparkContext
    common_grams = context.broadcast(_common_grams(grams))
    short_levels = context.broadcast(_short_levels(grams))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(small_batches(batches, "text", EXCHANGED_BYTES)):
            data, first = utf8(batch.column("text"))
            score, gram, holder = common_grams.value.score(_LOWER[data], first)
            words, begin = word_hashes(data, first)
            train = batch.column("train").to_numpy(zero_copy_only=False).astype(bool)
            text = np.repeat(np.arange(len(train)), np.diff(begin))
            at, found = _find(common.value, words)
            seen = np.bincount(at[found & train[text]], minlength=len(common.value))
            totals = np.append(seen, [train.sum(), train[text].sum()]).astype(np.int64)
            rows = [(-1 - (number + (task >> 32)) % parts, batch.column("key").to_numpy().tobytes(), b"",
                     np.arange(len(train), dtype=np.uint32).tobytes(), score.tobytes(), totals.tobytes())]
            words, text = words[~found], text[~found].astype(np.uint32)
            order = np.argsort(words, kind="stable")
            words, text = words[order], text[order]
            start = runs(words)
            distinct = words[start[:-1]]
            trained = np.diff(np.concatenate([[0], np.cumsum(train[text])])[start])
            # The hashes are sorted, so each part of the vocabulary is a range.
            borders = [((1 << 64) * p) // parts for p in range(1, parts)]
            cut = np.concatenate([[0], np.searchsorted(distinct, np.array(borders, np.uint64)), [len(distinct)]])
            for part, (lo, hi) in enumerate(zip(cut[:-1], cut[1:])):
                if hi > lo:
                    counts = np.stack([np.diff(start[lo:hi + 1]), trained[lo:hi]]).astype(np.uint32)
                    rows.append((part, b"", distinct[lo:hi].tobytes(), text[start[lo]:start[hi]].tobytes(),
                                 counts.tobytes(), b""))
            order = np.lexsort((gram, ppm.home(gram, parts)))
            gram, holder = gram[order], holder[order].astype(np.uint32)
            start = runs(gram)
            distinct, repeats = gram[start[:-1]], np.diff(start).astype(np.uint32)
            cut = runs(ppm.home(distinct, parts))
            for lo, hi in zip(cut[:-1], cut[1:]):
                rows.append((parts + int(ppm.home(distinct[lo:lo + 1], parts)[0]), b"", distinct[lo:hi].tobytes(),
                             holder[start[lo]:start[hi]].tobytes(), repeats[lo:hi].tobytes(), b""))
            yield {"batch": np.full(len(rows), task + number),
                   **dict(zip(("part", "keys", "words", "texts", "counts", "totals"), zip(*rows)))}

    def deal_model(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for gram, n in _held(batches):
            part = ppm.home(gram, parts)
            order = np.argsort(part, kind="stable")
            gram, n, part = gram[order], n[order], part[order]
            cut = runs(part)
            rows = len(cut) - 1
            yield {"part": parts + part[cut[:-1]], "batch": np.full(rows, -1), "keys": [b""] * rows,
                   "words": [gram[lo:hi].tobytes() for lo, hi in zip(cut[:-1], cut[1:])], "texts": [b""] * rows,
                   "counts": [n[lo:hi].tobytes() for lo, hi in zip(cut[:-1], cut[1:])], "totals": [b""] * rows}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in by_key(batches, "part"):
            n = len(part)
            none = {name: [b""] * n for name in ("texts", "known", "gain", "scored", "score")} | {
                "vocabulary": np.zeros(n, np.int64)}
            if part["part"][0].as_py() < 0:
                totals = sum(np.frombuffer(t.as_py(), np.int64) for t in part["totals"])
                yield none | {"part": part["part"], "batch": part["batch"], "keys": part["keys"],
                              "scored": part["texts"], "score": part["counts"],
                              "totals": [totals.tobytes()] + [b""] * (n - 1)}
                continue
            if part["part"][0].as_py() >= parts:
                learned = part["batch"].to_numpy() < 0
                asking = part.filter(pa.array(~learned))
                if len(asking):
                    own = {name: part[name].filter(pa.array(learned)).to_pylist() for name in ("words", "counts")}
                    trie = ppm.ByteTrie(short_levels.value + ppm.levels_of(
                        np.frombuffer(b"".join(own["words"]), np.uint64),
                        np.frombuffer(b"".join(own["counts"]), np.int64), range(ppm.SHORT + 1, ppm.ORDER + 1)))
                    scored, score = zip(*(_gram_sums(trie, *row) for row in zip(
                        *(asking[name].to_pylist() for name in ("words", "texts", "counts")))))
                    yield {name: values[:len(asking)] for name, values in none.items()} | {
                        "part": asking["part"], "batch": asking["batch"], "keys": asking["keys"],
                        "totals": asking["totals"], "scored": scored, "score": score}
                continue
            words = [np.frombuffer(w.as_py(), np.uint64) for w in part["words"]]
            counts = [np.frombuffer(c.as_py(), np.uint32).reshape(2, -1) for c in part["counts"]]
            distinct, at = np.unique(np.concatenate(words), return_inverse=True)
            count = np.bincount(at, np.concatenate([c[1] for c in counts]), minlength=len(distinct))
            rows, lo = [], 0
            for texts, (repeats, _) in zip(part["texts"], counts):
                seen = count[at[lo:lo + len(repeats)]]
                lo += len(repeats)
                text, place = np.unique(np.frombuffer(texts.as_py(), np.uint32), return_inverse=True)
                known = np.bincount(place, np.repeat(seen > 0, repeats)).astype(np.int32)
                gain = np.bincount(place, np.repeat(np.log10(seen + 1), repeats))
                rows.append((text.tobytes(), known.tobytes(), gain.tobytes()))
            yield none | {"part": part["part"], "batch": part["batch"], "keys": part["keys"], "totals": part["totals"],
                          "vocabulary": [np.count_nonzero(count)] + [0] * (n - 1),
                          **dict(zip(("texts", "known", "gain"), zip(*rows)))}

    sent = "part int, batch long, keys binary, words binary, texts binary, counts binary, totals binary"
    dealt = arrow_map(docs, deal, sent).unionByName(arrow_map(grams, deal_model, sent)) \
        .repartition(parts, "part").sortWithinPartitions("part")
    return arrow_map(dealt, meet, "part int, batch long, keys binary, texts binary, known binary, gain binary,"
                                  " scored binary, score binary, totals binary, vocabulary long")


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counted grams, about HELD_GRAMS at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= HELD_GRAMS:
            yield _joined(held)
            held, size = [], 0
    if size:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    rows = pa.Table.from_batches(batches)
    return rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy()


def _gram_sums(trie: ppm.ByteTrie, grams: bytes, texts: bytes, repeats: bytes) -> tuple[bytes, bytes]:
    """Texts of a batch, and their log10 probabilities over the given grams."""
    value = trie.log10(np.frombuffer(grams, np.uint64))
    text, place = np.unique(np.frombuffer(texts, np.uint32), return_inverse=True)
    return text.tobytes(), np.bincount(place, np.repeat(value, np.frombuffer(repeats, np.uint32))).tobytes()


def _common_counts(exchanged: DataFrame, size: int) -> np.ndarray:
    def entries(batches):
        for batch in batches:
            for totals in batch.column("totals").to_pylist():
                values = np.frombuffer(totals, np.int64)
                at = np.flatnonzero(values)
                yield {"at": at, "n": values[at]}

    rows = arrow_map(exchanged.filter("part < 0 and length(totals) > 0").select("totals"), entries,
                     "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size, np.int64)
    for row in rows:
        counts[row["at"]] = row["n"]
    return counts


def _by_text(exchanged: DataFrame) -> DataFrame:
    """``key, rare_known, rare_gain, score``: sums over all parts."""
    def add(batches):
        for rows in by_key(batches, "batch"):
            keys, text, known, gain, scored, score = (
                np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (
                    ("keys", np.int64), ("texts", np.uint32), ("known", np.int32), ("gain", np.float64),
                    ("scored", np.uint32), ("score", np.float64)))
            yield {"key": keys, "rare_known": np.bincount(text, known, minlength=len(keys)).astype(np.int64),
                   "rare_gain": np.bincount(text, gain, minlength=len(keys)),
                   "score": np.bincount(scored, score, minlength=len(keys))}

    rows = exchanged.select("batch", "keys", "texts", "known", "gain", "scored", "score").repartition("batch") \
        .sortWithinPartitions("batch")
    return arrow_map(rows, add, "key long, rare_known long, rare_gain double, score double").dropDuplicates(["key"])
