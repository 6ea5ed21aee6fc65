"""Pack tokenised documents into training sequences with little padding.

Documents are tokenised and cut into full sequences and a rest.  Only the
histogram of rest lengths, at most one row for each length, reaches the
driver.  Shortest-pack-first packing fills patterns of lengths from it,
longest lengths first, always into the emptiest pattern, and counts how often
each pattern is used.  The patterns are then joined back to the documents by
each piece's rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldlens.llm.tables import arrow_map, join_words, small_batches
from fieldlens.session import stored

CACHED_WORDS = 400_000       # of each of two generations


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = 2048, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per piece of a document.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids
    (the end id included) the piece holds, ``sequence_id`` and ``offset``
    where it goes, and ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit numbers.  ``with_ids`` adds the ids themselves.
    ``tokenizer`` is the path of a tokenizers JSON file on every machine.
    Null and empty texts consist of the end id alone; rows with equal or null
    ids are packed like all others.
    """
    def cut(batches):
        ids_of = _word_tokenizer(tokenizer)
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of(batch.column("text"))):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, sequence_tokens):
                    part = ids[start * 4:(start + sequence_tokens) * 4]
                    length = len(part) // 4
                    rows.append((doc_id, start, length, zlib.crc32(part), total, task, seen[length],
                                 part if with_ids else None))
                    seen[length] += 1
            names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place", "ids")
            yield dict(zip(names, zip(*rows)))

    pieces = stored(arrow_map(docs.select("doc_id", "text"), cut,
                              "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
                              " task int, place long, ids binary"), "pieces")
    by_task = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "lengths")
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(_places(pack_lengths(histogram, sequence_tokens)))
    before = by_task.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = pieces.join(before.select("length", "task", F.coalesce("before", F.lit(0)).alias("before")),
                         ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for size in np.unique(length).tolist():
                own = length == size
                sequence[own], offset[own] = _lookup(plan.value[size], rank[own], size)
            yield {**{c: batch.column(c) for c in kept}, "sequence_id": sequence, "offset": offset}

    return arrow_map(ranked.select(*kept, "rank"), place,
                     "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
                     + " ids binary," * with_ids + " sequence_id long, offset long")


class _WordTokenizer:
    """Token ids of whole texts, word by word.

    For tokenizers that drop blanks and never join across them, a text's ids
    are those of its words in turn, so each word is tokenised once.  Where the
    tokenizer ignores case, and where it splits a stop or comma from letters,
    words that differ only by these share the work.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.ignores_case = self._ids("TEXT Word") == self._ids("text word")
        self.ends = tuple(m for m in ".," if self._ids(f"word{m}") == self._ids("word") + self._ids(m))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __call__(self, texts: pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts, "")
        if self.ignores_case:                       # special tokens do not ignore case
            texts = pc.if_else(pc.match_substring(texts, "<"), texts, pc.ascii_lower(texts))
        return join_words(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "), self._word_ids)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:          # words still in use come back from the older ones
            self.known, self.older = {"": b""}, self.known
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        missing = {words[i] for i in new}
        ended = {w for w in missing if w.endswith(self.ends) and w[:-1].lower().isalpha()} if self.ends else set()
        missing = (missing - ended | {w[:-1] for w in ended} | set(self.ends)) - self.known.keys()
        again = missing & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        self._learn(list(missing - again))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in ended)
        for i in new:
            found[i] = self.known[words[i]]
        return found

    def _learn(self, words: list[str]) -> None:
        for i in range(0, len(words), 2000):
            some = words[i:i + 2000]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            begin = np.cumsum([0] + [len(w) + 1 for w in some])
            at = np.searchsorted(np.array([o[0] for o in found.offsets]), begin) if len(ids) else begin * 0
            for word, lo, hi in zip(some, at[:-1].tolist(), at[1:].tolist()):
                self.known[word] = ids[lo:hi].tobytes()


@lru_cache(maxsize=1)
def _word_tokenizer(path: str) -> _WordTokenizer:
    """One for all tasks of a worker, so that known words stay known."""
    return _WordTokenizer(path)


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Shortest-pack-first packing: ``(times used, [(length, repeats)...])``.

    Each length goes into the patterns with the most room left.  A length
    splits at most one pattern and opens at most two, so the number of
    patterns is bounded by the number of lengths, not by that of documents.
    """
    open_patterns: list[tuple[int, int, int, list]] = []      # -room, order, times, content
    done, order = [], 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_patterns and -open_patterns[0][0] >= length:
                room, _, times, content = heapq.heappop(open_patterns)
                room = -room
            else:
                room, content = capacity, []
                times = max(1, left // (capacity // length))
            repeats = min(room // length if not content else 1, max(1, left // times))
            used = min(times, left // repeats)
            if used < times:
                order += 1
                heapq.heappush(open_patterns, (-room, order, times - used, content))
            left -= used * repeats
            room -= length * repeats
            content = content + [(length, repeats)]
            order += 1
            if room:
                heapq.heappush(open_patterns, (-room, order, used, content))
            else:
                done.append((used, content))
    return done + [(times, content) for _, _, times, content in open_patterns]


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> dict[int, np.ndarray]:
    """For each length, its runs of ranks: first rank, first sequence, first
    offset and pieces a sequence."""
    runs, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for times, content in patterns:
        offset = 0
        for length, repeats in content:
            runs[length].append((ranks[length], sequence, offset, repeats))
            ranks[length] += times * repeats
            offset += length * repeats
        sequence += times
    return {length: np.array(r).T for length, r in runs.items()}


def _lookup(runs: np.ndarray, rank: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    first, sequence, offset, repeats = runs[:, np.searchsorted(runs[0], rank, side="right") - 1]
    return sequence + (rank - first) // repeats, offset + (rank - first) % repeats * length
