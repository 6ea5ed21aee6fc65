"""SentencePiece encoding and decoding of whole texts.

A text's merged pieces are fixed by one table: for every prefix of the text,
the last piece of that prefix.  An automaton finds the pieces that end at each
character.  Exactly one of them can stand last: the one that the merging order
leaves apart from the last piece of the text before it.  Whether two pieces stay
apart depends on these two alone, so the answer is kept and used again.  The
pieces are then read from the table backwards.  This takes time in proportion to
the length of the text, however long its words are.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldlens.llm.tables import arrow_map, join_words, small_batches

BLANK = "▁"             # stands for a blank inside pieces
CACHED_WORDS = 250_000       # of each of two generations
CACHED_LENGTH = 40           # longest word that is kept


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, ids``: the ids that the SentencePiece
    library gives, without begin and end ids.

    ``model`` is the path of a BPE model file on every machine.  It must take
    texts as they are (no Unicode normalisation) behind one blank and spell
    unknown characters in bytes.  Null and empty texts have no ids.  Every row
    gives one row, those with equal or null ids too.
    """
    def encode(batches):
        encoder = _encoder(model)
        for batch in small_batches(batches, "text"):
            ids = encoder(batch.column("text"))
            ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(ends), flat)}

    return arrow_map(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded(doc_id, ids)`` -> ``doc_id, ids, text``: the text that the ids
    spell.  Bytes that are no UTF-8 give a replacement character each.  Null ids
    give a null text; a null or unknown id in a list is an error."""
    def decode(batches):
        decoder = _decoder(model)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                yield {"doc_id": part.column("doc_id"), "ids": part.column("ids"), "text": decoder(part.column("ids"))}

    return arrow_map(encoded.select("doc_id", "ids"), decode, "doc_id long, ids array<int>, text string")


class PieceTable:
    """The pieces of a BPE model and which of them stay apart side by side."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        probe = "  \ufb01  a "
        if model.decode(model.encode(probe)) != probe or not model.id_to_piece(model.encode("a")[0]).startswith(BLANK):
            raise ValueError(f"{path} changes texts before it encodes them, or puts no blank before them")
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError(f"{path} does not spell unknown characters in bytes")
        self.silent = {i for i in ids if model.is_control(i)}
        self.unknown = {i for i in ids if model.is_unknown(i)}
        self.text = {i: model.id_to_piece(i) for i in set(ids) - set(self.bytes.values()) - self.silent - self.unknown}
        self.id = {t: i for i, t in self.text.items()}
        self.score = {i: model.get_score(i) for i in self.text}
        #: The two pieces whose merging makes a piece; none for a character.
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.id.items():
            if self._comes_out(text):
                self.automaton.add_word(text, (len(text), i, {}))      # what stays apart on the left
        self.automaton.make_automaton()
        #: No piece goes on after a word, so each word can be encoded by itself.
        self.splits_words = not any(re.search(f"[^{BLANK}]{BLANK}", t) for t in self.id)
        self.size = {i: len(t) for t, i in self.id.items()} | {-1: 1}
        used = set().union(*self.id)
        self.gap = next(c for c in map(chr, range(1, 0xD800)) if c not in used)

    def _comes_out(self, text: str) -> bool:
        """Whether merging neighbours, best score first and then from the left,
        makes one piece of ``text``."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.score[self.id[a + b]], at) for at, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.id]
            if not pairs:
                return False
            at = min(pairs)[1]
            if len(parts) == 2:
                self.halves[self.id[text]] = self.id.get(parts[0], -1), self.id.get(parts[1], -1)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return True

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two pieces alone.

        Merges are undone, the latest first.  The pieces that then touch the
        border must not have had a better merge across it."""
        text, score, halves = self.text, self.score, self.halves
        until = -np.inf, 0              # score and side of the merge that ended the time looked at
        while True:
            across = self.id.get(text.get(left, "\n") + text.get(right, "\n"))
            if across is not None and (score[across], 0) > until:
                return False
            a, b = (score[p] if p in halves else np.inf for p in (left, right))
            if a == b == np.inf:
                return True
            if b <= a:                  # of equal merges the right one comes later
                until, right = (b, -1), halves[right][0]
            else:
                until, left = (a, 1), halves[left][1]

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids, as 32-bit numbers, of words whose blanks are written as in pieces."""
        text = self.gap.join(words)
        last = [-1] * len(text)             # the last piece of each prefix; -1 spells a character
        done = -1
        for end, (length, piece, after) in self.automaton.iter(text):
            if end == done:
                continue
            before = end - length
            if before >= 0:
                left = last[before]
                fits = after.get(left)
                if fits is None:
                    fits = after[left] = left < 0 or self._stay_apart(left, piece)
                if not fits:
                    continue
            last[end] = piece
            done = end
        ids, places, at, size = [], [], len(text) - 1, self.size
        while at >= 0:
            piece = last[at]
            if piece < 0:
                spelled = [self.bytes[b] for b in reversed(text[at].encode())]
                ids += spelled
                places += [at] * len(spelled)
            else:
                ids.append(piece)
                places.append(at)
            at -= size[piece]
        found = np.array(ids[::-1], np.int32).tobytes()
        begin = np.cumsum([0] + [len(w) + 1 for w in words])
        # A gap is one character between words, spelled in as many bytes.
        cuts = 4 * np.searchsorted(np.array(places[::-1], np.int64), [begin[:-1], begin[1:] - 1])
        return [found[lo:hi] for lo, hi in cuts.T.tolist()]


class _Encoder:
    """Ids of texts as 32-bit numbers; frequent words are encoded once."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts, "")
        full = pc.binary_length(texts).cast(pa.int64()).to_numpy() > 0
        texts = pc.replace_substring(pc.if_else(pa.array(full), pc.binary_join_element_wise(" ", texts, ""), ""), BLANK, " ")
        cut = next(c for c in map(chr, range(1, 0xD800)) if not pc.any(pc.match_substring(texts, c)).as_py())
        if self.table.splits_words:                 # a word and the blanks before it
            texts = pc.replace_substring_regex(texts, "( +)", cut + "\\1")
        return join_words(pc.split_pattern(texts, cut), self._word_ids)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:          # words still in use come back from the older ones
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, words))
        missing = {w: i for i, w in enumerate(words) if found[i] is None}
        for w in missing.keys() & self.older.keys():
            found[missing.pop(w)] = self.known[w] = self.older[w]
        new = sorted(missing, key=len)
        for w, ids in zip(new, self.table.encode([w.replace(" ", BLANK) for w in new])):
            found[missing[w]] = ids
            if len(w) <= CACHED_LENGTH:
                self.known[w] = ids
        return found


class _Decoder:
    """Texts of a list array of ids."""

    def __init__(self, table: PieceTable):
        spelled = {i: t.replace(BLANK, " ").encode() for i, t in table.text.items()}
        spelled |= {i: bytes([b]) for b, i in table.bytes.items()} | {i: " \u2047 ".encode() for i in table.unknown}
        spelled |= dict.fromkeys(table.silent, b"")
        self.spelled = pa.array([spelled[i] for i in range(len(spelled))], pa.binary())
        self.silent = table.silent
        self.led = {i for i, t in table.text.items() if t.startswith(BLANK)}

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        flat = ids.flatten()
        if flat.null_count:
            raise ValueError("a list of ids holds a null")
        found = pa.concat_arrays([self.spelled.take(flat), pa.array([b""])])
        ends, data = np.frombuffer(found.buffers()[1], np.int32), memoryview(found.buffers()[2])
        flat, texts, lo = flat.to_numpy(), [], 0
        for size in pc.list_value_length(ids).to_pylist():
            if size is None:
                texts.append(None)
                continue
            hi = lo + size
            while lo < hi and flat[lo] in self.silent:
                lo += 1
            led = lo < hi and flat[lo] in self.led          # the blank before every text
            texts.append(_utf8(bytes(data[ends[lo] + led:ends[hi]])))
            lo = hi
        return pa.array(texts, pa.string())


def _utf8(data: bytes) -> str:
    """The text of ``data``, with a replacement character for each stray byte."""
    text = []
    while data:
        try:
            text.append(data.decode())
            break
        except UnicodeDecodeError as stray:
            text += data[:stray.start].decode(), "\ufffd"
            data = data[stray.start + 1:]
    return "".join(text)


@lru_cache(maxsize=1)
def _table(path: str) -> PieceTable:
    return PieceTable(path)


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """One for all tasks of a worker, so that known words stay known."""
    return _Encoder(_table(path))


@lru_cache(maxsize=1)
def _decoder(path: str) -> _Decoder:
    return _Decoder(_table(path))
