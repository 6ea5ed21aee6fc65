"""A byte-context trie that predicts text by partial matching (PPM).

The next byte is coded in the longest known context of up to ORDER bytes.  If
the context does not know the byte, an escape is coded and the next shorter
context tried, without the bytes that the longer one would have coded
(symbol exclusion).  Below the empty context all bytes are equally likely.
Texts are framed by the byte END, so probabilities add up to 1 over all texts.
"""

from __future__ import annotations

import numpy as np

ORDER = 5                    # bytes of context
END = 255                    # never part of UTF-8; before and after each text
SYMBOLS = 256
FRAME = 8                    # bytes that frame a text: its end, and context for the next one
BLOCK = 1 << 15              # grams looked up at a time
SHORT = 2                    # contexts of up to so many bytes are few in any corpus


def framed_grams(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the framed texts together with the 7 bytes before it.

    Returns a view with one big-endian number for each byte, the coded byte
    lowest, and a mask of the bytes to code: those of the texts and one END
    after each.
    """
    n = len(first) - 1
    framed = np.full(len(data) + n * FRAME + 7, END, np.uint8)
    begin = first + np.arange(n + 1) * FRAME + 7
    coded = np.ones(len(framed), bool)
    coded[:7] = False
    coded[(begin[1:, None] - np.arange(1, FRAME)).ravel()] = False
    text = coded.copy()
    text[begin[1:] - FRAME] = False
    framed[text] = data
    return np.ndarray(len(framed) - 7, ">u8", framed, strides=(1,)), coded[7:]


def count_grams(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of ORDER bytes and the coded one, and their counts."""
    view, coded = framed_grams(data, first)
    gram = np.sort(view[coded].astype(np.uint64) & _mask(ORDER + 1))
    start = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])) if len(gram) else np.zeros(0, np.int64)
    return gram[start], np.diff(np.append(start, len(gram)))


def add_counts(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted lists of distinct grams with their counts."""
    at = np.minimum(np.searchsorted(a, b), max(0, len(a) - 1))
    old = a[at] == b if len(a) else np.zeros(len(b), bool)
    n_a = n_a.copy()
    n_a[at[old]] += n_b[old]
    place = np.searchsorted(a, b[~old])
    return np.insert(a, place, b[~old]), np.insert(n_a, place, n_b[~old])


def _mask(size: int) -> np.uint64:
    return np.uint64((1 << 8 * size) - 1)


class ByteTrie:
    """The trie as one hash table per order, from counted grams."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        """``levels`` has, for each context length from 0 to ORDER, the grams
        and their counts, and the contexts and their total counts.

        A gram's shorter forms must be there as well.
        """
        self.pairs, self.nodes = [], []
        sets = []
        for key, n, context, total in levels:
            a, b = np.argsort(key), np.argsort(context)
            key, n, context, total = key[a], n[a], context[b], total[b]
            has = np.isin(context, key >> np.uint64(8))
            context, total = context[has], total[has]
            owner = np.searchsorted(context, key >> np.uint64(8))
            known = np.bincount(owner, minlength=len(context)) / 2
            # Half a count of every known byte pays for the escape.
            sets.append((key, n - 0.5, owner, context, total - known, known))
        for order, (key, n, owner, context, total, known) in enumerate(sets):
            rare = total - np.bincount(owner, n, minlength=len(context))
            whole = total + known
            self.pairs.append(_Table(key, [np.log10(n), np.log10(n / whole[owner])]))
            escape = (rare + known) / whole
            if order:
                low_key, low_n, _, low_context, low_total, low_known = sets[order - 1]
                shorter = np.searchsorted(low_context, context & _mask(order - 1))
                same = np.searchsorted(low_key, key & _mask(order))
                low_rare = low_total - np.bincount(sets[order - 1][2], low_n, minlength=len(low_context))
                new = low_known[shorter] - known
                rest = low_total[shorter] - np.bincount(owner, low_n[same], minlength=len(context)) + new
                further = low_rare[shorter] + new
            else:
                rest, further = SYMBOLS - 2 * known, np.zeros(len(context))
            open_rest = rest > 0
            self.nodes.append(_Table(context, [
                np.log10(escape), np.log10(np.where(open_rest, rest, 1)),
                np.log10(np.where(open_rest & (further > 0), further, 1) / np.where(open_rest, rest, 1))]))

    def score(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of each text, its end included."""
        view, coded = framed_grams(data, first)
        total = np.zeros(len(view) + 1)
        for lo in range(0, len(view), BLOCK):
            part = self.log10(view[lo:lo + BLOCK].astype(np.uint64))
            total[lo + 1:lo + 1 + len(part)] = np.where(coded[lo:lo + BLOCK], part, 0)
        begin = first + np.arange(len(first)) * FRAME
        return np.add.reduceat(total, begin[:-1] + 1) if len(first) > 1 else np.zeros(0)

    def log10(self, gram: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's lowest byte after the others."""
        slot, found = self.pairs[ORDER].find(gram & _mask(ORDER + 1))
        out = self.pairs[ORDER].values[1][slot].astype(float)
        todo = np.flatnonzero(~found)
        if len(todo):
            out[todo] = self._after_escape(gram[todo])
        return out

    def _after_escape(self, gram: np.ndarray) -> np.ndarray:
        """The same where the longest context does not know the byte."""
        out = np.zeros(len(gram))
        todo = np.arange(len(gram))
        entered = np.zeros(len(gram), bool)        # a longer context was left by an escape
        rest = np.zeros((2, len(gram)))            # what that context leaves to the next one
        for order in range(ORDER, -1, -1):
            if order < ORDER:
                pairs = self.pairs[order]
                slot, found = pairs.find(gram[todo] & _mask(order + 1))
                hit, slot = todo[found], slot[found]
                out[hit] += np.where(entered[hit], pairs.values[0][slot] - rest[0, hit], pairs.values[1][slot])
                todo = todo[~found]
            nodes = self.nodes[order]
            slot, known = nodes.find((gram[todo] & _mask(order + 1)) >> np.uint64(8))
            out[todo] += np.where(entered[todo], rest[1, todo], np.where(known, nodes.values[0][slot], 0))
            entered[todo] |= known
            rest[:, todo[known]] = [nodes.values[1][slot[known]], nodes.values[2][slot[known]]]
        out[todo] -= np.where(entered[todo], rest[0, todo], np.log10(SYMBOLS))
        return out


def levels_of(gram: np.ndarray, count: np.ndarray, orders: range = range(ORDER + 1)) -> list[tuple]:
    """The levels of a trie for some context lengths, from counted grams."""
    def total(key, n):
        key, at = np.unique(key, return_inverse=True)
        return key, np.bincount(at, n, minlength=len(key))

    levels = []
    for order in orders:
        key, n = total(gram & _mask(order + 1), count)
        levels.append((key, n, *total(key >> np.uint64(8), n)))
    return levels


def home(gram: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model, 0 to parts-1, that a gram belongs to.

    It depends on the last SHORT + 1 bytes of the context alone, so a part has
    all that follows its longer contexts.
    """
    context = (gram >> np.uint64(8)) & _mask(SHORT + 1)
    return ((context * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


class CommonGrams:
    """Probabilities of the training grams that texts need most often."""

    def __init__(self, key: np.ndarray, n: np.ndarray, context: np.ndarray, total: np.ndarray):
        """Grams with their counts, and at least their contexts with total counts."""
        order = np.argsort(context)
        whole = total[order][np.searchsorted(context[order], key >> np.uint64(8))]
        self.table = _Table(key, [np.log10((n - 0.5) / whole)])

    def score(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's log10 probability over its common grams; every other
        gram to code, and the text that it stands in."""
        view, coded = framed_grams(data, first)
        begin = first + np.arange(len(first)) * FRAME
        total = np.zeros(len(view) + 1)
        others, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for lo in range(0, len(view), BLOCK):
            at = lo + np.flatnonzero(coded[lo:lo + BLOCK])
            gram = view[at].astype(np.uint64) & _mask(ORDER + 1)
            slot, found = self.table.find(gram)
            total[at[found]] = self.table.values[0][slot[found]]
            others.append(gram[~found])
            places.append(at[~found])
        text = np.searchsorted(begin, np.concatenate(places), side="right") - 1
        score = np.add.reduceat(total, begin[:-1]) if len(first) > 1 else np.zeros(0)
        return score, np.concatenate(others), text


class _Table:
    """Columns of float32 values by 64-bit key, found with vectorised probing."""

    FREE = np.uint64((1 << 64) - 1)

    def __init__(self, key: np.ndarray, columns: list[np.ndarray]):
        bits = max(4, int(2 * len(key)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.key = np.full(1 << bits, self.FREE)
        self.values = [np.zeros(1 << bits, np.float32) for _ in columns]
        waiting, slot = np.arange(len(key)), self._slot(key)
        while len(waiting):
            free = self.key[slot] == self.FREE
            self.key[slot[free]] = key[waiting[free]]
            placed = self.key[slot] == key[waiting]
            for values, column in zip(self.values, columns):
                values[slot[placed]] = column[waiting[placed]]
            waiting, slot = waiting[~placed], (slot[~placed] + 1) & (len(self.key) - 1)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each key and whether the key is there."""
        slot = self._slot(key)
        held = self.key[slot]
        found = held == key
        waiting = np.flatnonzero(~found & (held != self.FREE))
        while len(waiting):
            slot[waiting] = (slot[waiting] + 1) & (len(self.key) - 1)
            held = self.key[slot[waiting]]
            found[waiting] = held == key[waiting]
            waiting = waiting[(held != key[waiting]) & (held != self.FREE)]
        return slot, found
