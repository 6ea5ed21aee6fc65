"""Vectorised words, word hashes and shingles over Arrow string columns.

Texts are handled as UTF-8 bytes straight from the Arrow buffers, a few
hundred KB at a time, so memory stays bounded for any document length.
Words are identified by 64-bit hashes; letters A-Z hash like a-z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19          # bytes of text hashed at a time
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15


def _table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)], dtype=bool)


#: Word bytes when words are split at blanks (space, tab to carriage return).
BLANK_SPLIT = _table(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D))
#: Word bytes when words are letters, digits and any non-ASCII character.
ALNUM = _table(lambda b: b >= 0x80 or chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, at[-1] - at[0], at[0]), at - at[0]


def word_hashes(data: np.ndarray, rows: np.ndarray,
                word_bytes: np.ndarray = BLANK_SPLIT) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word; returns the hashes and each row's first word (one more
    entry than rows)."""
    parts, firsts, done, lo = [], [np.zeros(1, np.int64)], 0, 0
    n = len(data)
    row = 1                      # next row boundary to place
    while lo < n:
        hi = min(n, lo + BLOCK)
        if hi < n:               # end a block where no word runs on
            back = np.flatnonzero(~word_bytes[data[lo:hi]])
            if len(back):
                hi = lo + int(back[-1]) + 1
            else:                # one huge word: end after it or at the row's end
                hi = int(rows[np.searchsorted(rows, hi)])
                far = np.flatnonzero(~word_bytes[data[lo:hi]])
                hi = lo + int(far[0]) + 1 if len(far) else hi
        part = data[lo:hi]
        is_word = word_bytes[part]
        edge = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
        if is_word[0]:
            edge = np.concatenate([[0], edge])
        if is_word[-1]:
            edge = np.concatenate([edge, [len(part)]])
        start, end = edge[0::2], edge[1::2]
        last = int(np.searchsorted(rows, hi, side="left"))
        cuts = rows[row:last] - lo
        inner = np.unique(cuts[(cuts > 0) & (cuts < len(part))])
        inner = inner[is_word[inner - 1] & is_word[inner]]
        if len(inner):           # rows that meet without a separator
            start = np.sort(np.concatenate([start, inner]))
            end = np.sort(np.concatenate([end, inner]))
        size = 1 << max(19, int(len(part)).bit_length())
        up, down = _powers(size)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_letters()[part] * up[:len(part)], out=total[1:])
        parts.append(mix((total[end] - total[start]) * down[start]))
        firsts.append(done + np.searchsorted(start, cuts))
        done += len(start)
        row, lo = max(row, last), hi
    firsts.append(np.full(len(rows) - row, done, np.int64))
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.concatenate(firsts)


def shingles(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words inside a row, and each row's first.

    A row with 1 to k-1 words gives one shingle, its whole word sequence.
    """
    step = np.uint64(0xD6E8FEB86659FD93)
    count = np.diff(first)
    runs = np.where(count >= k, count - k + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    out = np.empty(begin[-1], np.uint64)
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    length = np.repeat(np.minimum(count, k), runs)
    out[:] = length
    for i in range(k):
        has = length > i
        if has.all():
            out = out * step + words[at + i]
        else:
            out[has] = out[has] * step + words[at[has] + i]
    return mix(out), begin


def word_hash(text: str, word_bytes: np.ndarray = BLANK_SPLIT) -> np.ndarray:
    """Hashes of the words of one string."""
    return word_hashes(*utf8(pa.array([text])), word_bytes)[0]
