"""N-gram Jaccard join: documents whose word shingle sets overlap.

Prefix filtering.  Shingles get one order for the whole corpus, rare ones
first, from counts over all documents in a table that grows with the texts: in
a crowded one rare and common shingles look alike, and common ones bring
unrelated documents together.  Two sets
that reach the threshold must share shingles among the first few of each, so
only these prefixes are joined.  Documents with equal sets count as one class
throughout.

* Prefix entries are sorted by shingle and streamed.  A shingle with few
  classes emits its pairs of fitting length, with the number of prefix
  shingles that they share; pairs sharing too few for the threshold are
  dropped (positional filter).  A shingle with many classes links each of
  them to the first one instead, which takes one row each.
* The components of these links are small groups of likely partners.  A group
  is verified in tiles of bounded size, so each pair is verified in just one
  place: again by prefix, length and position, then by a suffix filter, then
  exactly.  Only links and counts leave a tile, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.tables import arrow_map, by_key, runs, small_batches
from fieldlens.llm.words import mix, shingles, utf8, word_hashes
from fieldlens.operators.graph import link_components
from fieldlens.session import stored

CELL_BYTES = 512         # of text for each cell of the shingle count table
ORDER_BITS = (20, 26)    # it has 2**20 cells at least and 2**26 at most, a byte each
SEGMENT = 1 << 14        # cells that are summed together
PAIRED_CLASSES = 48      # a shingle with more classes links them to the first
TILE_SHINGLES = 500_000  # size of each side of a verification tile
SUFFIX_BINS = 16
MARK_SEGMENT = 1 << 15   # bits that are set together in the table of marked ids
MARK_SEGMENTS = 1 << 13  # most segments of that table: 32 MB
_LOW = np.uint64((1 << 56) - 1)


def jaccard_groups(docs: DataFrame, words: int = 5, threshold: str = "0.8") -> DataFrame:
    """Groups of documents linked by a shingle Jaccard similarity.

    ``docs(doc_id, text)`` -> ``doc_id, n_shingles, n_links, component_id``,
    one row per input row.  Letters A-Z count as a-z and words are split at
    blanks.  A text with fewer than ``words`` words has its whole word
    sequence as its one shingle.  Null, empty and blank texts have no
    shingles, no links and their own id as component.  A row with a null id
    gets null as component and takes no part.  ``n_links`` counts the other
    rows that reach the threshold, equal ones included.
    """
    limit = Fraction(threshold)
    docs = docs.select("doc_id", "text")
    order = docs.sparkSession.sparkContext.broadcast(_rare_first(docs, words))
    sets = stored(_with_prefixes(docs, words, limit, order), "shingle-prefixes")

    linked = sets.filter("doc_id is not null and n_shingles > 0")
    classes = stored(linked.groupBy("class").agg(F.min("doc_id").alias("first_id"),
                                                 F.count(F.lit(1)).alias("copies"),
                                                 F.first("n_shingles").alias("n_shingles")), "classes")
    groups = _likely_groups(linked, classes, limit)
    found = stored(_verified(docs, groups, words, limit, order), "verified")

    labels = link_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    named = labels.join(classes.select(F.col("class").alias("node"), "first_id"), "node")
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "label").select(F.col("node").alias("class"), "component_id")
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    per_class = classes.join(named, "class", "left").join(links, "class", "left").select(
        "class", F.coalesce("component_id", "first_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    sets = sets.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("class")).alias("class"))
    return sets.join(stored(per_class, "class-groups"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int):
    """Each batch with a list of its rows' sorted distinct shingles."""
    for batch in small_batches(batches, "text"):
        values, first = shingles(*word_hashes(*utf8(batch.column("text"))), words)
        yield batch, [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:])]


def _order_bits(text_bytes: int) -> int:
    """The shingle count table has two to this power cells."""
    least, most = ORDER_BITS
    return min(most, max(least, (text_bytes // CELL_BYTES).bit_length()))


def _cells(shingle_set: np.ndarray, size: int) -> np.ndarray:
    """The cells of shingles in a count table of ``size``, a power of two."""
    return (shingle_set >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _rare_first(docs: DataFrame, words: int) -> np.ndarray:
    """A frequency step for each cell of the shingle count table.

    Counts of all documents are summed in Spark; a byte for each cell reaches
    the driver.  Shingles that share a cell share its count, which can only make
    the order less sharp, never the result different.
    """
    size = 1 << _order_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def count(batches):
        total = np.zeros(size, np.uint32)
        for _, sets in _shingle_sets(batches, words):
            np.add.at(total, _cells(np.concatenate(sets), size), np.uint32(1))
        pack = zstandard.ZstdCompressor(1).compress
        for first in range(0, size, SEGMENT * 64):
            parts = total[first:first + SEGMENT * 64].reshape(-1, SEGMENT)
            yield {"segment": range(first // SEGMENT, first // SEGMENT + len(parts)),
                   "counts": [pack(part.tobytes()) for part in parts]}

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in by_key(parts, "segment"):
            total = np.zeros(SEGMENT)
            for packed in part["counts"]:
                total += np.frombuffer(zstandard.decompress(packed.as_py()), np.uint32)
            step = np.minimum(255, 8 * np.log2(total + 1)).astype(np.uint8)
            yield {"segment": part["segment"][:1], "counts": [step.tobytes()]}

    schema = "segment int, counts binary"
    counts = arrow_map(docs.select("text"), count, schema).repartition("segment")
    rows = arrow_map(counts.sortWithinPartitions("segment"), add, schema).collect()
    steps = np.zeros((size // SEGMENT, SEGMENT), np.uint8)
    for row in rows:
        steps[row["segment"]] = np.frombuffer(row["counts"], np.uint8)
    return steps.reshape(-1)


def _ordered(shingle_set: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The set in corpus order: frequency step in the top byte, then hash."""
    step = order[_cells(shingle_set, len(order))].astype(np.uint64)
    return np.sort((step << np.uint64(56)) | (shingle_set & _LOW))


def _least(size, limit: Fraction):
    """ceil(limit * size) in whole numbers."""
    return -(-size * limit.numerator // limit.denominator)


def _overlap(a, b, limit: Fraction):
    """Shared shingles needed by sets of sizes a and b."""
    return -(-(a + b) * limit.numerator // (limit.numerator + limit.denominator))


def _with_prefixes(docs: DataFrame, words: int, limit: Fraction, order) -> DataFrame:
    def build(batches):
        for batch, sets in _shingle_sets(batches, words):
            prefix = [_ordered(s, order.value)[:len(s) - _least(len(s), limit) + 1] for s in sets]
            ends = np.cumsum([0] + [len(p) for p in prefix])
            yield {"doc_id": batch.column("doc_id"),
                   "class": [_class_of(s) for s in sets],
                   "n_shingles": [len(s) for s in sets],
                   "prefix": pa.ListArray.from_arrays(
                       pa.array(ends, pa.int32()), pa.array(np.concatenate(prefix).view(np.int64)))}

    return arrow_map(docs, build, "doc_id long, class long, n_shingles long, prefix array<long>")


def _class_of(shingle_set: np.ndarray) -> int:
    """A 64-bit fingerprint of a set; equal sets have equal ones."""
    total = shingle_set.sum(dtype=np.uint64) + np.uint64(len(shingle_set))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _likely_groups(linked: DataFrame, classes: DataFrame, limit: Fraction) -> DataFrame:
    """Classes that may link, by group: ``class, doc_id, copies, group, tiles``."""
    entries = linked.groupBy("class").agg(F.first("n_shingles").alias("size"),
                                          F.first("prefix").alias("prefix")).select(
        "class", "size", F.explode("prefix").alias("shingle"))
    entries = entries.repartition("shingle").sortWithinPartitions("shingle")
    pairs = arrow_map(entries, lambda b: _prefix_pairs(b, limit),
                      "a long, b long, size_a long, size_b long, shared long, common boolean")
    pairs = pairs.groupBy("a", "b").agg(F.first("size_a").alias("x"), F.first("size_b").alias("y"),
                                        F.sum("shared").alias("shared"), F.max("common").alias("common"))
    p, q = limit.numerator, limit.denominator
    needed = F.expr(f"((x + y) * {p} + {p + q - 1}) div {p + q} + 1"
                    f" - (greatest(x, y) * {p} + {q - 1}) div {q}")
    groups = link_components(pairs.filter(F.col("common") | (F.col("shared") >= needed)))
    members = groups.select(F.col("node").alias("class"), F.col("label").alias("group")).join(classes, "class")
    sizes = members.groupBy("group").agg(
        F.greatest(F.lit(1), F.floor(F.sqrt(F.count(F.lit(1))) / 2.5),
                   F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("tiles"))
    return members.join(sizes, "group").select("class", F.col("first_id").alias("doc_id"), "copies",
                                               "group", "tiles")


def _prefix_pairs(batches: Iterator[pa.RecordBatch], limit: Fraction) -> Iterator[dict]:
    """Pairs of classes that share a prefix shingle, from entries sorted by
    shingle.  At most PAIRED_CLASSES entries of one shingle are held."""
    held = np.zeros((3, 0), np.int64)       # shingle, class, size
    common: tuple[int, int, int] | None = None   # a common shingle, its first class and size
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("shingle", "class", "size")])
        rows = np.concatenate([held, rows], axis=1)
        at = runs(rows[0])
        start, length = at[:-1], np.diff(at)
        out = []
        if common and len(start) and rows[0, 0] == common[0]:
            out.append(_to_first(rows[:, :length[0]], common))
            start, length = start[1:], length[1:]
        many = length > PAIRED_CLASSES
        for lo, n in zip(start[many], length[many]):
            common = tuple(rows[:, lo])
            out.append(_to_first(rows[:, lo + 1:lo + n], common))
        last_is_common = len(rows[0]) and common and rows[0, -1] == common[0]
        held = rows[:, :0] if last_is_common or not len(start) else rows[:, start[-1]:]
        whole = ~many if last_is_common else ~many & (start < (start[-1] if len(start) else 0))
        out.append(_paired(rows, start[whole], length[whole], limit))
        yield _pair_columns(out)
    at = runs(held[0])
    yield _pair_columns([_paired(held, at[:-1], np.diff(at), limit)])


def _to_first(rows: np.ndarray, first: tuple[int, int, int]) -> np.ndarray:
    n = rows.shape[1]
    return np.stack([np.full(n, first[1]), rows[1], np.full(n, first[2]), rows[2],
                     np.zeros(n, np.int64), np.ones(n, np.int64)])


def _paired(rows: np.ndarray, start: np.ndarray, length: np.ndarray, limit: Fraction) -> np.ndarray:
    """All pairs inside short runs whose sizes can reach the threshold."""
    parts = [np.zeros((6, 0), np.int64)]
    for n in np.unique(length[length > 1]):
        i, j = np.triu_indices(n, 1)
        begin = start[length == n][:, None]
        a, b = rows[:, (begin + i).ravel()], rows[:, (begin + j).ravel()]
        fits = np.minimum(a[2], b[2]) >= _least(np.maximum(a[2], b[2]), limit)
        a, b = a[:, fits], b[:, fits]
        swap = a[1] > b[1]
        a[:, swap], b[:, swap] = b[:, swap], a[:, swap]
        parts.append(np.stack([a[1], b[1], a[2], b[2], np.ones(len(a[0]), np.int64),
                               np.zeros(len(a[0]), np.int64)]))
    return np.concatenate(parts, axis=1)


def _pair_columns(parts: list[np.ndarray]) -> dict:
    """One row for each pair of a batch, its shared shingles summed."""
    a, b, x, y, shared, common = np.concatenate(parts, axis=1)
    order = np.lexsort((b, a))
    a, b, x, y, shared, common = (v[order] for v in (a, b, x, y, shared, common))
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    at = np.flatnonzero(new)
    if len(at):
        shared, common = np.add.reduceat(shared, at), np.maximum.reduceat(common, at)
    return {"a": a[at], "b": b[at], "size_a": x[at], "size_b": y[at], "shared": shared,
            "common": pa.array(common.astype(bool))}


def _verified(docs: DataFrame, groups: DataFrame, words: int, limit: Fraction, order) -> DataFrame:
    """Exact links inside the groups: for each class and tile, the smallest
    class it is linked to there and the number of documents it links to."""
    side = F.pmod("class", "tiles").cast("int")
    placed = groups.withColumn("side", side).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    placed = placed.select(
        "doc_id", "class", "copies", "side", (F.col("side") != F.col("other")).alias("across"),
        F.xxhash64("group", F.least("side", "other"), F.greatest("side", "other")).alias("tile"))
    rows = _marked(docs, groups).join(placed, "doc_id").repartition("tile").sortWithinPartitions("tile")

    def verify(batches):
        for tile in by_key(batches, "tile"):
            values, first = shingles(*word_hashes(*utf8(tile["text"])), words)
            sets, seen, keep = [], set(), []
            for i, name in enumerate(tile["class"].to_pylist()):
                own = np.unique(values[first[i]:first[i + 1]])
                if name not in seen and _class_of(own) == name:   # ids may repeat with other texts
                    seen.add(name)
                    keep.append(i)
                    sets.append(_ordered(own, order.value))
            part = tile.select(["class", "copies", "side", "across"]).take(keep)
            columns = [part[c].to_numpy() for c in ("class", "copies", "side")]
            across = len(keep) > 0 and part["across"][0].as_py()
            root, links = _links(sets, columns[1], columns[2] if across else None, limit)
            has = links > 0
            yield {"class": columns[0][has], "root": columns[0][root[has]], "links": links[has]}

    return arrow_map(rows, verify, "class long, root long, links long")


def _marked(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``members``, and a few others.

    A join of large tables moves every text, though few have likely partners.
    Here a bit for each member goes to the texts instead.  Ids can share a bit,
    the more the fuller a table of the largest size is, which only lets more
    texts through."""
    segments = min(MARK_SEGMENTS, 1 << (16 * members.count() // MARK_SEGMENT).bit_length())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(segments * MARK_SEGMENT))
    marks = members.select(F.floor(place / MARK_SEGMENT).cast("int").alias("segment"),
                           (place % MARK_SEGMENT).alias("bit"))
    table = np.zeros((segments, MARK_SEGMENT // 8), np.uint8)
    for row in marks.groupBy("segment").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        table[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    bits = docs.sparkSession.sparkContext.broadcast(table.reshape(-1))

    @F.arrow_udf("boolean")
    def is_marked(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((bits.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return docs.filter(is_marked(place))


def _links(sets: list[np.ndarray], copies: np.ndarray, sides: np.ndarray | None,
           limit: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Link the sets of one tile; with ``sides``, only across them.

    Returns each set's component, as the index of a member, and the summed
    ``copies`` of the sets that it links to.
    """
    m = len(sets)
    root, links = np.arange(m), np.zeros(m, np.int64)
    if m < 2:
        return root, links
    size = np.array([len(s) for s in sets])
    first = np.concatenate([[0], np.cumsum(size)])
    names, token = np.unique(np.concatenate(sets), return_inverse=True)   # keeps the corpus order
    owner = np.repeat(np.arange(m), size)
    in_prefix = np.arange(len(token)) - first[owner] < (size - _least(size, limit) + 1)[owner]
    by_token = np.argsort(token[in_prefix], kind="stable")
    holders = owner[in_prefix][by_token]
    posting = np.searchsorted(token[in_prefix][by_token], np.arange(len(names) + 1))
    bins = np.bincount(owner * SUFFIX_BINS + token * SUFFIX_BINS // len(names),
                       minlength=m * SUFFIX_BINS).reshape(m, SUFFIX_BINS)
    marked = np.zeros(len(names), bool)
    for a in range(m - 1):
        own = token[first[a]:first[a + 1]]
        prefix = own[:size[a] - _least(size[a], limit) + 1]
        shared = np.bincount(np.concatenate([holders[posting[t]:posting[t + 1]] for t in prefix]), minlength=m)
        b = a + 1 + np.flatnonzero(shared[a + 1:])
        if sides is not None:
            b = b[sides[b] != sides[a]]
        low, high = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        needed = _overlap(size[a], size[b], limit)
        b, needed = (v[(low >= _least(high, limit)) & (shared[b] >= needed + 1 - _least(high, limit))]
                     for v in (b, needed))
        possible = np.minimum(bins[a], bins[b]).sum(axis=1) >= needed
        b, needed = b[possible], needed[possible]
        if not len(b):
            continue
        marked[own] = True
        hits = marked[np.concatenate([token[first[i]:first[i + 1]] for i in b])]
        marked[own] = False
        b = b[np.add.reduceat(hits, np.concatenate([[0], np.cumsum(size[b])[:-1]]), dtype=np.int64) >= needed]
        links[a] += copies[b].sum()
        links[b] += copies[a]
        joined = np.unique(root[np.append(b, a)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root, links
