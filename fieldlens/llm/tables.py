"""Helpers shared by the text operators: tables by name and Arrow streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the length at the end."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])


def by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split a stream sorted by the integer column ``key`` into one table per value."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = pa.Table.from_batches([batch])
        keys = part[key].to_numpy()
        at = runs(keys)
        if held and held[0][key][0].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        for lo, hi in zip(at[:-1], at[1:]):
            held.append(part.slice(lo, hi - lo))
            if hi < len(keys):
                yield pa.concat_tables(held)
                held = []
    if held:
        yield pa.concat_tables(held)


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each; a
    single longer text stays whole.  Arrays made from a batch stay small too."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
        at = runs(part)
        for lo, hi in zip(at[:-1], at[1:]):
            yield batch.slice(lo, hi - lo)


def arrow_map(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
              schema: str) -> DataFrame:
    """``mapInArrow`` for functions that yield columns by name."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches):
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays([_array(columns[f.name], f.type) for f in fields], schema=fields)
        pa.default_memory_pool().release_unused()      # workers live on after their task

    return df.mapInArrow(apply, schema)


def column_of(function: Callable[[pa.Array], dict], schema: str) -> Callable[[str], Column]:
    """A function of a text column that gives a struct, computed for about
    1 MB of text at a time.  Rows keep their other columns without a join."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    @F.arrow_udf(StructType.fromDDL(schema))
    def apply(text: pa.Array) -> pa.Array:
        found = [function(part.column(0)) for part in
                 small_batches([pa.RecordBatch.from_arrays([text], ["text"])], "text")]
        parts = [pa.StructArray.from_arrays([_array(part[f.name], f.type) for f in fields], fields=list(fields))
                 for part in found]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(fields)))

    return apply


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def join_words(words: pa.ListArray, ids_of: Callable[[list[str]], list[bytes]]) -> list[bytes]:
    """Token ids of texts, as 32-bit numbers, from the lists of their words.

    ``ids_of`` gives the ids of different words; each is asked for once."""
    each = words.flatten().dictionary_encode()
    found = ids_of(each.dictionary.to_numpy(zero_copy_only=False).tolist())
    size = np.fromiter(map(len, found), np.int64, len(found)) // 4
    first, code = np.cumsum(size) - size, each.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(size[code])])
    at = np.repeat(first[code] - ends[:-1], size[code]) + np.arange(ends[-1])
    ids = np.frombuffer(b"".join(found), "<u4")[at]
    cuts = ends[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
    return [ids[lo:hi].tobytes() for lo, hi in zip(cuts[:-1], cuts[1:])]
