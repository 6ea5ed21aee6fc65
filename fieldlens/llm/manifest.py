"""Merkle manifests of a table: prove row by row that nothing has changed.

Every row is a leaf.  The leaves of each section, and then the sections' roots,
are hashed in runs of eight until one root is left.  All levels are stored as node
rows that know their parent and hold the digests of their own run.  A recursive
query then climbs from each leaf to the root, gathers the digests beside its path
and folds the row's digest, as it is found today, into a root to compare.  The
leaves of one run share their path, so they climb in one row.

The few nodes near the root lie on the paths of very many leaves.  They are stored
once for each part of PART runs that they serve, so no step of the climb brings
more rows than that to one key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators.sequence import global_positions, number_within_groups
from fieldlens.session import stored

RUN = 8                      # nodes that are hashed together
PART_LEVEL = 3
PART = RUN ** PART_LEVEL     # runs of leaves that share a copy of the nodes above them


def record_digest(*columns: Column) -> Column:
    """SHA-256 of values in turn: ``-`` for null, else UTF-8 length, ``:``, value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass
class Manifest:
    """The stored tree of a table.

    ``runs``: the leaves, eight in a row, each with its digest ``leaf`` and the
    columns ``kept``; ``nodes``: the levels above; ``sections``: each section's
    ``subroot``; ``root``: the digest of everything, None for a table without rows."""
    runs: DataFrame
    nodes: DataFrame
    sections: DataFrame
    root: str | None


def build_manifest(rows: DataFrame, section: str, order: list[str], keep: list[str]) -> Manifest:
    """Build the tree over ``rows``, which have their digest in ``leaf``.

    Leaves of a section ascend by ``order`` and then by digest, nulls first, and
    sections by their value, null first.  Repeated rows are leaves of their own.
    ``keep`` names further columns that the manifest holds for each leaf."""
    numbered = number_within_groups(
        rows.select(F.col(section).alias("section"), "leaf", F.struct(*order).alias("order"), F.struct(*keep).alias("kept")),
        [F.col("section")], [F.col("order").asc_nulls_first(), "leaf"], "place", "size")
    numbered = numbered.select("section", "leaf", "kept", (F.col("place") - 1).alias("place"), "size")
    found = numbered.filter("place = 0").select("section", F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"))
    trees = stored(global_positions(found, [F.col("section").asc_nulls_first()], "tree")
                   .withColumn("tree", F.col("tree") - 1), "sections")
    n_trees, most = trees.agg(F.count(F.lit(1)), F.max("size")).first()
    placed = numbered.drop("size").join(trees.withColumnRenamed("section", "own"), F.col("section").eqNullSafe(F.col("own")))
    members = F.array_sort(F.collect_list(F.struct("place", "leaf", "kept")))
    grouped = placed.groupBy("tree", "size", F.expr(f"place div {RUN}").alias("place")).agg(members.alias("members"))
    alone = (F.col("size") == 1) & (F.size("members") == 1)         # a section's only leaf is its root
    runs = stored(grouped.select(
        "*", F.expr(f"place div {PART}").alias("part"), *_links("size", False, n_trees), F.col("size").alias("total"),
        F.when(alone, F.col("members")[0]["leaf"]).otherwise(F.sha2(F.array_join("members.leaf", ""), 256)).alias("digest")),
        "runs")
    first = runs.select("tree", "total", "place", "size", "digest")
    levels = list(_levels(first, most or 0))
    roots = _union([part.filter("size = 1").select("tree", "digest") for part in [first, *levels]])
    sections = stored(trees.join(roots, "tree").select("tree", "section", F.col("digest").alias("subroot")), "roots")
    upper = list(_levels(sections.select(F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("total"),
                                         F.col("tree").alias("place"), F.lit(n_trees).cast("long").alias("size"),
                                         F.col("subroot").alias("digest")), n_trees))
    root = (upper[-1].select("digest") if upper else sections.select("subroot")).first()
    return Manifest(runs, _nodes(levels, upper, trees, n_trees), sections, root[0] if root else None)


def _links(size: str, upper: bool, n_trees: int, level: Column | int = 0) -> list[Column]:
    """``parent``, null at the root, and ``slot``, the place in the parent's run."""
    level = F.lit(level) if isinstance(level, int) else level
    inside = F.struct(F.lit(upper).alias("upper"), (level + 1).cast("int").alias("level"),
                      F.expr(f"place div {RUN}").alias("place"))
    above = F.struct(F.lit(True).alias("upper"), F.lit(1).alias("level"), F.expr(f"tree div {RUN}").alias("place"))
    top = F.when(F.lit(not upper and n_trees > 1), above)
    return [F.when(F.col(size) > 1, inside).otherwise(top).alias("parent"),
            F.when(F.col(size) > 1, F.col("place") % RUN).otherwise(F.col("tree") % RUN).cast("int").alias("slot")]


def _levels(below: DataFrame, most: int) -> Iterator[DataFrame]:
    """The levels above nodes ``tree, total, place, size, digest``, of which the
    largest tree has ``most``: the same columns, ``level`` and the run's digests
    in ``children``.  ``size`` is the number of nodes that a tree has in a level."""
    level = 0
    while most > 1:
        level, most = level + 1, -(-most // RUN)
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        grouped = below.filter("size > 1").groupBy(
            "tree", "total", F.expr(f"place div {RUN}").alias("place"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"))
        children = grouped.agg(F.array_join(run["digest"], "").alias("children"))
        below = stored(children.select("*", F.sha2("children", 256).alias("digest"), F.lit(level).alias("level")), "level")
        yield below


def _nodes(levels: list[DataFrame], upper: list[DataFrame], trees: DataFrame, n_trees: int) -> DataFrame:
    """All nodes, once for each part of runs under them."""
    def node(part: DataFrame, is_upper: bool) -> DataFrame:
        name = F.struct(F.lit(is_upper).alias("upper"), F.col("level").cast("int").alias("level"), F.col("place"))
        return part.select("*", name.alias("node"), *_links("size", is_upper, n_trees, F.col("level")))

    columns = ["tree", "part", "node", "parent", "slot", "children"]
    spread = []
    for level, part in enumerate(levels, 1):
        if level <= PART_LEVEL:
            parts = F.expr(f"place div {RUN ** (PART_LEVEL - level)}")
        else:
            wide = RUN ** (level - PART_LEVEL)
            parts = F.explode(F.expr(f"sequence(place * {wide}, least((place + 1) * {wide} - 1, (total - 1) div {PART}))"))
        spread.append(node(part, False).select("*", parts.alias("part")).select(columns))
    served = trees.select(F.col("tree").alias("own"), F.explode(F.expr(f"sequence(0L, (size - 1) div {PART})")).alias("part"))
    for level, part in enumerate(upper, 1):
        under = node(part, True).join(served, F.expr(f"own div {RUN ** level} = place"))
        spread.append(under.drop("tree").withColumnRenamed("own", "tree").select(columns))
    empty = trees.sparkSession.createDataFrame([], (
        "tree long, part long, node struct<upper: boolean, level: int, place: long>,"
        " parent struct<upper: boolean, level: int, place: long>, slot int, children string"))
    return stored(_union([empty, *spread]), "nodes")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_CLIMB = """
WITH RECURSIVE climb AS (
  SELECT tree, part, parent, slot, members, X'' AS proof FROM {runs}
  UNION ALL
  SELECT c.tree, c.part, n.parent, n.slot,
         transform(c.members, m -> named_struct('kept', m.kept, 'leaf', m.leaf, 'folded', sha2(concat(
             left(n.children, 64 * c.slot), m.folded, substring(n.children, 64 * c.slot + 65)), 256))),
         concat(c.proof, unhex(concat(left(n.children, 64 * c.slot), substring(n.children, 64 * c.slot + 65))))
  FROM climb c JOIN {nodes} n ON n.tree = c.tree AND n.part = c.part AND n.node = c.parent
)
SELECT tree, members, proof FROM climb WHERE parent IS NULL
"""


def prove(manifest: Manifest, claimed: str) -> DataFrame:
    """Climb from every leaf to the root with the digest that the kept column
    ``claimed`` holds.

    Returns the other kept columns, ``leaf``, ``subroot``, ``root``, ``proof`` (the
    digests beside the path, from the leaf to the root, as bytes), ``folded_root``
    and ``verified``, whether that is the manifest's root."""
    names = [f.name for f in manifest.runs.schema["members"].dataType.elementType["kept"].dataType if f.name != claimed]

    def beside(at: Column) -> Column:
        return F.array_join(F.filter("members", lambda _, i: i != at)["leaf"], "")

    def fold(member: Column, at: Column) -> Column:
        parts = [F.array_join(F.slice("members.leaf", F.lit(1), at), ""), member["kept"][claimed],
                 F.array_join(F.slice("members.leaf", at + 2, F.lit(RUN)), "")]
        alone = (F.col("total") == 1) & (F.size("members") == 1)
        folded = F.when(alone, member["kept"][claimed]).otherwise(F.sha2(F.concat(*parts), 256))
        return F.struct(F.struct(*[member["kept"][n].alias(n) for n in names]).alias("kept"),
                        member["leaf"].alias("leaf"), folded.alias("folded"))

    runs = manifest.runs.withColumn("members", F.transform("members", fold))
    spark = runs.sparkSession
    with _unlimited_rows(spark):
        climbed = stored(spark.sql(_CLIMB, runs=runs, nodes=manifest.nodes), "proofs")
    root = F.lit(manifest.root).cast("string")
    rows = climbed.join(manifest.sections.select("tree", "subroot"), "tree") \
        .select("*", F.posexplode("members").alias("at", "member"))
    return rows.select(
        "member.kept.*", "member.leaf", "subroot", root.alias("root"),
        F.concat(F.unhex(beside(F.col("at"))), "proof").alias("proof"),
        F.col("member.folded").alias("folded_root"), (F.col("member.folded") == root).alias("verified"))


@contextmanager
def _unlimited_rows(spark: SparkSession) -> Iterator[None]:
    """Let a recursive query return as many rows as there are."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
