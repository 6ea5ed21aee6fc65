import hashlib

import pytest
from pyspark.sql import functions as F

from fieldlens.llm import manifest
from fieldlens.llm.manifest import build_manifest, prove, record_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root over (digest, leaves below) nodes; adds to each leaf's proof and fold."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            digests = [d for d, _ in run]
            for at, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    leaf["proof"] += "".join(digests[:at] + digests[at + 1:])
                    leaf["fold"] = digest(*digests[:at], leaf["fold"], *digests[at + 1:])
            above.append((digest(*digests), [leaf for _, leaves in run for leaf in leaves]))
        nodes = above
    return nodes[0]


def expected(rows):
    """Proofs of (section, id, digest, digest today) rows, worked out in memory."""
    sections = {}
    for section, key, leaf, today in rows:
        sections.setdefault(section, []).append({"key": key, "leaf": leaf, "fold": today, "proof": ""})
    roots = []
    for section in sorted(sections, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted(sections[section], key=lambda x: (x["key"] is not None, x["key"] or 0, x["leaf"]))
        subroot, under = climb([(leaf["leaf"], [leaf]) for leaf in leaves])
        for leaf in under:
            leaf["subroot"] = subroot
        roots.append((subroot, under))
    root, leaves = climb(roots)
    return sorted((str(x["key"]), x["leaf"], x["subroot"], root, x["proof"], x["fold"], x["fold"] == root) for x in leaves)


@pytest.mark.parametrize("part_level", [1, 3])
@pytest.mark.parametrize("sizes", [
    {"a": 700, None: 9, "": 1, "é": 64}, {"a": 1}, {"a": 8}, {f"s{i}": 1 + i % 3 for i in range(70)}])
def test_proofs_equal_a_tree_in_memory(spark, monkeypatch, part_level, sizes):
    monkeypatch.setattr(manifest, "PART_LEVEL", part_level)             # so that few rows need copies of high nodes
    monkeypatch.setattr(manifest, "PART", 8 ** part_level)
    rows = [(s, None if i == 3 else i, digest(s or "-", str(i)), digest(s or "-", str(i), "changed" * (i % 5 == 4)))
            for s, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "section string, key long, leaf string, today string").repartition(3)
    found = prove(build_manifest(frame, "section", ["key"], ["key", "today"]), "today").collect()
    assert sorted((str(r["key"]), r["leaf"], r["subroot"], r["root"], r["proof"].hex(), r["folded_root"], r["verified"])
                  for r in found) == expected(rows)


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [("a", i % 3, digest(str(i % 3)), digest(str(i % 3))) for i in range(30)]
    frame = spark.createDataFrame(rows, "section string, key long, leaf string, today string").repartition(3)
    found = prove(build_manifest(frame, "section", ["key"], ["key", "today"]), "today").collect()
    assert len({r["proof"] for r in found}) > 3 and len(found) == 30 and all(r["verified"] for r in found)


def test_digest_of_a_record(spark):
    row = spark.createDataFrame([(1, None, "é:"), (None, "", None)], "a int, b string, c string")
    found = [r[0] for r in row.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [digest("1:1-3:é:"), digest("-0:-")]


def test_no_rows(spark):
    frame = spark.createDataFrame([], "section string, key long, leaf string, today string")
    built = build_manifest(frame, "section", ["key"], ["key", "today"])
    assert built.root is None and prove(built, "today").collect() == []
