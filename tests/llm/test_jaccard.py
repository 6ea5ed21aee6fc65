"""The Jaccard join against all pairs compared by brute force."""

import random
import re
from collections import Counter

import pytest

from fieldlens.llm import jaccard
from fieldlens.llm.jaccard import jaccard_groups


def brute(rows, words, num, den):
    def shingle_set(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    sets = [shingle_set(t) for _, t in rows]
    label, links = list(range(len(rows))), Counter()
    for i in range(len(rows)):
        for j in range(i):
            if rows[i][0] is None or rows[j][0] is None or not sets[i]:
                continue
            if den * len(sets[i] & sets[j]) >= num * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = label[i], label[j]
                label = [a if x == b else x for x in label]
    least = {}
    for (doc, _), x in zip(rows, label):
        if doc is not None:
            least[x] = min(least.get(x, doc), doc)
    return sorted((str(d), len(s), links[i], str(least.get(label[i])))
                  for i, ((d, _), s) in enumerate(zip(rows, sets)))


def varied(rng, text, edits):
    w = text.split()
    for _ in range(edits):
        w[rng.randrange(len(w))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(w)


@pytest.mark.parametrize("words, threshold, num, den", [(4, "0.85", 85, 100), (5, "0.8", 4, 5)])
def test_equals_brute_force(make_docs, words, threshold, num, den):
    """Made-up texts: unrelated ones, a shared passage, and groups of copies
    with few to many edits, one of them larger than what is paired directly."""
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(3000)]
    fresh = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = fresh(60)
    texts = [fresh(rng.randint(1, 300)) for _ in range(40)]
    texts += [f"{fresh(20)} {passage} {fresh(rng.randint(1, 40))}" for _ in range(60)]
    for group, n in ((90, 160), (12, 400), (5, 40), (3, 6)):
        base = fresh(n)
        texts += [base] * 3 + [varied(rng, base, rng.randint(0, max(1, n // 25))) for _ in range(group)]
    texts += [None, "", " \n", "One", "one", "one two", "One  Two", "one two three four", "é ü", "x" * 5000]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(None, texts[0]), (0, texts[0]), (0, texts[5]), (3, None)]
    got = jaccard_groups(make_docs(rows), words, threshold).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["n_links"], str(r["component_id"])) for r in got) \
        == brute(rows, words, num, den)


def test_no_documents(make_docs):
    out = jaccard_groups(make_docs([]))
    assert out.columns == ["doc_id", "n_shingles", "n_links", "component_id"] and out.isEmpty()


def test_shingle_counts_stay_apart_in_a_larger_corpus(make_docs, monkeypatch):
    """Made-up texts without a common shingle: however many there are, few of
    their shingles share a cell of the count table, so none looks common."""
    monkeypatch.setattr(jaccard, "ORDER_BITS", (14, 26))
    monkeypatch.setattr(jaccard, "CELL_BYTES", 8)
    for documents in (100, 6000):
        steps = jaccard._rare_first(make_docs([" ".join(f"{d}x{i}" for i in range(60)) for d in range(documents)]), 4)
        assert (steps > 0).sum() > 40 * documents / 4
        assert steps.max() < 8 * 4                       # fewer than sixteen in any cell


def test_only_texts_with_likely_partners_are_moved(make_docs):
    docs = make_docs([(i * 7 - 3000, f"text {i}") for i in range(5000)] + [(None, "no id")])
    members = docs.filter("doc_id % 100 = 0").select("doc_id")
    kept = {r["doc_id"] for r in jaccard._marked(docs, members).collect()}
    wanted = {r["doc_id"] for r in members.collect()}
    assert wanted <= kept and len(kept) < 2 * len(wanted) + 100
    assert jaccard._marked(docs, members.limit(0)).count() == 0
