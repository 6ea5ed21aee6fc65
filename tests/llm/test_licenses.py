"""License scan against a word-by-word search, and notices in made-up files."""

import random
import re

import pytest

from fieldlens.llm.license_texts import BSD, GNU, ISC, MIT, NOTICES
from fieldlens.llm.licenses import KEY_PHRASES, scan_licenses

GPL_2 = GNU.format(name="General Public License", version="2")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_base_phrases_equal_a_plain_search(make_docs):
    rng = random.Random(5)
    parts = ["under the", "MIT", "License", "apache", "license,", "version 2", "cc-by", "nc", "by", "é", "2", "\n"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)] + [None]
    got = {r["doc_id"]: r for r in scan_licenses(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        places = [(at, label) for phrase, label in KEY_PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert (got[i]["n_words"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"], got[i]["base_labels"]) \
            == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted({label for _, label in places})))


def commented(text):
    return "/*\n * " + text.replace("\n", "\n * ") + "\n */\nint main() { return 0; }"


@pytest.mark.parametrize("prefix", ["", "some words of a file before its notice " * 40])
def test_every_notice_is_found(make_docs, prefix):
    got = {r["doc_id"]: r["labels"] for r in scan_licenses(make_docs([prefix + commented(t) for _, t, _ in NOTICES]))
           .collect()}
    assert [got[i] for i in range(len(NOTICES))] == [label for label, _, _ in NOTICES]


def test_edited_notices(make_docs):
    cases = [
        (MIT.replace("person obtaining", "person or company obtaining").replace("sublicense, ", ""), "mit"),
        (GPL_2.replace("This program", "This file of the example project").replace("useful", "of use"), "gpl-2"),
        (BSD.replace("Redistributions", "1. Redistributions"), "bsd"),
        (ISC.replace("with or without fee", "for a fee"), ""),               # a mandatory phrase is missing
        (" ".join(sorted(MIT.split())), ""),                                 # the words alone are not enough
        ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2"),
        ("We licensed the warranty of our software to any person, free of charge.", ""),
    ]
    got = {r["doc_id"]: r["labels"] for r in scan_licenses(make_docs([t for t, _ in cases])).collect()}
    assert [got[i] for i in range(len(cases))] == [label for _, label in cases]


def test_a_notice_does_not_reach_over_two_files(make_docs):
    half = len(ISC) // 2
    assert {r["labels"] for r in scan_licenses(make_docs([ISC[:half], ISC[half:]]).coalesce(1)).collect()} == {""}
