import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from fieldlens.llm.pieces import decode_ids, encode_texts


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_librarys(make_docs, model):
    library = SentencePieceProcessor(model_file=model)
    rng = random.Random(5)
    parts = ["a", "e", "the", "ing", " ", "  ", "\n", "\t", "ก", "า", "我", "的", "🙂", "▁", "<s>", "<0x41>", "1",
             "==", "ﬁ", "İ", "A", "\0", "é", "​", "."]
    pieces = [library.id_to_piece(i) for i in range(259, 32000)]
    texts = ["", " ", "a", "word " * 3000, "x" * 70_000, "字" * 5000, " " * 500]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices(pieces, k=4)) for _ in range(3000)]          # pieces that meet in unusual pairs
    docs = make_docs([*enumerate(texts), (None, "null id"), (1, "repeated id"), (-5, None)])
    found = decode_ids(encode_texts(docs.withColumn("ids", docs.n_chars), model), model).collect()
    assert len(found) == len(texts) + 3
    for row in found:
        if row["doc_id"] is not None and row["doc_id"] > 1:
            ids = library.encode(texts[row["doc_id"]])
            assert row["ids"] == ids and row["text"] == library.decode(ids), texts[row["doc_id"]]
    others = {(r["doc_id"], r["text"]) for r in found if r["doc_id"] is None or r["doc_id"] <= 1}
    assert others == {(None, "null id"), (1, "repeated id"), (1, " "), (0, ""), (-5, "")}


def test_decodes_any_ids(spark, model):
    library = SentencePieceProcessor(model_file=model)
    rng = random.Random(6)
    lists = [[rng.choice((0, 2, rng.randrange(3, 259), rng.randrange(259, 32000))) for _ in range(rng.randrange(7))]
             for _ in range(2000)]
    lists = [ids for ids in lists if 2 not in ids[1:]]          # a control id inside is left out without a trace
    frame = spark.createDataFrame([*enumerate(lists), (-1, None)], "doc_id long, ids array<int>")
    found = {r["doc_id"]: r["text"] for r in decode_ids(frame, model).collect()}
    assert found.pop(-1) is None
    assert found == dict(enumerate(library.decode(lists)))


def test_no_documents(make_docs, model):
    assert decode_ids(encode_texts(make_docs([]), model), model).collect() == []
