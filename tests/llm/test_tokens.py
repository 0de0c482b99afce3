import os

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents, random_texts
from tillroll.llm import packing, pieces


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


TEXTS = ODD_TEXTS + random_texts(40) + ["same text"] * 3


def test_piece_ids_equal_the_librarys(spark):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r["doc_id"]: r for r in pieces.encode_texts(documents(spark, TEXTS), model).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == library.decode(ids)


def test_no_documents_no_pieces(spark):
    assert pieces.encode_texts(documents(spark, []), tokenizer("piece_bpe_32k.model")).collect() == []
    assert packing.pack_documents(documents(spark, []), tokenizer("word_bpe_49k.json")).collect() == []


def test_token_pieces_hold_all_ids(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = packing.token_pieces(documents(spark, TEXTS), tokenizer("word_bpe_49k.json"), size=100).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist() == ids
        assert [r["length"] for r in own[:-1]] == [100] * (len(own) - 1)
        assert [r["start"] for r in own] == [100 * r["piece"] for r in own]


def test_packed_items_fill_sequences_without_gaps(spark):
    lengths = [2048] * 30 + [1500] * 400 + [540] * 380 + list(range(1, 900, 7)) + [3] * 50
    items = spark.createDataFrame([(i % 7, n) for i, n in enumerate(lengths)], "offset_free int, length long")
    rows = packing.pack(items).collect()
    assert sorted(r["length"] for r in rows) == sorted(lengths)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.02 * sum(lengths) / 2048 + 1


@pytest.mark.parametrize("counts", [{}, {5: 3}, {3: 7, 2: 9, 1: 1}, {5: 1, 4: 2, 1: 2}])
def test_best_fit_places_every_item_once(counts):
    placed = packing.best_fit(counts, 5)
    for length, count in counts.items():
        ranks = [r + i for n, r, taken, *_ in placed for i in range(taken) if n == length]
        assert sorted(ranks) == list(range(count))
