import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents, random_texts
from tillroll.llm import minimum_slack


def assert_gapless(parts):
    """``(place, length)`` pairs follow each other from 0.  Returns their end."""
    at = 0
    for place, length in sorted(parts):
        assert place == at and length > 0
        at += length
    return at


COUNTS = [{}, {5: 3}, {1: 40}, {12: 1000}, {16: 3, 1: 2}, {n: 20 - n for n in range(1, 16)}, {15: 7, 9: 5, 4: 1}]


@pytest.mark.parametrize("counts", COUNTS)
def test_every_token_is_placed_once_and_none_is_padded(counts):
    items, sequences = defaultdict(list), defaultdict(list)
    for length, rank, count, start, size, sequence, offset in minimum_slack.plan(counts, 16):
        for i in range(count):
            items[length, rank + i].append((start, size))
            sequences[sequence + i].append((offset, size))
    assert sorted(items) == sorted((n, rank) for n, count in counts.items() for rank in range(count))
    assert all(assert_gapless(parts) == length for (length, _), parts in items.items())
    short = [size for size in map(assert_gapless, sequences.values()) if size != 16]
    assert len(set(short)) == len(short) and all(size in (1, 2, 4, 8) for size in short)


def test_fullest_set_of_lengths():
    assert minimum_slack.fullest({7: 1, 5: 3, 3: 1}, 13) == {5: 2, 3: 1}
    assert minimum_slack.fullest({7: 1, 5: 1}, 11) == {7: 1}
    assert minimum_slack.fullest({7: 1}, 6) == {}


def test_packed_documents_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + random_texts(60) + ["same text"] * 3
    rows = minimum_slack.pack_documents(documents(spark, texts), path, size=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    library = Tokenizer.from_file(path)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [minimum_slack.END_ID] for t in texts]
    for r in rows:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(np.array(own[r["start"]:r["start"] + r["length"]], "<u4").tobytes())
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert [assert_gapless(pieces[i]) for i in range(len(texts))] == list(map(len, ids))
    assert all(size & (size - 1) == 0 and size <= 256 for size in map(assert_gapless, sequences.values()))
    assert minimum_slack.pack_documents(documents(spark, []), path).collect() == []
