"""Ranked search by words, against scoring every text for every item."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.rows import LOWER, ODD_TEXTS, documents, random_texts
from tillroll.llm import lexical_search

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def ranking(texts, items, k):
    held = {i: Counter(words_of(text)) for i, text in enumerate(texts)}
    held = {i: words for i, words in held.items() if words}
    total, holders = sum(map(Counter.total, held.values())), Counter(w for words in held.values() for w in words)
    rows = []
    for item, text in items:
        scores = []
        for i, words in held.items():
            length = 10 + 90 * words.total() * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[w] + 1)))
                * (10**9 * words[w] // (1000 * words[w] + 8 * length))
                for w in set(words_of(text)) & set(words)
            )
            scores += [(-score, i)] * (score > 0)
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block, pass_words", [(10**6, 10**6), (50, 100), (1, 10**6)])
def test_best_texts_of_every_item(spark, monkeypatch, block, pass_words):
    """In one block and one pass, and in many of each."""
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(lexical_search, "ITEM_WORDS", pass_words)
    texts = ODD_TEXTS + random_texts(150, seed=3) + ["w1 w2, w3!"] * 40 + ["W1-w2 w2"] * 3
    draw = random.Random(5)
    items = [(i, " ".join(draw.sample(random.Random(i).choice(texts[12:]).split(), 1) * 2 + [f"w{i}", "w1"])) for i in range(25)]
    items += [(30, None), (31, ""), (32, "never seen"), (33, "ümläut w7"), (34, texts[-50])]
    table = spark.createDataFrame([(*item, "extra") for item in items] + [(None, "w1", "")], "item_id long, text string, key string")
    found = lexical_search.search_texts(documents(spark, texts), table, k=7)
    assert sorted(map(tuple, found.collect())) == ranking(texts, items, 7)


def test_nothing_to_search(spark):
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search_texts(documents(spark, []), items).collect() == []
    assert lexical_search.search_texts(documents(spark, ["w1"]), items.limit(0)).collect() == []
