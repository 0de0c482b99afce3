"""Operators that compare documents or vectors with each other, against
brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import LOWER, ODD_TEXTS, WORD, documents, random_texts
from tillroll.llm import repeated_passages, similar_texts, top_k
from tillroll.llm.components import components


# ---------------------------------------------------------------- vectors

def best_by_brute_force(vectors, queries, k):
    rows = []
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        rows += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_top_k_with_ties_and_odd_vectors(spark):
    draw = random.Random(2)
    vectors = {i: [draw.randint(-40, 40) for _ in range(4)] for i in range(150)}
    vectors |= {i: [3, 3, 3, 3] for i in range(150, 260)}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    rows += [rows[0], (900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k.top_k(table, F.col("key") % 20 == 0, k=7, scale=1).collect()
    queries = [i for i in vectors if i % 20 == 0]
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == best_by_brute_force(vectors, queries, 7)


def test_top_k_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.5, 0.0])], "vec_id long, embedding array<float>")
    found = top_k.top_k(table, F.col("key") == 0, k=5, scale=1).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2)]
    assert top_k.top_k(table.limit(0), F.lit(True), k=5).collect() == []


# ---------------------------------------------------------------- similar texts

def groups_by_brute_force(texts, words, percent):
    sets = []
    for text in texts:
        own = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group, links = list(range(len(texts))), [0] * len(texts)
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
                links[a] += 1
                links[b] += 1
    return {i: (len(s), g, n) for i, (s, g, n) in enumerate(zip(sets, group, links))}


def test_similar_texts_are_grouped(spark, monkeypatch):
    """Small groups, so that texts meet across groups as well, and common
    n-grams in small numbers."""
    monkeypatch.setattr(similar_texts, "GROUP_LOAD", 8 * similar_texts.TEXT_LOAD)
    monkeypatch.setattr(similar_texts, "QUERY_LOAD", 16 * similar_texts.TEXT_LOAD)
    monkeypatch.setattr(similar_texts, "COMMON_USES", 5)
    hot = random_texts(1, longest=60, seed=5)[0].split()
    copies = [" ".join(hot[:i] + ["new"] + hot[i:]) for i in range(len(hot))] + [" ".join(hot)] * 20
    texts = ODD_TEXTS + random_texts(150, seed=4) + copies + ["A b C", "a B c"]
    for words, percent in ((4, 85), (5, 80)):
        found = similar_texts.similar_texts(documents(spark, texts), words=words, percent=percent).collect()
        expected = groups_by_brute_force(texts, words, percent)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in found} == expected
    kept = similar_texts.keep_first(documents(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted({group for _, group, _ in expected.values()})


def test_no_texts_no_groups(spark):
    assert similar_texts.similar_texts(documents(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501), (501, 500), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {i: 1 for i in range(1, 201)} | {500: 500, 501: 500}


# ---------------------------------------------------------------- repeated passages

def kept_by_brute_force(texts, size):
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, own in enumerate(words):
        for at in range(len(own) - size + 1):
            first.setdefault(tuple(own[at:at + size]), i)
    kept = {}
    for i, own in enumerate(words):
        gone = {at + j for at in range(len(own) - size + 1) if first[tuple(own[at:at + size])] < i for j in range(size)}
        kept[i] = (len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone))
    return kept


def test_repeats_of_earlier_documents_are_removed(spark):
    texts = ODD_TEXTS + random_texts(120, seed=9) + random_texts(60, seed=10, vocabulary=2) + [ODD_TEXTS[-2]]
    found = repeated_passages.remove_repeats(documents(spark, texts)).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found}
    assert got == kept_by_brute_force(texts, 13)


def test_repeats_in_very_long_texts(spark):
    """Long passages, and words as long as texts."""
    draw = random.Random(11)
    book = " ".join(f"w{draw.randrange(10**6)}" for _ in range(400_000))
    giant = " ".join(letter * 400_000 for letter in "abcdefghijklmn")
    texts = [book, f"new {book} end", f"own words {giant}", giant, f"{book[:-100]} changed {giant} new"]
    found = repeated_passages.remove_repeats(documents(spark, texts)).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found}
    assert got == kept_by_brute_force(texts, 13)


def test_phrases_are_compiled_once():
    """Text 1 repeats windows 1 to 5, text 2 those from 2 on, text 3 all."""
    windows, text = np.array([1, 2, 3, 4, 5, 2, 3, 4, 5, 1, 2, 3, 4, 5]), np.array([1] * 5 + [2] * 4 + [3] * 5)
    place = np.array([0, 1, 2, 3, 4, 7, 8, 9, 10, 2, 3, 4, 5, 6])
    found = repeated_passages.phrases(windows, text, place, np.array([0, 2, 1, 3]))
    assert sorted(found) == [(1, 0, 1, 2), (1, 1, 4, 1)]


def test_documents_without_repeats_stay_as_they_are(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    texts = [f"{passage}\n\nend", f"own  words\n{passage}", passage, None, "", "short\n\ntext"]
    kept = {r["doc_id"]: r["text"] for r in repeated_passages.keep_new(documents(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: "own words", 3: None, 4: "", 5: texts[5]}
    assert repeated_passages.keep_new(documents(spark, [])).collect() == []
