"""Removing passages that an earlier document has already.

A window of words that starts in two documents is removed from the later one.
Windows are not compared with each other as such:

1. Every window has an anchor, the word run of smallest hash in it.  Equal
   windows have equal anchors, and neighbouring windows mostly share theirs,
   so anchors that occur in one document only rule out most of the text.
2. The windows around shared anchors are counted over all documents, which
   confirms the repeated ones.
3. Confirmed windows that always follow each other form a phrase.  Each phrase
   is compiled once into the Aho-Corasick automaton of its shard, a block of
   documents.  Automata read words, not letters.
4. All documents run through the automaton of their block, which gives every
   occurrence of its phrases; the words of an occurrence are removed.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
import re
from functools import partial
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.word_hashes import run_hashes, word_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
PHRASE_WINDOWS = 1000  # longer phrases are compiled in parts, as automata can't be deep
BLOCK_BYTES = 1_000_000  # an automaton takes up to 500 bytes for each repeated word
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def windows_in(offsets, words):
    """For the windows of ``words`` words in texts end to end, of which text
    ``i`` begins at ``offsets[i]``: which don't cross the end of a text, and
    for all of them their text and their first word's place there."""
    count = max(0, offsets[-1] - words + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    return np.arange(count) + words <= offsets[text + 1], text, np.arange(count) - offsets[text]


def window_anchors(texts, words):
    """Of all texts end to end: for each window its hash, its anchor, and its
    text."""
    hashes, offsets = word_hashes(texts)
    whole, text, _ = windows_in(offsets, words)
    runs = run_hashes(hashes, min(ANCHOR_WORDS, words))
    anchors = runs[:len(whole)]
    for i in range(1, words - min(ANCHOR_WORDS, words) + 1):
        anchors = np.minimum(anchors, runs[i:i + len(whole)])
    return run_hashes(hashes, words)[whole].view(np.int64), anchors[whole].view(np.int64), text[whole]


def among(values, text, known):
    """Which ``values`` are in the list of ``known`` ones of their ``text``."""
    ends, found = np.searchsorted(text, np.arange(len(known) + 1)), np.zeros(len(text), bool)
    for i, own in enumerate(known):
        if own.is_valid:
            part = slice(ends[i], ends[i + 1])
            found[part] = np.isin(values[part], own.values.to_numpy(zero_copy_only=False))
    return found


def text_anchors(texts, words):
    _, anchors, text = window_anchors(texts, words)
    new = np.ones(len(text), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    return [text[new], pa.array(anchors[new])]


def anchored_windows(texts, shared, words):
    """The windows whose anchors are among the ``shared`` ones of their text."""
    hashes, anchors, text = window_anchors(texts, words)
    chosen = among(anchors, text, shared)
    return [text[chosen], pa.array(hashes[chosen])]


def only_neighbour(windows, neighbours, count):
    """The neighbour that each of ``count`` windows has at all its places, or
    -1."""
    low, high = np.full(count, count), np.full(count, -1)
    np.minimum.at(low, windows, neighbours)
    np.maximum.at(high, windows, neighbours)
    return np.where(low == high, high, -1)


def phrases(windows, text, place, rank):
    """``(text, first window's place, windows, rank)`` of each phrase: windows
    that follow each other wherever they are repeated.

    ``windows`` are the repeated ones of all texts in order.  The rank of a
    phrase is the smallest among its texts' ranks."""
    _, first, window = np.unique(windows, return_index=True, return_inverse=True)
    count = len(first)
    since = np.full(count, len(rank))
    np.minimum.at(since, window, rank[text])
    adjoin = (np.diff(text) == 0) & (np.diff(place) == 1)
    after = only_neighbour(window, np.append(np.where(adjoin, window[1:], -1), -1), count)
    before = only_neighbour(window, np.append(-1, np.where(adjoin, window[:-1], -1)), count)
    goes_on = (after >= 0) & (before[after] == np.arange(count)) & (since[after] == since)
    begins = np.ones(count, bool)
    begins[after[goes_on]] = False
    start = first[begins]
    last = np.flatnonzero(~goes_on[window])
    size = last[np.searchsorted(last, start)] - start + 1
    return zip(text[start].tolist(), place[start].tolist(), size.tolist(), since[begins].tolist())


def without_passages(texts, keys, repeated, words):
    """Number of words of each text, number of those in passages that earlier
    documents have, and the other words, joined by one space."""
    hashes, offsets = word_hashes(texts)
    codes = np.unique(hashes, return_inverse=True)[1]
    keys = keys.to_pylist()
    ranks = {key: i for i, key in enumerate(sorted({k for k in keys if k is not None}))}
    rank = np.array([ranks.get(key, -1) for key in keys])
    whole, text, place = windows_in(offsets, words)
    windows, text, place = run_hashes(hashes, words)[whole].view(np.int64), text[whole], place[whole]
    chosen = among(windows, text, repeated)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    if chosen.any():
        for source, first, size, since in phrases(windows[chosen], text[chosen], place[chosen], rank):
            for at in range(offsets[source] + first, offsets[source] + first + size, PHRASE_WINDOWS):
                length = min(PHRASE_WINDOWS, offsets[source] + first + size - at) + words - 1
                # An earlier document has the phrase, so it is a repeat here
                # and in every later document.
                automaton.add_word(tuple(codes[at:at + length].tolist()), (length, since))
        automaton.make_automaton()
    removed, kept = [], []
    for i, own in enumerate(map(WORD.findall, texts)):
        covered = np.zeros(len(own) + 1, np.int64)
        if len(automaton) and rank[i] >= 0:
            found = automaton.iter(tuple(codes[offsets[i]:offsets[i + 1]].tolist()))
            spans = np.array([(end + 1 - size, end + 1) for end, (size, since) in found if since <= rank[i]], np.int64)
            if len(spans):
                np.add.at(covered, spans[:, 0], 1)
                np.add.at(covered, spans[:, 1], -1)
        gone = np.cumsum(covered)[:-1] > 0
        removed.append(int(gone.sum()))
        kept.append(" ".join(w for w, g in zip(own, gone.tolist()) if not g) if removed[-1] else " ".join(own))
    return [pa.array(np.diff(offsets), pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]


def remove_repeats(docs, key="doc_id", text="text", words=WINDOW_WORDS):
    """Every document without the words that are covered by a window of
    ``words`` words which also starts in a document with a smaller key.

    Words are separated by ASCII white space and compared as they are.  Returns
    ``key``, ``n_words``, ``n_removed`` and ``kept_text`` (the other words,
    joined by one space) for each row of ``docs``.  A null text has no words; a
    document without a key keeps all of its words."""
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    # Used three times, dealt out once: each use reads the same rows and columns.
    by_key = texts.where("key is not null").repartition("key")
    anchors = map_texts(by_key, "key", "text", partial(text_anchors, words=words), "anchor long", many=True)
    # Windows shuffle the rows once; counts joined back would do so twice.
    same = Window.partitionBy("anchor")
    shared = anchors.withColumns({"low": F.min("key").over(same), "high": F.max("key").over(same)}).where("low < high")
    shared = shared.groupBy("key").agg(F.collect_set("anchor").alias("shared"))
    windows = map_texts(
        by_key.join(shared, "key"), "key", "text", partial(anchored_windows, words=words),
        "window long", many=True, beside=["shared"],
    )
    first = F.min("key").over(Window.partitionBy("window"))
    repeated = windows.withColumn("first", first).where("key > first")
    repeated = repeated.groupBy("key").agg(F.collect_set("window").alias("repeated"))
    blocks = by_key.join(repeated, "key", "left")
    blocks = blocks.unionByName(texts.where("key is null"), allowMissingColumns=True).withColumn("own_key", F.col("key"))
    return map_texts(
        blocks, "key", "text", partial(without_passages, words=words), "n_words long, n_removed long, kept_text string",
        beside=["own_key", "repeated"], slice_bytes=BLOCK_BYTES,
    ).withColumnRenamed("key", key)


def keep_new(docs, key="doc_id", text="text", words=WINDOW_WORDS):
    """``docs`` without the repeats that :func:`remove_repeats` finds.  Texts
    without repeats stay as they are, and documents of repeats only go."""
    changed = remove_repeats(docs, key, text, words).where("n_removed > 0")
    changed = changed.select(F.col(key).alias("changed_key"), "kept_text").dropDuplicates(["changed_key"])
    joined = docs.join(changed, docs[key] == changed["changed_key"], "left")
    kept = changed["kept_text"]
    joined = joined.where(kept.isNull() | (kept != ""))
    return joined.select(*(F.coalesce(kept, docs[text]).alias(c) if c == text else docs[c] for c in docs.columns))
