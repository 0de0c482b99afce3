"""Ranked search for the texts that share the most telling words with an item.

Words are weighted by how rare they are over all texts, and count less the
longer a text is.  Each task cuts its texts into blocks of bounded size and
searches a block best first:

1. A block has a posting list for each word: the texts that hold it and the
   word's impact there.  A sparse table over each list answers which text has
   the highest impact between any two texts.
2. An interval of texts can't score more than the sum of its words' highest
   impacts.  The interval with the highest such bound is split at the text of
   highest impact, which is scored, and both sides are bounded anew.
3. An interval that can't reach an item's best texts so far is left unopened.

So most texts are never scored, and none is missed.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.batches import map_texts
from tillroll.llm.storage import stored
from tillroll.llm.word_hashes import word_hashes

# Words are runs of ASCII letters, digits and characters beyond ASCII.
GAPS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
ITEM_WORDS = 1_000_000  # item words searched for in one pass over the texts
BLOCK_POSTINGS = 400_000  # a block takes some 150 bytes for each
WAVE_WORDS = 65_536  # words looked up at once within a block


def distinct_words(texts):
    hashes, offsets = word_hashes(texts, fold_case=True, gaps=GAPS)
    own = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(offsets, offsets[1:])]
    return [np.repeat(np.arange(len(texts)), list(map(len, own))), pa.array(np.concatenate([*own, np.empty(0, np.int64)]))]


def known_words(texts, known):
    """Number of words of each text, and which of the ``known`` ones (sorted
    hashes) it has how often."""
    hashes, offsets = word_hashes(texts, fold_case=True, gaps=GAPS)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    hit = known[place] == hashes
    pairs, times = np.unique(text[hit] * len(known) + place[hit], return_counts=True)
    bounds = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(known)), pa.int32())
    as_lists = lambda values: pa.ListArray.from_arrays(bounds, pa.array(values, pa.int32()))
    return [pa.array(np.diff(offsets), pa.int64()), as_lists(pairs % len(known)), as_lists(times)]


class Postings:
    """Posting lists of a block of texts, with their range maxima."""

    def __init__(self, texts, words, impacts, count):
        order = np.lexsort((texts, words))
        self.count = count
        self.places = words[order] * count + texts[order]
        # An impact and its text in one number; of equal impacts, the first text's is highest.
        level = (impacts[order] << 32) + (count - 1 - texts[order])
        self.levels, step = [level], 1
        while 2 * step <= np.bincount(words).max():
            level = level.copy()
            level[:-step] = np.maximum(level[:-step], self.levels[-1][step:])
            self.levels.append(level)
            step *= 2
        self.levels = np.array(self.levels)

    def peaks(self, words, low, high):
        """The highest impact of each word from text ``low`` to before
        ``high`` (0 if none) and the first text that has it."""
        start = np.searchsorted(self.places, words * self.count + low)
        size = np.searchsorted(self.places, words * self.count + high) - start
        some = np.flatnonzero(size)
        start, size = start[some], size[some]
        level = np.log2(size).astype(np.int64)
        peak = np.zeros(len(words), np.int64)
        peak[some] = np.maximum(self.levels[level, start], self.levels[level, start + size - (1 << level)])
        return peak >> 32, self.count - 1 - (peak & 0xFFFFFFFF)


class Items:
    """The words of some items, end to end."""

    def __init__(self, items, words):
        order = np.lexsort((words, items))
        self.words = words[order]
        self.items, self.starts, self.sizes = np.unique(items[order], return_index=True, return_counts=True)

    def bounds(self, postings, weights, item, low, high):
        """The most that a text from ``low`` to before ``high`` can score for
        ``item``, exact for a single text, and the text to split at."""
        sizes = self.sizes[item]
        firsts = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(item)), sizes)
        words = self.words[np.arange(len(row)) + (self.starts[item] - firsts)[row]]
        impact, text = postings.peaks(words, low[row], high[row])
        score = weights[words] * impact
        highest = np.maximum.reduceat(score, firsts)
        text = np.where(score == highest[row], text, postings.count)
        return np.add.reduceat(score, firsts), np.minimum.reduceat(text, firsts)


def first_of(groups, size):
    """For sorted ``groups``: which rows are among the first ``size`` of theirs."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups) < size


def best_texts(postings, items, weights, k, least):
    """``(item, text, score)`` of the ``k`` highest scores of each item, ties
    to the first text.  Scores under ``least`` of the item don't count."""
    count = len(items.items)
    width = int(np.clip(WAVE_WORDS // len(items.words), 1, 16))
    found = np.empty((3, 0), np.int64)
    item, low, high = np.arange(count), np.zeros(count, np.int64), np.full(count, postings.count)
    waiting = np.stack([item, low, high, *items.bounds(postings, weights, item, low, high)])
    while waiting.shape[1]:
        waiting = waiting[:, np.lexsort((waiting[1], -waiting[3], waiting[0]))]
        now = first_of(waiting[0], width)
        item, low, high, _, text = waiting[:, now]
        scores, _ = items.bounds(postings, weights, item, text, text + 1)
        found = np.concatenate([found, [item, text, scores]], axis=1)
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        found = found[:, first_of(found[0], k)]
        # An item with k texts needs no interval that can't beat its last one.
        bar, last = least.copy(), np.full(count, postings.count)
        full = np.flatnonzero(np.bincount(found[0], minlength=count) == k)
        ends = np.searchsorted(found[0], full, side="right") - 1
        higher = found[2, ends] >= bar[full]
        bar[full[higher]], last[full[higher]] = found[2, ends[higher]], found[1, ends[higher]]
        item, low, high = np.repeat(item, 2), np.stack([low, text + 1], 1).ravel(), np.stack([text, high], 1).ravel()
        some = low < high
        item, low, high = item[some], low[some], high[some]
        if len(item):
            split = np.stack([item, low, high, *items.bounds(postings, weights, item, low, high)])
            waiting = np.concatenate([waiting[:, ~now], split], axis=1)
        else:
            waiting = waiting[:, ~now]
        item, low, _, bound, _ = waiting
        waiting = waiting[:, (bound > 0) & ((bound > bar[item]) | ((bound == bar[item]) & (low < last[item])))]
    return found


def search_block(block, items, words, weights, totals, k, least):
    """The best texts of ``block`` for all items.  Raises ``least``, each
    item's k-th highest score so far."""
    block = block.take(pc.sort_indices(block["key"]))
    lists = block["words"].combine_chunks()
    texts = np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))
    held = lists.flatten().to_numpy().astype(np.int64)
    times = block["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    texts_all, words_all = totals
    # Python's own integers, as the product can exceed 64 bits.
    length = np.array([10 + 90 * n * texts_all // words_all for n in block["n_words"].to_pylist()], np.int64)
    postings = Postings(texts, held, 1_000_000_000 * times // (1000 * times + 8 * length[texts]), len(block))
    here = np.isin(words, np.unique(held)) & (weights[words] > 0)
    items, words = items[here], words[here]
    part = np.searchsorted(items, items) // (WAVE_WORDS // 16)  # whole items, sorted
    for own in np.split(np.arange(len(items)), np.flatnonzero(np.diff(part)) + 1):
        if len(own):
            some = Items(items[own], words[own])
            item, text, score = best_texts(postings, some, weights, k, least[some.items])
            full = np.flatnonzero(np.bincount(item) == k)
            last = score[np.searchsorted(item, full, side="right") - 1]
            least[some.items[full]] = np.maximum(least[some.items[full]], last)
            yield some.items[item], block["key"].take(pa.array(text)), score


def search(batches, item_keys, names, **given):
    least, waiting, size = np.zeros(len(item_keys), np.int64), [], 0

    def found(batches):
        for item, key, score in search_block(pa.Table.from_batches(batches), least=least, **given):
            yield pa.RecordBatch.from_arrays([item_keys.take(pa.array(item)), key.combine_chunks(), pa.array(score)], names)

    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch["words"]).to_numpy()) // BLOCK_POSTINGS
        for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(ends)) + 1):
            if len(part):
                waiting.append(batch.slice(part[0], len(part)))
                size += len(waiting[-1]["words"].flatten())
            if size >= BLOCK_POSTINGS:
                yield from found(waiting)
                waiting, size = [], 0
    if waiting:
        yield from found(waiting)


def search_texts(docs, items, k=10, key="doc_id", text="text", item_key="item_id", item_text="text"):
    """The ``k`` texts of ``docs`` with the highest scores for each of
    ``items``: ``item_key``, ``rank`` (from 1), ``key`` and ``score``, ties to
    the smaller key.

    Only A-Z are lower-cased.  A word of an item counts once; rows of equal
    ``item_key`` are one item.  An item has fewer than ``k`` rows where fewer
    texts score above 0, and none if it has no words.  Rows without a key take
    no part, nor do null texts or texts without words.  Repeated rows of
    ``docs`` are texts of their own."""
    items = items.where(items[item_key].isNotNull())
    wanted = stored(map_texts(items, item_key, item_text, distinct_words, "word long", many=True).distinct(), "item_words")
    parts = max(1, ceil(wanted.count() / ITEM_WORDS))
    docs, results = docs.where(docs[key].isNotNull()), []
    for part in range(parts):
        own = wanted.where(F.pmod(F.xxhash64(item_key), F.lit(parts)) == part).toArrow()
        results.append(search_part(docs, own, k, key, text))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score")


def search_part(docs, wanted, k, key, text):
    """For :func:`search_texts`: candidates for the items of ``wanted``, an
    Arrow table of items and their words."""
    known, words = np.unique(wanted.column(1).to_numpy().view(np.uint64), return_inverse=True)
    item_keys = wanted.column(0).combine_chunks().dictionary_encode()
    items = item_keys.indices.to_numpy().astype(np.int64)
    order = np.argsort(items, kind="stable")
    schema = StructType([
        StructField("item", docs.sparkSession.createDataFrame(wanted.slice(0, 0)).schema[0].dataType),
        StructField("key", docs.schema[key].dataType),
        StructField("score", LongType()),
    ])
    if not len(known):
        return docs.sparkSession.createDataFrame([], schema)
    fields = "n_words long, words array<int>, times array<int>"
    counted = map_texts(docs, key, text, partial(known_words, known=known), fields).withColumnRenamed(key, "key")
    counted = stored(counted.where("n_words > 0"), "word_counts")
    totals = counted.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holders = np.zeros(len(known), np.int64)
    # A row for each word of the items at most.
    for word, texts in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holders[word] = texts
    weights = np.floor(1000 * np.log((2 * totals[0] + 2) / (2 * holders + 1))).astype(np.int64)
    run = partial(
        search, item_keys=item_keys.dictionary, names=schema.names, items=items[order], words=words[order],
        weights=weights, totals=tuple(totals), k=k,
    )
    return counted.where(F.size("words") > 0).mapInArrow(run, schema)
