"""Texts that share most of their word n-grams.

A join of all texts with all texts by the Jaccard similarity of their sets of
word n-grams, without comparing all pairs:

1. Equal sets are joined through one text.
2. A third of all n-grams, chosen by hash, is counted over all texts.  A text
   with a partner has few n-grams that no other text has; the rest drops out.
3. The texts left are put into groups of bounded size, similar ones together.
   The n-grams that any text of a group has make the group's row of a
   token-group matrix.
4. A text is compared with a group only where the matrix shows enough overlap;
   within the group, exact intersections are counted.

Every step before the last only drops pairs that can't be similar enough.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.components import components
from tillroll.llm.storage import stored
from tillroll.llm.word_hashes import mixed, run_hashes, word_hashes

GROUP_LOAD = 1_000_000  # n-grams that one group holds, or so
QUERY_LOAD = 8 * GROUP_LOAD
TEXT_LOAD = 2000  # what a text adds to the load besides its n-grams
COMMON_NGRAMS = 48
CELLS = 2**16
COMMON_USES = 500
COUNTED_SHARE = 3  # one n-gram in so many is counted


def ngram_sets(texts, words):
    """Sorted distinct hashes of each text's runs of ``words`` words; of all
    its words where it has fewer."""
    hashes, offsets = word_hashes(texts, fold_case=True)
    runs = run_hashes(hashes, words)
    for first, end in zip(offsets, offsets[1:]):
        if end - first >= words or first == end:
            yield np.unique(runs[first:max(first, end - words + 1)])
        else:
            yield run_hashes(hashes[first:end], end - first)


def array_column(arrays):
    flat = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), flat)


def whole_hashes(sets):
    """A hash of each set that only equal sets share."""
    # A sum of mixed hashes does not depend on their order.
    return np.array([mixed(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)


def counted_ngrams(ngrams):
    return ngrams[ngrams % np.uint64(COUNTED_SHARE) == 0]


def summaries(texts, words):
    """Of each text's set: its size, its hash, and how many of its n-grams are
    counted."""
    sets = list(ngram_sets(texts, words))
    sizes = [len(s) for s in sets], [len(counted_ngrams(s)) for s in sets]
    return [pa.array(sizes[0], pa.int64()), pa.array(whole_hashes(sets)), pa.array(sizes[1], pa.int64())]


def counted_rows(texts, words):
    """A row for each counted n-gram of each text: the text's number, the hash
    of its set, and the n-gram."""
    sets = list(ngram_sets(texts, words))
    counted = [counted_ngrams(s) for s in sets]
    rows = np.repeat(np.arange(len(texts)), [len(c) for c in counted])
    ngrams = np.concatenate([np.empty(0, np.uint64), *counted]).view(np.int64)
    return [rows, pa.array(whole_hashes(sets)[rows]), pa.array(ngrams)]


def missing(size, percent):
    """How many n-grams of a set of ``size`` a similar set may lack."""
    return F.floor((100 - percent) * size / 100)


def with_possible_partner(texts, ngrams, percent):
    """Key of each set of which enough n-grams occur in other sets, and the
    number of texts that have it.  ``ngrams`` holds the counted ones, with the
    hash of their set."""
    # A window shuffles the n-grams once; a count joined back would do so twice.
    others = Window.partitionBy("ngram")
    shared = ngrams.withColumns({"low": F.min("whole").over(others), "high": F.max("whole").over(others)}).where("low < high")
    found = shared.groupBy("whole").agg(F.count_distinct("ngram").alias("shared"))
    needed = F.col("counted") - missing(F.col("size"), percent)
    sets = texts.groupBy("whole").agg(F.max(needed).alias("needed"), F.min("key").alias("key"), F.count("*").alias("copies"))
    return sets.join(found, "whole", "left").where(F.coalesce("shared", F.lit(0)) >= F.col("needed")).select("key", "copies")


def common_cells(sets):
    """For each remainder of n-gram hashes by ``CELLS``, whether far more texts
    than usual hold one of its n-grams."""
    cell = F.pmod(F.col("ngram"), F.lit(CELLS)).alias("cell")
    rows = sets.select(F.explode("ngrams").alias("ngram")).groupBy(cell).count().collect()
    uses = np.zeros(CELLS, np.int64)
    uses[[r["cell"] for r in rows]] = [r["count"] for r in rows]
    return uses > 2 * uses.mean() + COMMON_USES


def common_last(ngrams, common):
    """The n-grams in their order, but those of ``common`` cells at the end."""
    return ngrams[np.argsort(common[ngrams % CELLS], kind="stable")]


def in_groups(sets):
    """``sets`` with a column ``group``: sets with the same smallest n-gram
    hash stand together, up to ``GROUP_LOAD`` or so in a group.  N-grams that
    very many texts hold are moved to the end of each set."""
    common = common_cells(sets)
    ordered = F.pandas_udf(lambda column: column.map(lambda ngrams: common_last(ngrams, common)), "array<long>")
    sets = sets.withColumns({"label": F.col("ngrams")[0], "load": F.size("ngrams") + F.lit(TEXT_LOAD).cast("long")})
    labels = sets.groupBy("label").agg(F.ceil(F.sum("load") / GROUP_LOAD).alias("parts"))
    buckets = (sets.agg(F.sum("load")).first()[0] or 0) // GROUP_LOAD + 1
    own = F.struct(
        F.when(F.col("parts") > 1, F.col("label")).otherwise(F.pmod(F.xxhash64("label"), F.lit(buckets))).alias("bucket"),
        F.when(F.col("parts") > 1, F.pmod(F.xxhash64("key"), F.col("parts")) + 1).otherwise(0).alias("part"),
    )
    return sets.join(labels, "label").select("key", "copies", "load", ordered("ngrams").alias("ngrams"), F.xxhash64(own).alias("group"))


def links_in_group(percent, members, queries):
    """Links between ``queries`` and ``members`` that connect all that are
    similar, directly or through others of this group, without listing all
    pairs.  Rows that link a set to itself hold the number of texts that are
    similar to it; members that are queries here are counted as such."""
    keys, copies, sets = members["key"].to_numpy(), members["copies"].to_numpy(), members["ngrams"].tolist()
    sizes = np.array([len(s) for s in sets])
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    owners = owners[order]
    union, first, uses = np.unique(tokens[order], return_index=True, return_counts=True)
    part = np.arange(len(keys))  # members connected so far share a number
    found, similar_to = [], np.zeros(len(keys), np.int64)
    inside = queries["key"].isin(members["key"])
    for key, own, query, member in zip(queries["key"], queries["copies"], queries["ngrams"], inside):
        place = np.minimum(np.searchsorted(union, query), len(union) - 1)
        place = place[union[place] == query]
        if 100 * len(place) < percent * len(query):
            continue  # no member can hold enough of the query's n-grams
        each = uses[place]
        runs = np.repeat(first[place] - np.cumsum(each) + each, each) + np.arange(each.sum())
        common = np.bincount(owners[runs], minlength=len(keys))
        similar = np.flatnonzero((100 * common >= percent * (len(query) + sizes - common)) & (keys != key))
        if len(similar):
            parts, one = np.unique(part[similar], return_index=True)
            found += [(key, keys[m], 0) for m in similar[one]]
            found.append((key, key, copies[similar].sum()))
            part[np.isin(part, parts)] = parts[0]
            if not member:
                similar_to[similar] += own
    found += [(keys[m], keys[m], similar_to[m]) for m in np.flatnonzero(similar_to)]
    return pd.DataFrame(found, columns=["a", "b", "similar"])


def similar_links(sets, percent, key_type):
    """Links that connect all similar ``sets`` (columns ``key``, ``copies``
    and ``ngrams``, sorted), and numbers of similar texts, as
    ``links_in_group`` returns them."""
    sets = stored(in_groups(sets), "ngram_groups")
    # Of the first n-grams in an order that all sets keep, so many as a set may
    # lack and COMMON_NGRAMS more, two similar sets have COMMON_NGRAMS in
    # common, or as many as the smaller one must share.  Boilerplate comes last
    # in that order, so it seldom brings texts and groups together.
    lacking = missing(F.size("ngrams"), percent).cast("int")
    prefix = F.explode(F.slice("ngrams", 1, lacking + COMMON_NGRAMS)).alias("ngram")
    matrix = sets.select(prefix, "group").distinct()
    needed = F.least(F.lit(COMMON_NGRAMS), F.size("ngrams") - lacking).alias("needed")
    wanted = sets.select("key", "load", F.col("group").alias("own"), needed, prefix).join(matrix, "ngram").where("own <= group")
    wanted = wanted.groupBy("key", "group").agg(
        F.count("*").alias("common"), F.first("needed").alias("needed"), F.first("load").alias("load")
    )
    wanted = stored(wanted.where("common >= needed").select("key", "group", "load"), "group_queries")
    # A group that many texts ask for is opened in several tasks.
    parts = wanted.groupBy("group").agg(F.ceil(F.sum("load") / QUERY_LOAD).cast("int").alias("parts"))
    queries = wanted.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    queries = queries.join(sets.select("key", "copies", "ngrams"), "key").select("group", "part", "key", "copies", "ngrams")
    members = sets.join(parts, "group").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.col("key").alias("key"), F.col("copies").alias("copies"), F.col("ngrams").alias("ngrams"),
    )

    def run(left, right):
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": [], "similar": []})
        return links_in_group(percent, left, right)

    return members.groupBy("group", "part").cogroup(queries.groupBy("group", "part")).applyInPandas(
        run, f"a {key_type}, b {key_type}, similar long"
    )


def similar_texts(docs, key="doc_id", text="text", words=5, percent=80):
    """Groups of texts connected by similarity: the Jaccard similarity of
    their sets of ``words``-word runs, A-Z taken as a-z, is ``percent`` or more.

    Returns ``key``, ``n_shingles`` (size of the set), ``component_id``, the
    smallest key that is reachable, and ``n_links``, the number of other texts
    that are similar to this one, for each row of ``docs``.  A text with
    fewer words is one run.  Null texts and texts without words have no runs
    and are similar to nothing."""
    kind = docs.schema[key].dataType.simpleString()
    texts = map_texts(docs, key, text, partial(summaries, words=words), "size long, whole long, counted long")
    texts = stored(texts.withColumnRenamed(key, "key"), "ngram_summaries")
    filled = texts.where("size > 0 and key is not null")
    # Hashing again takes less than keeping a third of all n-grams.
    ngrams = map_texts(docs, key, text, partial(counted_rows, words=words), "whole long, ngram long", many=True)
    left = stored(with_possible_partner(filled, ngrams.select("whole", "ngram"), percent), "possible_partners")
    chosen = docs.select(docs[key].alias("key"), docs[text].alias("text")).join(left, "key", "left_semi")
    sets = map_texts(chosen, "key", "text", lambda t: [array_column(list(ngram_sets(t, words)))], "ngrams array<long>")
    sets = sets.withColumn("ngrams", F.sort_array("ngrams")).where(F.size("ngrams") > 0).dropDuplicates(["key"])
    sets = stored(sets.join(left.dropDuplicates(["key"]), "key"), "ngram_sets")
    links = stored(similar_links(sets, percent, kind), "similar_links")
    numbers = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("similar").alias("similar"))
    equal = filled.groupBy("whole").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    equal = equal.join(components(links), "node", "left").join(numbers, "node", "left").select(
        "whole", F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("similar", F.lit(0))).alias("links"),
    )
    return texts.join(equal, "whole", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("component", "key")).otherwise(F.col("key")).alias("component_id"),
        F.when(F.col("size") > 0, F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def keep_first(docs, key="doc_id", text="text", words=5, percent=80):
    """``docs`` with one text, that of the smallest key, of each group of
    similar ones."""
    groups = similar_texts(docs, key, text, words, percent)
    return docs.join(groups.where(F.col(key) != F.col("component_id")).select(key), key, "left_anti").select(docs.columns)
