"""Exact search for the k highest inner products of many queries.

All scores are computed, in blocks of vectors against blocks of queries, but
not kept.  Histograms of each query's scores, summed over all blocks, show in
which bin its k-th best score lies; that bin is cut into finer bins until it
holds one value.  A last pass keeps the scores that reach this value, and ties
go to the smaller key.  A block only reports the bins down to its own k-th
best score, since the k-th best of all can't be lower.
"""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

BINS = 128
BLOCK_ROWS = 8192
QUERY_ROWS = 16384  # every block of vectors is sent once for so many queries
TILE = 128  # queries scored at once


def whole_vectors(rows, key, vector, scale):
    """``key`` and ``vector``: each component times ``scale``, rounded down.
    Vectors that are null or hold a null or non-finite component are left out,
    and of rows that share a key the smallest vector stays."""
    value = lambda x: x.cast("double")
    finite = F.forall(rows[vector], lambda x: F.coalesce(F.abs(value(x)) < float("inf"), F.lit(False)))
    whole = F.transform(rows[vector], lambda x: F.floor(value(x) * scale))
    kept = rows.where(finite & rows[key].isNotNull()).select(rows[key].alias("key"), whole.alias("vector"))
    return kept.groupBy("key").agg(F.min("vector").alias("vector"))


def tiles(vectors, queries):
    """Scores of each tile of ``queries`` with all ``vectors``: the tile's
    slice, a row of integer scores for each query, and a mask that leaves out
    each query's own row.  Floats are used where they are exact."""
    keys = vectors["key"].to_numpy()
    order = np.argsort(keys)
    left, right = np.stack(vectors["vector"]), np.stack(queries["vector"])
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    left, right = left.astype(kind).T, right.astype(kind)
    for start in range(0, len(right), TILE):
        part = slice(start, start + TILE)
        own = queries["key"].to_numpy()[part]
        place = order[np.minimum(np.searchsorted(keys, own, sorter=order), len(keys) - 1)]
        others = np.ones((len(own), len(keys)), bool)
        others[np.arange(len(own)), place] = keys[place] != own
        yield part, (right[part] @ left).astype(np.int64), others


def count_bins(vectors, queries):
    """Numbers of scores by query and bin, from the highest bin down to the
    one that holds the needed score of this block."""
    found = []
    for part, scores, others in tiles(vectors, queries):
        low, width, need = (queries[c].to_numpy()[part][:, None] for c in ("low", "width", "need"))
        bins = (scores - low) // width
        inside = others & (bins >= 0) & (bins < BINS)
        rows = np.nonzero(inside)[0]
        counts = np.bincount(rows * BINS + bins[inside], minlength=len(scores) * BINS).reshape(-1, BINS)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bin_ = np.nonzero((counts > 0) & (above < need))
        keys = queries["key"].to_numpy()[part]
        found.append(pd.DataFrame({"query": keys[query], "bin": bin_, "scores": counts[query, bin_]}))
    return pd.concat(found)


def best_scores(k):
    """For :func:`top_k`'s last pass: each query's best scores in a block that
    reach its bound, at most ``k``, ties to the smaller key."""

    def best(vectors, queries):
        vectors = vectors.sort_values("key")
        keys, found = vectors["key"].to_numpy(), []
        for part, scores, others in tiles(vectors, queries):
            reach = others & (scores >= queries["low"].to_numpy()[part][:, None])
            query, place = np.nonzero(reach)
            score = scores[query, place]
            order = np.lexsort((place, -score, query))
            query, place, score = query[order], place[order], score[order]
            first = np.searchsorted(query, query)
            top = np.arange(len(query)) - first < k
            own = queries["key"].to_numpy()[part]
            found.append(pd.DataFrame({"query": own[query[top]], "key": keys[place[top]], "score": score[top]}))
        return pd.concat(found)

    return best


def in_blocks(vectors, queries, compute, schema, blocks, query_blocks):
    """``compute`` over every block of vectors with every block of queries of
    the same dimension."""
    block = lambda key, count: F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    at = ["dimension", "block", "query_block"]
    vectors = vectors.withColumns({"dimension": F.size("vector"), "block": block("key", blocks)})
    queries = queries.withColumns({"dimension": F.size("vector"), "query_block": block("key", query_blocks)})
    vectors = vectors.withColumn("query_block", every(query_blocks)).groupBy(*at)
    queries = queries.withColumn("block", every(blocks)).groupBy(*at)

    def run(left, right):
        if left.empty or right.empty:
            return pd.DataFrame({name: [] for name in schema.replace(",", "").split()[::2]}, dtype="int64")
        return compute(left, right)

    return vectors.cogroup(queries).applyInPandas(run, schema)


def top_k(rows, is_query, k, key="vec_id", vector="embedding", scale=64):
    """The ``k`` rows with the highest scores for each row where ``is_query``
    (a condition on ``key``, named ``key``) holds, its own row excepted.

    Scores are inner products of the vectors that :func:`whole_vectors` makes;
    only vectors of one dimension are compared.  Returns ``query_id``,
    ``rank`` (from 1), ``key`` and ``score``; fewer than ``k`` rows where there
    are fewer others, and none for an empty table.  Scores must fit 64 bits."""
    vectors = stored(whole_vectors(rows, key, vector, scale), "whole_vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    size = vectors.agg(
        F.count("*").alias("all"), F.count_if(is_query).alias("queries"), F.max(length).alias("length")
    ).first()
    blocks, query_blocks = max(1, ceil(size["all"] / BLOCK_ROWS)), max(1, ceil(size["queries"] / QUERY_ROWS))
    bound = ceil((size["length"] or 0) ** 2) + 1  # no score is larger
    width = 1
    while width * BINS <= 2 * bound:
        width *= BINS
    queries = vectors.where(is_query).select(F.col("key").alias("key"), F.col("vector").alias("vector"))
    bounds = queries.select("key", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))
    while width:
        counted = in_blocks(
            vectors, queries.join(bounds, "key").withColumn("width", F.lit(width).cast("long")),
            count_bins, "query long, bin long, scores long", blocks, query_blocks,
        )
        counted = counted.groupBy(F.col("query").alias("key"), "bin").agg(F.sum("scores").alias("scores"))
        from_top = Window.partitionBy("key").orderBy(F.desc("bin"))
        counted = counted.withColumn("reached", F.sum("scores").over(from_top)).join(bounds, "key")
        # The highest bin with which the needed number is reached.
        hit = counted.where(F.col("reached") >= F.col("need")).groupBy("key").agg(
            F.max(F.struct("bin", (F.col("reached") - F.col("scores")).alias("above"))).alias("hit")
        )
        # With fewer than k scores there is none, and the lowest bin stays.
        bounds = stored(bounds.join(hit, "key", "left").select(
            "key",
            (F.col("low") + F.coalesce("hit.bin", F.lit(0)) * width).alias("low"),
            (F.col("need") - F.coalesce("hit.above", F.lit(0))).alias("need"),
        ), "score_bounds")
        width //= BINS
    bounds = queries.join(bounds, "key")
    best = in_blocks(vectors, bounds, best_scores(k), "query long, key long, score long", blocks, query_blocks)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("query").alias("query_id"), "rank", F.col("key").alias(key), "score")
