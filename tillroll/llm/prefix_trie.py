"""The tree of shared beginnings of conversations.

Conversations that begin alike share their first turns as nodes of a tree, so
a model that keeps what it has read reads those turns once.

1. Conversations are sorted by the hashes of their turns and dealt out in that
   order.  Equal conversations meet, and a shared beginning is a run of
   neighbours, so however common it is, it can be spread over many tasks.
2. Each task cuts its run into shards of bounded size and packs each into a
   double-array trie: a node's child by turn ``t`` is at ``BASE[node] + t``,
   and ``CHECK`` there names the node.  Conversations are walked through the
   arrays to count what each node has below it.
3. Only the first and the last conversation of a shard can share nodes with
   other shards.  The counts of these nodes are added up; what two neighbours
   both counted, since they share a path, is taken back once.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillroll.llm.storage import stored
from tillroll.llm.word_hashes import BASE as FACTOR
from tillroll.llm.word_hashes import mixed

SHARD_TURNS = 200_000  # turns of different conversations in a trie, some 200 bytes each
PLACES_TRIED = 50  # places between other nodes tried for children before they go to the end
NODES = """
    node long, parent long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, chars long,
    ends_sha256 string, shard long, first boolean, last boolean
"""


class DoubleArray:
    """A trie over sequences of turn ids from 0 to before ``turns``."""

    def __init__(self, turns):
        self.base = np.zeros(turns + 1, np.int64)
        self.check = np.full(turns + 1, -1, np.int64)
        self.check[0] = 0  # the root
        self.free = self.end = 1  # before free, all places are taken; from end on, none is

    def take(self, node, base, turns):
        """Puts the children of ``node`` (or one child each of several nodes)
        at ``base + turns``."""
        places = base + turns
        self.base[node] = base
        self.check[places] = node
        self.end = max(self.end, int(places.max()) + 1)

    def gaps(self, count):
        """The first ``count`` free places."""
        found = np.flatnonzero(self.check[self.free:self.end] < 0)[:count] + self.free
        return np.append(found, np.arange(self.end, self.end + count - len(found)))

    def reserve(self, size):
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def place(self, node, turns):
        """Finds a ``BASE`` for ``node`` with which the places of all its
        children, by ``turns`` in rising order, are free."""
        for first in [*self.gaps(PLACES_TRIED), self.end]:
            self.reserve(first + turns[-1] - turns[0] + 1)
            if (self.check[first - turns[0] + turns] < 0).all():
                return self.take(node, first - turns[0], turns)

    def place_only_children(self, nodes, turns):
        """As :meth:`place`, for many nodes with one child each."""
        places = self.gaps(len(nodes))
        self.reserve(places[-1] + 1)
        self.take(nodes, places - turns, turns)
        self.free = int(places[-1]) + 1

    def step(self, nodes, turns):
        """The children of ``nodes`` by ``turns``."""
        found = self.base[nodes] + turns
        assert (self.check[found] == nodes).all()
        return found


def pack_trie(sequences, starts, sizes):
    """The trie of ``sequences`` (turn ids end to end), level by level."""
    turns = int(sequences.max(initial=-1)) + 1
    trie = DoubleArray(turns)
    nodes, own = np.zeros(len(starts), np.int64), np.arange(len(starts))
    for depth in range(sizes.max(initial=0)):
        longer = sizes[own] > depth
        nodes, own = nodes[longer], own[longer]
        here = sequences[starts[own] + depth]
        pairs = np.unique(nodes * turns + here)
        parents, firsts, counts = np.unique(pairs // turns, return_index=True, return_counts=True)
        for parent, first, count in zip(*(column[counts > 1].tolist() for column in (parents, firsts, counts))):
            trie.place(parent, pairs[first:first + count] % turns)
        if (counts == 1).any():
            trie.place_only_children(parents[counts == 1], pairs[firsts[counts == 1]] % turns)
        nodes = trie.step(nodes, here)
    return trie


def shard_nodes(shard, number, kind):
    """The nodes of a shard of conversations, which are ``(turn hashes, turn
    lengths, number of keys, smallest key, digest of keys)``, sorted by their
    turns."""
    paths, chars, members, smallest, digests = zip(*shard)
    sizes, members = np.array(list(map(len, paths))), np.array(members)
    starts = np.cumsum(sizes) - sizes
    hashes, lengths = np.concatenate(paths), np.concatenate(chars)
    sequences = np.unique(hashes, return_inverse=True)[1]
    trie = pack_trie(sequences, starts, sizes)
    size = len(trie.check)
    zeros = lambda: np.zeros(size, np.int64)
    depth, convs, children, leaves, saved, chars, names = (zeros() for _ in range(7))
    ends, first, last = np.full(size, None, object), np.zeros(size, bool), np.zeros(size, bool)
    smallest = np.array(smallest)
    by_key = np.argsort(smallest)
    rank, lowest = np.argsort(by_key), np.full(size, len(starts))
    nodes, own, at = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    levels = []
    while len(own):
        levels.append(np.unique(nodes))
        depth[nodes] = at
        np.add.at(convs, nodes, members[own])
        np.minimum.at(lowest, nodes, rank[own])
        done = sizes[own] == at
        ends[nodes[done]] = [digests[i] for i in own[done]]
        first[nodes[own == 0]] = True
        last[nodes[own == len(starts) - 1]] = True
        nodes, own = nodes[~done], own[~done]
        turn = starts[own] + at
        below = trie.step(nodes, sequences[turn])
        chars[below] = lengths[turn]
        chained = names[nodes].view(np.uint64) * np.uint64(FACTOR) + hashes[turn].view(np.uint64)
        names[below] = mixed(chained + np.uint64(1)).view(np.int64)
        nodes, at = below, at + 1
    for level in reversed(levels):
        leaves[level] += children[level] == 0
        saved[level] += (convs[level] - 1) * chars[level]
        if level[0]:
            parents = trie.check[level]
            np.add.at(children, parents, 1)
            np.add.at(leaves, parents, leaves[level])
            np.add.at(saved, parents, saved[level])
    every = np.concatenate(levels)
    above, is_root = trie.check[every], every == 0
    keys = smallest[by_key]
    numbers = (depth, convs, children, leaves, saved, chars)
    return [
        pa.array(names[every]), pa.array(names[above], mask=is_root), *(pa.array(column[every]) for column in numbers), pa.array(ends[every], pa.string()),
        pa.array(np.full(len(every), number)), pa.array(first[every]), pa.array(last[every]),
        pa.array(keys[lowest[every]], kind), pa.array(keys[lowest[above]], kind, mask=is_root),
    ]


def tries(batches, schema):
    """Shards of a sorted run of conversations, as rows of nodes."""
    kind, whole, shard, size, number = None, None, [], 0, 0
    path = chars = key = digest = count = None

    def rows():
        return pa.RecordBatch.from_arrays(shard_nodes(shard, (part << 32) + number, kind), schema.names)

    for batch in batches:
        kind = batch["key"].type
        wholes, keys = batch["whole"].to_numpy(), batch["key"].to_pylist()
        begins = np.flatnonzero(np.append(True, wholes[1:] != wholes[:-1])).tolist() if len(wholes) else []
        for begin, end in zip(begins, [*begins[1:], len(wholes)]):
            if wholes[begin] != whole:
                if whole is not None:
                    shard.append((path, chars, count, key, digest.hexdigest()))
                    size += len(path)
                    if size >= SHARD_TURNS:
                        yield rows()
                        shard, size, number = [], 0, number + 1
                whole, key, count, digest = wholes[begin], keys[begin], 0, hashlib.sha256()
                path, chars = (batch[c][begin].values.to_numpy() for c in ("path", "chars"))
                part = batch["part"][begin].as_py()
            digest.update(f"{',' if count else ''}{','.join(map(str, keys[begin:end]))}".encode())
            count += end - begin
    if whole is not None:
        shard.append((path, chars, count, key, digest.hexdigest()))
        yield rows()


def conversation_paths(turns, conversations, key):
    """A row per conversation: hashes and lengths of its turns, in order."""
    text = lambda name: F.coalesce(turns[name], F.lit(""))
    hashed = turns.where(turns[key].isNotNull()).select(
        turns[key].alias("key"),
        F.struct(turns["turn"], text("role"), text("text").alias("said"), F.xxhash64(text("role"), text("text")).alias("hash"),
                 F.char_length(text("text")).cast("long").alias("chars")).alias("turn"),
    )
    told = hashed.groupBy("key").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        listed = conversations.select(conversations[key].alias("key")).where("key is not null").distinct()
        told = listed.join(told, "key", "left").withColumn("turns", F.coalesce("turns", F.array().cast(told.schema["turns"].dataType)))
    return told.select("key", F.col("turns.hash").alias("path"), F.col("turns.chars").alias("chars"))


def prefix_trie(turns, conversations=None, key="conv_id"):
    """A row for each distinct beginning of the conversations in ``turns``
    (``key``, ``turn``, ``role``, ``text``), from the empty one (the root).

    ``conversations`` lists the keys of all conversations, where some may have
    no turns; these begin and end at the root.  Returns ``key`` (the smallest
    of the conversations that begin so), ``depth`` (turns), ``parent_`` and the
    key's name (of the beginning one turn shorter, null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (in its subtree, itself
    included), ``saved_tokens`` (characters that its subtree's conversations
    share, counted for every conversation but one) and ``ends_sha256``
    (fingerprint of the keys of the conversations that end there, in rising
    order, joined by commas).

    Turns go by number, null first, then by role and text.  A null role or text
    is empty.  Repeated rows are repeated turns.  Rows without a key take no
    part.  Without conversations there are no nodes."""
    told = conversation_paths(turns, conversations, key).withColumn("whole", F.xxhash64("path"))
    # One key's rows only are more than a task can share: equal conversations.
    told = stored(told, "conversation_paths").repartitionByRange("path").sortWithinPartitions("path", "key")
    told = told.withColumn("part", F.spark_partition_id().cast("long"))
    kind = turns.schema[key].dataType
    schema = StructType([*StructType.fromDDL(NODES), StructField("key", kind), StructField("parent_key", kind)])
    nodes = stored(told.mapInArrow(partial(tries, schema=schema), schema), "trie_nodes")
    edges = shared_nodes(nodes.where("first or last"))
    inner = nodes.where("not (first or last)")
    above = edges.select(F.col("node").alias("parent"), F.col("key").alias("edge_key"))
    every = inner.select(*edges.columns).unionByName(edges).join(above, "parent", "left")
    # The shard knows the smallest key of a parent that no other shard has.
    return every.select(
        F.col("key").alias(key), "depth", F.coalesce("edge_key", "parent_key").alias(f"parent_{key}"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def shared_nodes(edges):
    """One row per node of the first and last conversations of all shards."""
    # The root is in every shard.
    following = F.lead("shard").over(Window.orderBy("shard"))  # a row per shard, not per node
    after = edges.where("depth = 0").select("shard", following.alias("next"))
    left = edges.where("last").join(after, "shard")
    right = edges.where("first").select(F.col("shard").alias("next"), "node")
    path = Window.partitionBy("shard").orderBy(F.desc("depth"))
    deepest = F.row_number().over(path) == 1
    # The left shard's last conversation ended where it saw no child.
    was_leaf = F.first("n_children").over(path) == 0
    twice = left.join(right, ["next", "node"]).select(
        "node", "parent", "depth", F.lit(0).alias("n_convs"),
        F.when(deepest, 0).otherwise(-1).alias("n_children"), F.when(was_leaf, -1).otherwise(0).alias("n_leaves"),
        F.sum("chars").over(path).alias("saved_tokens"),
        *(F.lit(None).cast(edges.schema[c].dataType).alias(c) for c in ("ends_sha256", "key", "parent_key")),
    )
    totals = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return edges.select(*twice.columns).unionByName(twice).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), *(F.sum(c).alias(c) for c in totals),
        F.max("ends_sha256").alias("ends_sha256"), F.min("key").alias("key"), F.min("parent_key").alias("parent_key"),
    )
