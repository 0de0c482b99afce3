"""Packing tokenised documents into sequences of a fixed size.

Items are placed by best fit: the longest first, each into the fullest
sequence that still has room for it.  Items of one length are interchangeable,
and so are gaps of one size.  So whole lengths are matched at a time: all items
of a length take the next larger gaps there are, then the gaps are updated and
the rest is matched again.  This needs the number of items of each length
only, at most as many counts as a sequence has tokens.  Which item takes which
gap follows from its rank among the items of its length, and ranks are
counted by Spark over all items.
"""

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.chunk_table import ChunkTable
from tillroll.llm.ranks import numbered, ranked_by_length

SEQUENCE_TOKENS = 2048
END_ID = 0
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@lru_cache(maxsize=1)
def word_table(tokenizer_path):
    """Token ids of words, for a tokenizer that drops white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    return ChunkTable(
        lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], limit=1_000_000
    )


def token_pieces(docs, tokenizer_path, size=SEQUENCE_TOKENS, key="doc_id", text="text", end_id=END_ID):
    """Every document's token ids, then ``end_id``, cut into pieces of
    ``size`` tokens where they are longer.

    Returns a row per piece: ``key``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``doc_tokens`` (tokens of the whole
    document), and ``ids``, binary, as little-endian 32-bit integers.  A null
    or empty text has one piece that holds the end id.  The tokenizer's file
    must be readable on every executor."""

    def compute(texts):
        ids, offsets = word_table(tokenizer_path).lookup([WORD.findall(t) for t in texts])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        totals = np.diff(offsets)
        counts = -(-totals // size)
        rows = np.repeat(np.arange(len(texts)), counts)
        piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = piece * size
        length = np.minimum(size, totals[rows] - start)
        places = pa.py_buffer(np.append(0, np.cumsum(length) * 4).astype(np.int32))
        packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, places, pa.py_buffer(ids.tobytes())])
        return [rows, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(totals[rows]), packed]

    fields = "piece int, start long, length long, doc_tokens long, ids binary"
    return map_texts(docs, key, text, compute, fields, many=True)


class Gaps:
    """Runs of neighbouring sequences by the room they have left."""

    def __init__(self):
        self.runs = {}

    def successor(self, length):
        """The smallest room of at least ``length``, or None."""
        return min((room for room in self.runs if room >= length), default=None)

    def add(self, room, first, count):
        if room:
            self.runs.setdefault(room, []).append((first, count))

    def take(self, room, most):
        """One run of at most ``most`` sequences with this room."""
        first, count = self.runs[room].pop()
        if count > most:
            self.runs[room].append((first + most, count - most))
        if not self.runs[room]:
            del self.runs[room]
        return first, min(count, most)


def best_fit(counts, size):
    """Placements for ``counts`` (items by length): rows of length, first
    rank, number of items, first sequence and offset.  Item ``first rank + i``
    goes to sequence ``first sequence + i``."""
    gaps, sequences, placed = Gaps(), 0, []
    for length, count in sorted(counts.items(), reverse=True):
        rank = 0
        while rank < count:
            room = gaps.successor(length)
            if room is None:
                room, new = size, -(-(count - rank) // (size // length))
                gaps.add(size, sequences, new)
                sequences += new
            first, taken = gaps.take(room, count - rank)
            placed.append((length, rank, taken, first, size - room))
            gaps.add(room - length, first, taken)
            rank += taken
    return placed


def pack(items, size=SEQUENCE_TOKENS):
    """``items`` with the columns ``sequence_id`` and ``offset``: the sequence
    of at most ``size`` tokens that holds each item, and its place there,
    without gaps from 0.

    ``items`` has a column ``length``, from 1 to ``size``.  An empty table
    needs no sequences."""
    ranked, counts = ranked_by_length(numbered(items, "pack_items"))
    fields = "length long, run_rank long, run_items long, run_sequence long, offset long"
    runs = items.sparkSession.createDataFrame(best_fit(counts, size), fields)
    # Lengths and gap sizes bound the number of runs, whatever the number of items.
    inside = (F.col("item_rank") >= F.col("run_rank")) & (F.col("item_rank") < F.col("run_rank") + F.col("run_items"))
    packed = ranked.join(F.broadcast(runs), "length").where(inside)
    sequence = F.col("run_sequence") + F.col("item_rank") - F.col("run_rank")
    return packed.select(*items.columns, sequence.alias("sequence_id"), "offset")


def pack_documents(docs, tokenizer_path, size=SEQUENCE_TOKENS, key="doc_id", text="text"):
    """Where each piece of each document goes: ``key``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` (checksum of its ids), ``sequence_id`` and
    ``offset``."""
    pieces = token_pieces(docs, tokenizer_path, size, key, text)
    return pack(pieces.select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size)
