"""Packing tokenised documents into sequences without padding.

Sequences are filled one after the other by minimum bin slack: the longest
item that is left goes first, then those items that together come closest to
filling the rest.  Subset sums find them: a bit set holds every sum that the
lengths so far can reach, and going back through its stages gives how often
each length is used.  Items of one length are interchangeable, so a filling is
used for as many sequences as there are items for; the plan depends on the
counts of lengths only, however many documents there are.  Which item goes
where follows from its rank among those of its length, which Spark counts.

Room that no set of items fills is filled by cutting one.  The last tokens go
to sequences whose sizes are powers of two, which need no padding either.
"""

from collections import defaultdict

from pyspark.sql import functions as F

from tillroll.llm.packing import SEQUENCE_TOKENS, token_pieces
from tillroll.llm.ranks import numbered, ranked_by_length

END_ID = 1


def fullest(counts, room):
    """How often to use each length so that the sum comes closest to ``room``
    without exceeding it.  Long items are used up first."""
    sums, stages = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        stages.append((length, sums))
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            sums |= sums << copies * length
            left -= copies
            copies *= 2
        sums &= (2 << room) - 1
        if sums >> room:
            break
    total, used = sums.bit_length() - 1, {}
    for length, before in reversed(stages):
        while not before >> total & 1:
            used[length] = used.get(length, 0) + 1
            total -= length
    return used


class Stock:
    """The items left to place, by length.  Each entry is a run of items that
    had ``length`` once: its first rank, the number of items, and how much of
    their beginnings is placed already."""

    def __init__(self, counts):
        self.runs = defaultdict(list, {n: [(n, 0, count, 0)] for n, count in counts.items()})
        self.counts = dict(counts)

    def add(self, length, run):
        self.runs[length].append(run)
        self.counts[length] = self.counts.get(length, 0) + run[2]

    def take(self, length, count):
        """Runs of ``count`` items in all."""
        self.counts[length] -= count
        if not self.counts[length]:
            del self.counts[length]
        while count:
            origin, rank, items, start = self.runs[length].pop()
            if items > count:
                self.runs[length].append((origin, rank + count, items - count, start))
                items = count
            yield origin, rank, items, start
            count -= items


def plan(counts, size):
    """Placements for ``counts`` (items by length): rows of an item length,
    first rank, number of items, start and length of the part of each that is
    placed, first sequence and offset.  Item ``first rank + i`` goes to
    sequence ``first sequence + i``."""
    stock, sequence, placed = Stock(counts), 0, []
    tokens = sum(length * count for length, count in counts.items())
    while tokens:
        room = size if tokens >= size else 1 << tokens.bit_length() - 1
        used = {}
        longest = max((n for n in stock.counts if n <= room), default=0)
        if longest:
            rest = {n: count - (n == longest) for n, count in stock.counts.items()}
            used = fullest(rest, room - longest)
            used[longest] = used.get(longest, 0) + 1
        slack = room - sum(n * count for n, count in used.items())
        times = min((stock.counts[n] // count for n, count in used.items()), default=1)
        if slack:
            # Any item left is longer than the slack, or it would be in use.
            cut = max(n for n, count in stock.counts.items() if count > used.get(n, 0))
            times = min(times, stock.counts[cut] // (used.get(cut, 0) + 1))
        offset = 0
        for length in sorted(used, reverse=True):
            for _ in range(used[length]):
                first = sequence
                for origin, rank, items, start in stock.take(length, times):
                    placed.append((origin, rank, items, start, length, first, offset))
                    first += items
                offset += length
        if slack:
            first = sequence
            for origin, rank, items, start in list(stock.take(cut, times)):
                placed.append((origin, rank, items, start, slack, first, offset))
                stock.add(cut - slack, (origin, rank, items, start + slack))
                first += items
        sequence += times
        tokens -= times * room
    return placed


def pack_documents(docs, tokenizer_path, size=SEQUENCE_TOKENS, key="doc_id", text="text"):
    """Every document's tokens and an end id, packed into sequences of
    ``size`` tokens; the last few have sizes that are powers of two.

    Returns a row per piece: ``key``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (checksum of its ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset``, without gaps
    from 0.  Documents longer than a sequence are cut, and others where
    padding would be needed.  A null or empty text is its end id only; an empty
    table needs no sequences."""
    pieces = token_pieces(docs, tokenizer_path, size, key, text, END_ID)
    pieces = pieces.select(F.col(key).alias("key"), "start", "length", "doc_tokens", F.crc32("ids").alias("ids_crc32"), "ids")
    rows = numbered(pieces, "slack_items")
    ranked, counts = ranked_by_length(rows.drop("ids"))
    fields = "length long, run_rank long, run_items long, part_start long, part_length long, run_sequence long, offset long"
    # The number of runs depends on the lengths there are, not on the number of items.
    runs = docs.sparkSession.createDataFrame(plan(counts, size), fields)
    inside = (F.col("item_rank") >= F.col("run_rank")) & (F.col("item_rank") < F.col("run_rank") + F.col("run_items"))
    placed = ranked.join(F.broadcast(runs), "length").where(inside)
    is_whole = F.col("part_length") == F.col("length")
    part_ids = F.substring("ids", (4 * F.col("part_start") + 1).cast("int"), (4 * F.col("part_length")).cast("int"))
    cut = placed.where(~is_whole).join(rows.select("item_row", "ids"), "item_row")
    both = placed.where(is_whole).unionByName(cut.withColumn("ids_crc32", F.crc32(part_ids)).drop("ids"))
    return both.select(
        F.col("key").alias(key), (F.col("start") + F.col("part_start")).alias("start"),
        F.col("part_length").alias("length"), "ids_crc32", "doc_tokens",
        (F.col("run_sequence") + F.col("item_rank") - F.col("run_rank")).alias("sequence_id"), "offset",
    )
