"""License notices in texts, by votes of word pairs for alignments.

A template's words stand in a text when their pairs hit it one after another:
all hits then have the same offset between text and template, a diagonal.
Every pair of neighbouring words of every text is joined to the template
positions of that pair, and the hits are counted by diagonal.  Short phrases
must match whole on one diagonal; longer notices may have words added or left
out, which spreads them over neighbouring diagonals.  There, a span counts by
the different template positions it holds, so repeated words don't add up.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that count wherever their words stand together: label and words.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
# Notices that are recognised by most of their words, 64 at most: label and words.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("zlib", "this software is provided as is without any express or implied warranty"),
]
MIN_COVERAGE = 0.7
NEIGHBOURS = 3
# Stands before the pairs of every text, so that texts without hits keep a row.
HEAD = 0


def template_positions(spark, phrases, notices):
    """A row for each word pair of each template: the pair's hash, the
    template, its label and its number of pairs, whether it must match whole,
    and the pair's position."""
    templates = [(label, words.split(), True) for label, words in phrases]
    templates += [(label, words.split(), False) for label, words in notices]
    rows = [
        (first, second, number, label, len(words) - 1, whole, position)
        for number, (label, words, whole) in enumerate(templates)
        for position, (first, second) in enumerate(zip(words, words[1:]))
    ]
    fields = "first string, second string, template int, label string, pairs int, whole boolean, position int"
    table = spark.createDataFrame(rows, fields)
    table = table.select(F.xxhash64("first", "second").alias("pair"), *table.columns[2:])
    head = spark.range(1).select(
        F.lit(HEAD).cast("long"), F.lit(-1), F.lit(None).cast("string"), F.lit(1), F.lit(True), F.lit(0)
    )
    return table.union(head)


def scan_licenses(
    docs, key="doc_id", text="text", phrases=PHRASES, notices=NOTICES,
    min_coverage=MIN_COVERAGE, neighbours=NEIGHBOURS,
):
    """License phrases and notices in every text.

    Words are runs of ASCII letters and digits, in any case, and of all
    characters beyond ASCII.  Returns a row for each row of ``docs``: ``key``,
    ``n_words``, and ``places``: an array of the label, first word (from 0),
    last word and coverage (0 to 1) of each place found, and whether it is a
    whole phrase.  A null or empty text has no words and no places."""
    words = F.array_remove(F.split(F.lower(F.coalesce(docs[text], F.lit(""))), SEPARATORS), "")
    texts = docs.select(docs[key].alias("key"), F.monotonically_increasing_id().alias("row"), words.alias("words"))
    pairs = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1)),
    )
    grams = texts.select(
        "key", "row", F.size("words").cast("long").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit(HEAD).cast("long")), pairs)).alias("place", "pair"),
    )
    # The templates are constants, a few hundred rows.
    hits = grams.join(F.broadcast(template_positions(docs.sparkSession, phrases, notices)), "pair")
    hits = hits.withColumn("place", F.col("place") - 1)

    text_keys, template = ["row", "key", "n_words"], ["template", "label", "pairs", "whole"]
    diagonals = hits.groupBy(*text_keys, *template, (F.col("place") - F.col("position")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.bit_or(F.expr("shiftleft(1L, position)")).alias("positions"), F.min("place").alias("first"), F.max("place").alias("last")
    ).where(~F.col("whole") | (F.col("votes") == F.col("pairs")))

    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("whole") | (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(in_order) > neighbours)
    spans = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order))
    spans = spans.groupBy(*text_keys, *template, "span").agg(
        (F.bit_count(F.bit_or("positions")) / F.col("pairs")).alias("coverage"),
        F.min("first").alias("first"), (F.max("last") + 1).alias("last"),
    )
    # A span much longer than its template is chance hits, not a notice.
    compact = F.col("last") - F.col("first") <= F.col("pairs") + 2 * neighbours
    place = F.struct("first", "last", "label", "coverage", "whole")
    found = F.col("label").isNotNull() & (F.col("coverage") >= min_coverage) & compact
    return spans.groupBy(*text_keys).agg(
        F.sort_array(F.collect_list(F.when(found, place))).alias("places")
    ).select(F.col("key").alias(key), "n_words", "places")
