"""Rules that tell poor documents from good ones, learned from labelled ones.

A decision list is grown by sequential covering: thresholds on document
statistics are added to a rule until nearly all labelled documents it covers
are poor, conditions that held-out documents don't need are pruned, the
documents it covers are set aside, and the next rule is grown on the rest.
The list becomes one conditional expression.  Counting is done by Spark; only
counts by statistic and bin reach the Python side.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import functions as F

from tillroll.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"

# Statistics that rules may test, as SQL over the counts.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
}
BINS = 32
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.98
MIN_COVERED = 10


def count_of(text, characters):
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def with_text_counts(docs, text="text", name="counts"):
    """``docs`` with a struct column ``name`` of counts over each whole text:
    n_words, word_chars, n_symbols, n_marks, n_capitals, n_lines, n_dup_lines,
    n_repeat_words and n_distinct.  ``name`` and names that start with it must
    be free.  A null text counts as empty."""
    w, s, r = f"{name}_words", f"{name}_sorted", f"{name}_repeats"
    size = F.size(w)
    full = F.coalesce(docs[text], F.lit(""))
    # Every window's hash with its place: after sorting, equal windows are
    # neighbours and still know their places.
    window = lambda word, i: F.struct(F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("place"))
    keyed = F.transform(F.slice(w, 1, F.greatest(size - 2, F.lit(0))), window)
    same = lambda v, k: F.coalesce(v["hash"] == F.get(s, k)["hash"], F.lit(False))
    repeated = F.filter(F.col(s), lambda v, k: same(v, k + 1) | same(v, k - 1))
    covered = F.aggregate(
        F.transform(F.col(r), lambda p, k: F.least(F.lit(3), F.coalesce(F.get(r, k + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    lines = F.filter(F.split(full, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.struct(
        size.cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count_of(full, "#*$%&|<>").alias("n_symbols"),
        count_of(full, "!?").alias("n_marks"),
        count_of(full, r"\p{Lu}").alias("n_capitals"),
        F.size(f"{name}_lines").cast("long").alias("n_lines"),
        (F.size(f"{name}_lines") - F.size(F.array_distinct(f"{name}_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
    )
    return (
        docs.withColumns({w: F.array_remove(F.split(full, SPACE), ""), f"{name}_lines": lines})
        .withColumn(s, F.sort_array(keyed))
        .withColumn(r, F.sort_array(F.transform(repeated, lambda v: v["place"])))
        .withColumn(name, counts)
        .drop(w, f"{name}_lines", s, r)
    )


def condition(feature, above, threshold):
    value = F.expr(FEATURES[feature])
    return value > threshold if above else value <= threshold


def matches(rule):
    return reduce(and_, [condition(*c) for c in rule], F.lit(True))


def precision(good, poor):
    return poor / (good + poor) if good + poor else 0.0


def best_condition(counts, edges):
    """The threshold that best separates poor documents, by the weighted
    relative accuracy of the half-line above or below it.  ``counts`` maps
    (feature number, bin) to the numbers of good and poor documents."""
    best = None
    for f, (feature, thresholds) in enumerate(edges.items()):
        column = [counts.get((f, b), (0, 0)) for b in range(len(thresholds) + 1)]
        good, poor = sum(c[0] for c in column), sum(c[1] for c in column)
        low = [0, 0]
        for b, threshold in enumerate(thresholds):
            low = [low[0] + column[b][0], low[1] + column[b][1]]
            for above, (g, p) in ((False, low), (True, (good - low[0], poor - low[1]))):
                gain = p - (g + p) * poor / max(1, good + poor)
                if p and (best is None or gain > best[0]):
                    best = gain, (feature, above, threshold), precision(g, p), p
    return best


def fit_rules(
    counts, labels, key="doc_id", label="quality",
    max_rules=MAX_RULES, max_conditions=MAX_CONDITIONS, min_precision=MIN_PRECISION, min_covered=MIN_COVERED,
):
    """Learn rules for poor documents (``label`` 0) from all labelled ones.

    ``counts`` has ``key`` and the counts of :func:`with_text_counts`.  Returns
    a list of rules, each a list of ``(feature, above, threshold)``; no rules
    where no document is labelled poor."""
    known = labels.where(labels[label].isNotNull()).select(F.col(key).alias("key"), (F.col(label) == 0).alias("poor"))
    values = [F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]
    train = counts.withColumnRenamed(key, "key").join(known, "key").select("key", "poor", *counts.drop(key).columns)
    train = stored(train, "labelled_counts")
    shares = [i / BINS for i in range(1, BINS)]
    quantiles = train.select("poor", *values).agg(*(F.percentile_approx(f, shares, 1000).alias(f) for f in FEATURES)).first()
    edges = {f: sorted(set(quantiles[f] or [])) for f in FEATURES}
    bins = F.array(*(
        sum(((F.expr(FEATURES[f]) > t).cast("int") for t in edges[f]), F.lit(0)) for f in FEATURES
    ))
    train = stored(train.withColumns({"bins": bins, "held_out": F.pmod(F.xxhash64("key"), F.lit(3)) == 0}), "binned_counts")

    def tally(rows, *by):
        sums = F.sum((~F.col("poor")).cast("int")), F.sum(F.col("poor").cast("int"))
        return {tuple(r[:-2]): tuple(r[-2:]) for r in rows.groupBy(*by).agg(*sums).collect()}

    rules, left = [], train
    while len(rules) < max_rules:
        rule, covered, reached = [], 0, 0.0
        while len(rule) < max_conditions and reached < min_precision:
            grown = left.where(~F.col("held_out") & matches(rule)).select("poor", F.posexplode("bins").alias("feature", "bin"))
            best = best_condition(tally(grown, "feature", "bin"), edges)
            if best is None or best[2] <= reached:
                break
            _, chosen, reached, covered = best
            rule.append(chosen)
        if not rule or reached < min_precision or covered < min_covered:
            break
        # Without its last conditions, is the rule as precise on held-out rows?
        heads = [rule[:n] for n in range(1, len(rule) + 1)]
        held = left.where("held_out").select("poor", *(matches(h).alias(f"m{n}") for n, h in enumerate(heads)))
        held = tally(held, *(f"m{n}" for n in range(len(heads))))
        for n, head in enumerate(heads):
            inside = [v for k, v in held.items() if k[n]]
            if precision(sum(v[0] for v in inside), sum(v[1] for v in inside)) >= min_precision:
                rules.append(head)
                break
        else:
            break
        left = left.where(~matches(rules[-1]))
    return rules


def kept_by(rules):
    """Whether a document passes: the first rule that matches rejects it."""
    if not rules:
        return F.lit(True)
    return reduce(lambda chain, rule: chain.when(matches(rule), False), rules[1:], F.when(matches(rules[0]), False)).otherwise(True)


def base_failed():
    """Too short, or mostly repeated three-word windows."""
    return or_(F.col("n_words") < 50, 100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_documents(docs, labels, key="doc_id", text="text", label="quality"):
    """Counts and verdict for every document: ``key``, the counts of
    :func:`with_text_counts`, ``base_failed`` and ``kept``."""
    counts = stored(with_text_counts(docs.select(key, text), text, "counts").select(key, "counts.*"), "text_counts")
    rules = fit_rules(counts, labels, key, label)
    return counts.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & kept_by(rules))


def keep_good(docs, labels, key="doc_id", text="text", label="quality"):
    """``docs`` without those that fail.  Documents that share a key go
    together; a document without a key stays.

    The keys of those that fail are stored.  Spark then knows how few bytes they
    are, and broadcasts them where it would otherwise shuffle every text."""
    verdicts = judge_documents(docs, labels, key, text, label)
    failed = stored(verdicts.where(~F.col("kept")).select(key), "failed_keys")
    return docs.join(failed, key, "left_anti").select(docs.columns)
