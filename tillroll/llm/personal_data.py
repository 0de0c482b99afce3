"""Finding personal data in texts, and the terms that give it away.

Addresses, card and phone numbers are found by their form.  Removing them is
not enough where other words identify the same person: a term that the corpus
has almost only in the documents of one protected entity discloses it.  The
share of an entity's information that a term gives is its pointwise mutual
information with the entity over the entity's own information content; terms
at or above a threshold are reported as well.
"""

import re
from hashlib import blake2b
from string import punctuation
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.spans import SPANS, span_array
from tillroll.llm.storage import stored

# Forms of personal data, in the order in which their spans are listed.
KINDS = ["email", "ip", "card", "phone", "term"]
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")

MIN_DISCLOSURE = 0.95
# Sketches of two texts differ in half as many of their 64 bits as the texts do in words: copies with a few edits stay below this.
MIN_DIFFERENT_BITS = 12
FACTORS = np.random.default_rng(1).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def emails(text):
    """Spans of e-mail addresses: for each ``@``, the characters before it
    that may stand in a local part and the domain after it."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at - len(LOCAL_PART.match(text[last:at][::-1])[0])
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            last = domain.end()
        else:
            last = at + 1
        at = text.find("@", last)


def passes_luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def digits_of(text):
    return re.sub("[^0-9]", "", text)


def personal_spans(text):
    """``(kind, start, end)`` of the personal data in ``text`` that its form
    gives away, by kind, then start."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def terms_beside(text, spans):
    """``(term, start, end)`` of each word without the punctuation around it,
    except those in ``spans``."""
    taken, at = sorted(s[1:] for s in spans), 0
    for m in WORD.finditer(text):
        term = m[0].strip(punctuation)
        if term:
            start = m.start() + m[0].index(term)
            end = start + len(term)
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                yield term, start, end


def sketch(terms):
    """64 bits of a set of words, one of each smallest hash."""
    hashes = np.array([crc32(t.encode("utf-8", "replace")) for t in terms] or [0], np.uint64)
    bits = [int((hashes * factor).min()) >> 24 & 1 for factor in FACTORS]
    return int(np.packbits(bits).view(np.int64)[0])


CONTEXTS = "entities array<string>, sketch long, words array<struct<term:string,start:int,end:int>>"
WORDS_TYPE = pa.list_(pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def contexts(texts, spans):
    """For each text with protected entities: their digests, a sketch of the
    text, and its other words."""
    digest = lambda value: blake2b(value.encode("utf-8", "replace"), digest_size=12).hexdigest()
    entities = [sorted({digest(t[s:e]) for _, s, e in found}) for t, found in zip(texts, spans)]
    words = [list(terms_beside(t, found)) if found else [] for t, found in zip(texts, spans)]
    sketches = [sketch({w[0] for w in own}) if own else 0 for own in words]
    rows = [[{"term": t, "start": s, "end": e} for t, s, e in own] for own in words]
    return [pa.array(entities, pa.list_(pa.string())), pa.array(sketches, pa.int64()), pa.array(rows, WORDS_TYPE)]


def in_different_texts():
    """Whether the texts of a group are more than copies of one text."""
    return F.bit_count(F.bit_or("sketch").bitwiseXOR(F.bit_and("sketch"))) >= MIN_DIFFERENT_BITS


def recurring_entities(found):
    """The entities that different texts hold, by their documents: ``row,
    sketch, holders, mentions``.

    Entities that stand in the same documents are disclosed by the same terms.
    They count as one, named by the hash ``holders`` of these documents, so two
    copies of a long address list don't pair each address with each word.
    ``mentions`` is the number of documents."""
    each = found.select("row", "sketch", F.explode("entities").alias("entity"))
    known = each.groupBy("entity").agg(
        F.count("*").alias("mentions"), in_different_texts().alias("different"), F.bit_xor(F.xxhash64("row")).alias("holders")
    )
    return each.join(known.where("different"), "entity").select("row", "sketch", "holders", "mentions").distinct()


def disclosing_terms(near, found, docs, text="text", min_disclosure=MIN_DISCLOSURE):
    """Pairs ``holders, term`` where the term gives away the entities of
    ``near`` (as :func:`recurring_entities` returns it).

    All counts are of documents.  A pair needs two different texts: in a single
    one, every rare word would stand for the entity."""
    words = F.transform(F.split(docs[text], r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(punctuation)))
    words = docs.select(F.explode(F.array_distinct(words)).alias("term")).where("term <> ''")
    words = words.groupBy("term").agg(F.count("*").alias("uses"))
    beside = found.join(near.select("row"), "row", "left_semi").select("row", F.explode(F.array_distinct("words.term")).alias("term"))
    near = near.join(F.broadcast(docs.agg(F.count("*").alias("total"))))
    known = F.log(F.col("total") / F.col("mentions"))
    # A term tells most if it stands beside the entity wherever it can; only
    # terms that would then tell enough are paired.
    most = F.log(F.col("total") / F.greatest("mentions", "uses"))
    pairs = near.join(beside.join(words, "term"), "row").where(most >= min_disclosure * known - 1e-9)
    pairs = pairs.groupBy("holders", "mentions", "total", "term", "uses").agg(
        F.count("*").alias("together"), in_different_texts().alias("different")
    ).where("different")
    # log(together * total / (mentions * uses)) / log(total / mentions)
    gained = F.log(F.col("together") * F.col("total") / (F.col("mentions") * F.col("uses")))
    return pairs.where((gained > 0) & (gained >= min_disclosure * known)).select("holders", "term")


def find_personal_data(docs, key="doc_id", text="text", min_disclosure=MIN_DISCLOSURE):
    """Spans of personal data in every text, and of the terms that disclose
    it, wherever they stand in a document that holds it.

    Returns ``key`` and ``spans`` by kind (``email``, ``ip``, ``card``,
    ``phone``, ``term``), then start; start and end (exclusive) count code
    points.  A row for each row of ``docs``; a null or empty text has no
    spans."""

    def compute(texts):
        spans = [personal_spans(t) for t in texts]
        return [span_array(spans), *contexts(texts, spans)]

    found = map_texts(docs, key, text, compute, f"spans {SPANS}, {CONTEXTS}")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal_data")
    near = stored(recurring_entities(found), "recurring_entities")
    terms = near.join(disclosing_terms(near, found, docs, text, min_disclosure), "holders").select("row", "term").distinct()
    span = F.struct(F.lit("term").alias("kind"), "start", "end")
    extra = found.where("size(entities) > 0").select("row", F.inline("words")).join(terms, ["row", "term"])
    extra = extra.groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("extra"))
    return found.join(extra, "row", "left").select(
        key, F.when(F.col("extra").isNull(), F.col("spans")).otherwise(F.concat("spans", "extra")).alias("spans")
    )


def sanitise(docs, found, key="doc_id", text="text"):
    """``docs`` with each span of ``found`` (as :func:`find_personal_data`
    returns it) generalised to its kind, as in ``[email]``; disclosing terms
    are removed.  Each key must occur once in ``found``."""

    @F.pandas_udf("string")
    def generalised(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([generalise(t, s) for t, s in zip(texts, spans)])

    spans = found.select(F.col(key).alias("found_key"), F.col("spans").alias("found_spans"))
    joined = docs.join(spans, docs[key] == spans["found_key"], "left")
    found_spans = spans["found_spans"]
    clean = F.when(F.size(found_spans) > 0, generalised(docs[text], found_spans)).otherwise(docs[text])
    return joined.select(*(clean.alias(c) if c == text else docs[c] for c in docs.columns))


def generalise(text, spans):
    if text is None or spans is None:
        return text
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if span["start"] >= at:
            parts += [text[at:span["start"]], "" if span["kind"] == "term" else f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])
