"""Finding credentials in texts, and taking them out.

Assignments to names like ``password``, access keys and long hexadecimal
strings are found by their form.  Random strings of any other form are exposed
by how badly a tokenizer compresses them: its vocabulary holds the letter
sequences of written language, so natural words take few tokens and random
characters take many.
"""

import base64
import re
from functools import lru_cache
from string import ascii_lowercase

import pandas as pd
import tiktoken
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.spans import SPANS, span_array

# Forms of secrets, in the order in which spans at one place are listed.
ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "random"]

# Strings that may be random: unbroken, of letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
RUN = re.compile("[A-Za-z0-9]+")
# Public digests (MD5, SHA-1, SHA-2, by length), UUIDs and short hexadecimal numbers are identifiers.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?:0x)?[0-9a-fA-F]{1,15})"
)
# Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CHARS_PER_TOKEN = 2.2
# Least length, and the most characters a token of a random string with digits and of one without.  The fewer
# characters, the more words of a language compress as badly, so the limits lie below those of plain words.
LIMITS = [(20, MAX_CHARS_PER_TOKEN, 1.8), (12, 1.75, 1.45), (8, 1.4, 1.25)]
CACHED_CHARS = 64


@lru_cache(maxsize=1)
def byte_encoding(ranks_path):
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def is_random(word, encoding, max_chars_per_token):
    """Whether ``word`` compresses worse than words of its length and kind do.
    Short strings and those without digits can be names or paths of several
    words, so their longest unbroken run is judged."""
    if KNOWN.fullmatch(word) or not re.search("[A-Za-z]", word):
        return False
    if len(word) < 20 or not re.search("[0-9]", word):
        word = max(RUN.findall(word), key=len)
        if KNOWN.fullmatch(word) or word.isdigit() or word.lower() in ascii_lowercase:
            return False
    limits = next((own for least, *own in LIMITS if len(word) >= least), None)
    if limits is None:
        return False
    limit = min(max_chars_per_token, limits[word.isalpha()])
    return len(word) <= limit * len(encoding.encode_ordinary(word))


# Words recur; long strings hardly do, and would fill the memory.
is_random_word = lru_cache(maxsize=200_000)(is_random)


def secrets_in(text, encoding, max_chars_per_token=MAX_CHARS_PER_TOKEN):
    """``(kind, start, end)`` of the secrets in ``text``, by start, then kind.
    A random string that another kind covers in part is left to that kind."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    formed = sorted((s, e) for _, s, e in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(formed) and formed[at][1] <= m.start():
            at += 1
        judge = is_random_word if m.end() - m.start() <= CACHED_CHARS else is_random
        if judge(m[0], encoding, max_chars_per_token) and not any(s < m.end() and e > m.start() for s, e in formed[at:at + 3]):
            found.append(("random", *m.span()))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def find_secrets(docs, ranks_path, key="doc_id", text="text", max_chars_per_token=MAX_CHARS_PER_TOKEN):
    """Spans of the secrets in every text.

    Returns ``key`` and ``spans``: kind (``assign``, ``access``, ``hex`` or
    ``random``), start and end (exclusive) in code points.  A null or empty
    text has no spans.  The tokenizer's rank file must be readable at
    ``ranks_path`` on every executor."""

    def compute(texts):
        encoding = byte_encoding(ranks_path)
        return [span_array([secrets_in(t, encoding, max_chars_per_token) for t in texts])]

    return map_texts(docs, key, text, compute, f"spans {SPANS}")


def without_spans(text, spans, mark="[secret]"):
    """``text`` with ``mark`` in place of each stretch that spans cover."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs, ranks_path, text="text", max_chars_per_token=MAX_CHARS_PER_TOKEN):
    """``docs`` with every secret in ``text`` replaced by ``[secret]``.  Null
    texts stay null, and texts without secrets stay as they are."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        encoding = byte_encoding(ranks_path)
        return texts.map(
            lambda t: t and without_spans(t, secrets_in(t, encoding, max_chars_per_token)), na_action="ignore"
        )

    return docs.withColumn(text, redacted(text))
