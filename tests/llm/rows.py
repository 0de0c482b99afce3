"""Rows for the tests: made-up texts of few words, which therefore repeat."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Null, empty and blank texts, one word, odd spaces and characters, and a long text.
ODD_TEXTS = [
    None, "", "  \n\t ", "one", "a b c", " two  spaces ", "tab\tand\r\nline", "nbsp inside ▁marker▁ x",
    "ümläut ÉÑ 😀 ́mark", "\x00nul <|endoftext|> <s>", "word " * 3000 + "end", "x" * 30000,
]


def random_texts(count, vocabulary=300, seed=1, longest=80):
    """Texts of random words, a third of them edited copies of earlier ones."""
    draw = random.Random(seed)
    texts = []
    for _ in range(count):
        if texts and draw.random() < 0.35:
            words = draw.choice(texts).split()
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = f"w{draw.randrange(vocabulary)}"
        else:
            words = [f"w{draw.randrange(vocabulary)}" for _ in range(draw.randint(1, longest))]
        texts.append(" ".join(words))
    return texts


def documents(spark, texts):
    """A documents table with extra columns whose names the operators use."""
    rows = [(i, text, i % 3, f"k{i}", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, key string, spans string")
