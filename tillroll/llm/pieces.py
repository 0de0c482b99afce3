"""SentencePiece encoding and decoding of whole documents.

The model writes white space as a marker at the start of a piece, and no
piece holds a marker after another character.  So pieces never cross from one
marked word (markers, then other characters) to the next: every distinct
marked word is segmented once per worker, and its ids are joined back by the
word's positions.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece

from tillroll.llm.batches import map_texts
from tillroll.llm.chunk_table import ChunkTable

MARKER = "▁"
MARKED_WORD = re.compile(" +[^ ]*")


def check_model(processor):
    """Raise if marked words can't be segmented on their own: a piece crosses
    a marker, or the model rewrites white space."""
    crossing = [
        piece for piece in map(processor.id_to_piece, range(processor.get_piece_size()))
        if MARKER in piece.lstrip(MARKER)
    ]
    if crossing or processor.encode("a  b ", out_type=str)[0] != f"{MARKER}a" or processor.decode(processor.encode(" a  b ")) != " a  b ":
        raise ValueError(f"pieces of this model can cross white space: {crossing[:3]}")


class PieceTable(ChunkTable):
    """Marked words (white space written as spaces) with their piece ids and
    decoded texts."""

    def __init__(self, model_path):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
        check_model(self.processor)
        self.anchor = self.processor.encode("a")
        super().__init__(self.encode_words)

    def clear(self):
        super().clear()
        self.decoded = {}

    def encode_words(self, words):
        # The library puts a marker before each text, so the first is left out.
        ids = self.processor.encode([w[1:] for w in words], num_threads=1)
        ids = [i or [self.processor.piece_to_id(MARKER)] for i in ids]
        # The library drops a marker that starts a text, hence a word before it.
        texts = self.processor.decode([self.anchor + i for i in ids], num_threads=1)
        self.decoded.update(zip(words, (t[1:] for t in texts)))
        return ids


@lru_cache(maxsize=1)
def piece_table(model_path):
    return PieceTable(model_path)


def marked_words(text):
    return MARKED_WORD.findall(" " + text.replace(MARKER, " ")) if text else []


def encode_texts(docs, model_path, key="doc_id", text="text"):
    """Piece ids of every text, without begin and end ids, and the text that
    these ids decode to.

    Returns ``key``, ``ids`` array<int>, ``decoded`` string, a row for each
    row of ``docs``.  A null text counts as empty and has no ids.  The model
    file must be readable at ``model_path`` on every executor."""

    def compute(texts):
        table = piece_table(model_path)
        words = [marked_words(t) for t in texts]
        ids, offsets = table.lookup(words)
        find = table.decoded.__getitem__
        decoded = ["".join(map(find, w))[1:] for w in words]
        return [pa.ListArray.from_arrays(offsets.astype(np.int32), ids), pa.array(decoded, pa.string())]

    return map_texts(docs, key, text, compute, "ids array<int>, decoded string")
