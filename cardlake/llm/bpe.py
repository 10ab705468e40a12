"""Encode texts with a byte-pair tokenizer and decode the ids again, on whole texts.

The tokenizer never merges across white space, so a text is encoded word by
word, and a word that was seen before costs one lookup. A long text without
white space is encoded as a tree: it is halved until the pieces are short, all
pieces are encoded in parallel, and neighbours are joined by encoding a window
around the join again. The window grows until its first and last tokens agree
with what both sides have there, which makes the result equal to encoding the
text in one go.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

LONG_WORD = 2048
AGREE = 8
CACHED_WORDS = 800_000

Tokens = list[tuple[int, int, int]]  # id, start and end in the word


def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_slices(tokenizer: Tokenizer, word: str, slices: list[tuple[int, int]]) -> list[Tokens]:
    """The tokens of several slices of a word, encoded in parallel, with their places in the word."""
    found = tokenizer.encode_batch([word[a:b] for a, b in slices], add_special_tokens=False)
    return [[(i, a + s, a + e) for i, (s, e) in zip(x.ids, x.offsets, strict=True)] for x, (a, _) in zip(found, slices, strict=True)]


def _join(left: Tokens, right: Tokens, window: Tokens, start: int, end: int) -> Tokens | None:
    """Left and right with the window's tokens between them, if both sides agree with it at its ends.

    The first or last ``AGREE`` tokens must be the same and in the same places,
    unless the window reaches that end of the text.
    """
    before = [t for t in left if t[1] < start]
    after = [t for t in right if t[2] > end]
    head, tail = left[len(before):][:AGREE], right[:len(right) - len(after)][-AGREE:]
    agrees = ((not before or len(head) == AGREE and window[:AGREE] == head)
              and (not after or len(tail) == AGREE and window[-AGREE:] == tail))
    return before + window + after if agrees else None


def encode_long_word(tokenizer: Tokenizer, word: str, piece: int = LONG_WORD) -> list[int]:
    """The ids of a text without white space, by joining the encodings of its pieces in a tree."""
    bounds = [(a, min(a + piece, len(word))) for a in range(0, len(word), piece)]
    parts = list(zip(bounds, _encode_slices(tokenizer, word, bounds), strict=True))
    while len(parts) > 1:
        pairs = list(zip(parts[::2], parts[1::2], strict=False))
        joined: dict[int, Tokens] = {}
        reach = 64
        while open_pairs := [k for k in range(len(pairs)) if k not in joined]:
            windows = []
            for k in open_pairs:
                ((a, cut), left), ((_, b), right) = pairs[k]
                start = max((t[1] for t in left if t[1] <= cut - reach), default=a)
                end = min((t[2] for t in right if t[2] >= cut + reach), default=b)
                windows.append((start, end))
            for k, (start, end), window in zip(open_pairs, windows, _encode_slices(tokenizer, word, windows), strict=True):
                ((a, _), left), ((_, b), right) = pairs[k]
                whole = window if (start, end) == (a, b) else _join(left, right, window, start, end)
                if whole is not None:
                    joined[k] = whole
            reach *= 2
        odd = parts[len(pairs) * 2:]
        parts = [((x[0][0], y[0][1]), joined[k]) for k, (x, y) in enumerate(pairs)] + odd
    return [t[0] for t in parts[0][1]]


class WordEncoder:
    """Encodes and decodes texts word by word, remembering up to ``CACHED_WORDS`` words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        if tokenizer.decoder is not None:
            raise ValueError("the tokenizer must decode to its tokens with a space between them")
        self.tokenizer = tokenizer
        self.tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Encode the words not yet known, many in one text, and tell them apart by where their tokens start."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = list(words)
        self.known.update((w, np.asarray(encode_long_word(self.tokenizer, w), "<u4").tobytes()) for w in new if len(w) > LONG_WORD)
        short = [w for w in new if len(w) <= LONG_WORD]
        for k in range(0, len(short), 5000):
            group = short[k:k + 5000]
            found = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            ids = np.asarray(found.ids, "<u4").tobytes()
            starts = np.array([a for a, _ in found.offsets], dtype=np.int64)
            ends = np.searchsorted(starts, np.cumsum([len(w) + 1 for w in group])) * 4
            self.known.update((w, ids[a:b]) for w, a, b in zip(group, [0, *ends[:-1]], ends, strict=True))

    def __call__(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids as little-endian 32-bit numbers, and the decoded text."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*split))
        for words in split:
            ids = b"".join(map(self.known.__getitem__, words))
            yield ids, " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(documents: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ids, n_tokens and decoded (string).

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers, the
    form in which training jobs map them into memory.

    ``tokenizer_path`` is a tokenizer file that every worker can read, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. A null text
    counts as empty and has no ids. Other columns are not read.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema[0], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(load_tokenizer(path))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = list(encoder(part.column(1).to_pylist()))
                ids, decoded = pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, decoded], names=schema.names)

    return rows.mapInArrow(encode, schema).select(
        id_col, "ids", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "decoded")
