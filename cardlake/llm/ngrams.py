"""Character n-grams of whole texts, hashed to buckets with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STRETCH = 1 << 20


def ngram_buckets(text: str, n: int, bits: int) -> Iterator[np.ndarray]:
    """The bucket, below ``2**bits``, of every n-gram of the text in lower case.

    They come in stretches of about a million, so that the memory for a very
    long text stays bounded.
    """
    text = text.lower()
    for start in range(0, len(text) - n + 1, STRETCH):
        points = np.frombuffer(text[start:start + STRETCH + n - 1].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        grams = np.zeros(len(points), dtype=np.uint32)
        for k in range(n):
            grams = grams[:len(points) - k] * np.uint32(0x01000193) + points[k:]
        yield (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
