"""Words of whole texts as NumPy arrays: positions, hashes and hashes of word windows.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``. All functions work on
one buffer holding many texts, so their cost per word is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

GAP = np.zeros(256, dtype=bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordBuffer:
    """Texts joined into one buffer, with the start, end and hash of each word and the words per text."""

    def __init__(self, texts: list[bytes]):
        sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        self.data = b" " + b"\n".join(texts) + b" " * 9
        self.bytes = np.frombuffer(self.data, dtype=np.uint8)
        gap = GAP[self.bytes]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        last = np.searchsorted(self.starts, np.cumsum(sizes), side="right")
        self.counts = np.diff(last, prepend=0)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        eights = np.ndarray((len(self.bytes) - 7,), dtype="<u8", buffer=self.data, strides=(1,))
        left = self.ends - self.starts
        hashes, at, todo = mix(left.astype(np.uint64)), self.starts, slice(None)
        while len(at):
            hashes[todo] = mix(hashes[todo] ^ (eights[at] & LOW_BYTES[np.minimum(left, 8)]))
            more = left > 8
            todo = np.flatnonzero(more) if isinstance(todo, slice) else todo[more]
            at, left = at[more] + 8, left[more] - 8
        return hashes

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of every word that begins ``width`` words of one text, and the number of that text."""
        owner = np.repeat(np.arange(len(self.counts)), self.counts)
        fits = np.flatnonzero(owner[width - 1:] == owner[:len(owner) - width + 1]) if len(owner) >= width else \
            np.empty(0, dtype=np.int64)
        return fits, owner[fits]


def window_hashes(hashes: np.ndarray, width: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Rolling (Karp-Rabin) hash of every ``width`` consecutive word hashes; ``base`` must be odd."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    up, down = (np.cumprod(np.full(len(hashes), b, dtype=np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * up)])
    return mix((sums[width:] - sums[:n]) * down[:n])


def chunks(batches: Iterable[pa.RecordBatch], column: str, size: int = 8_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches whose ``column`` holds about ``size`` bytes of text, with those texts as UTF-8.

    A null text counts as empty. A single longer text makes a slice of its own.
    """
    for batch in batches:
        begin, total, texts = 0, 0, []
        for i, value in enumerate(batch.column(column).cast(pa.binary())):
            text = value.as_py() or b""
            if texts and total + len(text) > size:
                yield batch.slice(begin, i - begin), texts
                begin, total, texts = i, 0, []
            texts.append(text)
            total += len(text)
        if texts:
            yield batch.slice(begin), texts
