"""Splitting and hashing the words of a batch of texts with NumPy, inside a task."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# For each byte value, whether it belongs to a word.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB

# Words up to this many bytes are hashed in bulk, and longer ones one by one.
_BULK_BYTES = 32


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with about `max_bytes` in `column`. No value is ever cut."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slices = np.cumsum(sizes, dtype=np.int64) // max_bytes
        for start, stop in pairwise([*find_run_starts(slices), len(batch)]):
            yield batch.slice(start, stop - start)
        # Python workers are reused, and would otherwise keep the peak of every earlier task.
        pa.default_memory_pool().release_unused()


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the equally long `columns` takes a new value."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from each `starts[i]`, end to end."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIER_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIER_2)
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of unsigned 64-bit values."""
    return mix64(left * np.uint64(_GOLDEN_RATIO_64) + right)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all `texts` end to end, and the bounds of each text in them."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def slice_bytes(data: bytes, bounds: np.ndarray) -> pa.Array:
    """The strings between consecutive `bounds` of UTF-8 `data`, without a copy."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:stops[i]]`, and text `t` has words `bounds[t]:bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """The longest runs of `word_bytes` in each text. A null text has none."""
        data, text_bounds = utf8_bytes(pc.binary_join_element_wise(texts, "", " "))
        inside = np.frombuffer(data.translate(word_bytes), bool)
        starts, stops = (
            np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, stops, np.searchsorted(starts, text_bounds))

    @classmethod
    def of(cls, words: pa.Array) -> "Words":
        """Words that are split already, each as a text of its own."""
        data, bounds = utf8_bytes(words)
        return cls(data, bounds[:-1], bounds[1:], np.arange(len(bounds)))

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every task."""
        octets = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.stops - self.starts
        hashes = lengths.astype(np.uint64)
        unread = slice(None)
        for offset in range(0, _BULK_BYTES, 8):
            foreign_bits = 8 * np.maximum(offset + 8 - lengths[unread], 0).astype(
                np.uint64
            )
            own = octets[self.starts[unread] + offset] << foreign_bits
            hashes[unread] = combine_hashes(hashes[unread], own)
            unread = np.flatnonzero(lengths > offset + 8)
        for word in unread:
            digest = hashlib.blake2b(
                self.data[self.starts[word] : self.stops[word]], digest_size=8
            )
            hashes[word] = int.from_bytes(digest.digest())
        return hashes

    def strings(self, picked: np.ndarray | None = None) -> pa.Array:
        """The words at the positions `picked`, or all of them."""
        words_and_gaps = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        picked = np.arange(len(self.starts)) if picked is None else picked
        return slice_bytes(self.data, words_and_gaps).take(2 * picked)

    def join(self, picked: np.ndarray) -> pa.Array:
        """For each text, its words at the rising positions `picked`, joined by one space."""
        by_text = pa.ListArray.from_arrays(
            picked.searchsorted(self.bounds), self.strings(picked)
        )
        return pc.binary_join(by_text, " ")


class SpanHasher:
    """Hashes any short span of a sequence of word hashes in constant time, wherever it lies."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO_64, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(_GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64((self._sums[stops] - self._sums[starts]) * self._inverses[starts])
