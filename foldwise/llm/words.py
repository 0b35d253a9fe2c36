"""Words and word n-grams of Arrow text columns, hashed with numpy.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``, with A-Z
lower-cased.  Hashes have 64 bits and are the same in every process.  Texts
are taken in slices of bounded size, so memory follows the longest single
text rather than the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_EXACT_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)
_FOLDED_VALUES = _EXACT_VALUES.copy()
_FOLDED_VALUES[65:91] = _EXACT_VALUES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(name: str, base: np.uint64, n: int) -> np.ndarray:
    kept = _POWERS.get(name)
    if kept is None or len(kept) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        kept = np.cumprod(steps, dtype=np.uint64)
        if n <= SLICE_BYTES + 1:
            _POWERS[name] = kept
    return kept[:n]


@dataclass
class Words:
    """The words of some consecutive texts.

    ``first`` is the batch row of the first text; text ``i`` of the slice owns
    the words ``bounds[i]:bounds[i + 1]``; ``starts`` and ``ends`` are byte
    positions in ``data``.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """For each word, the text of the slice that it is in."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of at most ``limit`` bytes, or one longer row."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def not_blank(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    return ~_BLANK[data]


def words(texts: pa.Array, solid_bytes: Callable[[np.ndarray], np.ndarray] = not_blank, fold_case: bool = True) -> Iterator[Words]:
    """The words of every text, slice by slice; a null text has none.

    ``solid_bytes`` tells which bytes belong to words.
    """
    values = _FOLDED_VALUES if fold_case else _EXACT_VALUES
    for first, data, offsets in slices(texts):
        n = len(data)
        solid = solid_bytes(data)
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True
        after_gap = cut[:n].copy()
        after_gap[1:] |= ~solid[:-1]
        before_gap = cut[1:].copy()
        before_gap[:-1] |= ~solid[1:]
        starts = np.flatnonzero(solid & after_gap)
        ends = np.flatnonzero(solid & before_gap) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data] * _powers("up", _STEP, n), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _powers("down", _STEP_INVERSE, n + 1)[starts])
        yield Words(first, data, starts, ends, hashes, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each ``n`` consecutive words, by the position of the first."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = (total + hashes[k : len(hashes) - n + 1 + k]) * _STEP
    return mix(total)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text, its distinct ``n``-word shingles as sorted hashes.

    A text with fewer than ``n`` words has its whole sequence as the only
    shingle; a null text or one without words has none.
    """
    return (grams for grams, _ in weighted_shingles(texts, n, np.zeros(1, np.int64)))


def weighted_shingles(texts: pa.Array, n: int, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As ``shingle_sets``, with each shingle's sum of word weights.

    ``weights`` has a power of two of entries; the first bits of a word's hash
    are its place there.
    """
    for part in words(texts):
        grams = ngram_hashes(part.hashes, n)
        total = np.concatenate([[0], np.cumsum(weights[bucket(part.hashes, len(weights))])])
        for i in range(len(part)):
            a, b = part.bounds[i], part.bounds[i + 1]
            if b - a >= n:
                found, at = np.unique(grams[a : b - n + 1], return_index=True)
                yield found, total[a + at + n] - total[a + at]
            else:
                yield (ngram_hashes(part.hashes[a:b], b - a), total[[b]] - total[[a]]) if b > a else (grams[:0], total[:0])


def bucket(hashes: np.ndarray, n: int) -> np.ndarray:
    """A place in a table of ``n`` entries, a power of two, for each hash."""
    return (hashes >> np.uint64(32)).astype(np.int64) >> (33 - n.bit_length())
