"""Vectorised work on the texts of an Arrow column: slices of bounded size, words and hashes.

Texts stay UTF-8 bytes in one buffer, so a very long document costs no more per byte than
many short ones. A word is a run of bytes of one class; bytes from 0x80 up always belong to
words, so a character is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

OTHER_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SPACE_LEADS = np.zeros(256, bool)
SPACE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of ``column``, or a single row."""
    for batch in batches:
        offsets = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text in them; null counts as empty."""
    texts = pa.concat_arrays([column.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


@dataclass
class Words:
    """Words of several texts: byte range of each word, and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return range_hashes(BYTE_VALUES[self.data], self.start, self.end)


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE) -> Words:
    """Find the words of texts that lie one after the other in ``data``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut texts before each run of white space, Unicode's included, so that no byte is left out."""
    space = np.zeros(len(data) + 1, bool)
    space[1:] = ~NOT_SPACE[data]
    lead = np.flatnonzero(SPACE_LEADS[data])
    if len(lead):
        second = data[lead + 1].astype(np.int64)
        third = data[np.minimum(lead + 2, len(data) - 1)].astype(np.int64)
        wide = data[lead] != 0xC2
        code = np.where(wide, (data[lead] & 0x0F).astype(np.int64) << 12 | (second & 0x3F) << 6 | third & 0x3F, second)
        found = np.isin(code, OTHER_SPACES)
        lead, wide = lead[found], wide[found]
        space[lead + 1] = space[lead + 2] = True
        space[lead[wide] + 3] = True
    begins = space[1:] & ~space[:-1]
    begins[offsets[offsets < len(data)]] = True
    start = np.flatnonzero(begins)
    return Words(data, start, np.append(start[1:], len(data))[:len(start)], np.searchsorted(start, offsets))


BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, 2 * len(_powers[name])), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash values[start:end] for many ranges at once; equal contents get equal hashes.

    Each range is a polynomial in BASE modulo 2**64, read off prefix sums.
    """
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table("up", BASE, n), out=sums[1:])
    down = _power_table("down", pow(BASE, -1, 1 << 64), n + 1)
    length = (end - start).astype(np.uint64)
    return scramble((sums[end] - sums[start]) * down[start] + length)


def map_texts(df, columns: list[str], schema: str,
              function: Callable[[pa.RecordBatch], pa.RecordBatch]):
    """Apply ``function`` to slices of bounded text size; the last of ``columns`` is the text."""
    def run(batches):
        for part in slices(batches, columns[-1]):
            yield function(part)

    return df.select(*columns).mapInArrow(run, schema)
