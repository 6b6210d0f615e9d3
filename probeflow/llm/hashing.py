"""Vectorised hashes of the bytes, words and word runs of Arrow text columns.

Texts are handled as one byte buffer per Arrow batch. The hash of any byte
range comes from prefix sums of ``table[byte] * base**position`` modulo 2**64,
so hashing every word of a batch takes a few numpy passes and no Python loop
over words. The passes run over segments of bounded length, so memory does not
grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SEGMENT_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20260601).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(1 << max(count, SEGMENT_BYTES + 4096).bit_length(), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets at which each begins (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    values = texts.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def send_small_batches(spark: SparkSession) -> None:
    """Have Spark pass rows to Python by size, not 10,000 at a time however long their texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def bounded_batches(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of column ``text``.

    What a task derives from a batch takes many times the room of its texts,
    and Spark cuts batches by their number of rows. A longer text is a batch of its own.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(low, high - low)
            low = high


def prefix_hashes(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Running sums from which :func:`range_hashes` reads the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = values[data]
    terms *= powers(_BASE, len(data))
    np.cumsum(terms, out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``, equal wherever the bytes are equal."""
    inverse = powers(_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = _SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words begin.

    Words are runs of bytes other than ``separators`` (a flag per byte value;
    by default space and U+0009-U+000D), with A-Z read as a-z.
    """
    data, bounds = utf8_buffer(texts)
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + SEGMENT_BYTES, side="right")))
        sums = prefix_hashes(data[low : ends[to - 1]], _FOLDED_VALUES)
        hashes[at:to] = range_hashes(sums, starts[at:to] - low, ends[at:to] - low)
        at = to
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and where each text's runs begin.

    A text with fewer words has one run, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(bounds)
    short = (counts > 0) & (counts < width)
    sizes = np.where(short, 1, np.maximum(counts - width + 1, 0))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(offsets[-1], dtype=np.uint64)
    multiplier = np.uint64(0xD6E8FEB86659FD93)
    if len(words) >= width:
        runs = words[: len(words) - width + 1].copy()
        for step in range(1, width):
            runs *= multiplier
            runs += words[step : len(words) - width + 1 + step]
        texts = np.repeat(np.arange(len(counts)), np.where(short, 0, sizes))
        source = np.arange(len(texts)) - np.repeat(
            np.cumsum(np.where(short, 0, sizes)) - np.where(short, 0, sizes), np.where(short, 0, sizes)
        )
        out[offsets[texts] + source] = mix(runs[bounds[texts] + source])
    for text in np.flatnonzero(short):
        value = np.uint64(counts[text])
        for word in words[bounds[text] : bounds[text + 1]]:
            value = np.bitwise_xor(mix(np.array([value]))[0], word)
        out[offsets[text]] = mix(np.array([value]))[0]
    return out, offsets


def distinct_per_text(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and where they begin."""
    ordered = hashes.copy()
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        ordered[low:high].sort()
    fresh = np.ones(len(ordered), dtype=bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    starts = bounds[:-1]
    fresh[starts[starts < len(ordered)]] = True
    return ordered[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
