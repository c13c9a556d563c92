"""Vectorized tokenization and hashing of text batches, without allocating a Python object per word.

Words, lines and word n-grams are compared by 64-bit hashes throughout.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    concat_ranges,
    slices_by_weight,
)

# A task processes SLICE_BYTES of text at a time, or a single longer text. Each row adds ROW_BYTES of overhead.
SLICE_BYTES = 1 << 19
ROW_BYTES = 64
BATCH_BYTES = 8 * SLICE_BYTES

WHITE_SPACE = b" \t\n\v\f\r"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def any_of(byte_values: Iterable[int]) -> bytes:
    """Build a byte class matching the given bytes, as a lookup table of 256 flags."""
    byte_values = set(byte_values)
    return bytes(byte in byte_values for byte in range(256))


def negated_byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a byte class matching all but the given bytes."""
    return any_of(set(range(256)) - set(byte_values))


IN_WORD = negated_byte_class(WHITE_SPACE)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a `TextBuffer`. The spans of text i have indices bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one integer or boolean per span, for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])


class TextBuffer:
    """A contiguous buffer of UTF-8 texts, each followed by a newline. Null text is treated as empty."""

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        self.offsets = counts_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        # Pad with trailing newlines so that an 8-byte read from any position stays in bounds.
        self.data = b"\n".join([*encoded.to_pylist(), b"\n" * 8])
        self._eights = np.ndarray(self.offsets[-1], "<u8", self.data, strides=(1,))

    def flags(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match `byte_class`."""
        return np.frombuffer(self.data.translate(byte_class), bool, self.offsets[-1])

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes in each text that match `byte_class`, which must exclude the newline."""
        return np.add.reduceat(
            self.flags(byte_class), self.offsets[:-1], dtype=np.int64
        )

    def runs(self, byte_class: bytes = IN_WORD) -> Spans:
        """Return the maximal runs of bytes in `byte_class` (words by default). The class must exclude the newline."""
        edges = np.flatnonzero(np.diff(self.flags(byte_class), prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the full contents of each byte range."""
        lengths = ends - starts
        hashes = mix64(
            self._read(starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            n_extra_chunks = (lengths[long_spans] - 1) // 8
            offsets = 8 * concat_ranges(1, n_extra_chunks)
            chunks = self._read(
                starts[long_spans].repeat(n_extra_chunks) + offsets,
                lengths[long_spans].repeat(n_extra_chunks) - offsets,
            )
            chunks = mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_GAMMA)
            hashes[long_spans] = mix64(
                hashes[long_spans]
                + np.add.reduceat(chunks, counts_to_offsets(n_extra_chunks)[:-1])
            )
        return hashes

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of `window_size` hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate((hashes, np.zeros(window_size, np.uint64)))
    windows = hashes.copy()
    for shift in range(1, window_size):
        windows *= GOLDEN_GAMMA
        windows += padded[shift : shift + len(hashes)]
    return mix64(windows)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches that this session sends to Python to a few text slices each.

    With Spark's default, the JVM and Python each hold roughly 100 MB of off-heap buffers per core.
    """
    spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


@contextmanager
def batch_size_restored(spark: SparkSession) -> Iterator[None]:
    """Restore the Arrow batch size on exit, undoing any `configure_arrow_batch_size` call in the block."""
    original = spark.conf.get(_BATCH_BYTES_CONF)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, original)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices so that memory usage scales with the longest text rather than the batch size."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, SLICE_BYTES
    )


def make_text_udf(
    func: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]], schema: str
) -> Callable[[Column | str], Column]:
    """Wrap `func`, which maps a slice of texts to named arrays, as an Arrow UDF returning a struct with `schema`."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.record_batch(func(texts[text_slice])).to_struct_array()
                for text_slice in iter_text_slices(texts)
            ]
        )

    return F.arrow_udf(apply, schema)
