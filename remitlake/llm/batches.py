"""Vectorised views of the Arrow batches that a task receives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``max_bytes`` of ``text``; a longer text stands alone."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            fitting = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            stop = max(int(fitting), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several runs, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run along the last axis; zero for an empty run."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    filled = offsets[1:] > offsets[:-1]
    sums = np.zeros((*values.shape[:-1], len(filled)), dtype)
    sums[..., filled] = np.add.reduceat(
        values, offsets[:-1][filled], axis=-1, dtype=dtype
    )
    return sums


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Tokens(NamedTuple):
    """The tokens of several texts as ``codes`` into their ``distinct`` values, text by text."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each distinct token occurs in the texts that a mask chooses."""
        codes = self.codes[np.repeat(chosen, np.diff(self.offsets))]
        return np.bincount(codes, minlength=len(self.distinct))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum over its tokens of a value given for each distinct token."""
        return segment_sums(values[self.codes], self.offsets)


def encode_tokens(tokens: pa.Array, offsets: np.ndarray) -> Tokens:
    """Number the distinct tokens, so that whatever is costly is done once for each."""
    encoded = tokens.dictionary_encode()
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def encode_nonempty_parts(parts: pa.ListArray) -> Tokens:
    """The parts into which texts were split, without the empty ones."""
    flat = parts.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    lengths = segment_sums(filled, lengths_to_offsets(parts.value_lengths().to_numpy()))
    return encode_tokens(
        flat if filled.all() else flat.filter(filled), lengths_to_offsets(lengths)
    )


def split_words(texts: pa.Array) -> Tokens:
    """The runs of anything but ASCII white space in non-null texts."""
    return encode_nonempty_parts(pc.ascii_split_whitespace(texts))
