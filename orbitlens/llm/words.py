"""Splits whole columns of text into words and numbers the distinct ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], text: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text; a longer text comes alone.

    Each batch has buffers of its own, as some kernels read past the offset of a slice.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(lengths, dtype=np.int64), 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.take(pa.array(np.arange(first, last)))
            first = last


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: their numbers in a row, the texts' bounds in them, and the distinct words.

    A null text has no words.
    """
    cut = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    counts = pc.list_value_length(cut).to_numpy(zero_copy_only=False)
    coded = cut.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False)
    # Text that starts or ends with white space has an empty piece there.
    bounds = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    empty = pc.index(coded.dictionary, pa.scalar("", pa.large_string())).as_py()
    if empty >= 0:
        word = numbers != empty
        bounds = np.concatenate([[0], np.cumsum(word, dtype=np.int64)])[bounds]
        numbers = numbers[word]
    return numbers, bounds, coded.dictionary
