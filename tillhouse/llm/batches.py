"""Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices with at most ``max_bytes`` in ``column``, excluding each slice's first row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise(boundaries)
            if end > start
        )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def dictionary_encode_pieces(
    split_texts: Iterable[list[str]],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded pieces of all texts and each text's offset into them."""
    arrays = [pa.array(pieces, pa.string()) for pieces in split_texts]
    return pa.concat_arrays(arrays).dictionary_encode(), lengths_to_offsets(
        [len(array) for array in arrays]
    )
