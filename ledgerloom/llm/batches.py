"""Helpers for bounding task memory when processing Arrow batches that contain long texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.scaling.staging import register_module_by_value

register_module_by_value(__name__)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `slice_bytes` of `text`, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
