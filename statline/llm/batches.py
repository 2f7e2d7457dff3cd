"""Arrow batches in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def parts(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``size`` bytes in each part.

    A single larger value makes a part of its own. Cutting copies nothing.
    """
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = (np.flatnonzero(np.diff(upto // size)) + 1).tolist()
        for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
            if last > first:
                yield batch.slice(first, last - first)
