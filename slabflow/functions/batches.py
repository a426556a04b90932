"""Arrow batches in small pieces, so that Python holds few rows at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

PIECE_BYTES = 4 << 20
PIECE_ROWS = 500


def small_batches(batches: Iterable[pa.RecordBatch], size: int = PIECE_BYTES, rows: int = PIECE_ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of up to ``rows`` rows and about ``size`` bytes.

    Spark fills a batch by its number of rows. Turned into Python objects at once, ten thousand
    pages or photos take gigabytes.
    """
    for batch in batches:
        step = max(1, min(rows, batch.num_rows * size // max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
