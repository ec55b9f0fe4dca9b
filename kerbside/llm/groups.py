"""Whole groups of rows from a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, least: int = 1) -> Iterator[pa.Table]:
    """Tables that hold only whole groups, and ``least`` rows or more unless the input ends.

    The rows come sorted so that those equal in ``column`` stand together. Only the
    group that a batch leaves unfinished is carried over to the next one.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        group = batch.column(column).to_numpy()
        changes = np.flatnonzero(group[1:] != group[:-1]) + 1
        cut = int(changes[-1]) if len(changes) else 0
        if held and not cut and held[-1].column(column)[-1].as_py() != group[0]:
            ready = rows  # the batch is one new group
        else:
            ready = rows + cut if cut else 0
        if ready >= least:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, rows = [], 0
            batch = batch.slice(cut)
        held.append(batch)
        rows += len(batch)
    if held:
        yield pa.Table.from_batches(held)
