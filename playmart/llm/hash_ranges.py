"""Bringing equal hashes together without a row for each of them.

A task packs its hashes into one binary row for each part of the hash
space.  Spark shuffles these rows by part, and numpy works on a part as a
few large arrays.  This moves about the bytes of the hashes themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.worker_memory import give_back_memory

PART_VALUES = 2_000_000


def parts_for(values: int, each: int = PART_VALUES) -> int:
    """How many parts hold about as many values ``each``."""
    return 1 + int(values) // each


def packed(hashes: np.ndarray, payload: Sequence[np.ndarray], parts: int, kept: type = np.uint64) -> pa.RecordBatch:
    """One row for each part: ``part``, ``c0`` (the hashes) and ``c1``, ... (what belongs to them).

    The part comes from the upper half of a hash, so ``kept=np.uint32`` still
    tells hashes of a part apart, but for rare collisions.
    """
    part = (hashes >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part.astype(np.uint16 if parts < 65_536 else np.uint32), kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(edges))
    columns = [pa.array(full.astype(np.int32))]
    for values in (hashes.astype(kept), *payload):
        values = values[order]
        columns.append(pa.array([values[edges[p] : edges[p + 1]].tobytes() for p in full.tolist()], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["part", *[f"c{i}" for i in range(len(columns) - 1)]])


def packed_schema(payload: int) -> str:
    """The DDL schema of ``packed`` rows with so many columns beside the hashes."""
    return ", ".join(["part int", *[f"c{i} binary" for i in range(payload + 1)]])


def by_part(rows: DataFrame, types: Sequence[type], schema: str, function: Callable[..., pa.Table | pa.RecordBatch]) -> DataFrame:
    """Apply ``function`` to the arrays of each part of ``packed`` rows.

    ``types`` are the types of the hashes and of what belongs to them.  The
    function can return ``packed`` rows again, to bring other hashes together.
    """

    def unpack(group: pa.Table) -> pa.Table:
        out = function(*[np.frombuffer(b"".join(group.column(f"c{i}").to_pylist()), t) for i, t in enumerate(types)])
        del group
        give_back_memory()
        return pa.Table.from_batches([out]) if isinstance(out, pa.RecordBatch) else out

    return rows.groupBy("part").applyInArrow(unpack, schema)
