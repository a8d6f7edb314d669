"""Tree aggregation of per-shard sparse matrices, with per-task input bounded regardless of the number of shards.

Each matrix has a few rows and one column per slot. It is shuffled in blocks of every 16th slot, which keeps block
sizes balanced. A block stores only its nonzero columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from porchlight.llm.tasks import one_group_per_task, stored_meanwhile

_N_BLOCKS = 16
_BLOCKS_SCHEMA = "cell int, touched binary, columns binary"


def sum_over_shards(
    df: DataFrame,
    n_shards: int,
    shard_func: Callable[[pa.Table], np.ndarray],
    shape: tuple[int, int],
    fan_in: int = 32,
) -> np.ndarray:
    """Apply ``shard_func`` to each shard and sum the resulting matrices. The ``shard`` column must be zero-based.

    Each task merges at most ``fan_in`` blocks. Empty input yields a zero matrix.
    """

    def compute_blocks(shard: pa.Table) -> pa.Table:
        matrix = shard_func(shard)
        base_cell_id = shard["shard"][0].as_py() * _N_BLOCKS
        return pa.Table.from_batches(
            _block(base_cell_id + i, matrix[:, i::_N_BLOCKS]) for i in range(_N_BLOCKS)
        )

    def merge_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((shape[0], math.ceil(shape[1] / _N_BLOCKS)))
        for block in (block for batch in batches for block in batch.to_pylist()):
            add_sparse(total, block)
        yield _block(key[0].as_py(), total)

    blocks_df = one_group_per_task(df, "shard", n_shards).applyInArrow(
        compute_blocks, _BLOCKS_SCHEMA
    )
    parent_cell_id = expr(
        f"int(cell DIV {fan_in * _N_BLOCKS} * {_N_BLOCKS} + cell % {_N_BLOCKS})"
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / fan_in)
        grouped_blocks = one_group_per_task(
            blocks_df.withColumn("cell", parent_cell_id), "cell", n_shards * _N_BLOCKS
        )
        blocks_df = grouped_blocks.applyInArrow(merge_blocks, _BLOCKS_SCHEMA)

    total = np.zeros(shape, np.float32)
    # Materialize first: a write cleans up its shuffle files on completion, but fetching rows to the driver does not.
    with stored_meanwhile(blocks_df) as sums_df:
        for block in sums_df.toLocalIterator(prefetchPartitions=True):
            add_sparse(total[:, block.cell :: _N_BLOCKS], block.asDict())
    return total


def to_sparse(matrix: np.ndarray) -> dict[str, bytes]:
    """Encode a matrix as a bitmap of its nonzero columns (``touched``) and their values (``columns``)."""
    nonzero_mask = matrix.any(axis=0)
    return {
        "touched": np.packbits(nonzero_mask).tobytes(),
        "columns": matrix[:, nonzero_mask].astype(np.float32).tobytes(),
    }


def add_sparse(total: np.ndarray, sparse: dict[str, bytes], sign: int = 1) -> None:
    """Add a matrix encoded by ``to_sparse`` to ``total`` in place."""
    nonzero_cols = np.flatnonzero(
        np.unpackbits(np.frombuffer(sparse["touched"], np.uint8))
    )
    for row, values in zip(
        total,
        np.frombuffer(sparse["columns"], np.float32).reshape(
            len(total), len(nonzero_cols)
        ),
    ):
        row[nonzero_cols] += sign * values


def _block(cell_id: int, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"cell": np.int32(cell_id), **to_sparse(matrix)}]
    )
