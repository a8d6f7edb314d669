"""Apply an Arrow array function to a single column in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from porchlight.session import use_small_arrow_batches

# Maximum bytes of a column to convert at once, to limit task memory. A larger single value gets its own slice.
_SLICE_BYTES = 1 << 20


def convert_column(
    rows: DataFrame,
    source: str,
    convert: Callable[[pa.Array], Sequence[pa.Array]],
    added: str,
) -> DataFrame:
    """Replace the ``source`` column with the columns returned by ``convert``, whose DDL schema is ``added``.

    Spark cannot push column pruning or predicates through this step, so select and filter first.
    """
    use_small_arrow_batches(rows.sparkSession)
    schema = StructType(
        [
            *(field for field in rows.schema if field.name != source),
            *StructType.fromDDL(added),
        ]
    )
    names = schema.fieldNames()

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slices(batch, source):
                yield pa.record_batch(
                    [*chunk.drop_columns(source).columns, *convert(chunk[source])],
                    names,
                )

    return rows.mapInArrow(convert_batches, schema)


def _slices(batch: pa.RecordBatch, source: str) -> Iterator[pa.RecordBatch]:
    """Recursively halve the batch until ``source`` fits in ``_SLICE_BYTES`` or only one row remains.

    Each slice is measured because Spark reads files in size order, so large values can be clustered.
    """
    if batch.num_rows > 1 and batch[source].nbytes > _SLICE_BYTES:
        yield from _slices(batch.slice(0, batch.num_rows // 2), source)
        yield from _slices(batch.slice(batch.num_rows // 2), source)
    elif batch.num_rows:
        yield batch
