"""Run a function over a text column, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

# Text bytes handed to the function at once; a longer text comes alone.
SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 4096


def slices(batch: pa.RecordBatch, column: int | str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts stay within the slice size."""
    sizes = pc.binary_length(batch.column(column)).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and (total + (size or 0) > SLICE_BYTES or i - start >= SLICE_ROWS):
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, keep: list[str], text_col: str, fields: str,
              compute: Callable[..., list], also: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns of ``docs`` followed by computed ``fields`` (a DDL list).

    ``compute`` takes a list of texts (null as None), and a list for each column
    in ``also``.  It returns one list or Arrow array of values for each field.
    Rows and their number do not change.  A computed field replaces a kept column
    of the same name.  A text that is kept is sent only once.
    """
    added = _parse_datatype_string(fields)
    keep = [c for c in keep if c not in added.names]
    inputs = [docs[c].alias(f"__also_{c}") for c in also]
    if text_col in keep:
        text_at = keep.index(text_col)
    else:
        text_at = len(keep)
        inputs.insert(0, docs[text_col].alias("__text"))
    frame = docs.select(*keep, *inputs)
    texts_at = [text_at, *range(len(frame.columns) - len(also), len(frame.columns))]
    schema = StructType([*frame.schema.fields[:len(keep)], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, text_at):
                values = compute(*(part.column(i).to_pylist() for i in texts_at))
                arrays = [*part.columns[:len(keep)], *(
                    v if isinstance(v, pa.Array) else pa.array(v, target.field(len(keep) + i).type)
                    for i, v in enumerate(values))]
                yield pa.RecordBatch.from_arrays(
                    [a.cast(f.type) for a, f in zip(arrays, target)], schema=target)

        pa.default_memory_pool().release_unused()  # the process may wait for its next task for a while

    return frame.mapInArrow(run, schema)
