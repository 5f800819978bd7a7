"""Helpers for running Python in Spark tasks: code shipping, row batching and shared file access."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

_BATCH_ROWS = 10_000
_BATCH_BYTES = 4 * 2**20
_ITEM_BYTES = {bytes: 1, list: 100}


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve `path` to a filesystem and a path within it. Plain paths and `file:` URIs refer to a local mount."""
    uri = urlsplit(path)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), str(
            Path(uri.path if uri.scheme else path).absolute()
        )
    return fs.FileSystem.from_uri(path)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, file_path = locate(path)
    filesystem.create_dir(file_path.rpartition("/")[0])
    return filesystem.open_output_stream(file_path, compression=None)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield sequences of columns in `schema` order."""
    ship_package(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(to_arrow_array, columns, arrow_schema.types)),
                schema=arrow_schema,
            )
        # Python workers are reused and would otherwise hold their peak memory at the executor's expense.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Like `map_batches`, for a function that takes a partition as an iterator of tuples and yields tuples."""
    return map_batches(df, lambda batches: as_columns(func(as_tuples(batches))), schema)


def as_tuples(batches: Batches) -> Iterator[tuple]:
    """Yield the batches' rows as tuples, converting only a few megabytes to Python objects at a time."""
    for batch in batches:
        step = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
        for offset in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(offset, step).columns),
                strict=True,
            )


def as_columns(rows: Iterable[Sequence]) -> Iterator[list]:
    """Group rows into columnar batches, bounded by row count and by the size of their binary and list values."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            len(value) * _ITEM_BYTES[type(value)]
            for value in row
            if type(value) in _ITEM_BYTES
        )
        if len(buffer) >= _BATCH_ROWS or buffer_bytes >= _BATCH_BYTES:
            yield list(zip(*buffer, strict=True))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))
