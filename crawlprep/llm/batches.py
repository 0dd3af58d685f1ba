"""Run NumPy code on Spark's Arrow batches and groups, in chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlprep.functions import unique_column_names
from crawlprep.storage import files
from crawlprep.storage.workspace import Workspace

CHUNK_BYTES = 4 * 2**20

_ARCHIVE_NAME = "crawlprep-sources.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending_dirs = [("crawlprep", resources.files("crawlprep"))]
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for entry in directory.iterdir():
                if entry.is_dir():
                    pending_dirs.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    fs, archive_path = files.resolve_path(
        spark, Workspace(spark, "sources").path(_ARCHIVE_NAME)
    )
    stream = fs.create(archive_path, False)
    try:
        stream.write(bytearray(zip_buffer.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(archive_path).toString())


def as_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def binary_parts(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary column, which must have no nulls."""
    values = as_contiguous_array(values).cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose value ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` bytes each. A longer text is never split."""
    return slices_from_offsets(binary_parts(texts)[1], chunk_bytes)


def slices_from_offsets(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Group the segments delimited by ``offsets`` into slices of about ``chunk_size`` elements."""
    bounds = [
        0,
        *(np.flatnonzero(np.diff(offsets[:-1] // chunk_size)) + 1),
        len(offsets) - 1,
    ]
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]) if end > start)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Ship this library to the executors and run ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_groups(
    rows: DataFrame,
    key: str | list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Ship this library to the executors and run ``applyInArrow``. Callers must bound group size."""
    ship_package(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(lambda group: func(group), schema)


def with_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    func_factory: Callable[[], Callable[..., Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed from ``inputs`` without a shuffle.

    ``func_factory`` is called once per task. The function it returns receives the inputs as Arrow
    arrays, chunked to about ``chunk_bytes`` bytes of the first input (a binary column), and
    returns one sequence per new column. No other columns are serialized to Python.
    """
    ship_package(rows.sparkSession)
    input_struct = F.struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            columns = as_contiguous_array(batch).flatten()
            for chunk in chunk_slices(columns[0], chunk_bytes):
                values = func(*[column[chunk] for column in columns])
                arrays = [
                    pa.array(value, field.type) for value, field in zip(values, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    (temp_column,) = unique_column_names(rows, "computed")
    new_columns = {name: F.col(temp_column)[name] for name in output_schema.names}
    rows = rows.withColumn(
        temp_column, F.arrow_udf(compute, output_schema)(input_struct)
    )
    return rows.withColumns(new_columns).drop(temp_column)
