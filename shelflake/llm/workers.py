"""Helpers for running Python functions over Arrow batches on the executors."""

import ctypes
import platform
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 1 << 21
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parent.parent
_SHIP_PACKAGE_LOCK = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, *args
) -> DataFrame:
    """Apply `func(batches, *args)` to each partition and return the output as a DataFrame.

    Sets a small Arrow batch size unless the session already configures one, because the JVM and the Python worker
    each hold several off-heap copies of a batch.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    with _SHIP_PACKAGE_LOCK:
        _ship_package(spark)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches, *args)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2 * _BATCH_BYTES
) -> Batches:
    """Split batches into slices with at most `max_bytes` in `column`. An oversized row gets its own slice."""
    for batch in batches:
        offsets = flatten_bytes(batch[column])[1]
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def iter_tuples(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield the values of the given columns as one tuple per row."""
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in columns))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and each string's start offset followed by the total length."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array as a zero-copy view of `data`. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _release_memory() -> None:
    """Release freed memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}-code.zip"
    )
    if archive_path.exists():
        return
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    spark.sparkContext.addPyFile(str(archive_path))
