"""Set up the executors' Python workers and limit their memory usage across jobs."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Hashable, Iterator
from functools import wraps
from importlib.util import find_spec
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

import daywright
from daywright.session import get_unset_defaults
from daywright.sources.files import Folder
from daywright.sources.workspace import new_run_folder

Model = TypeVar("Model")
Task = Callable[[Iterator], Iterator]

# These buffers are off-heap, so neither the JVM heap size nor garbage collection bounds them.
_BUFFER_LIMITS = {
    # Spark's default allows 64 MB of text per batch, and the JVM and Python each hold several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    # With vectored reads, each thread retains a buffer as large as a row group's text data.
    "parquet.hadoop.vectored.io.enabled": "false",
}
_SERVED = WeakSet()
_MODEL_CACHE: dict[tuple, object] = {}


def release_memory() -> None:
    """Release freed memory to the OS. Allocators otherwise keep it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def clear_model_cache() -> None:
    """Evict the model cached by earlier tasks on this worker to free memory."""
    if _MODEL_CACHE:
        _MODEL_CACHE.clear()
        release_memory()


def get_cached_model(factory: Callable[..., Model], source: Hashable) -> Model:
    """Return ``factory(source)``, cached on this worker until another model replaces it."""
    if (factory, source) not in _MODEL_CACHE:
        clear_model_cache()
        _MODEL_CACHE[factory, source] = factory(source)
        release_memory()
    return _MODEL_CACHE[factory, source]


def lean(task: Task) -> Task:
    """Wrap a task that needs no model to clear the model cache first and release memory after."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        clear_model_cache()
        yield from task(batches)
        release_memory()

    return wrapper


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI. Hadoop leaves local paths unescaped."""
    return FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://"))


def _executors_have(spark: SparkSession, package: str) -> bool:
    def check_package(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"found": [find_spec(package) is not None]})
            for _ in batches
        )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_package, "found boolean")
        .collect()[0]
        .found
    )


def _ship_package(spark: SparkSession, home: Path) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in home.rglob("*.py"):
            archive.write(source, source.relative_to(home.parent))
    folder = Folder(spark, new_run_folder(spark, home.name))
    archive_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")


def limit_buffers(spark: SparkSession) -> None:
    """Limit Parquet read buffers and Arrow batch sizes, unless the session already sets them."""
    for key, value in get_unset_defaults(spark, _BUFFER_LIMITS).items():
        spark.conf.set(key, spark.conf.get(f"spark.hadoop.{key}", value))


def prepare_workers(spark: SparkSession) -> None:
    """Apply :func:`limit_buffers` and ship this package to the executors if it is missing there."""
    limit_buffers(spark)
    if spark.sparkContext not in _SERVED and not _executors_have(
        spark, daywright.__name__
    ):
        _ship_package(spark, Path(daywright.__file__).parent)
    _SERVED.add(spark.sparkContext)
