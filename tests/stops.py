"""Fault injection helpers that fail jobs and tasks at critical points."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from daywright.sources.files import Folder


@contextmanager
def stopped_before_publishing(table_name: str = "") -> Iterator[None]:
    """Inject and expect a failure when publishing a table whose name ends in ``table_name``."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, content: str) -> None:
        if f"{table_name}.work/" in name or not table_name:
            raise OSError("stopped by the test")
        original_create_text(folder, name, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def dead_from_call(owner: type, method: str, calls: int) -> Iterator[list]:
    """Simulate a job crash by failing every call to a method after the first ``calls`` calls.

    Yields a list of the failed calls' arguments, which stays empty if the limit is never exceeded.
    """
    original_method = getattr(owner, method)
    call_counter = count()
    failed_calls = []

    def call_or_fail(*args):
        if next(call_counter) < calls:
            return original_method(*args)
        failed_calls.append(args)
        raise SystemExit

    with pytest.MonkeyPatch.context() as patch, suppress(SystemExit):
        patch.setattr(owner, method, call_or_fail)
        yield failed_calls


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits its last row."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    return df.repartition(3).mapInArrow(yield_then_fail, df.schema)
