"""Fault injection helpers for tests."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark import TaskContext


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def fail_first_task_attempts(df):
    """Return the same rows, but make each task's first attempt fail after its last batch."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_once, df.schema)


@contextmanager
def dying_after(target, method_name, calls=1):
    """Patch a method to raise after `calls` completed calls, and assert that the block fails."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def call_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) < calls:
            return result
        raise SimulatedJobFailure("interrupted on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(target, method_name, call_then_fail)
        yield


@contextmanager
def damaged(file_uris):
    """Temporarily corrupt the given table files to verify that the block does not read them."""
    paths = [Path(unquote(urlparse(uri).path)) for uri in file_uris]
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in paths:
        path.write_text("damage that is made up for the test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
