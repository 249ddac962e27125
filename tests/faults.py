"""Fault injection for simulating job crashes."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from lexitally.sources import filesystem


@contextmanager
def crash_before_commit(number: int):
    """Inject a failure just before the ``number``-th ``StoredTable`` commit and assert that the block raises."""
    original_write_text = filesystem.write_text
    commit_counter = count(1)

    def write_or_crash(spark, path, content):
        if "/commits/" in path and next(commit_counter) == number:
            raise RuntimeError("simulated crash")
        original_write_text(spark, path, content)

    with patch.object(filesystem, "write_text", write_or_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
