"""Fault injection: interrupt a job after a load writes its data but before it writes its completion marker."""

from contextlib import contextmanager
from itertools import count

import pytest

from panelworks.folders import Folder


@contextmanager
def stop_before_finishing(after=0):
    """Let ``after`` loads complete, fail the next completion marker write, and assert that the block raises."""
    original_create = Folder.create
    marker_counter = count()

    def create_or_fail(folder, name, text=""):
        if name.startswith("_finished/") and next(marker_counter) == after:
            raise InterruptedError("stopped by the test")
        original_create(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create", create_or_fail)
        yield
