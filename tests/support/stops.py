"""Fault injection for failing a job at a chosen point."""

from contextlib import contextmanager

import pytest

from ambit.sources.store import Store


@contextmanager
def stopping_after(table):
    """Make the job inside the block fail just after it has committed a version of `table`."""
    original_write = Store._write

    def write_and_fail(store, name, *args):
        result = original_write(store, name, *args)
        if name == table:
            raise RuntimeError("power cut")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Store, "_write", write_and_fail)
        yield
