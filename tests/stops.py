"""Jobs stopped before one of their writes, as when a machine is lost."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from staffscope.sources import table_store


class StoppedError(Exception):
    pass


@contextmanager
def stopped_at(number: int) -> Iterator[SimpleNamespace]:
    """Stop what runs inside at its write or rename of this number; ``done`` tells whether it got through before."""
    state = SimpleNamespace(seen=0, done=False)

    def counted(write):
        def call(*args, **named):
            state.seen += 1
            if state.seen == number:
                raise StoppedError
            return write(*args, **named)

        return call

    with patch.object(DataFrameWriter, "parquet", counted(DataFrameWriter.parquet)), patch.object(table_store, "rename", counted(table_store.rename)):
        try:
            yield state
            state.done = True
        except StoppedError:
            pass
