"""Fault injection helpers for job tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallyhouse.sources import files
from tallyhouse.sources.tables import Table


@contextmanager
def stopped_before_publishing(table: Table) -> Iterator[None]:
    """Inject a failure when the block tries to commit to ``table``, and assert that it raises."""
    create_text = files.create_text

    def fail_on_commit(spark, path: str, text: str) -> None:
        if path.startswith(f"{table.root}/"):
            raise OSError("the job was stopped")
        create_text(spark, path, text)

    with patch.object(files, "create_text", fail_on_commit):
        with pytest.raises(Exception, match="the job was stopped"):
            yield
