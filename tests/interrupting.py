"""Fault injection for simulating interrupted jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from tillbook.storage.versions import VersionStore


@contextmanager
def stopped_before_publishing(versions: VersionStore) -> Iterator[None]:
    """Inject and expect an ``InterruptedError`` after a table write, but before it is committed."""

    @contextmanager
    def failing_publish(*args) -> Iterator[str]:
        with VersionStore.publish(versions, *args) as version_dir:
            yield version_dir
            raise InterruptedError

    with mock.patch.object(versions, "publish", failing_publish), pytest.raises(
        InterruptedError
    ):
        yield
