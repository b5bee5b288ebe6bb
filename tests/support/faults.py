"""Fault injection helpers that fail a job just before or just after it publishes a commit."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tillbook.sources.files import Folder

INJECTED_FAILURE_MESSAGE = "stopped by the test"

_original_publish_text = Folder.publish_text
_publish_overrides: dict[str, Callable[[Folder, str, str], None]] = {}


def publish_unless_stopped(folder: Folder, name: str, text: str) -> None:
    """Replace ``Folder.publish_text`` in tests, using the folder's override if one is set."""
    _publish_overrides.get(folder.path(""), _original_publish_text)(folder, name, text)


@contextmanager
def stopped(
    output: Path | str, at_commit: int = 1, published: bool = False
) -> Iterator[None]:
    """Inject a failure at commit number ``at_commit`` to ``output`` and expect the block to raise.

    The failure occurs after the commit is published if ``published`` is true, otherwise before.
    """
    commit_counter = count(1)

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = next(commit_counter) >= at_commit
        if published or not should_fail:
            _original_publish_text(folder, name, text)
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setitem(_publish_overrides, f"file:{output}/", publish_or_fail)
        yield
