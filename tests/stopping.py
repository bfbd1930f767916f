"""Fault injection helpers that simulate a job crashing at commit time."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from tallyline.sources.files import Location


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number: int, just_after: bool = False, ending: str = "/_pending"):
    """Raise `Stopped` on a job's n-th table update, after the data is written but before it is committed.

    If `just_after` is set, raise immediately after the commit instead. If `ending` is empty, every file or
    directory rename counts as a commit.
    """
    original_rename = Location.rename
    commit_counter = count(1)

    def failing_rename(source: Location, destination: Location) -> None:
        should_stop = (
            destination.path.endswith(ending) and next(commit_counter) == number
        )
        if just_after or not should_stop:
            original_rename(source, destination)
        if should_stop:
            raise Stopped

    with patch.object(Location, "rename", failing_rename):
        yield
