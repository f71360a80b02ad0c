"""A small JSON record that multiple processes can update using optimistic concurrency control."""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator

from tallybook.sources.files import Folder


class VersionedRecord:
    """A record stored as numbered, write-once revision files. The latest revision is current."""

    def __init__(self, folder: Folder, name: str):
        self.folder = folder
        self.name = name

    def read(self) -> dict:
        """Return the current value, or an empty dict if there is no revision yet."""
        return self._value(self._last_revision())

    def history(self) -> Iterator[dict]:
        """Lazily iterate over the values of all revisions, newest first."""
        return map(self._value, range(self._last_revision(), 0, -1))

    def update(self, update_fn: Callable[[dict], dict]) -> dict:
        """Replace the value with `update_fn(value)` and return the result.

        On a write conflict, retry by applying `update_fn` to the latest committed value.
        """
        while True:
            revision = self._last_revision()
            value = self._value(revision)
            new_value = update_fn(value)
            if new_value == value:
                return value
            if self.folder.create_text(self._file(revision + 1), json.dumps(new_value)):
                return new_value

    def _last_revision(self) -> int:
        """Find the latest revision without listing, by exponential search over gapless numbers."""
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=self._is_unused
            )
            - 1
        )

    def _value(self, revision: int) -> dict:
        return (
            json.loads(self.folder.read_text(self._file(revision))) if revision else {}
        )

    def _is_unused(self, revision: int) -> bool:
        return not self.folder.exists(self._file(revision))

    def _file(self, revision: int) -> str:
        return f"{self.name}/{revision:09d}.json"
