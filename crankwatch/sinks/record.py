"""Storage for metadata that must be updated atomically, such as the location of a table's current data."""

import json
from typing import Any

from crankwatch.sources.folders import HadoopFolder

_SLOT_FILES = ("0.json", "1.json")
_MAX_ATTEMPTS = 3


class JsonStateStore:
    """A small, single-writer JSON state object. Its ``number`` field is a version that increments on each update.

    Updates alternate between two files, and reads return the latest valid version. An interrupted write therefore
    leaves the previous state intact, even on object stores that do not support rename.
    """

    def __init__(self, folder: HadoopFolder):
        self._folder = folder

    def read(self) -> dict[str, Any]:
        for _ in range(_MAX_ATTEMPTS):
            contents = [(self._folder / name).read_bytes() for name in _SLOT_FILES]
            valid_states = list(filter(None, map(_try_parse_json, contents)))
            if valid_states or None in contents:
                return max(
                    valid_states,
                    key=lambda state: state["number"],
                    default={"number": 0},
                )
        raise OSError(f"both copies of {self._folder.path} are damaged")

    def update(self, **changes: Any) -> None:
        state = self.read() | changes
        state["number"] += 1
        (self._folder / _SLOT_FILES[state["number"] % 2]).write_bytes(
            json.dumps(state).encode()
        )


def _try_parse_json(content: bytes | None) -> dict[str, Any] | None:
    try:
        return json.loads(content or b"")
    except ValueError:
        return None
