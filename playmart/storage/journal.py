"""A durable, append-only log of small records, such as a table's committed loads."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from typing import Any

from playmart.storage.filesystem import FileSystem

Entry = dict[str, Any]


class Journal:
    """A log stored as one JSON file per entry, numbered from 1. Writing the file commits the entry.

    An entry recorded with ``base=True`` supersedes all earlier entries, which are then no longer read.
    """

    def __init__(self, files: FileSystem, folder: str):
        self._files = files
        self._folder = folder
        self._entries: list[Entry] = []

    def entries(self) -> list[Entry]:
        """Return the entries from the latest base onward, reusing cached entries unless the journal was recreated."""
        cached = self._entries
        if cached and self._read(cached[-1]["number"]) != cached[-1]:
            cached = []
        last_seen = cached[-1]["number"] if cached else 0
        new_entries = []
        for number in range(self._last_number(last_seen), last_seen, -1):
            new_entries.append(self._read(number))
            if new_entries[-1].get("base"):
                cached = []
                break
        self._entries = cached + new_entries[::-1]
        return list(self._entries)

    def latest(self) -> Entry | None:
        entries = self.entries()
        return entries[-1] if entries else None

    def next_number(self) -> int:
        return (self.latest() or {"number": 0})["number"] + 1

    def record(self, number: int, **details: Any) -> None:
        """Append the entry with this number. Raise ``FileExistsError`` if another writer already used the number."""
        entry = {
            "number": number,
            "at": datetime.now(timezone.utc).isoformat(),
            **details,
        }
        self._files.write_new(self._file(number), json.dumps(entry))

    def _last_number(self, last_seen: int) -> int:
        """Find the last entry number by exponential search from ``last_seen``, without listing the folder."""
        step = 1
        while self._files.exists(self._file(last_seen + step)):
            last_seen, step = last_seen + step, 2 * step
        while step := step // 2:
            last_seen += step * self._files.exists(self._file(last_seen + step))
        return last_seen

    def _read(self, number: int) -> Entry | None:
        path = self._file(number)
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number:08d}.json"
