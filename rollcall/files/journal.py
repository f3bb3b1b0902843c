"""An append-only journal of small records. Finding the latest needs no directory listing."""

import json
from bisect import bisect_left
from dataclasses import dataclass

from rollcall.files.paths import SharedPath


@dataclass(frozen=True)
class Journal:
    """A folder of JSON entries, numbered from 1 without gaps. Assumes a single writer."""

    path: SharedPath

    def last(self) -> dict | None:
        """Find the latest entry by binary search, or return ``None`` if the journal is empty."""
        upper = 1
        while self._entry(upper).exists():
            upper *= 2
        numbers = range(upper // 2 + 1, upper)
        latest = upper // 2 + bisect_left(
            numbers, True, key=lambda n: not self._entry(n).exists()
        )
        return json.loads(self._entry(latest).read_text()) if latest else None

    def append(self, sequence_number: int, content: dict) -> None:
        """Atomically append an entry. ``sequence_number`` must directly follow the latest one."""
        with self.path.staging() as staging_path:
            staging_path.create(json.dumps(content))
            staging_path.move_to(self._entry(sequence_number))

    def _entry(self, sequence_number: int) -> SharedPath:
        return self.path / f"{sequence_number:09d}.json"
