"""Persist the status of each job step, so that a restart can skip completed steps."""

import json
import logging
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from tickloom.runtime.files import HadoopFileSystem

log = logging.getLogger(__name__)

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"


@dataclass(frozen=True)
class JournalEntry:
    number: int
    step: str
    status: str
    recorded_at: str
    details: dict[str, Any]


class Journal:
    """Append-only log stored as a folder of sequentially numbered JSON files.

    Two writers cannot claim the same sequence number, so a conflicting concurrent run fails.

    ``entries`` holds the latest entry per step and status. Every second file compacts the previous
    file, every fourth the previous three, and so on, so opening a journal of a million entries
    reads at most twenty files and never lists the folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = HadoopFileSystem(spark, folder)
        raw_entries, number = [], self._count_files()
        while number:
            fields = json.loads(self._files.read_text(self._path(number)))
            number = fields.pop("sums_up_after", number - 1)
            raw_entries = [*fields.pop("earlier", ()), fields, *raw_entries]
        self.entries = _deduplicate_entries(
            JournalEntry(**fields) for fields in raw_entries
        )

    def latest(self, status: str | None = None) -> dict[str, JournalEntry]:
        """Return the latest entry per step, oldest step first, optionally for one ``status``."""
        return {
            entry.step: entry
            for entry in self.entries
            if status in (None, entry.status)
        }

    def record(self, step: str, status: str, **details: Any) -> JournalEntry:
        now = datetime.now(timezone.utc).isoformat(timespec="seconds")
        number = self.entries[-1].number + 1 if self.entries else 1
        entry = JournalEntry(number, step, status, now, details)
        compact_after = number & (number - 1)
        entries = _deduplicate_entries([*self.entries, entry])
        compacted_entries = [
            asdict(e) for e in entries[:-1] if e.number > compact_after
        ]
        fields = {
            **asdict(entry),
            "sums_up_after": compact_after,
            "earlier": compacted_entries,
        }
        self._files.write_text(self._path(number), json.dumps(fields))
        self.entries = entries
        log.info("%s: %s", step, status)
        return entry

    @contextmanager
    def track(self, step: str, **details: Any) -> Iterator[None]:
        """Record the start and outcome of ``step``, re-raising any exception."""
        self.record(step, RUNNING, **details)
        try:
            yield
        except Exception as error:
            self.record(
                step, FAILED, **details, error=f"{type(error).__name__}: {error}"
            )
            raise
        self.record(step, SUCCESS, **details)

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:09}.json"

    def _count_files(self) -> int:
        def is_missing(number: int) -> bool:
            return not self._files.exists(self._path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _deduplicate_entries(entries: Iterable[JournalEntry]) -> list[JournalEntry]:
    latest_by_key = {(entry.step, entry.status): entry for entry in entries}
    return sorted(latest_by_key.values(), key=lambda entry: entry.number)
