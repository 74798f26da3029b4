"""Persistent run log for scheduled jobs."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from kerbline.sources.files import Folder

_RUN_IDS = range(1, 2**24)
_ATTEMPTS_FILE = "attempts.json"


@dataclass(frozen=True)
class Run:
    """A job run, with its ID and the metadata recorded when it claimed its input."""

    run_id: int
    claim: dict[str, Any]
    finished: bool = False


class RunLog:
    """Records each run after it claims its input, and again after all its output is written.

    If the latest run is unfinished, the job retries it with the same input before claiming new
    data. Run records are append-only, so an interruption cannot corrupt an existing one.
    """

    def __init__(self, spark: SparkSession, root: str, job_name: str):
        self._folder = Folder(spark, f"{root}/_runs/{job_name}")

    def latest(self) -> Run | None:
        # Run IDs are contiguous, so a binary search avoids listing years of run files.
        run_id = bisect_left(
            _RUN_IDS, True, key=lambda n: not self._folder.has(_started_filename(n))
        )
        if not run_id:
            return None
        claim = self._folder.read_json(_started_filename(run_id))
        return Run(run_id, claim, finished=self._folder.has(_finished_filename(run_id)))

    def unfinished(self) -> Run | None:
        latest_run = self.latest()
        return latest_run if latest_run and not latest_run.finished else None

    def last_finished(self) -> Run | None:
        """Return the latest run, if any. Raises `RuntimeError` if it is unfinished."""
        latest_run = self.latest()
        if latest_run and not latest_run.finished:
            raise RuntimeError(
                f"run {latest_run.run_id} must be completed before another starts"
            )
        return latest_run

    def next_id(self) -> int:
        last_run = self.last_finished()
        return last_run.run_id + 1 if last_run else 1

    def start(self, claim: dict[str, Any]) -> Run:
        run = Run(self.next_id(), claim)
        self._folder.write_json(_started_filename(run.run_id), claim)
        return run

    def attempt(self, run: Run) -> int:
        """Increment and return the run's attempt count. Call this before writing output."""
        run_id, attempts = self._folder.note(_ATTEMPTS_FILE, [None, 0])
        attempts = attempts + 1 if run_id == run.run_id else 1
        self._folder.write_json(_ATTEMPTS_FILE, [run.run_id, attempts])
        return attempts

    def finish(self, run: Run) -> Run:
        self._folder.write_json(_finished_filename(run.run_id), run.claim)
        return replace(run, finished=True)

    def record(self, claim: dict[str, Any]) -> Run:
        """Record a completed run in one call, for jobs that claim their input again if interrupted."""
        run = self.finish(Run(self.next_id(), claim))
        self._folder.write_json(_started_filename(run.run_id), claim)
        return run


def _started_filename(run_id: int) -> str:
    return f"{run_id:08d}-started.json"


def _finished_filename(run_id: int) -> str:
    return f"{run_id:08d}-finished.json"
