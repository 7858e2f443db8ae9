"""Checkpoints a job's step outputs and determines which can be reused on restart."""

import hashlib
import json
from dataclasses import dataclass
from itertools import takewhile
from typing import Any

from pyspark.sql import SparkSession

from sensorloom import persistence
from sensorloom.functions.times import TimestampLike, instant
from sensorloom.plans.settings import Settings
from sensorloom.preparation.prepared import Prepared, Unencoded
from sensorloom.storage import Files
from sensorloom.tracking import Run
from sensorloom.validation import require_non_empty


@persistence.persistent
@dataclass(frozen=True)
class Attempt:
    """Checkpoint metadata for one run of a job: each step's settings digest and output folder."""

    number: int
    run: Run
    digests: list[str]
    folders: list[str]


def _digest(step: Settings) -> str:
    return hashlib.sha256(json.dumps(step, default=str).encode()).hexdigest()


class JobState:
    """Tracks a job's attempts in its ``state`` folder, separately per ``run_time``. The latest attempt is active.

    An attempt that reruns a step reuses the previous attempt's folders for earlier steps, and gets new folders
    for that step and all later ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        run_time: TimestampLike | None = None,
    ):
        self._spark, self._files = spark, Files(spark)
        self._home = f"{require_non_empty(settings.get('state'), 'state folder')}/{settings['experiment']}"
        self._is_scheduled = run_time is not None
        if self._is_scheduled:
            self._home += f"/{instant(run_time):%Y%m%dT%H%M%S.%fZ}"
        self._digests = list(map(_digest, settings["steps"]))
        attempt_folders = (
            f"{self._home}/attempts/{name}"
            for name in reversed(self._files.names(f"{self._home}/attempts"))
        )
        latest_folder = next(
            (
                folder
                for folder in attempt_folders
                if persistence.is_saved(spark, folder)
            ),
            None,
        )
        self.attempt = (
            persistence.load(spark, latest_folder)
            if latest_folder
            else Attempt(0, Run(settings["experiment"]), [], [])
        )

    def begin(self, start_at: int | None) -> int:
        """Resume the latest attempt or start a new one, and return the number of the first step to run."""
        last_attempt = self.attempt
        n_stored = len(
            list(takewhile(self._is_stored, range(1, len(last_attempt.folders) + 1)))
        )
        n_reusable = len(
            list(
                takewhile(
                    bool,
                    map(str.__eq__, last_attempt.digests[:n_stored], self._digests),
                )
            )
        )
        should_restart = (
            self._files.exists(self._finish_mark) and not self._is_scheduled
        )
        first_step = start_at or (1 if should_restart else n_reusable + 1)
        if first_step > n_reusable + 1:
            self._require(n_reusable + 1)
            raise ValueError(
                f"The settings of step {n_reusable + 1} have changed since it was stored; start there"
            )
        if first_step <= n_stored or self._digests != last_attempt.digests:
            attempt_folder = f"attempts/{last_attempt.number + 1:06d}"
            new_folders = [
                f"{attempt_folder}/step-{step}"
                for step in range(first_step, len(self._digests) + 1)
            ]
            folders = last_attempt.folders[: first_step - 1] + new_folders
            self.attempt = Attempt(
                last_attempt.number + 1,
                Run(last_attempt.run.experiment),
                self._digests,
                folders,
            )
            persistence.save(
                self._spark, self.attempt, f"{self._home}/{attempt_folder}"
            )
        return first_step

    def finish(self) -> None:
        if not self._files.exists(self._finish_mark):
            self._files.create(self._finish_mark, "")

    def save(self, step: int, outputs: dict[str, Any]) -> None:
        compacted_outputs = {
            name: value.compact() if isinstance(value, Prepared) else value
            for name, value in outputs.items()
        }
        persistence.save(self._spark, compacted_outputs, self._folder(step))

    def load(self, step: int) -> dict[str, Any]:
        self._require(step)
        saved_outputs = persistence.load(self._spark, self._folder(step)).items()
        return {
            name: Prepared.encoding(value) if isinstance(value, Unencoded) else value
            for name, value in saved_outputs
        }

    @property
    def _finish_mark(self) -> str:
        return f"{self._home}/attempts/{self.attempt.number:06d}/finished"

    def _folder(self, step: int) -> str:
        return f"{self._home}/{self.attempt.folders[step - 1]}"

    def _is_stored(self, step: int) -> bool:
        return 0 < step <= len(self.attempt.folders) and persistence.is_saved(
            self._spark, self._folder(step)
        )

    def _require(self, step: int) -> None:
        if not self._is_stored(step):
            raise ValueError(
                f"The output of step {step} is missing from {self._home}; run that step first"
            )
