"""Sequential execution of job stages, with support for resuming interrupted runs."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from tallymill import storage
from tallymill.sinks.folders import is_complete

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """An idempotent job step that overwrites its ``output`` folder."""

    name: str
    output: str
    action: Callable[[], object]


@dataclass(frozen=True)
class Run:
    """A single job run. Restarting with the same ``run_id`` skips completed stages.

    Each completed stage gets a marker file named after the run ID in its output folder.
    Overwriting the output also deletes the marker, so a marker never outlives its data.
    """

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    stop_after: str | None = None
    retries: int = 1
    retry_delay_seconds: float = 0

    def execute(self, spark: SparkSession, stages: Sequence[Stage]) -> bool:
        """Run from the first incomplete stage onward. Return whether the last stage was reached."""
        stage_names = [stage.name for stage in stages]
        if self.stop_after not in (None, *stage_names):
            raise ValueError(
                f"No stage is called {self.stop_after!r}; choose from {stage_names}."
            )
        is_resuming = True
        for stage in stages:
            marker_path = storage.join(
                stage.output, f"_RUN_{quote(self.run_id, safe='')}"
            )
            if (
                is_resuming
                and storage.exists(spark, marker_path)
                and is_complete(spark, stage.output)
            ):
                logger.info(
                    "Run %s has already finished stage %s.", self.run_id, stage.name
                )
            else:
                is_resuming = False
                self._attempt(stage)
                storage.touch(spark, marker_path)
            if stage.name == self.stop_after:
                return stage is stages[-1]
        return True

    def _attempt(self, stage: Stage) -> None:
        logger.info("Run %s starts stage %s.", self.run_id, stage.name)
        for _ in range(self.retries):
            try:
                stage.action()
                return
            except Exception:
                logger.exception("Stage %s failed and will be tried again.", stage.name)
                time.sleep(self.retry_delay_seconds)
        stage.action()
