"""Progress logging for long-running jobs."""

import contextlib
import logging
import threading
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

HEARTBEAT_SECONDS = 30.0


class ProgressLog:
    """Logs progress in the format ``<label>: 40.0% done, <message>, <elapsed seconds> s``."""

    def __init__(self, spark: SparkSession, label: str):
        self._tracker = spark.sparkContext.statusTracker()
        self._label = label
        self._began, self._percent = time.monotonic(), 0.0

    def report(self, percent: float, message: str, *args: int | DataFrame) -> None:
        """Log ``message % args``. A DataFrame is logged as its row count, computed only if INFO logging is enabled."""
        self._percent = percent
        if logger.isEnabledFor(logging.INFO):
            message %= tuple(
                arg.count() if isinstance(arg, DataFrame) else arg for arg in args
            )
            logger.info(
                "%s: %.1f%% done, %s, %.0f s",
                self._label,
                percent,
                message,
                time.monotonic() - self._began,
            )

    @contextlib.contextmanager
    def heartbeat(self) -> Iterator[None]:
        """Periodically log the completed task count of the active Spark stages while the context is open."""
        stop_event = threading.Event()

        def log_task_progress() -> None:
            while not stop_event.wait(HEARTBEAT_SECONDS):
                stages = list(
                    filter(
                        None,
                        map(
                            self._tracker.getStageInfo,
                            self._tracker.getActiveStageIds(),
                        ),
                    )
                )
                task_counts = sum(stage.numCompletedTasks for stage in stages), sum(
                    stage.numTasks for stage in stages
                )
                self.report(
                    self._percent, "%d of %d tasks of the present step", *task_counts
                )

        thread = threading.Thread(target=log_task_progress, daemon=True)
        thread.start()
        try:
            yield
        finally:
            stop_event.set()
            thread.join()
