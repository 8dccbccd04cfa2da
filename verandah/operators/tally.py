"""Collect row metrics during a write to avoid rescanning the input."""

import logging
from collections.abc import Sequence
from threading import Thread
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger(__name__)

Report = dict[str, Any]

_TIMEOUT_SECONDS = 60


class ObservedMetrics:
    """Aggregate metrics computed as a side effect of the first action on `self.rows`.

    `faults` names the metrics that indicate a problem when nonzero.
    """

    def __init__(
        self, df: DataFrame, faults: Sequence[str] = (), **aggregates: Column
    ) -> None:
        self._faults = faults
        self._unobserved = df
        self._aggregates = [expr.alias(name) for name, expr in aggregates.items()]
        self._observation = Observation()
        self.rows = df.observe(self._observation, *self._aggregates)

    def result(self, stored_df: DataFrame | None = None) -> Report:
        """Return the metrics by name. Call this after an action has consumed `self.rows`.

        Adaptive query execution discards empty stages along with their observations, and an
        overloaded event queue may never deliver them. In either case the metrics are recomputed,
        from `stored_df` if provided and otherwise from the input.
        """
        metrics = {}

        def fetch_metrics() -> None:
            try:
                metrics.update(self._observation.get)
            except Py4JJavaError as error:
                log.debug("an observation could not be read: %s", error.java_exception)

        fetch_thread = Thread(target=fetch_metrics, daemon=True)
        fetch_thread.start()
        fetch_thread.join(_TIMEOUT_SECONDS)
        if metrics:
            return metrics
        level = logging.WARNING if fetch_thread.is_alive() else logging.INFO
        log.log(
            level, "Spark delivered no counts for a job, so its rows are counted again"
        )
        fallback_df = self._unobserved if stored_df is None else stored_df
        return fallback_df.agg(*self._aggregates).first().asDict()

    def report(self, job_name: str, **details: Any) -> Report:
        """Log and return the metrics and `details`, warning if any fault metric is nonzero."""
        metrics = self.result() | details
        level = (
            logging.WARNING
            if any(metrics[name] for name in self._faults)
            else logging.INFO
        )
        log.log(
            level,
            "%s: %s",
            job_name,
            ", ".join(f"{name}={n}" for name, n in metrics.items()),
        )
        return metrics
