"""Deferred CSV validation that runs during a job's own scan, avoiding a separate validation pass.

The job optimistically reads each line as one well-formed record, while a Spark ``Observation`` checks
that assumption. If the check fails, the result is discarded and the job is retried once using the findings.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, Row

from earlyrisk.errors import InputError
from earlyrisk.session import Result


class DeferredChecks:
    """Tracks the deferred CSV checks for one job run.

    Attributes:
        findings: Validation results by path: ``plain`` (one record per line) and ``too_wide`` (any record
            has more fields than the header).
    """

    def __init__(self) -> None:
        self.findings: dict[str, Row] = {}
        self._pending: dict[str, tuple[Observation, DataFrame]] = {}

    @classmethod
    def run(cls, job: Callable[[DeferredChecks], Result]) -> Result:
        """Run ``job`` and return its result, retrying once if it fails and a deferred check did not pass.

        The job must open its files with the checks it receives, read them and call ``confirm``.
        """
        checks = cls()
        try:
            return job(checks)
        except (InputError, PySparkException, Py4JJavaError):
            # Parsing part of a multiline record as a full record can fail the scan, leaving its observation incomplete.
            if checks._settle(scans_ended=False):
                raise
        return job(checks)

    def watch(
        self, path: str, lines: DataFrame, findings_expr: Column, fallback_df: DataFrame
    ) -> DataFrame:
        """Return ``lines`` with the aggregate ``findings_expr`` attached as an observed metric.

        If the metric is null or unavailable, the first row of ``fallback_df`` is used instead.
        """
        observation = Observation()
        self._pending[path] = observation, fallback_df
        return lines.observe(observation, findings_expr.alias("findings"))

    def confirm(self) -> None:
        """Resolve the pending checks and raise ``InputError`` if validation fails.

        Call this after the action that reads the files and before its result is used or published.
        """
        if self._pending and not self._settle(scans_ended=True):
            raise InputError("Not every line of the files is a sound record")

    def _settle(self, scans_ended: bool) -> bool:
        """Record the findings for pending files and return whether every file can be parsed line by line."""
        while self._pending:
            path, (observation, fallback_df) = self._pending.popitem()
            observed = _get_observed_findings(observation) if scans_ended else None
            self.findings[path] = observed or fallback_df.first()
        return all(
            result.plain and not result.too_wide for result in self.findings.values()
        )


def _get_observed_findings(observation: Observation) -> Row | None:
    try:
        return observation.get.get("findings")
    except Py4JJavaError:
        # No metrics are available if Spark optimized the scan away, e.g. in a join with an empty table.
        return None
