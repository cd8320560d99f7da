"""Run independent steps so that a failure in one does not stop the others."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from platewear.session import run_concurrently

log = logging.getLogger(__name__)


class StepResult(NamedTuple):
    """The result of a step, or its error message if it failed."""

    result: Any = None
    error: str | None = None

    @property
    def status(self) -> str:
        """``'ok'`` or ``'failed'``."""
        return "ok" if self.error is None else "failed"


def run_steps_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Any]]
) -> dict[str, StepResult]:
    """Run the steps concurrently. Errors are logged and returned in the step's ``StepResult``."""

    def run_step(name: str) -> StepResult:
        try:
            return StepResult(result=steps[name]())
        except Exception as error:
            log.warning("%s failed", name, exc_info=True)
            return StepResult(error=f"{type(error).__name__}: {error}")

    return run_concurrently(spark, {name: partial(run_step, name) for name in steps})
