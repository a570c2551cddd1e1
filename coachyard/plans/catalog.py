"""Plan lookup by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from coachyard.plans import (
    analysis,
    exchange,
    learning,
    loading,
    quality,
    steps,
    streams,
    summary,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            loading,
            summary,
            quality,
            exchange,
            analysis,
            streams,
            learning,
            steps,
        )
        for name, plan in vars(module).items()
        if isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
