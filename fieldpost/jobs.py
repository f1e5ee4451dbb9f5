"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fieldpost import streaming
from fieldpost.plans import (
    analytics,
    audits,
    doctors,
    exports,
    feed,
    ingest,
    models,
    quality,
    reports,
    staff,
    steps,
)

SUBJECTS = (
    reports,
    exports,
    ingest,
    quality,
    audits,
    analytics,
    doctors,
    feed,
    staff,
    models,
    streaming,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in SUBJECTS for name in module.__all__
}
