"""Look up a job of the library by query name."""

from __future__ import annotations

import importlib

MODULES = (
    "subsight.plans.lifecycle_jobs",
    "subsight.plans.base_jobs",
    "subsight.plans.recovery_jobs",
    "subsight.plans.ingest_jobs",
    "subsight.plans.event_jobs",
    "subsight.plans.overview_jobs",
    "subsight.plans.model_jobs",
    "subsight.plans.identity_jobs",
    "subsight.plans.ledger_jobs",
    "subsight.plans.customer_jobs",
    "subsight.streaming.jobs",
)


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(m)
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
