"""Jobs: each takes a SparkSession and the folder holding the stored tables
and returns a DataFrame."""

from __future__ import annotations

from importlib import import_module

MODULES = ["features", "reports", "models", "outlook", "drift", "service", "feed", "live"]


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for m in MODULES:
        mod = import_module(f"tickflow.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise KeyError(name)
