"""Job discovery. A job is a public function whose parameters start with ``spark, inputs``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from brickyield import plans, streaming

Job = Callable[..., DataFrame]


@cache
def catalogue() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(name, member):
                    jobs[name] = member
    return jobs


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        p.name
        for p in parameters
        if p.default is p.empty and p.kind is not p.KEYWORD_ONLY
    ]
    return required == ["spark", "inputs"]
