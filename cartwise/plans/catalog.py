"""Every named job by name, for the command line and for callers that pick jobs at run time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwise.plans import (
    baskets,
    campaigns,
    coupons,
    dashboard,
    demographics,
    history,
    ingest,
    models,
    profiling,
    rfm,
    segments,
    streaming,
    targeting,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (rfm, segments, profiling, campaigns, coupons, demographics, history, ingest, models,
            streaming, baskets, dashboard, targeting)


def jobs() -> dict[str, Job]:
    """Name -> job for every public ``(spark, base_dir)`` function of the plan modules."""
    import inspect

    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            home = fn.__module__
            if name.startswith("_") or not home.startswith(("cartwise.plans.", "cartwise.streaming.")):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "base_dir"] and fn.__module__ != "cartwise.plans.common":
                found.setdefault(name, fn)
    return found
