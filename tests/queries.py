"""Find a query's library function (spark, data_dir) by name for the tests."""

from __future__ import annotations

import importlib

MODULES = (
    "cohortscope.plans.products",
    "cohortscope.plans.engagement",
    "cohortscope.plans.quality",
    "cohortscope.plans.outcomes",
    "cohortscope.plans.approximate",
    "cohortscope.plans.storage",
    "cohortscope.plans.modeling",
)


def query_function(name: str):
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
