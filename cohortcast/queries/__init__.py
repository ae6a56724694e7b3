"""Ready-made queries. Each takes a session and a folder of Parquet tables, and returns a DataFrame.

A query that stores something does so in a fresh scratch folder, and one that trains uses the ``QUICK`` budget unless
it says otherwise. Use ``cohortcast.jobs`` or the command line to choose locations and settings.

A ``..._SQL`` constant next to a query states the same result in DuckDB's SQL, as plainly as possible. The tests
compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def get_queries_by_name() -> dict[str, Callable]:
    """Every query: the public functions of this package's modules."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
