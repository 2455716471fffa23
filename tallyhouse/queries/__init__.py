"""Registries of reports and replay jobs, keyed by name.

``REPORTS`` functions take a session and a data location. Given a ``Warehouse``, they read its
stored tables. Given the path of a delivery archive, they derive those tables from the archive.

``REPLAYS`` functions take a session and a delivery archive. They run its history through the
production jobs in a scratch warehouse and return the stored output. Use them to rebuild a table or
test a change on real deliveries without modifying production tables.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.queries import (
    analytics,
    bronze,
    gold,
    models,
    quality,
    reports,
    runs,
    silver,
    streams,
)


def _collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


REPORTS = _collect_public_functions(reports, quality, analytics, models)
REPLAYS = _collect_public_functions(runs, bronze, silver, gold, streams)
