"""Every ready-made query by name. Each is a function of a session and a data folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vidlake.audits import queries as audits
from vidlake.marts import queries as marts
from vidlake.models import queries as models
from vidlake.plans import queries as plans
from vidlake.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, audits, marts, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
