"""Registry of jobs by name, for the CLI and for schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from earmark.plans import (
    catalog,
    clustering,
    crawl,
    features,
    ingest,
    publishing,
    recommend,
    scoring,
    stored_models,
    upkeep,
)
from earmark.streaming import alerts, landing, models

_BATCH = (
    recommend,
    ingest,
    crawl,
    upkeep,
    catalog,
    features,
    clustering,
    scoring,
    stored_models,
    publishing,
)
_STREAMING = (landing, models, alerts)

# A job is any public function defined in these modules whose first parameters are ``spark`` and ``source``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _BATCH + _STREAMING
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
