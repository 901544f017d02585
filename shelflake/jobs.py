"""Job registry for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelflake.plans import (
    bronze,
    catalog,
    discovery,
    dumps,
    gold,
    housekeeping,
    ingest,
    loads,
    pricing,
    profile,
    publishing,
    reviews,
    sentiment,
    silver,
)
from shelflake.streaming import crawl, layers

Job = Callable[..., DataFrame]

_PIPELINE = (discovery, ingest, bronze, silver, dumps, gold, loads, publishing)
_ANALYSES = (profile, catalog, reviews, pricing, sentiment)
_STREAMS = (crawl, layers)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions of the job modules, keyed by name, in pipeline order."""
    return {
        name: job
        for module in (*_PIPELINE, *_ANALYSES, *_STREAMS, housekeeping)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
