"""Job registry. A job is a public function in these modules whose first parameters are ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from voltmart.plans.estimates import missing_values, segments, sketches
from voltmart.plans.history import backfill, deliveries, master_records, merges, prices
from voltmart.plans.market import dashboard, identity, rankings, rivals
from voltmart.plans.quality import drift, fanout, loaded_star, raw_values, scraping
from voltmart.plans.warehouse import (
    bronze,
    checked_append,
    gold,
    refresh,
    scrape,
    silver,
    views,
)
from voltmart.streaming import ingest, live_market

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOB_GROUPS = {
    "warehouse": _discover_jobs(
        refresh, scrape, bronze, silver, checked_append, gold, views
    ),
    "quality": _discover_jobs(scraping, raw_values, fanout, drift, loaded_star),
    "market": _discover_jobs(rankings, rivals, dashboard, identity),
    "history": _discover_jobs(merges, master_records, prices, deliveries, backfill),
    "estimates": _discover_jobs(sketches, segments, missing_values),
    "streaming": _discover_jobs(ingest, live_market),
}
JOBS = {name: job for group in JOB_GROUPS.values() for name, job in group.items()}
