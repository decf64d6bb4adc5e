"""Planning jobs that identify pending work for the crawler and the weekly run."""

from pyspark.sql import DataFrame, SparkSession

from earmark.operators import crawl, lookups
from earmark.operators.libraries import library_changes
from earmark.operators.responses import LOOKUP_KINDS
from earmark.plans.datasets import Datasets, build_crawled_libraries
from earmark.schemas import LOOKUP_SIZE
from earmark.session import run_concurrently
from earmark.sources.inputs import Source
from earmark.sources.scratch import checkpoint
from earmark.sources.scratch import stage


def plan_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the page requests for all listed playlists, flagging fetched pages so a crawl can resume.

    Playlists are deduplicated across listeners. Until a playlist's first page has been fetched, its
    length is unknown and only that page is planned.
    """
    return crawl.page_requests(stage(Datasets(spark, source).parse("listing", "page")))


def plan_id_batches(
    spark: SparkSession, source: Source, batch_size: int = LOOKUP_SIZE
) -> DataFrame:
    """Split each saved library into lookup requests, each a comma-separated list of track ids.

    A listener's distinct tracks are batched in order of first appearance. Only the last batch may be
    smaller than ``batch_size``.
    """
    return crawl.library_lookups(Datasets(spark, source).saved, batch_size)


def plan_catalog_backfill(
    spark: SparkSession, source: Source, batch_size: int = LOOKUP_SIZE
) -> DataFrame:
    """Return lookup requests, batched across listeners, for library tracks missing from the catalog.

    Each track appears in exactly one batch. Tracks in the most libraries come first, so an interrupted
    crawl has already fetched the most useful ones.
    """
    datasets = Datasets(spark, source)
    return crawl.backfill_lookups(datasets.saved, datasets.catalog, batch_size)


def request_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the API requests needed to refresh each listener's library.

    A refresh takes one listing, at least one page per listed playlist, and two lookups per batch of
    distinct tracks.
    """
    datasets = Datasets(spark, source)
    return crawl.refresh_costs(datasets.listeners, datasets.saved)


def retry_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests that need a retry because their latest attempt failed.

    Each row has the latest response, the number of failures since the last success, when those
    failures began, and whether the request ever succeeded.
    """
    return crawl.failing_requests(Datasets(spark, source).parse())


def lookup_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find tracks that were requested but never returned by the API. These do not need a retry.

    Returns one row per lookup kind and id, with the number of valid lookups that requested it and the
    time of the latest one.
    """
    return lookups.unanswered_ids(Datasets(spark, source).parse(*LOOKUP_KINDS))


def plan_refits(spark: SparkSession, source: Source) -> DataFrame:
    """Flag crawled listeners for a refit if they have no model or their tracks have changed.

    ``added`` and ``removed`` count entries relative to the saved library. Moving a track between
    playlists does not count as a change.
    """
    return compute_refit_decisions(Datasets(spark, source))[0]


def compute_refit_decisions(datasets: Datasets) -> tuple[DataFrame, DataFrame]:
    """Return the ``plan_refits`` result and the crawled holdings it is based on."""
    crawled_libraries = build_crawled_libraries(datasets.parse("listing", "page"))
    saved_holdings, crawled_holdings = run_concurrently(
        datasets.spark,
        lambda: datasets.saved.of(crawled_libraries.places).holdings(),
        lambda: checkpoint(crawled_libraries.holdings(keep_null_ids=True)),
    )
    users_with_model = datasets.centroids.selectExpr(
        "user_id", "true AS has_model"
    ).distinct()
    changes = (
        library_changes(saved_holdings, crawled_holdings)
        .join(users_with_model, "user_id", "left")
        .fillna({"has_model": False})
    )
    return (
        changes.selectExpr("*", "added > 0 OR removed > 0 OR NOT has_model AS refit"),
        crawled_holdings,
    )
