"""Jobs that keep stored tables in sync with crawled data."""

from pyspark.sql import DataFrame, SparkSession

from earmark.operators import catalog, lookups, playlists
from earmark.operators.responses import LOOKUP_KINDS
from earmark.plans.datasets import Datasets
from earmark.session import run_concurrently
from earmark.sources.inputs import Source
from earmark.sources.scratch import checkpoint
from earmark.sources.tables import TableStore


def catalog_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert all fetched tracks into the ``catalog`` table, reporting each row's ``action``.

    The first run initializes the table from the raw catalog. Tracks with a missing feature are skipped
    and written to ``incomplete_lookups``.
    """
    tables = TableStore(spark, output)
    datasets = Datasets(spark, source)
    existing_tracks, incoming_tracks = run_concurrently(
        spark,
        lambda: tables.read_or_start(
            "catalog", lambda: catalog.clean(*datasets.raw_catalog)
        ),
        lambda: checkpoint(lookups.latest_tracks(datasets.parse(*LOOKUP_KINDS))),
    )
    merged, _ = run_concurrently(
        spark,
        lambda: tables.save(
            "catalog", catalog.upsert_with_actions(existing_tracks, incoming_tracks)
        ),
        lambda: tables.save(
            "incomplete_lookups", catalog.filter_incomplete_tracks(incoming_tracks)
        ),
    )
    return merged


def saved_items_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replace the rows of fully fetched playlists in ``playlist_entries``, leaving the rest unchanged.

    The first run initializes the table from ``saved_items``.
    """
    tables = TableStore(spark, output)
    datasets = Datasets(spark, source)
    existing_entries, pages = run_concurrently(
        spark,
        lambda: tables.read_or_start(
            "playlist_entries", lambda: datasets.table("saved_items").distinct()
        ),
        lambda: checkpoint(playlists.get_latest_pages(datasets.parse("page"))),
    )
    return tables.save(
        "playlist_entries", playlists.refresh_entries(existing_entries, pages)
    )


def playlist_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Diff each fully fetched playlist against its saved version.

    Returns one row per playlist and track whose entry count changed, including added and removed
    tracks. Position-only changes are ignored.
    """
    datasets = Datasets(spark, source)
    pages = checkpoint(playlists.get_latest_pages(datasets.parse("page")))
    return playlists.diff_entries(datasets.table("saved_items").distinct(), pages)


def popularity_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each track's popularity as validity periods (SCD Type 2), so past runs can be reproduced.

    A period ends when a different value is observed; the current period has a null ``valid_to``.
    """
    periods = lookups.popularity_periods(Datasets(spark, source).parse("tracks"))
    return TableStore(spark, output).save("popularity_history", periods)
