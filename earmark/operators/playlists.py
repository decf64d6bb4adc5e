"""Derive playlist positions, entries and entry changes from parsed listing and page responses.

Responses are first deduplicated to the latest one per playlist and offset. A playlist's window
partition then has one row per page however often it was fetched, and the API returns at most 100 pages.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from earmark.functions.dates import parse_utc_timestamp
from earmark.functions.requests import requests_needed
from earmark.functions.sql import named_exprs
from earmark.operators.responses import get_latest_per_request, get_valid_responses
from earmark.operators.skew import salted_join
from earmark.schemas import LISTING_SIZE, PAGE_SIZE
from earmark.sources.scratch import checkpoint

# SQL expression for the page count of a playlist with ``total`` entries. The first page is always required.
EXPECTED_PAGE_COUNT = f"greatest({requests_needed('total', PAGE_SIZE)}, 1)"


def get_playlist_positions(
    parsed: DataFrame, max_playlists: int = LISTING_SIZE
) -> DataFrame:
    """Return (user_id, playlist_pos, playlist_id, truncated) from each listener's latest listing at offset 0."""
    listings = get_latest_per_request(parsed.filter("page_offset = 0"), "listing")
    return listings.selectExpr(
        "request_key AS user_id",
        "posexplode(elements.id) AS (playlist_pos, playlist_id)",
        f"coalesce(total > {max_playlists}, false) AS truncated",
    ).filter(f"playlist_pos < {max_playlists}")


def get_reported_totals(parsed: DataFrame) -> DataFrame:
    """Return (playlist_id, total, fetched_at) from each playlist's latest valid page at offset 0."""
    return (
        get_valid_responses(parsed.filter("page_offset = 0"), "page")
        .groupBy(*named_exprs(playlist_id="request_key"))
        .agg(
            *named_exprs(
                total="max_by(total, struct(fetched_at, response_id))",
                fetched_at="max(fetched_at)",
            )
        )
    )


def get_latest_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest page at each offset for every playlist whose first page has been ingested.

    ``total`` comes from the first page. A page is ``expected`` if that total requires it; the others
    are stale pages from when the playlist was longer.
    """
    pages = get_latest_per_request(parsed.filter("page_offset IS NOT NULL"), "page")
    first_page_expr = (
        "max(IF(page_offset = 0, struct(total), NULL)) OVER (PARTITION BY request_key)"
    )
    is_continuation_page = f"page_offset > 0 AND page_offset % {PAGE_SIZE} = 0 AND page_offset < first_page.total"
    return (
        pages.selectExpr("*", f"{first_page_expr} AS first_page")
        .filter("first_page IS NOT NULL")
        .selectExpr(
            "request_key AS playlist_id",
            "page_offset",
            "first_page.total",
            f"page_offset = 0 OR coalesce({is_continuation_page}, false) AS expected",
            "elements",
        )
    )


def page_entries(pages: DataFrame) -> DataFrame:
    """Explode the expected pages into one (playlist_id, item_pos, id, added_at) row per element."""
    elements = pages.filter("expected").selectExpr(
        "playlist_id", "page_offset", "posexplode(elements)"
    )
    return elements.select(
        "playlist_id",
        *named_exprs(item_pos="page_offset + pos", id="col.track.id"),
        parse_utc_timestamp("col.added_at").alias("added_at"),
    )


def compute_completeness(pages: DataFrame) -> DataFrame:
    """Compare each playlist's ingested page and entry counts with its reported total."""
    return (
        pages.groupBy("playlist_id", "total")
        .agg(
            *named_exprs(
                pages_expected=EXPECTED_PAGE_COUNT,
                pages_found="count_if(expected)",
                entries="sum(IF(expected, size(elements), 0))",
                stale_pages="count_if(NOT expected)",
            )
        )
        .selectExpr("*", "entries <=> total AS complete")
    )


def build_ordered_entries(playlist_positions: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each listener's entries as (user_id, pos, playlist_id, id), numbered consecutively.

    The join and running total operate on whole pages before exploding, to avoid shuffling individual entries.
    """
    page_tracks = pages.filter("expected").selectExpr(
        "playlist_id", "page_offset", "elements.track.id AS ids"
    )
    listener_pages = salted_join(
        checkpoint(playlist_positions), checkpoint(page_tracks), ["playlist_id"]
    )
    running_total_expr = (
        "sum(size(ids)) OVER (PARTITION BY user_id ORDER BY playlist_pos, page_offset)"
    )
    return (
        listener_pages.selectExpr("*", f"{running_total_expr} - size(ids) AS first_pos")
        .selectExpr(
            "user_id", "playlist_id", "first_pos", "posexplode(ids) AS (on_page, id)"
        )
        .selectExpr("user_id", "int(first_pos + on_page) AS pos", "playlist_id", "id")
    )


def _get_complete_playlists(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ids and the entries of fully fetched playlists."""
    complete_ids = checkpoint(
        compute_completeness(pages).filter("complete").select("playlist_id")
    )
    return complete_ids, page_entries(
        pages.join(complete_ids, "playlist_id", "left_semi")
    )


def refresh_entries(stored_entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace all stored entries of each fully fetched playlist and flag the new rows as ``refreshed``."""
    complete_ids, new_entries = _get_complete_playlists(pages)
    unchanged = stored_entries.select(new_entries.columns).join(
        complete_ids, "playlist_id", "left_anti"
    )
    return unchanged.selectExpr("*", "false AS refreshed").unionByName(
        new_entries.selectExpr("*", "true AS refreshed")
    )


def diff_entries(stored_entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Return tracks whose entry count in a fully fetched playlist differs from the stored count."""
    complete_ids, new_entries = _get_complete_playlists(pages)
    old_entries = stored_entries.join(complete_ids, "playlist_id", "left_semi")
    change_expr = "CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'recounted' END"
    return (
        old_entries.selectExpr("playlist_id", "id", "true AS is_old")
        .unionByName(new_entries.selectExpr("playlist_id", "id", "false AS is_old"))
        .filter("id IS NOT NULL")
        .groupBy("playlist_id", "id")
        .agg(
            *named_exprs(old_count="count_if(is_old)", new_count="count_if(NOT is_old)")
        )
        .filter("old_count != new_count")
        .withColumn("change", expr(change_expr))
    )
