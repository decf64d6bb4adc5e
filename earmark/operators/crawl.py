"""Plan the crawler's requests: pages, id lookups and retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from earmark.functions.requests import playlist_endpoint, requests_needed
from earmark.functions.sql import named_exprs
from earmark.operators.libraries import Libraries, count_items
from earmark.operators.ordering import Ordering, number_all
from earmark.operators.playlists import (
    EXPECTED_PAGE_COUNT,
    get_reported_totals,
    get_playlist_positions,
)
from earmark.operators.responses import METADATA_COLUMNS, get_valid_responses
from earmark.operators.skew import prepare_skew_join_lookup, salted_join
from earmark.schemas import LOOKUP_SIZE, PAGE_SIZE
from earmark.sources.scratch import checkpoint


def page_requests(parsed: DataFrame) -> DataFrame:
    """Return the page requests for each listed playlist; ``landed`` flags those with a valid response."""
    playlists = get_playlist_positions(parsed).select("playlist_id").dropna().distinct()
    fetched = get_valid_responses(parsed, "page").selectExpr(
        "request_key AS playlist_id", "page_offset", "true AS landed"
    )
    return (
        playlists.join(get_reported_totals(parsed), "playlist_id", "left")
        .selectExpr(
            "playlist_id", f"explode(sequence(0, {EXPECTED_PAGE_COUNT} - 1)) AS page"
        )
        .selectExpr("playlist_id", f"int(page * {PAGE_SIZE}) AS page_offset")
        .withColumn("endpoint", playlist_endpoint("playlist_id"))
        .join(fetched.distinct(), ["playlist_id", "page_offset"], "left")
        .fillna({"landed": False})
    )


def id_batches(
    ids: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], batch_size: int
) -> DataFrame:
    """Split each group's ids, sorted by ``order_by``, into (batch, id_count, ids) rows of up to ``batch_size`` ids."""
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    ids = checkpoint(ids)
    add_row_number = (
        Ordering.within(ids, group_cols).number if group_cols else number_all
    )
    numbered = add_row_number(ids, order_by, "place")
    ids_csv_expr = "array_join(sort_array(collect_list(struct(place, id))).id, ',')"
    batches = numbered.groupBy(
        *group_cols, *named_exprs(batch=f"place div {batch_size}")
    )
    return batches.agg(*named_exprs(id_count="int(count(*))", ids=ids_csv_expr))


def library_lookups(libraries: Libraries, batch_size: int = LOOKUP_SIZE) -> DataFrame:
    """Batch each listener's distinct tracks for lookup, in order of first appearance."""
    entries = libraries.spread(
        libraries.tracks.groupBy("playlist_id", "id").agg(
            *named_exprs(item_pos="min(item_pos)")
        )
    )
    tracks = entries.groupBy("user_id", "id").agg(
        *named_exprs(first_seen="min(struct(playlist_pos, item_pos))")
    )
    return id_batches(tracks, ["user_id"], ["first_seen"], batch_size).withColumn(
        "batch", expr("int(batch)")
    )


def backfill_lookups(
    libraries: Libraries, catalog: DataFrame, batch_size: int = LOOKUP_SIZE
) -> DataFrame:
    """Batch library tracks missing from the catalog into shared lookups, by descending listener count."""
    tracks = libraries.tracks.select("playlist_id", "id").distinct()
    missing = libraries.spread(tracks.join(catalog, "id", "left_anti"))
    listener_counts = missing.groupBy("id").agg(
        *named_exprs(listeners="count(DISTINCT user_id)")
    )
    return id_batches(listener_counts, [], ["-listeners", "id"], batch_size)


def refresh_costs(listeners: DataFrame, libraries: Libraries) -> DataFrame:
    """Count the requests needed to refresh each library: one listing, its pages and two lookups per batch."""
    item_counts = prepare_skew_join_lookup(
        count_items(libraries.items)
        .groupBy("playlist_id")
        .agg(*named_exprs(total="sum(count)"))
    )
    pages = (
        libraries.places.join(item_counts, "playlist_id", "left")
        .groupBy("user_id")
        .agg(
            *named_exprs(
                playlists="count(*)", page_requests=f"sum({EXPECTED_PAGE_COUNT})"
            )
        )
    )
    batch_count = requests_needed("count(*)", LOOKUP_SIZE)
    lookups = (
        libraries.holdings()
        .groupBy("user_id")
        .agg(*named_exprs(lookup_requests=f"2 * {batch_count}"))
    )
    costs = (
        listeners.join(pages, "user_id", "left")
        .join(lookups, "user_id", "left")
        .fillna(0)
    )
    return costs.selectExpr(
        "*", "1 + page_requests + lookup_requests AS total_requests"
    )


def failing_requests(parsed: DataFrame) -> DataFrame:
    """Return requests whose latest response was invalid, with the count and start time of consecutive failures."""
    responses = checkpoint(
        parsed.selectExpr(
            *METADATA_COLUMNS,
            "struct(kind, request_key, page_offset) AS request",
            "struct(fetched_at, response_id) AS arrival",
            "reason IS NULL AS is_usable",
        )
    )
    successes = (
        responses.filter("is_usable")
        .groupBy("request")
        .agg(*named_exprs(last_success="max(arrival)"))
    )
    failures = checkpoint(responses.filter("NOT is_usable").distinct())
    latest_response = "max_by(struct(response_id, kind, request_key, page_offset, endpoint, status), arrival)"
    return (
        salted_join(failures, successes, ["request"], "left")
        .filter("last_success IS NULL OR arrival > last_success")
        .groupBy("request")
        .agg(
            *named_exprs(
                last=latest_response,
                failures="count(*)",
                failing_since="min(fetched_at)",
                ever_usable="count(last_success) > 0",
            )
        )
        .select("last.*", "failures", "failing_since", "ever_usable")
    )
