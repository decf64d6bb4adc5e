"""Jobs that ingest the music service's raw API responses into tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from earmark.functions.sql import named_exprs
from earmark.operators import lookups, playlists, responses
from earmark.plans.datasets import Datasets
from earmark.schemas import LISTING_SIZE
from earmark.session import run_concurrently
from earmark.sources.inputs import Source
from earmark.sources.scratch import stage
from earmark.sources.tables import TableStore


def quarantine_responses(parsed: DataFrame, tables: TableStore) -> DataFrame:
    """Write rejected responses to ``response_quarantine`` with their reason, endpoint and raw body."""
    return tables.save("response_quarantine", responses.get_rejected_responses(parsed))


def response_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine failed or malformed responses so that one bad record cannot fail a job.

    The reason is 'http_status', 'invalid_json' or 'wrong_shape', whichever applies first. Also writes
    ``response_tally``, which counts distinct responses by kind and outcome ('accepted' or the reason).
    """
    tables = TableStore(spark, output)
    validation_results = stage(
        Datasets(spark, source).parse().drop(*responses.BODY_SCHEMAS)
    )
    by_outcome = validation_results.groupBy(
        "kind", *named_exprs(outcome="coalesce(reason, 'accepted')")
    )
    outcome_counts = by_outcome.agg(
        *named_exprs(responses="count(DISTINCT response_id)")
    )
    quarantined, _ = run_concurrently(
        spark,
        lambda: quarantine_responses(validation_results, tables),
        lambda: tables.save("response_tally", outcome_counts),
    )
    return quarantined.select("response_id", "kind", "endpoint", "status", "reason")


def parse_responses(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write valid responses to one typed, nested table per kind, and list the ids in each response.

    Returns one row per valid response, including superseded ones. Ids keep their original order, with
    null for elements that have no id.
    """
    tables = TableStore(spark, output)
    datasets = Datasets(spark, source)

    def save_responses(kind: str) -> DataFrame:
        deduplicated = responses.get_valid_responses(
            datasets.parse(kind), kind
        ).dropDuplicates(["response_id"])
        saved_responses = tables.save(f"responses_{kind}", deduplicated)
        ids = responses.extract_element_ids(kind).alias("ids")
        return saved_responses.select(
            "response_id",
            "kind",
            "request_key",
            "total",
            *named_exprs(element_count="size(elements)"),
            ids,
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(save_responses, kind) for kind in responses.BODY_SCHEMAS)
        ),
    )


def listed_playlists(
    spark: SparkSession, source: Source, max_playlists: int = LISTING_SIZE
) -> DataFrame:
    """Return each listener's current playlists with their positions, flagging truncated listings.

    There is one row per position in the latest valid listing, so a playlist that is listed twice
    appears twice.
    """
    return playlists.get_playlist_positions(
        Datasets(spark, source).parse("listing"), max_playlists
    )


def page_items(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the latest pages of each fetched playlist into entries. A missing page leaves a gap.

    Pages beyond the total reported by the first page are ignored. Local or removed tracks appear as
    entries with a null id.
    """
    return playlists.page_entries(
        playlists.get_latest_pages(Datasets(spark, source).parse("page"))
    )


def page_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total reported by each playlist's latest first page, and when that page was fetched."""
    return playlists.get_reported_totals(Datasets(spark, source).parse("page"))


def playlist_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each playlist's reported total with the pages and entries fetched.

    A playlist is ``complete`` when its entry count matches that total. Only complete playlists may
    replace stored rows.
    """
    return playlists.compute_completeness(
        playlists.get_latest_pages(Datasets(spark, source).parse("page"))
    )


def track_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest fetched popularity for each track.

    The latest record per id is used regardless of which batch requested it, even if its popularity is
    null.
    """
    return lookups.latest_popularity(Datasets(spark, source).parse("tracks"))


def audio_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest fetched audio features for each track.

    The latest record per id is used as is; its nulls are never filled from older records.
    """
    return lookups.latest_audio(Datasets(spark, source).parse("features"))


def response_field_census(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the fields and types observed in API responses to detect schema drift.

    Returns one row per response kind, top-level field of an array element and JSON type, with its
    count and when it was first and last seen.
    """
    return responses.profile_fields(Datasets(spark, source).table("responses"))


def user_library(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each listener's entries in listing and playlist order, keeping duplicates and null ids.

    Rejected listings and pages are written to ``library_quarantine``.
    """
    tables = TableStore(spark, output)
    parsed = stage(Datasets(spark, source).parse("listing", "page"))

    def save_library() -> DataFrame:
        entries = playlists.build_ordered_entries(
            playlists.get_playlist_positions(parsed), playlists.get_latest_pages(parsed)
        )
        return tables.save("library", entries)

    return run_concurrently(
        spark,
        save_library,
        lambda: tables.save(
            "library_quarantine", responses.get_rejected_responses(parsed)
        ),
    )[0]


def library_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the fetched popularity and audio features of every track in a crawled library.

    Returns one row per track with a popularity lookup; its audio features are null if none were fetched.
    Writes ``library_tracks`` and ``response_quarantine``.
    """
    tables = TableStore(spark, output)
    datasets = Datasets(spark, source)
    parsed = datasets.parsed
    return run_concurrently(
        spark,
        lambda: tables.save("library_tracks", datasets.fresh),
        lambda: quarantine_responses(parsed, tables),
    )[0]
