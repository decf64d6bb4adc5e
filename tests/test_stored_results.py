"""Tests for job output tables and how reruns affect them."""

from collections import Counter

from earmark.plans import catalog, ingest, upkeep
from earmark.schemas import FEATURES
from earmark.sources.tables import TableStore
from tests import handmade
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_rows,
    collect_sorted_tuples,
)


def read_output_table(spark, output_dir, table_name):
    return TableStore(spark, output_dir).table(table_name).read()


def test_accepted_and_quarantined_responses_reconcile(spark, odd_tables, tmp_path):
    ingest.response_quarantine(spark, odd_tables, tmp_path)
    classified_rows = run_reference_query(odd_tables, "classified_responses")
    expected_counts = Counter(
        (row["kind"], row["reason"] or "accepted") for row in classified_rows
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            read_output_table(spark, tmp_path, "response_tally")
        )
    } == expected_counts
    quarantined_rows = collect_sorted_tuples(
        read_output_table(spark, tmp_path, "response_quarantine").select(
            "response_id", "body"
        )
    )
    assert quarantined_rows == sorted(
        (row["response_id"], row["body"]) for row in classified_rows if row["reason"]
    )


def test_catalog_quarantine_records_rejection_reasons(spark, tmp_path):
    source = handmade.write_tables(
        tmp_path,
        catalog_tracks=[
            ("good", 1),
            (None, 1),
            ("alone", 1),
            ("spoilt", 1),
            ("good", None),
        ],
        catalog_features=[
            handmade.make_audio_features("good"),
            handmade.make_audio_features("spoilt", tempo=handmade.INF),
            handmade.make_audio_features("x"),
        ],
    )
    assert collect_sorted_tuples(
        catalog.catalog_compact(spark, source, tmp_path).select("id", "versions")
    ) == [("good", 1)]
    assert collect_sorted_tuples(
        read_output_table(spark, tmp_path, "catalog_quarantine").select(
            "dataset", "reason", "id"
        )
    ) == [
        ("catalog_features", "no_partner", "x"),
        ("catalog_features", "not_finite", "spoilt"),
        ("catalog_tracks", "no_id", None),
        ("catalog_tracks", "no_partner", "alone"),
        ("catalog_tracks", "no_partner", "spoilt"),
        ("catalog_tracks", "not_finite", "good"),
    ]


def test_catalog_merge_is_idempotent(spark, odd_tables, tmp_path):
    initial_df, rerun_df = (
        upkeep.catalog_merge(spark, odd_tables, tmp_path) for _ in range(2)
    )
    assert_same_rows(
        rerun_df.select("id", *FEATURES), initial_df.select("id", *FEATURES)
    )
    assert collect_sorted_tuples(rerun_df.select("action").distinct()) == [
        ("unchanged",)
    ]
    assert {"t9", "audio only"} <= {
        row["id"]
        for row in collect_rows(
            read_output_table(spark, tmp_path, "incomplete_lookups")
        )
    }


def test_saved_items_merge_preserves_previously_merged_rows(
    spark, odd_tables, empty_tables, tmp_path
):
    initial_df, rerun_df, after_empty_input_df = (
        upkeep.saved_items_merge(spark, source, tmp_path)
        for source in (odd_tables, odd_tables, empty_tables)
    )
    assert_same_rows(rerun_df, initial_df)
    assert_same_rows(
        after_empty_input_df.drop("refreshed"), initial_df.drop("refreshed")
    )
