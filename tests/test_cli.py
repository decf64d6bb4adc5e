import pytest

from earmark import cli
from earmark.jobs import JOBS
from earmark.sources.tables import TableStore
from tests.support import assert_same_rows, run_reference_query


def run_cli(spark, *args):
    cli.run(spark, **vars(cli.build_parser().parse_args([str(arg) for arg in args])))


def test_help_lists_every_job():
    assert set(JOBS) <= set(cli.build_parser().format_help().split())


def test_writes_report_to_table_named_after_job(spark, odd_tables, tmp_path):
    run_cli(
        spark,
        "page_totals",
        "--table",
        f"responses={odd_tables}/resp*",
        "--output",
        tmp_path,
    )
    assert_same_rows(
        TableStore(spark, tmp_path).table("page_totals").read(),
        run_reference_query(odd_tables, "page_totals"),
    )


def test_rejects_unknown_table(spark):
    with pytest.raises(SystemExit):
        run_cli(spark, "page_totals", "--table", "answers=somewhere")
