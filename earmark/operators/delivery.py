"""Track each run's delivery status from its receipts: which playlists were created and populated, and when.

Receipts are aggregated per run before being joined to the runs, so retries do not fan out the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from earmark.functions.dates import week_start, seconds_between, week_of_month_start
from earmark.functions.json_text import string_field
from earmark.functions.requests import listener_endpoint, playlist_endpoint
from earmark.functions.sql import named_exprs
from earmark.operators.ordering import Ordering
from earmark.operators.skew import salted_join
from earmark.sources.scratch import checkpoint

_IS_CREATED = "step = 'create' AND status IN (200, 201)"
_IS_FILLED = "step = 'add' AND status IN (200, 201)"
_SEND_ORDER = "struct(sent_at, receipt_id)"


def served_runs(run_requests: DataFrame) -> DataFrame:
    """Deduplicate runs, excluding those whose listener has been erased (null ``user_id``)."""
    return run_requests.filter("user_id IS NOT NULL").distinct()


def created_playlists(receipts: DataFrame) -> DataFrame:
    """Return (run_id, playlist_id, made, filled) per playlist a run created; ``made`` marks its first creation."""
    playlist_id = when(expr(_IS_CREATED), string_field("body", "id")).otherwise(
        col("playlist_id")
    )
    return (
        receipts.filter(f"({_IS_CREATED}) OR ({_IS_FILLED})")
        .groupBy("run_id", playlist_id.alias("playlist_id"))
        .agg(
            *named_exprs(
                made=f"min(IF({_IS_CREATED}, {_SEND_ORDER}, NULL))",
                filled=f"any({_IS_FILLED})",
            )
        )
        .filter("IF(made IS NULL, NULL, playlist_id) IS NOT NULL")
    )


def next_steps(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Determine each run's next step: 'create' a playlist, 'add' tracks to its existing one, or 'none'."""
    preferred_playlists = (
        created_playlists(receipts)
        .groupBy("run_id")
        .agg(
            *named_exprs(
                playlist_id="min_by(playlist_id, struct(NOT filled, made))",
                filled="any(filled)",
            )
        )
    )
    attempts = receipts.groupBy("run_id").agg(
        *named_exprs(attempts="count(DISTINCT receipt_id)")
    )
    endpoint = when(expr("filled IS NULL"), listener_endpoint("user_id"))
    endpoint = endpoint.when(expr("NOT filled"), playlist_endpoint("playlist_id"))
    return (
        runs.join(preferred_playlists, "run_id", "left")
        .join(attempts, "run_id", "left")
        .select(
            "run_id",
            "user_id",
            *named_exprs(
                next_step="CASE filled WHEN true THEN 'none' WHEN false THEN 'add' ELSE 'create' END"
            ),
            "playlist_id",
            endpoint.alias("endpoint"),
            *named_exprs(attempts="coalesce(attempts, 0)"),
        )
    )


def find_duplicate_playlists(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find listeners with multiple playlists in the same week of the month, and therefore with the same title."""
    return (
        created_playlists(receipts)
        .join(runs, "run_id")
        .groupBy("user_id", week_of_month_start("requested_at").alias("week_start"))
        .agg(
            *named_exprs(
                playlists="count(DISTINCT playlist_id)",
                runs="count(DISTINCT run_id)",
                first_playlist_id="min_by(playlist_id, made)",
            )
        )
        .filter("playlists > 1")
    )


def _deliveries(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return delivery latency as (run_id, user_id, monday, seconds); null seconds means no playlist was populated."""
    delivery_times = (
        receipts.filter(_IS_FILLED)
        .groupBy("run_id")
        .agg(*named_exprs(filled_at="min(sent_at)"))
    )
    return runs.join(delivery_times, "run_id", "left").select(
        "run_id",
        "user_id",
        week_start("requested_at").alias("monday"),
        seconds_between("requested_at", "filled_at").alias("seconds"),
    )


def weeks_without_playlist(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return (user_id, monday, reason) for weeks with no delivery between a listener's first and last run."""
    next_run_week = "lead(monday) OVER (PARTITION BY user_id ORDER BY monday)"
    return (
        _deliveries(runs, receipts)
        .groupBy("user_id", "monday")
        .agg(*named_exprs(delivered="count(seconds) > 0"))
        .selectExpr(
            "*", f"coalesce(int(datediff({next_run_week}, monday) div 7), 1) AS weeks"
        )
        .selectExpr("*", "explode(sequence(0, weeks - 1)) AS later")
        .filter("later > 0 OR NOT delivered")
        .selectExpr(
            "user_id",
            "date_add(monday, 7 * later) AS monday",
            "IF(later > 0, 'no_run', 'not_delivered') AS reason",
        )
    )


def weekly_summary(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return weekly run, listener and delivery counts, with the exact median and maximum delivery latency.

    The median is computed from row numbers because Spark's built-in median buffers a whole week in memory.
    """
    deliveries = checkpoint(_deliveries(runs, receipts))
    agg_exprs = named_exprs(
        runs="count(*)",
        listeners="count(DISTINCT user_id)",
        delivered="count(seconds)",
        max_seconds="max(seconds)",
    )
    weekly_stats = checkpoint(deliveries.groupBy("monday").agg(*agg_exprs))
    durations = deliveries.filter("seconds IS NOT NULL").drop("user_id")
    medians = (
        Ordering.within(durations, ["monday"])
        .number(durations, ["seconds", "run_id"], "place")
        .join(weekly_stats, "monday")
        .filter("place IN ((delivered - 1) div 2, delivered div 2)")
        .groupBy("monday")
        .agg(*named_exprs(median_seconds="avg(seconds)"))
    )
    report = weekly_stats.join(medians, "monday", "left")
    return report.select(
        "monday", "runs", "listeners", "delivered", "median_seconds", "max_seconds"
    )


def progress_by_deadline(
    runs: DataFrame, receipts: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Return (run_id, user_id, deadline, attempts, last_status, filled) from the receipts sent by the deadline."""
    deadlines = runs.selectExpr(
        "*", f"requested_at + INTERVAL {int(timeout_seconds)} SECONDS AS deadline"
    )
    agg_exprs = named_exprs(
        attempts="count(DISTINCT receipt_id)",
        last_status=f"max_by(status, {_SEND_ORDER})",
        filled=f"any({_IS_FILLED})",
    )
    on_time = salted_join(receipts, deadlines, ["run_id"]).filter(
        "sent_at BETWEEN requested_at AND deadline"
    )
    progress = deadlines.drop("requested_at").join(
        on_time.groupBy("run_id").agg(*agg_exprs), "run_id", "left"
    )
    return progress.fillna({"attempts": 0, "filled": False})
