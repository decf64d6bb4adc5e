"""Parse raw responses from the music service and identify the invalid ones.

Bodies are parsed before any shuffle, so raw text is shuffled only for rejected responses. Redelivered
rows pass through the parser and are deduplicated by the aggregation that each consumer already runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, posexplode, struct, when

from earmark.functions.json_text import is_json, json_type, parse_json_strict
from earmark.functions.sql import named_exprs
from earmark.operators.counting import count_distinct_positions
from earmark.schemas import AUDIO_COLUMNS_DDL


@dataclass(frozen=True)
class BodySchema:
    """Schema for one kind of response body: its array field, the element fields to read and the path to the id."""

    array: str
    element: str
    id_path: str = "id"
    paged: bool = False

    @property
    def schema(self) -> str:
        total_ddl = "total bigint, " if self.paged else ""
        return f"struct<{total_ddl}{self.array} array<struct<{self.element}>>>"


BODY_SCHEMAS = {
    "listing": BodySchema("items", "id string", paged=True),
    "page": BodySchema(
        "items", "added_at string, track struct<id string>", "track.id", paged=True
    ),
    "tracks": BodySchema("tracks", "id string, popularity bigint"),
    "features": BodySchema("audio_features", f"id string, {AUDIO_COLUMNS_DDL}"),
}
LOOKUP_KINDS = ("tracks", "features")
METADATA_COLUMNS = (
    "response_id",
    "kind",
    "request_key",
    "endpoint",
    "page_offset",
    "status",
    "fetched_at",
)


def parse_bodies(responses: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Parse each body with the schema for its kind, optionally filtering to ``kinds``. Supports batch and streaming.

    Adds one struct column per kind, populated for rows of that kind, and a rejection ``reason``,
    which is null for valid responses. The raw ``body`` is retained only for rejected responses.
    """
    if kinds is not None:
        responses = responses.filter(col("kind").isin(*kinds))
    body_schemas = {kind: BODY_SCHEMAS[kind] for kind in kinds or BODY_SCHEMAS}
    body_cols = [
        when(
            expr(f"kind = '{kind}' AND status = 200"),
            parse_json_strict("body", body_schema.schema),
        ).alias(kind)
        for kind, body_schema in body_schemas.items()
    ]
    # The generator blocks predicate pushdown, so downstream filters cannot make Spark parse a body twice.
    parsed = responses.select(
        *METADATA_COLUMNS, "body", inline(F.array(struct(*body_cols)))
    )
    has_array = " OR ".join(
        f"{kind}.{body_schema.array} IS NOT NULL"
        for kind, body_schema in body_schemas.items()
    )
    rejection_reason = (
        when(expr(has_array), expr("string(NULL)"))
        .when(expr("status IS DISTINCT FROM 200"), "http_status")
        .when(is_json("body"), "wrong_shape")
        .otherwise("invalid_json")
    )
    return parsed.withColumns(
        {"reason": rejection_reason, "body": expr(f"IF({has_array}, NULL, body)")}
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return deduplicated invalid responses with their rejection reason and raw body."""
    return (
        parsed.filter("reason IS NOT NULL")
        .select(*METADATA_COLUMNS, "reason", "body")
        .distinct()
    )


def get_valid_responses(parsed: DataFrame, kind: str) -> DataFrame:
    """Return valid responses of one kind with their ``total`` and ``elements``, without deduplicating."""
    body_schema = BODY_SCHEMAS[kind]
    total_expr = f"{kind}.total" if body_schema.paged else "bigint(NULL)"
    return parsed.filter(
        f"kind = '{kind}' AND {kind}.{body_schema.array} IS NOT NULL"
    ).selectExpr(
        *METADATA_COLUMNS,
        f"{total_expr} AS total",
        f"{kind}.{body_schema.array} AS elements",
    )


def extract_element_ids(kind: str) -> Column:
    """Return the ids of a valid response's ``elements``, with null for any element that has no id."""
    return expr(f"elements.{BODY_SCHEMAS[kind].id_path}")


def get_latest_per_request(parsed: DataFrame, kind: str) -> DataFrame:
    """Return ``total`` and ``elements`` from the latest valid response per request key and page offset."""
    return (
        get_valid_responses(parsed, kind)
        .groupBy("request_key", "page_offset")
        .agg(
            *named_exprs(
                answer="max_by(struct(total, elements), struct(fetched_at, response_id))"
            )
        )
        .select("request_key", "page_offset", "answer.*")
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count array elements per kind, field and JSON type, with first-seen and last-seen timestamps."""
    # Parse fields as variants, ignoring their declared types, so that type changes are counted rather than rejected.
    array_cols = (
        when(
            col("kind") == kind,
            parse_json_strict("body", f"struct<{s.array} array<map<string, variant>>>")[
                s.array
            ],
        )
        for kind, s in BODY_SCHEMAS.items()
    )
    fields = (
        responses.filter("status = 200")
        .select(
            "response_id",
            "kind",
            "fetched_at",
            posexplode(coalesce(*array_cols)).alias("pos", "element"),
        )
        .selectExpr("*", "explode(element) AS (field, value)")
        .withColumn("json_type", json_type("value"))
    )
    group_cols = ["kind", "field", "json_type"]
    return (
        count_distinct_positions(
            fields, [*group_cols, "response_id", "fetched_at"], "pos"
        )
        .groupBy(*group_cols)
        .agg(
            *named_exprs(
                elements="sum(count)",
                first_seen="min(fetched_at)",
                last_seen="max(fetched_at)",
            )
        )
    )
