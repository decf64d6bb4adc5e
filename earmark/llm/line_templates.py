"""Drop boilerplate lines by template mining, using only built-in Spark functions.

Lines are parsed like log messages with a fixed-depth tree (Drain; He, Zhu, Zheng and Lyu, 2017), grouped first by
token count and then by leading tokens. Within a leaf, fields that vary between lines become wildcards. Drain merges
lines sequentially. This implementation aggregates token frequencies per position in each leaf instead, so results
are independent of row order and no leaf has to fit in a single task.

A *shape* is a line with its numeric fields masked, and a *template* is a shape with its variable fields also masked.
A *passage* is a run of templates that is too long to recur by chance. All three are shuffled as 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from earmark.llm.columns import bind, document_key, restore_row, whole_row, words_of
from earmark.llm.selection import prefilter_by_keys
from earmark.llm.staging import stage
from earmark.operators.skew import salted_join

_WILDCARD = "<*>"


def drop_recurring_lines(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    leading_tokens: int = 3,
    similarity: float = 0.5,
    short_tokens: int = 2,
    short_documents: int = 50,
    passage_tokens: int = 50,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines from ``docs`` (doc_id, text, ...) whose template occurs in at least ``min_documents`` documents.

    Lines share a template only if their first ``leading_tokens`` tokens and a ``similarity`` fraction of the rest
    match. Lines of up to ``short_tokens`` tokens can recur by chance, so they must also occur in ``short_documents``
    documents. A run of one or more lines totalling over ``passage_tokens`` tokens does not recur by chance, so two
    distinct texts are enough. Blank lines are preserved and do not end a run. With ``keep_first``, recurring lines
    are kept in the document with the smallest id, so that heavily duplicated text is not removed entirely.

    Returns every row, with all other lines and columns unchanged, plus ``n_dropped_lines``, which overwrites any
    existing column of that name. Null text stays null, text with all lines dropped becomes empty, and there is no
    length limit. Duplicate rows count as one document and get the same result; null ids sort first. Empty input
    produces empty output.
    """
    if min_documents < 2 or leading_tokens < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "need min_documents >= 2, leading_tokens >= 1, and 0 < similarity <= 1"
        )
    indexed = transform(
        split("text", "\n"),
        lambda line, pos: struct(pos.alias("place"), line.alias("line")),
    )
    non_blank = F.filter(indexed, lambda entry: entry["line"].rlike(r"\S"))
    lines = (
        docs.select(document_key(), "text")
        .select("document", posexplode(non_blank).alias("rank", "entry"))
        .select("document", "rank", "entry.*")
        .withColumn("line_id", xxhash64("document", "place"))
    )
    parsed = stage(_parse(lines, leading_tokens))
    shapes = stage(_shapes_in_frequent_leaves(parsed, min_documents))
    fields = _explode_fields(
        lines,
        shapes.filter(f"has_rivals AND n_tokens > {leading_tokens}"),
        leading_tokens,
        similarity,
    )
    templates = shapes.join(_infer_templates(fields, min_documents), "shape", "left")
    templates = stage(
        templates.selectExpr("shape", "coalesce(template, shape) AS template")
    )
    occurrences = parsed.select("shape", "document", "place", "rank", "n_tokens")
    matched = stage(salted_join(occurrences, templates, ["shape"]).drop("shape"))
    min_docs = when(col("n_tokens") > short_tokens, min_documents).otherwise(
        max(min_documents, short_documents)
    )
    return _remove_lines(
        docs,
        stage(_line_positions_to_drop(matched, min_docs, passage_tokens, keep_first)),
    )


def _masked_tokens(line: Column) -> Column:
    """Tokenize a line and mask tokens containing digits. Almost entirely numeric lines are data and stay unmasked."""

    def mask(words: Column) -> Column:
        masked = transform(
            words, lambda word: when(word.rlike("[0-9]"), _WILDCARD).otherwise(word)
        )
        return when(size(array_remove(masked, _WILDCARD)) >= 2, masked).otherwise(words)

    return when(line.rlike("[0-9]"), bind(words_of(line), mask)).otherwise(
        words_of(line)
    )


def _parse(lines: DataFrame, leading_tokens: int) -> DataFrame:
    """Compute each line's parse tree leaf and shape."""
    return lines.withColumn("tokens", _masked_tokens(col("line"))).selectExpr(
        "document",
        "place",
        "rank",
        "size(tokens) AS n_tokens",
        f"xxhash64(size(tokens), slice(tokens, 1, {leading_tokens})) AS leaf",
        "xxhash64(tokens) AS shape",
    )


def _shapes_in_frequent_leaves(parsed: DataFrame, min_lines: int) -> DataFrame:
    """Return the shapes in leaves where a template could recur, each with its line count and an example line id."""
    example_id = F.min(xxhash64("document", "place")).alias("line_id")
    shapes = stage(
        parsed.groupBy("leaf", "n_tokens", "shape").agg(
            count("*").alias("lines"), example_id
        )
    )
    leaves = shapes.groupBy("leaf").agg(
        expr(f"sum(lines) >= {min_lines} OR any(lines > 1) AS is_busy"),
        expr(f"sum(lines) >= {min_lines} AND count(*) > 1 AS has_rivals"),
    )
    return salted_join(
        shapes, stage(leaves.filter("is_busy").drop("is_busy")), ["leaf"]
    )


def _explode_fields(
    lines: DataFrame, shapes: DataFrame, leading_tokens: int, similarity: float
) -> DataFrame:
    """Return one row per shape and non-leading token. ``field`` is a hash of the leaf, position and token."""
    examples = prefilter_by_keys(
        lines.select("line_id", "line"), shapes, "line_id"
    ).join(shapes, "line_id")
    examples = stage(examples.dropDuplicates(["line_id"]))
    tokens = examples.select(
        *("leaf", "shape", "lines"),
        ceil((col("n_tokens") - leading_tokens) * similarity)
        .cast("int")
        .alias("needed"),
        posexplode(
            F.slice(_masked_tokens(col("line")), leading_tokens + 1, col("n_tokens"))
        ),
    )
    return tokens.selectExpr(
        "xxhash64(leaf, pos, col) AS field", "shape", "lines", "needed"
    )


def _infer_templates(fields: DataFrame, min_lines: int) -> DataFrame:
    """Infer a template for each shape that shares at least ``needed`` fields with other lines.

    A field is constant if it has over half the support of the shape's ``needed``-th most frequent field. A value
    that recurs by chance in a variable field falls well below this threshold, regardless of leaf size.
    """
    frequent = stage(
        fields.groupBy("field")
        .agg(F.sum("lines").alias("support"))
        .filter(f"support >= {min_lines}")
    )
    return (
        salted_join(fields.drop("lines"), frequent, ["field"])
        .groupBy("shape", "needed")
        .agg(expr("sort_array(collect_list(struct(support, field)), false) AS votes"))
        .filter("size(votes) >= needed")
        .selectExpr(
            "shape",
            "filter(votes, vote -> 2 * vote.support > votes[needed - 1].support) AS constant",
        )
        .selectExpr("shape", "xxhash64(constant.field) AS template")
    )


def _build_passages(matched: DataFrame, passage_tokens: int) -> DataFrame:
    """Return the shortest passage starting at each line and the shortest ending at it, with their line positions.

    Together they cover every line of any longer run shared by two documents, regardless of its boundaries.
    """
    # Unmatched lines occur only once, so a gap in the ranks ends a run.
    run = col("rank") - row_number().over(
        Window.partitionBy("document").orderBy("rank")
    )
    by_run = Window.partitionBy("document", "run")
    lines = (
        matched.distinct()
        .withColumn("run", run)
        .withColumn("end", F.sum("n_tokens").over(by_run.orderBy("rank")))
    )
    lookahead = by_run.orderBy(col("end") - col("n_tokens")).rangeBetween(
        0, passage_tokens
    )
    lookback = by_run.orderBy("end").rangeBetween(-passage_tokens, 0)
    members = collect_list(struct("place", "n_tokens", "template"))
    return (
        lines.select(
            "document",
            members.over(lookahead).alias("ahead"),
            members.over(lookback).alias("behind"),
        )
        .selectExpr(
            "document", "explode(array_distinct(array(ahead, behind))) AS lines"
        )
        .filter(
            f"aggregate(lines.n_tokens, 0, (total, tokens) -> total + tokens) > {passage_tokens}"
        )
        .selectExpr(
            "document", "xxhash64(lines.template) AS passage", "lines.place AS places"
        )
    )


def _line_positions_to_drop(
    matched: DataFrame, min_docs: Column, passage_tokens: int, keep_first: bool
) -> DataFrame:
    """Return per-document positions of lines in a shared passage or with a template in >= ``min_docs`` documents."""

    def find_recurring(
        df: DataFrame, key: str, grouped: GroupedData, is_recurring: Column
    ) -> DataFrame:
        recurring = grouped.agg(
            is_recurring.alias("recurs"), F.min("document").alias("first")
        ).filter("recurs")
        occurrences = salted_join(df, stage(recurring.select(key, "first")), [key])
        return occurrences.filter("document != first") if keep_first else occurrences

    by_template = (
        matched.drop("place", "rank").distinct().groupBy("template", "n_tokens")
    )
    frequent_lines = find_recurring(
        matched.drop("n_tokens", "rank"),
        "template",
        by_template,
        count("*") >= min_docs,
    )
    passages = stage(_build_passages(matched, passage_tokens))
    in_multiple_texts = F.min("document.content") != F.max("document.content")
    shared_passages = find_recurring(
        passages, "passage", passages.groupBy("passage"), in_multiple_texts
    )
    to_drop = frequent_lines.select("document", "place").union(
        shared_passages.select("document", explode("places"))
    )
    return to_drop.groupBy("document").agg(collect_set("place").alias("dropped"))


def _remove_lines(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Remove the lines at ``positions``. This is the only shuffle of the texts; a hash join avoids sorting them."""

    def rebuild_text(lines: Column) -> Column:
        retained_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return concat_ws("\n", transform(retained_positions, lambda pos: lines[pos]))

    joined = docs.select(whole_row(), document_key()).join(
        positions.hint("shuffle_hash"), "document", "left"
    )
    text = col("row.text")
    is_unchanged = col("dropped").isNull()
    return restore_row(
        joined,
        text=when(is_unchanged, text).otherwise(bind(split(text, "\n"), rebuild_text)),
        n_dropped_lines=when(is_unchanged, 0).otherwise(size("dropped")).cast("long"),
    )
