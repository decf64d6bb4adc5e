"""Mix sources to target weights by balanced sampling (the cube method of Deville and Tillé, 2004).

If a source's target is 1.4 times its size, every document is included once, and again with probability 0.4.
Independent sampling would miss the target by a few long documents. Instead, the probabilities follow a random walk
that preserves their expectations and the source's word and document totals, until all but two are 0 or 1.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    least,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from earmark.llm.columns import document_key, text_or_empty, words_of
from earmark.llm.selection import replicate_documents
from earmark.llm.staging import stage
from earmark.operators.ordering import Ordering, number_all
from earmark.operators.skew import broadcast_if_small, estimate_task_count

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_NUM_CONSTRAINTS = 2
_TOLERANCE = 1e-9


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up each source by name, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(
            *(
                lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        weight = try_element_at(weight_map.cast("map<string, double>"), "source")
        return sources.withColumn("weight", coalesce(weight, lit(float(default))))

    return add_weights


def cycled_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = lit([float(weight) for weight in weights])[
            (col("place") % len(weights)).cast("int")
        ]
        return number_all(sources, ["source IS NULL", "source"], "place").withColumn(
            "weight", weight
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_repeats: float = 1.0,
    seed: int = 0,
    block_rows: int = 512,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (doc_id, text, source) to include in the mix.

    ``budget`` times the corpus word count is allocated to the sources by weight. Each source is capped at
    ``max_repeats`` times its own word count, and the excess is redistributed to the others. Returns one row per
    input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, the source's ``target``, ``copies`` and
    the ``document`` key. A source misses its target by at most half a document, usually a short one. The result
    is deterministic and independent of partitioning.

    Null text has zero words, and null sources and ids are treated as ordinary values. Duplicate rows are sampled
    individually, and ``seed`` determines the order of equal-sized documents. Text is never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    if budget < 0 or max_repeats < 0 or block_rows < 2 * _NUM_CONSTRAINTS:
        raise ValueError(
            f"budget and max_repeats must not be negative, nor block_rows below {2 * _NUM_CONSTRAINTS}"
        )
    size = F.size(words_of(text_or_empty())).cast("long").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = stage(
        docs.select(document_key("source"), struct("source").alias("stratum"), size)
    )
    sources = stage(
        doc_sizes.groupBy("stratum").agg(
            F.sum("size").alias("source_size"), count("*").alias("units")
        )
    )
    targets = _targets(
        stage(weighting(sources.selectExpr("*", "stratum.source"))), budget, max_repeats
    )
    num_sources, max_units = targets.selectExpr(
        "count(*)", "coalesce(max(units), 0)"
    ).first()

    numbered = Ordering.within(doc_sizes, ["document"]).number(
        doc_sizes, ["size"], "occurrence"
    )
    units = numbered.join(
        broadcast_if_small(targets, num_sources), "stratum"
    ).selectExpr(
        *("document", "stratum", "size", "source_size", "target"),
        f"xxhash64({int(seed)}, document, occurrence) AS lot",
        f"ceil(units / {block_rows}) AS blocks",
        "coalesce(try_divide(target, source_size), 0) AS copies",
    )
    return _balanced_sample(
        units,
        ceil(max_units / block_rows),
        block_rows,
        estimate_task_count(doc_sizes, doc_sizes.count()),
    ).selectExpr(
        "document.doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        "bigint(copies) AS copies",
        "document",
    )


def mix_sources(docs: DataFrame, weighting: Weighting, **options) -> DataFrame:
    """Return each row of ``docs``, with all its columns, as many times as ``plan_mix`` specifies."""
    return replicate_documents(
        docs, document_key("source"), plan_mix(docs, weighting, **options)
    )


def _targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    cap = col("source_size") * float(max_repeats)
    level, is_capped = 0.0, lit(False)
    while True:
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = next_level
        is_capped = col("weight") * next_level > cap


def _balanced_sample(
    units: DataFrame, max_blocks: int, block_rows: int, num_tasks: int
) -> DataFrame:
    """Round ``copies`` to whole numbers by balanced sampling.

    The flight phase runs on each block of a source. Undecided units are merged into fewer blocks until only one
    remains, which also runs the landing phase.
    """

    def balance(block: pa.Table) -> pa.Table:
        return _balance_block(block, block_rows)

    decided = []
    while True:
        blocks = units.selectExpr("*", "pmod(lot, blocks) AS block").repartition(
            num_tasks, "stratum", "block"
        )
        balanced = blocks.groupBy("stratum", "block").applyInArrow(
            balance, blocks.schema.toNullable()
        )
        balanced = stage(balanced.drop("block"))
        decided.append(balanced.filter("copies = floor(copies)"))
        if max_blocks <= 1:
            return reduce(DataFrame.unionByName, decided)
        next_round_cols = {
            "blocks": F.ceil(col("blocks") * _NUM_CONSTRAINTS / block_rows),
            "lot": xxhash64("lot"),
        }
        units = balanced.filter("copies != floor(copies)").withColumns(next_round_cols)
        max_blocks = ceil(max_blocks * _NUM_CONSTRAINTS / block_rows)


def _balance_block(block: pa.Table, block_rows: int) -> pa.Table:
    block, num_blocks = (
        block.sort_by([("size", "descending"), ("lot", "ascending")]),
        block["blocks"][0].as_py(),
    )
    sizes = block["size"].to_numpy().astype(float)
    rng = np.random.default_rng(block["lot"].to_numpy().view(np.uint64))
    probs, base_copies = np.modf(block["copies"].to_numpy())
    if num_blocks == 1:
        probs = run_landing_phase(run_flight_phase(probs, sizes, rng), sizes)
    else:
        # Leave enough undecided units to fill the final block, so it has room to balance them.
        probs = run_flight_phase(probs, sizes, rng, leave=block_rows // num_blocks)
    return block.set_column(
        block.column_names.index("copies"), "copies", pa.array(base_copies + probs)
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, leave: int = 0
) -> np.ndarray:
    """Move all but two of the inclusion probabilities ``probs`` to 0 or 1.

    Preserves their sum, their sum weighted by ``sizes`` and their expectations. Earlier units are decided first,
    so if ``sizes`` is descending, the remaining units tend to be small. Stops early once at most ``leave`` units
    are undecided.
    """
    probs, pending = probs.copy(), np.arange(len(probs))
    while True:
        is_decided = np.abs(probs[pending] - 0.5) > 0.5 - _TOLERANCE
        probs[pending[is_decided]] = np.round(probs[pending[is_decided]])
        pending = pending[~is_decided]
        direction = _null_space_direction(sizes[pending])
        if direction is None or len(pending) <= leave:
            return probs
        slack = np.where(direction > 0, 1 - probs[pending], probs[pending])
        forward_step = 1 / np.max(np.abs(direction) / slack)
        back_step = 1 / np.max(np.abs(direction) / (1 - slack))
        probs[pending] += direction * (
            forward_step
            if rng.random() * (forward_step + back_step) < back_step
            else -back_step
        )


def _null_space_direction(sizes: np.ndarray) -> np.ndarray | None:
    """Project the first movable unit's basis vector onto the null space of both balancing constraints."""
    if len(sizes) < 2:
        return None
    centered = sizes - sizes.sum() / len(sizes)
    centered /= np.sqrt(centered @ centered) or 1
    can_move = centered * centered < 1 - 1 / len(sizes) - _TOLERANCE
    unit_idx = can_move.argmax()
    if not can_move[unit_idx]:
        return None
    direction = centered * -centered[unit_idx] - 1 / len(sizes)
    direction[unit_idx] += 1
    return direction


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few fractional ``probs``, minimising the error in the word total, then the document total.

    If a large unit leaves the word total off by more than half a short unit, other units are swapped to compensate.
    The document total is relaxed only if swaps cannot close the gap and adding or dropping units can.
    """
    pending = np.flatnonzero(probs % 1)

    def compute_imbalance(rounding: tuple[int, ...]) -> tuple[float, float]:
        delta = rounding - probs[pending]
        return abs(delta @ sizes[pending]), abs(delta.sum())

    selection = probs.copy()
    selection[pending] = min(
        product((0, 1), repeat=len(pending)), key=compute_imbalance
    )
    target = probs @ sizes
    tolerance = np.quantile(sizes, 0.25) / 2
    swapped = _rebalance_by_swaps(selection, sizes, target, tolerance, keep_count=True)
    relaxed = _rebalance_by_swaps(swapped, sizes, target, tolerance, keep_count=False)
    return relaxed if abs(relaxed @ sizes - target) <= tolerance else swapped


def _rebalance_by_swaps(
    selection: np.ndarray,
    sizes: np.ndarray,
    target: float,
    tolerance: float,
    keep_count: bool,
) -> np.ndarray:
    """Greedily swap selected and unselected units until the error is within ``tolerance`` or stops improving.

    Unless ``keep_count`` is set, a unit can also be added or dropped by swapping it with a zero-size sentinel.
    """
    selection, sizes = np.append(selection, 0), np.append(sizes, 0)
    sentinel = np.array([] if keep_count else [-1], int)
    while abs(excess := selection @ sizes - target) > tolerance:
        selected, unselected = (
            np.append(np.flatnonzero(selection[:-1] == state), sentinel)
            for state in (1, 0)
        )
        errors = np.abs(excess - sizes[selected, None] + sizes[unselected])
        if not (errors < abs(excess) - 0.5).any():
            break
        drop_idx, add_idx = np.unravel_index(errors.argmin(), errors.shape)
        selection[[selected[drop_idx], unselected[add_idx]]] = 0, 1
    return selection[:-1]
