"""Mix sources to target weights by systematic sampling (Madow, 1949)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from punctual.llm.frames import (
    stash_columns,
    join_lookup_table,
    restore_columns,
    sanitize_text,
    with_exclusive_prefix_sum,
)
from punctual.scratch import stage

# Expected copy counts use fixed-point arithmetic so that results do not depend on summation order.
_COPY_SCALE = 2**24

WeightFunction = Callable[[DataFrame], DataFrame]


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_unnamed", isnull("source"))
        indexed = with_exclusive_prefix_sum(flagged, ["is_unnamed", "source"], lit(1))
        weight_index = (col("total_before") % len(weights)).cast("int")
        return indexed.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_index)
        )

    return assign_weights


def weights_by_name(weights: dict[str, float], default: float = 0.0) -> WeightFunction:
    """Look up `weights` by source name, using `default` for unlisted and null sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    weight = coalesce(try_element_at(weight_map, "source"), lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add a `target` per source, allocating `volume` times the total `source_size` by `weight`.

    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed
    until no target exceeds its cap. If every source is capped, the remaining volume is unused.
    """
    cap = col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * size_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(volume)
            - F.sum(when(is_capped, col("source_size")).otherwise(0))
            * float(max_epochs),
            F.sum(when(~is_capped, col("weight").cast("decimal(28,14)"))).cast(
                "double"
            ),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * size_per_weight)
            )
        size_per_weight = remaining_budget / uncapped_weight


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, `target` and `copies` per row.

    `weigh` adds a `weight` column to a DataFrame of `source` and `source_size`. A document's
    expected copy count is `target / source_size`. These counts are accumulated within each source
    from a random offset, and a document gets one copy per integer the running sum crosses, which
    rounds its expected count up or down. Because the sum is ordered by size, each source deviates
    from its target by at most the size of its longest document.

    Null text has size 0, and a null source is treated as its own source. A source with no words
    gets no copies. Duplicate rows and rows with null ids are sampled as separate documents. The
    result is deterministic for a given `seed`, regardless of partitioning.
    """
    doc_sizes = stage(docs.select(*_build_sampling_columns(seed).values()), "sizes")
    plan = _with_copy_counts(doc_sizes, weigh, volume, max_epochs, seed)
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weigh: WeightFunction,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated by its copy count from `plan_mix`."""
    # Stage the rows with unique ids so the plan can be computed without the text and joined back.
    sampling_columns = _build_sampling_columns(seed) | {
        "row_no": monotonically_increasing_id()
    }
    rows = stage(stash_columns(docs, **sampling_columns), "sizes")
    plan = _with_copy_counts(
        rows.select(*sampling_columns), weigh, volume, max_epochs, seed
    )
    copy_counts = stage(
        plan.filter("copies > 0").selectExpr("row_no", "int(copies)"), "copies"
    )
    replicated = join_lookup_table(rows, copy_counts, "row_no").selectExpr(
        "*", "explode(array_repeat(0, copies))"
    )
    return restore_columns(replicated, docs)


def _build_sampling_columns(seed: int) -> dict[str, Column]:
    """Build the sampling columns. `stratum` is a null-safe join key; `lot` breaks ties on size."""
    columns = {
        "doc_id": col("doc_id"),
        "source": col("source"),
        "stratum": coalesce(concat(lit("="), "source"), lit("")),
        "size": regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        "lot": xxhash64(lit(seed), "doc_id", "text"),
    }
    return {name: column.alias(name) for name, column in columns.items()}


def _with_copy_counts(
    doc_sizes: DataFrame,
    weigh: WeightFunction,
    volume: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    sources = doc_sizes.groupBy("stratum", "source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = stage(
        weigh(sources).select("stratum", "source_size", "weight"), "sources"
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    expected_counts = join_lookup_table(
        doc_sizes, with_targets(source_weights, volume, max_epochs), "stratum"
    )
    expected_counts = expected_counts.withColumn(
        "expected", F.round(sampling_rate * _COPY_SCALE).cast("long")
    )

    prefix_sums = with_exclusive_prefix_sum(
        expected_counts, ["stratum", "size", "lot"], col("expected")
    )
    stratum_starts = prefix_sums.groupBy("stratum").agg(
        F.min("total_before").alias("stratum_start")
    )
    offset = pmod(xxhash64(lit(seed), "stratum"), lit(_COPY_SCALE))
    return (
        join_lookup_table(prefix_sums, stage(stratum_starts, "starts"), "stratum")
        .withColumn("reached", col("total_before") - col("stratum_start") + offset)
        .withColumn(
            "copies", expr(f"(reached % {_COPY_SCALE} + expected) div {_COPY_SCALE}")
        )
    )
