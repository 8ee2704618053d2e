"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

If a source's target is 2.4 times its size, every document is included twice, plus a third time if its
hash is below the threshold that covers 40% of the source's words. The threshold is found from word
count histograms by source and hash bucket, refining only the bucket that contains it. Documents are
never sorted, and since all budgets use the same hash order, each mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    expr,
    floor,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from faultcast.errors import InvalidInputError
from faultcast.llm.frames import temp_column_name, with_fields, with_lookup
from faultcast.workspace import materialize_lookup, materialize, materialize_with_stats

WORD = r"[^\x20\x09-\x0D]+"
_HASH_BITS, _BUCKET_BITS = 60, 10

# Weights by source name, or a sequence assigned round-robin to sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def sampling_hash(*key_cols: Column | str, seed: int = 0) -> Column:
    """Compute a document's deterministic sampling hash from its key columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _HASH_BITS)


@dataclass(frozen=True)
class MixPlan:
    """The target size, number of full passes and partial-pass hash threshold for each source and budget."""

    thresholds: DataFrame
    shares: tuple[float, ...]
    # Whether any threshold selects only some of the rows that share a sampling hash.
    splits_ties: bool

    def with_copies(
        self, documents: DataFrame, source: Column, hash_col: Column, share: float = 1.0
    ) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies``, the number of times each row appears in the mix."""
        if share not in self.shares:
            raise InvalidInputError(
                f"The mix was planned for the shares {self.shares}."
            )
        plan_col_name = temp_column_name()
        plan = col(plan_col_name)
        joined_df = with_lookup(
            documents,
            self.thresholds.filter(col("share") == share),
            {"source_key": _source_key(source)},
            lambda match: {plan_col_name: match.withField("draw", hash_col)},
        )

        def add_copy_counts(df: DataFrame, has_extra_copy: Column) -> DataFrame:
            copies = plan.passes + when(has_extra_copy, 1).otherwise(0)
            result = struct(
                plan.source_size.alias("source_size"),
                plan.target.alias("target"),
                copies.alias("copies"),
            )
            return with_fields(df, result).drop(plan_col_name)

        on_threshold = plan.draw.eqNullSafe(plan.threshold)
        is_sampled = (plan.draw < plan.threshold) | (
            on_threshold & (plan.n_tied_taken > 0)
        )
        if not self.splits_ties:
            return add_copy_counts(joined_df, is_sampled)
        row_number_name = temp_column_name()
        tied_df = _with_row_number(
            joined_df.filter(on_threshold), plan.source_key, plan.draw, row_number_name
        )
        return add_copy_counts(joined_df.filter(~on_threshold), is_sampled).union(
            add_copy_counts(tied_df, col(row_number_name) < plan.n_tied_taken).drop(
                row_number_name
            )
        )


def plan_mix(
    sizes_df: DataFrame,
    weights: Weights,
    shares: Sequence[float] = (1.0,),
    max_passes: int = 3,
) -> MixPlan:
    """Compute sampling thresholds for budgets given as ``shares`` of the total word count.

    ``sizes_df`` holds each document's ``source``, ``size`` and ``draw`` (sampling hash). It is scanned
    once per histogram, so it should be materialized. Each budget is allocated by weight. Targets are
    capped at ``max_passes`` times the source size, and the excess is redistributed to the other sources.
    Sources missing from ``weights`` get no allocation. Each source's sampled size is within half a
    document of its target.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not shares or min(*weight_values, *shares, max_passes) < 0:
        raise InvalidInputError(
            "A mix needs weights and shares, and none may be negative."
        )
    shares = tuple(dict.fromkeys(map(float, shares)))
    sizes_df = sizes_df.select(
        _source_key(col("source")).alias("source_key"), "size", "draw"
    )
    sources = materialize(
        _with_weights(
            sizes_df.groupBy("source_key").agg(F.sum("size").alias("source_size")),
            weights,
        )
    )
    targets = (
        struct(
            lit(s).alias("share"),
            _allocate_budget(sources, s, max_passes).alias("target"),
        )
        for s in shares
    )
    budgets = sources.select(
        "source_key", "source_size", inline(array(*targets))
    ).withColumn("passes", coalesce(floor(try_divide("target", "source_size")), lit(0)))
    thresholds, stats = materialize_with_stats(
        budgets.join(
            _find_sampling_thresholds(sizes_df, budgets),
            ["source_key", "share"],
            "left",
        ),
        n_split="count_if(n_tied_taken BETWEEN 1 AND n_tied - 1)",
    )
    return MixPlan(thresholds, shares, stats["n_split"] > 0)


def allocate_documents(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``documents`` (``doc_id``, ``source``, ``text``) appears in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words
    contributed). The text is scanned once. A null source is treated as a separate source, null text has
    zero words, and a null id is treated like any other id. Duplicate rows are all counted, and as many
    are sampled as fit the target. Empty input gives an empty result. The result is deterministic
    regardless of partitioning.
    """
    sizes_df = _compute_sizes_and_hashes(documents, seed)
    plan = plan_mix(sizes_df, weights, [share], max_passes)
    allocated_df = plan.with_copies(sizes_df, col("source"), col("draw"), share)
    return allocated_df.drop("draw").withColumn("taken", col("copies") * col("size"))


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix by repeating each row, unchanged, according to its ``allocate_documents`` copy count."""
    plan = plan_mix(
        _compute_sizes_and_hashes(documents, seed), weights, [share], max_passes
    )
    nested_df = documents.select(
        struct("*").alias("row"),
        "source",
        sampling_hash("doc_id", "text", seed=seed).alias("draw"),
    )
    allocated_df = plan.with_copies(nested_df, col("source"), col("draw"), share)
    return allocated_df.select(inline(array_repeat("row", col("copies").cast("int"))))


def _compute_sizes_and_hashes(documents: DataFrame, seed: int) -> DataFrame:
    size_col = word_count("text").alias("size")
    hash_col = sampling_hash("doc_id", "text", seed=seed).alias("draw")
    return materialize(documents.select("doc_id", "source", size_col, hash_col))


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves source order, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = (
            (_source_key(lit(source)), lit(float(weight)))
            for source, weight in weights.items()
        )
        weight_map = create_map(*(column for pair in pairs for column in pair))
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source_key"), lit(0.0))
        )
    numbered_df = _with_row_number(
        sources.repartitionByRange("source_key"), lit(0), col("source_key"), "number"
    )
    return numbered_df.withColumn(
        "weight",
        lit([float(weight) for weight in weights])[col("number") % len(weights)],
    )


def _with_row_number(
    df: DataFrame, group: Column, order: Column, output_col: str
) -> DataFrame:
    """Add a zero-based row number per group, in partition order, without shuffling a whole group to one task."""
    partition_col = temp_column_name()
    df = materialize(df.withColumn(partition_col, spark_partition_id()))
    counts = df.groupBy(
        group.alias("group_key"), col(partition_col).alias("part")
    ).count()
    offset = F.sum("count").over(Window.partitionBy("group_key").orderBy("part")) - col(
        "count"
    )
    local_index = (
        row_number().over(Window.partitionBy(group, partition_col).orderBy(order)) - 1
    )
    join_keys = {"group_key": group, "part": col(partition_col)}
    return with_lookup(
        df,
        counts.withColumn("earlier", offset),
        join_keys,
        lambda match: {output_col: match.earlier + local_index},
    ).drop(partition_col)


def _allocate_budget(sources: DataFrame, share: float, max_passes: int) -> Column:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    weight = col("weight")
    cap = (max_passes * col("source_size")).cast("double")
    allocation, n_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        totals = sources.agg(
            (
                share * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("words"),
            F.sum(when(~is_capped, weight)).alias("weight"),
            count_if(is_capped).alias("n_capped"),
        ).first()
        if totals.n_capped <= n_capped or not totals.weight:
            return least(allocation, cap)
        allocation = totals.words * weight / totals.weight
        n_capped = totals.n_capped


def _find_sampling_thresholds(sizes_df: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each partial pass's hash threshold, the number of rows tied at it, and how many of those to sample."""
    sizes_df = sizes_df.filter("size > 0")
    boundary = materialize_lookup(
        budgets.selectExpr(
            "source_key",
            "share",
            "0L AS bucket",
            "target - passes * source_size AS wanted",
        ).filter("wanted > 0")
    )
    bucket_window = Window.partitionBy("source_key", "share").orderBy("bucket")
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        boundary = materialize_lookup(
            sizes_df.withColumn("bucket", shiftright("draw", shift))
            .join(
                boundary.select("source_key", "share", "bucket", "wanted"),
                ["source_key", "bucket"],
            )
            .groupBy(
                "source_key",
                "share",
                "wanted",
                shiftright("draw", shift - _BUCKET_BITS).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                count("*").alias("n_tied"),
                F.min("draw").alias("threshold"),
                F.max("draw").alias("last_draw"),
            )
            .withColumn("through", F.sum("words").over(bucket_window))
            .filter("through - words <= wanted AND wanted < through")
            .withColumn("wanted", expr("wanted - (through - words)"))
        )
        if boundary.filter("threshold < last_draw").isEmpty():
            break
    return boundary.selectExpr(
        "source_key",
        "share",
        "threshold",
        "n_tied",
        "bigint(round(n_tied * wanted / words)) AS n_tied_taken",
    )
