"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only built-in functions.

Each source contributes as many full epochs as fit in its target. To fill the remainder, each
document gets an exponentially distributed key divided by its quality weight. Sorting by key gives a
weighted sample without replacement, and prefix sums of word counts determine the budget cutoff.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from workferry.llm.running import with_exclusive_prefix_sums
from workferry.llm.words import NOT_SPACE
from workferry.sources.scratch import materialize, stage

_UNIFORM_BITS = 52
# Lower bound on the quality weight, so even a text with no letters can be sampled.
_MIN_QUALITY = 0.01


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` are assigned round-robin to sources sorted by code point, nulls last. The mix totals
    ``budget`` times the corpus word count, and each source is capped at ``max_epochs`` times its own
    word count. Any shortfall from a capped source is redistributed to the others by weight.
    """

    weights: tuple[float, ...] = (1,)
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.weights
            or min(self.weights) <= 0
            or self.budget < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                f"weights and epochs must be positive and the budget not negative: {self}"
            )


def letter_ratio(text: Column) -> Column:
    """Return the fraction of characters that are letters or whitespace, a simple quality weight."""
    other_char_count = regexp_count(text, lit(r"[^\p{L}\s]"))
    return 1 - try_divide(other_char_count, length(text))


def plan_mix(
    documents_df: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, copies`` for each input row.

    ``size`` is the word count, ``copies`` is how many times the row appears in the mix, and
    ``taken`` is their product. Documents are never split, so a source misses its target by at most
    half a document. ``quality`` is an expression over ``documents_df`` and defaults to
    :func:`letter_ratio`; null, NaN and values below 0.01 are treated as 0.01.

    A null text has size 0, and null is treated as its own source. Sampling keys are hashes of the
    seed, id and text, so results are deterministic. Duplicate rows are sampled as a group, all or
    none, and each appears in the output. Other columns are ignored, and empty input returns no rows.
    """
    plan_df = _plan_distinct_rows(documents_df, config, quality).withColumn(
        "repeat", _repeat_rows("rows")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "copies",
    )


def mix_sources(
    documents_df: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return the mixed dataset: each row, with all columns, repeated as :func:`plan_mix` specifies."""
    copies_df = materialize(
        _plan_distinct_rows(documents_df, config, quality).select("row", "copies")
    )
    keyed_df = documents_df.select(
        _row_key().alias("row"), struct("*").alias("document")
    )
    return (
        keyed_df.join(copies_df, "row")
        .withColumn("copy", _repeat_rows("copies"))
        .select("document.*")
    )


def compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to each ``source, source_size`` row.

    Uses water-filling: each target is ``level * weight``, limited by the source's cap. Sources hit
    their caps in order of size per unit weight. Assuming that only the sources before a given one
    are capped yields a lower bound on the level, so the true level is the maximum of these bounds.
    """
    staged_sizes = stage(
        sizes_df.withColumn("sources", lit(1)), words=F.sum("source_size")
    )
    ranked_df = with_exclusive_prefix_sums(
        staged_sizes.rows, [asc_nulls_last("source")], ["sources"]
    )
    weights = lit([float(weight) for weight in config.weights])
    weight_index = (col("sources_before") % len(config.weights)).cast("int")
    staged_weights = stage(
        ranked_df.select(
            "source", "source_size", weights[weight_index].alias("weight")
        ),
        weight=F.sum("weight"),
    )

    sort_keys = [col("source_size") / col("weight"), "source"]
    cumulative_df = with_exclusive_prefix_sums(
        staged_weights.rows, sort_keys, ["source_size", "weight"]
    )
    word_budget = config.budget * (staged_sizes.metrics["words"] or 0)
    remaining_words = word_budget - config.max_epochs * col("source_size_before")
    remaining_weight = (staged_weights.metrics["weight"] or 0) - col("weight_before")
    level = (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = least(config.max_epochs * col("source_size"), level * col("weight"))
    return staged_weights.rows.select("source", "source_size", target.alias("target"))


def _plan_distinct_rows(
    documents_df: DataFrame, config: MixConfig, quality: Column | None
) -> DataFrame:
    """Return the sampling plan per distinct ``row`` key, with its input row count in ``rows``."""
    text = col("text")
    raw_quality = (letter_ratio(text) if quality is None else quality).cast("double")
    doc_stats_df = documents_df.select(
        _row_key().alias("row"),
        coalesce(regexp_count(text, lit(f"{NOT_SPACE}+")), lit(0)).alias("size"),
        greatest(nanvl(raw_quality, lit(0.0)), lit(_MIN_QUALITY)).alias("quality"),
    )
    hash_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), "row"), 64 - _UNIFORM_BITS
    )
    sampling_key = -log((hash_bits + 0.5) / 2**_UNIFORM_BITS) / col("quality")
    keyed_df = materialize(
        doc_stats_df.groupBy("row", col("size").cast("long").alias("size"))
        .agg(count("*").alias("rows"), F.max("quality").alias("quality"))
        .withColumns(
            {
                "key": sampling_key,
                "words": expr("size * rows"),
                "pool": struct("row.source"),
            }
        )
    )

    sizes_df = keyed_df.groupBy("row.source").agg(F.sum("words").alias("source_size"))
    # Wrap the join key in a struct for a null-safe join, since null struct fields compare equal.
    targets_df = (
        compute_source_targets(sizes_df, config)
        .withColumn("pool", struct("source"))
        .drop("source")
    )
    cumulative_df = with_exclusive_prefix_sums(
        keyed_df, ["key", "row"], ["words"], ["pool"]
    ).join(targets_df, "pool")
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_words = col("target") - full_epochs * col("source_size")
    is_selected = col("words_before") + col("words") / 2 < remaining_words
    return cumulative_df.withColumn(
        "copies", (full_epochs + is_selected.cast("int")).cast("int")
    )


def _row_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _repeat_rows(count_column: str) -> Column:
    """Return an explode expression that repeats each row ``count_column`` times."""
    return explode(array_repeat(lit(True), col(count_column).cast("int")))
