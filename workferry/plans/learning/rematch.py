"""Match missing work items to new ids when their text or timestamps were also corrupted.

Uses Fellegi-Sunter record linkage on match fields that are robust to common corruption. The
m-probabilities (agreement for the same item) are estimated from modified items that kept their id,
and the u-probabilities (agreement by chance) from each field's value frequencies.

A pair's match probability depends only on which fields agree, so candidate pairs are never
enumerated. Instead, items are grouped once per field set that meets the probability threshold, and
an item's highest-ranked set identifies its best candidates.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    forall,
    get,
    lit,
    lower,
    minute,
    posexplode,
    regexp_replace,
    second,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from workferry.concurrency import map_concurrently, run_concurrently
from workferry.functions.dates import whole_seconds
from workferry.functions.hashing import row_hash
from workferry.model import Tables
from workferry.operators.compare import (
    IS_POST,
    SIDES,
    union_sides,
    count_copies,
    join_sides,
    when_side,
)
from workferry.operators.relations import anti_join_by_id
from workferry.sources.scratch import materialize

MATCH_FIELDS = (
    "description",
    "clock",
    "schedule",
    "effort",
    "title",
    "folder",
    "creator",
)

# Prior for each field's m-probability, weighted as two observations of modified items.
_ASSUMED_MATCH_AGREEMENT_RATE = 0.9


@dataclass(frozen=True)
class MatchModel:
    """Per-field m-probabilities (``same``), u-probabilities (``chance``) and prior match odds."""

    same: dict[str, float]
    chance: dict[str, float]
    prior_odds: float

    def odds(self, agreeing_fields: tuple[str, ...]) -> float:
        """Return the match odds for two rows that agree on exactly these fields."""
        return self.prior_odds * math.prod(
            (
                self.same[field] / self.chance[field]
                if field in agreeing_fields
                else (1 - self.same[field]) / (1 - self.chance[field])
            )
            for field in self.telling_traits()
        )

    def probability(self, agreeing_fields: tuple[str, ...]) -> float:
        """Return :meth:`odds` as a probability."""
        return 1 - 1 / (1 + self.odds(agreeing_fields))

    def telling_traits(self) -> list[str]:
        """Return the fields whose agreement increases the odds of a match."""
        return [
            field for field in MATCH_FIELDS if self.same[field] > self.chance[field]
        ]

    def convincing_sets(self, min_probability: float) -> list[tuple[str, ...]]:
        """Return the sets of agreeing fields that reach ``min_probability``, highest odds first."""
        fields = self.telling_traits()
        sets = [
            field_set
            for size in range(len(fields), 0, -1)
            for field_set in combinations(fields, size)
        ]
        qualifying_sets = [
            field_set
            for field_set in sets
            if self.probability(field_set) >= min_probability
        ]
        return sorted(qualifying_sets, key=self.odds, reverse=True)


def rematch_lost_items(
    pre: Tables, post: Tables, min_probability: float = 0.9
) -> DataFrame:
    """Return ``old_id, new_id, verdict, probability, agreeing_traits`` per missing work item.

    The verdict is ``matched`` if the two ids are each other's unique best candidate, ``ambiguous``
    if the best candidate is tied or has a better match, and ``unmatched`` if no candidate reaches
    ``min_probability``.
    """
    spark = pre["work_item"].sparkSession
    pre_features, post_features = map_concurrently(
        spark, lambda tables: materialize(extract_match_features(tables)), [pre, post]
    )
    model = fit_match_model(pre_features, post_features)
    sets = model.convincing_sets(min_probability)
    missing_items = anti_join_by_id(pre_features, post_features)
    best_groups = materialize(
        _find_best_candidate_groups(
            union_sides(missing_items, anti_join_by_id(post_features, pre_features)),
            sets,
        )
    )
    unique_matches = best_groups.filter(col(IS_POST) & col("is_pair")).select(
        "set_no", "signature", col("id").alias("new_id")
    )
    verdict = (
        when(col("new_id").isNotNull(), "matched")
        .when(col("set_no").isNotNull(), "ambiguous")
        .otherwise("unmatched")
    )
    candidates = best_groups.filter(~col(IS_POST)).join(
        unique_matches, ["set_no", "signature"], "left"
    )
    probabilities = [round(model.probability(field_set), 6) for field_set in sets]
    return missing_items.join(candidates, "id", "left").select(
        col("id").alias("old_id"),
        "new_id",
        verdict.alias("verdict"),
        _lookup_by_set_no(probabilities, "double").alias("probability"),
        _lookup_by_set_no([",".join(field_set) for field_set in sets], "string").alias(
            "agreeing_traits"
        ),
    )


def extract_match_features(tables: Tables) -> DataFrame:
    """Return a hash of each match field (null if unknown) and of the content, per work item id."""
    created_seconds = whole_seconds("estimation_start")
    # Minute, second and intervals between timestamps are unaffected by whole-hour shifts.
    item_features = _hash_match_fields(
        tables["work_item"],
        "item",
        description=_normalize_text("description"),
        clock=minute(created_seconds) * 60 + second(created_seconds),
        schedule=whole_seconds(coalesce("start_date", "end_date")) - created_seconds,
        effort=struct(
            col("priority").cast("string"), col("estimated_hours").cast("long")
        ),
    )
    article_features = _hash_match_fields(
        tables["article"],
        "article",
        title=_normalize_text("title"),
        folder=col("folder_id"),
        creator=col("created_by_id"),
    )
    content = struct("item", "article").alias("content")
    return item_features.join(article_features, "id", "left").select(
        "id", *MATCH_FIELDS, content
    )


def fit_match_model(pre_features: DataFrame, post_features: DataFrame) -> MatchModel:
    """Fit the model to :func:`extract_match_features` output, using shared ids as known matches."""
    pre_content = col("pre_content")
    post_content = col("post_content")
    is_modified = pre_content != post_content
    agreements = [col(f"pre_{field}") == col(f"post_{field}") for field in MATCH_FIELDS]
    id_stats = join_sides(pre_features, post_features, ["id"]).agg(
        F.count(pre_content).alias("before"),
        F.count(post_content).alias("after"),
        F.count(is_modified).alias("survivors"),
        count_if(is_modified).alias("damaged"),
        array(*map(count_if, agreements)).alias("agreeing"),
        array(*(count_if(is_modified & agrees) for agrees in agreements)).alias(
            "damaged_agreeing"
        ),
    )
    field_values = (
        df.unpivot([], list(MATCH_FIELDS), "trait", "value").dropna()
        for df in (pre_features, post_features)
    )
    pairs_per_value = col("pre_copies").cast("double") * col("post_copies")
    pairs_per_field = (
        count_copies(*field_values).groupBy("trait").agg(F.sum(pairs_per_value))
    )
    (stats,), agreeing_pairs = run_concurrently(
        pre_features.sparkSession, id_stats.collect, pairs_per_field.collect
    )

    non_match_pairs = stats.before * stats.after - stats.survivors
    return MatchModel(
        same={
            field: (count + 2 * _ASSUMED_MATCH_AGREEMENT_RATE) / (stats.damaged + 2)
            for field, count in zip(MATCH_FIELDS, stats.damaged_agreeing)
        },
        chance={
            field: (dict(agreeing_pairs).get(field, 0) - count + 1)
            / (non_match_pairs + 2)
            for field, count in zip(MATCH_FIELDS, stats.agreeing)
        },
        # Assume a 50% chance that an item was renumbered, spread evenly over all candidate ids.
        prior_odds=0.5
        / max(stats.before - stats.survivors, stats.after - stats.survivors, 1),
    )


def _find_best_candidate_groups(
    items: DataFrame, sets: list[tuple[str, ...]]
) -> DataFrame:
    """Return each item's best group shared with the other side, and whether it is one-to-one."""
    field_indices = lit(
        [[MATCH_FIELDS.index(field) for field in field_set] for field_set in sets]
    )
    values = transform("places", lambda index: array(*MATCH_FIELDS)[index])
    signatures = (
        items.select(
            "*",
            posexplode(field_indices.cast("array<array<int>>")).alias(
                "set_no", "places"
            ),
        )
        .filter(forall(values, lambda value: value.isNotNull()))
        .select("id", IS_POST, "set_no", xxhash64(values).alias("signature"))
    )
    groups = materialize(
        signatures.groupBy("set_no", "signature")
        .agg(*(F.count(when_side(side)).alias(side) for side in SIDES))
        .filter("pre > 0 AND post > 0")
        .select("set_no", "signature", (col("pre") + col("post") == 2).alias("is_pair"))
    )
    return (
        signatures.join(groups, ["set_no", "signature"])
        .groupBy("id", IS_POST)
        .agg(F.min(struct("set_no", "signature", "is_pair")).alias("best"))
        .select("id", IS_POST, "best.*")
    )


def _hash_match_fields(
    df: DataFrame, content_column: str, **fields: Column
) -> DataFrame:
    values = df.select(
        "id",
        row_hash(df)["high"].alias(content_column),
        *(v.alias(name) for name, v in fields.items()),
    )
    hashes = (when(col(name).cast("string") != "", xxhash64(name)) for name in fields)
    # Pick one whole row per id so that fields from conflicting duplicates are never mixed.
    deduplicated = values.groupBy("id").agg(
        F.min(struct(content_column, *hashes)).alias("version")
    )
    return deduplicated.select("id", "version.*").toDF(*values.columns)


def _normalize_text(column_name: str) -> Column:
    """Normalize text to ignore trimming, line endings, case and non-ASCII replaced by ``?``."""
    return lower(trim(regexp_replace(column_name, r"[?\P{Print}]+", "")))


def _lookup_by_set_no(values: list, element_type: str) -> Column:
    return get(lit(values).cast(f"array<{element_type}>"), col("set_no"))
