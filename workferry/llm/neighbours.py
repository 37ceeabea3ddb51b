"""Approximate nearest neighbour search by inner product, using cross-polytope LSH.

Vectors are scaled by the maximum norm and given an extra coordinate that makes them unit length;
queries use 0 for that coordinate. Maximising the inner product then means minimising the angle.

Adjacent buckets of a hash table form a *cell*. Vectors are shuffled to their cell in each table,
and queries to the cells they probe. Within a cell, the vectors in the probed buckets are ranked
exactly. Cells with too many vectors or queries are salted on both sides, so skewed buckets lose no
results. Duplicate vectors are capped at the number that could appear in the top k.

The number of probes is calibrated by running a brute-force search on a sample of the queries and
choosing the smallest number that reaches the target recall on that sample.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from workferry.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    to_struct_array,
    matrix_to_list_array,
    run_starts,
    slice_by_size,
)
from workferry.llm.cross_polytope import CrossPolytopeLSH
from workferry.llm.tasks import Batches, broadcast_model
from workferry.operators.relations import union_all
from workferry.sources.scratch import materialize, stage

log = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PROBED_CELLS_TYPE = "array<struct<cell: bigint, buckets: array<bigint>>>"
# Size limit for temporary matrices, in elements.
_MAX_MATRIX_ELEMENTS = 1 << 19
_PROBE_GROWTH = 4


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of ``size`` vectors. ``entries`` has columns ``vec_id, vector, buckets``."""

    entries: DataFrame
    tables: CrossPolytopeLSH
    dimensions: int
    size: int


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the calibrated ``probes`` per table and the sample's ``recall``."""

    neighbours: DataFrame
    probes: int
    recall: float


def build_index(
    embeddings_df: DataFrame,
    num_tables: int = 8,
    rows_per_bucket: int = 32,
    seed: int = 0,
) -> VectorIndex:
    """Hash each ``vec_id, embedding`` row into every table, with about ``rows_per_bucket`` per bucket.

    Rows are dropped if the id or vector is null, or if the vector is empty, all zeros, or contains
    a null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored.
    """
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    staged_vectors = stage(
        _clean_embeddings(embeddings_df),
        size=F.count("*"),
        dimensions=F.max(F.size("vector")),
        squares=F.max(squared_norm),
    )
    size = staged_vectors.metrics["size"]
    dimensions = staged_vectors.metrics["dimensions"] or 1
    max_norm = np.sqrt(staged_vectors.metrics["squares"] or 1.0)
    hash_bits = max(1, (size // rows_per_bucket).bit_length())
    lsh = CrossPolytopeLSH.draw(dimensions + 1, num_tables, hash_bits, seed)

    def assign_buckets(batches: Batches) -> Batches:
        for batch in _split_batches(batches, dimensions):
            scaled = list_array_to_matrix(batch["vector"], dimensions) / max_norm
            extra_coordinate = np.sqrt((1 - np.vecdot(scaled, scaled)).clip(min=0))
            buckets = lsh.buckets(np.column_stack([scaled, extra_coordinate]))
            yield batch.append_column("buckets", matrix_to_list_array(buckets))

    vectors_df = _resize_vectors(staged_vectors.rows, dimensions)
    entries_df = materialize(
        vectors_df.mapInArrow(
            assign_buckets, f"{vectors_df.schema.toDDL()}, buckets array<bigint>"
        )
    )
    staged_vectors.discard()
    return VectorIndex(entries_df, lsh, dimensions, size)


def search_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.95,
    sample_queries: int = 256,
    cell_numbers: int = 1 << 22,
) -> SearchResult:
    """Find ``count`` approximate nearest neighbours per query, as ``query_id, rank, vec_id, score``.

    Queries are ``vec_id, embedding`` rows, cleaned as in :func:`build_index`. ``score`` is the exact
    inner product in double precision. Ties are broken by the smaller id, and a query never matches
    its own id. Queries with too few candidates are retried with more probes, so a query has fewer
    than ``count`` neighbours only if the index is exhausted. An empty index or query set returns
    no rows.

    The number of probes is calibrated to reach ``recall`` on at most ``sample_queries`` queries.
    Each task holds about ``cell_numbers`` elements per side; this setting does not affect results.
    """
    index = replace(
        index, entries=materialize(_limit_duplicate_vectors(index.entries, count))
    )
    pending_df = materialize(
        _resize_vectors(_clean_embeddings(queries), index.dimensions)
    )
    sample = pending_df.orderBy(xxhash64("vec_id")).limit(sample_queries).toArrow()
    calibrated_probes, sample_recall = _calibrate_probes(index, sample, count, recall)
    log.info(
        "%d of %d buckets a table give a recall of %.3f",
        calibrated_probes,
        index.tables.size,
        sample_recall,
    )

    result_dfs, num_probes = [], calibrated_probes
    while True:
        matches_df = materialize(
            _top_k_per_query(
                _probe_cells(index, pending_df, num_probes, count, cell_numbers), count
            )
        )
        if num_probes == index.tables.size:
            return SearchResult(
                union_all([*result_dfs, matches_df]), calibrated_probes, sample_recall
            )
        complete_ids_df = matches_df.filter(col("rank") == count).select(
            col("query_id").alias("vec_id")
        )
        staged_incomplete = stage(
            pending_df.join(complete_ids_df, "vec_id", "left_anti"),
            queries=F.count("*"),
        )
        if not staged_incomplete.metrics["queries"]:
            return SearchResult(
                union_all([*result_dfs, matches_df]), calibrated_probes, sample_recall
            )
        incomplete_ids_df = staged_incomplete.rows.select(
            col("vec_id").alias("query_id")
        )
        result_dfs.append(matches_df.join(incomplete_ids_df, "query_id", "left_anti"))
        pending_df = staged_incomplete.rows
        num_probes = min(index.tables.size, num_probes * _PROBE_GROWTH)


class _TopKAccumulator:
    """Track the top ``count`` candidates per query across all pairs passed to :meth:`compare`."""

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, dimensions: int, count: int
    ):
        self.query_ids = queries["vec_id"].to_numpy()
        self.member_ids = candidates["vec_id"].to_numpy()
        self.queries = list_array_to_matrix(queries["vector"], dimensions).astype(
            np.float64
        )
        self.members = list_array_to_matrix(candidates["vector"], dimensions).astype(
            np.float64
        )
        self.count = count
        # Bound the rounding difference between a matrix product and the sum that defines a score.
        score_bound = np.abs(self.members).max(initial=0) * np.abs(self.queries).sum(
            axis=1
        )
        self.slack = 4 * dimensions * np.finfo(np.float64).eps * score_bound
        self.floors = np.full(len(self.queries), -np.inf)
        self.pairs = np.empty((2, 0), np.int64)
        self.scores = np.empty(0)
        self.waiting, self.room = [], count * len(self.queries)

    def compare(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Compare all pairs of ``queries`` and ``candidates``, both given as row indices."""
        vectors = self.members[candidates].T
        for block in np.array_split(
            queries, 1 + len(queries) * len(candidates) // _MAX_MATRIX_ELEMENTS
        ):
            products = self.queries[block] @ vectors
            thresholds = self.floors[block]
            if len(candidates) > 4 * self.count:
                kth = -self.count - 1
                thresholds = np.maximum(
                    thresholds, np.partition(products, kth, axis=1)[:, kth]
                )
            rows, columns = np.nonzero(
                products >= (thresholds - self.slack[block])[:, None]
            )
            self.waiting.append(np.stack([block[rows], candidates[columns]]))
            self.room -= len(rows)
            if self.room < 0:
                self._settle()

    def matches(self) -> pa.Table:
        self._settle()
        query_indices, candidate_indices = self.pairs
        ids = {
            "query_id": self.query_ids[query_indices],
            "vec_id": self.member_ids[candidate_indices],
        }
        return pa.table(ids | {"score": self.scores})

    def _settle(self) -> None:
        """Score the buffered pairs exactly, keep the top k and update each query's threshold."""
        new_pairs = np.concatenate([self.pairs[:, :0], *self.waiting], axis=1)
        new_pairs = new_pairs[
            :, self.query_ids[new_pairs[0]] != self.member_ids[new_pairs[1]]
        ]
        chunks = np.array_split(
            new_pairs,
            1 + new_pairs[0].size * self.queries.shape[1] // _MAX_MATRIX_ELEMENTS,
            axis=1,
        )
        products = (self.queries[left] * self.members[right] for left, right in chunks)
        exact_scores = [np.cumsum(terms, axis=1)[:, -1].copy() for terms in products]
        pairs = np.hstack([self.pairs, new_pairs])
        scores = np.concatenate([self.scores, *exact_scores])
        sort_order = np.lexsort((self.member_ids[pairs[1]], -scores, pairs[0]))
        query_indices = pairs[0][sort_order]
        ranks = (
            np.arange(len(sort_order))
            - np.searchsorted(query_indices, query_indices)
            + 1
        )
        self.floors[query_indices[ranks == self.count]] = scores[
            sort_order[ranks == self.count]
        ]
        top_k = sort_order[ranks <= self.count]
        self.pairs, self.scores = pairs[:, top_k], scores[top_k]
        self.waiting, self.room = [], self.count * len(self.queries)


def _clean_embeddings(embeddings_df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    keyed_df = embeddings_df.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    valid_df = keyed_df.filter(
        forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def _limit_duplicate_vectors(entries_df: DataFrame, count: int) -> DataFrame:
    """Keep the ``count + 1`` smallest ids for each distinct vector.

    Identical vectors tie, so only the first ``count`` ids other than the query's own can be returned.
    """
    # Spark also applies this limit before the shuffle, so heavily duplicated vectors cause no skew.
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        entries_df.withColumn("copy", row_number)
        .filter(col("copy") <= count + 1)
        .drop("copy")
    )


def _resize_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Truncate or zero-pad vectors to ``dimensions``, preserving inner products with the index."""
    zero = lit(0).cast(df.schema["vector"].dataType.elementType)
    resized = F.slice(concat("vector", array_repeat(zero, dimensions)), 1, dimensions)
    vector = when(F.size("vector") == dimensions, col("vector")).otherwise(resized)
    return df.withColumn("vector", vector)


def _split_batches(batches: Batches, elements_per_row: int) -> Batches:
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slice_by_size(
                np.full(len(batch), elements_per_row), _MAX_MATRIX_ELEMENTS
            )
        )


def _to_unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = list_array_to_matrix(vectors, dimensions).astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms, norms, 1)


def _top_k_per_query(matches_df: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = matches_df.distinct().select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= count)


def _calibrate_probes(
    index: VectorIndex, sample: pa.Table, count: int, recall: float
) -> tuple[int, float]:
    """Return the fewest probes that reach ``recall`` on the sample, and the recall achieved."""
    sample = sample.sort_by("vec_id")
    broadcast_sample = broadcast_model(sample)
    dimensions = index.dimensions

    def brute_force_search(batches: Batches) -> Batches:
        for batch in batches:
            accumulator = _TopKAccumulator(
                broadcast_sample.value, pa.table(batch), dimensions, count
            )
            accumulator.compare(
                np.arange(len(broadcast_sample.value)), np.arange(len(batch))
            )
            yield from accumulator.matches().to_batches()

    nearest_df = _top_k_per_query(
        index.entries.drop("buckets").mapInArrow(brute_force_search, _MATCHES_SCHEMA),
        count,
    )
    nearest_entries_df = index.entries.join(broadcast(nearest_df), "vec_id")
    ground_truth = nearest_entries_df.select("query_id", "buckets").toArrow()
    if not len(ground_truth):
        return index.tables.size, 1.0
    neighbour_buckets = list_array_to_matrix(
        ground_truth["buckets"], index.tables.count
    )
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    unit_vectors = _to_unit_vectors(sample["vector"], dimensions)

    # For each true neighbour, find the first probe that hits its bucket in any table.
    required_probes = np.full(len(ground_truth), np.inf)
    max_probes = 16
    while np.isfinite(required_probes).mean() < min(recall, 1.0):
        max_probes = min(max_probes * _PROBE_GROWTH, index.tables.size)
        for chunk in slice_by_size(
            np.full(len(unit_vectors), max_probes * index.tables.count),
            _MAX_MATRIX_ELEMENTS,
        ):
            for query_index, probed_buckets in enumerate(
                index.tables.probes(unit_vectors[chunk], max_probes), chunk.start
            ):
                hits = (
                    neighbour_buckets[query_indices == query_index][:, :, None]
                    == probed_buckets
                ).any(axis=1)
                first_hit = hits.argmax(axis=1) + 1
                required_probes[query_indices == query_index] = np.where(
                    hits.any(axis=1), first_hit, np.inf
                )
    num_probes = int(
        np.quantile(required_probes, min(recall, 1.0), method="inverted_cdf")
    )
    return num_probes, float(np.mean(required_probes <= num_probes))


def _probe_cells(
    index: VectorIndex,
    queries: DataFrame,
    num_probes: int,
    count: int,
    cell_numbers: int,
) -> DataFrame:
    """Return each query's top matches in every cell it probes."""
    lsh, dimensions = index.tables, index.dimensions
    rows_per_cell = max(1, cell_numbers // dimensions)
    cell_bits = max(
        0, lsh.size.bit_length() - 1 - (index.size // rows_per_cell).bit_length()
    )

    def assign_probed_cells(batches: Batches) -> Batches:
        for batch in _split_batches(batches, dimensions + num_probes * lsh.count):
            probed_buckets = lsh.probes(
                _to_unit_vectors(batch["vector"], dimensions), num_probes
            )
            buckets = np.sort(probed_buckets.reshape(len(batch), -1)).ravel()
            query_indices = np.arange(len(buckets)) // probed_buckets[0].size
            cell_starts = run_starts(query_indices, buckets >> cell_bits)
            bucket_lists = to_list_array(
                buckets, np.diff(cell_starts, append=len(buckets))
            )
            probed_cells = to_struct_array(
                cell=buckets[cell_starts] >> cell_bits, buckets=bucket_lists
            )
            yield batch.append_column(
                "visits",
                to_list_array(probed_cells, np.bincount(query_indices[cell_starts])),
            )

    probes_schema = f"{queries.schema.toDDL()}, visits {_PROBED_CELLS_TYPE}"
    probes_df = materialize(queries.mapInArrow(assign_probed_cells, probes_schema))
    probes_df = probes_df.select("vec_id", "vector", inline("visits"))
    candidates_df = index.entries.select(
        "vec_id", "vector", explode("buckets").alias("bucket")
    )
    candidates_df = candidates_df.withColumn("cell", shiftright("bucket", cell_bits))

    candidate_salt_count = ceil(F.count("*") / rows_per_cell).alias("member_parts")
    query_elements = F.sum(F.size("buckets") + dimensions)
    query_salt_counts_df = probes_df.groupBy("cell").agg(
        ceil(query_elements / cell_numbers).alias("visitor_parts")
    )
    salt_counts_df = materialize(
        candidates_df.groupBy("cell")
        .agg(candidate_salt_count)
        .join(query_salt_counts_df, "cell")
    )

    def group_by_salted_cell(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> GroupedData:
        """Hash each row to one salt on its own side and replicate it across the other side's salts."""
        salt = pmod(xxhash64("vec_id"), f"{salt_column}s").alias(salt_column)
        other_salt = explode(sequence(lit(0), col(f"{other_salt_column}s") - 1)).alias(
            other_salt_column
        )
        salted_df = df.join(salt_counts_df, "cell").select(
            *df.columns, salt, other_salt
        )
        return salted_df.groupBy("cell", "member_part", "visitor_part")

    query_groups = group_by_salted_cell(probes_df, "visitor_part", "member_part")
    candidate_groups = group_by_salted_cell(
        candidates_df, "member_part", "visitor_part"
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(
        _make_cell_search_fn(dimensions, count), _MATCHES_SCHEMA
    )


def _make_cell_search_fn(
    dimensions: int, count: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        accumulator = _TopKAccumulator(queries, candidates, dimensions, count)
        bucket_lists = queries["buckets"].combine_chunks()
        probed_buckets = bucket_lists.flatten().to_numpy()
        candidate_buckets = candidates["bucket"].to_numpy()
        probe_order = np.argsort(probed_buckets)
        candidate_order = np.argsort(candidate_buckets)
        query_indices = bucket_lists.value_parent_indices().to_numpy()[probe_order]
        probed_buckets = probed_buckets[probe_order]
        candidate_buckets = candidate_buckets[candidate_order]
        for bucket in np.intersect1d(probed_buckets, candidate_buckets):
            bounds = bucket, bucket + 1
            accumulator.compare(
                query_indices[slice(*probed_buckets.searchsorted(bounds))],
                candidate_order[slice(*candidate_buckets.searchsorted(bounds))],
            )
        return accumulator.matches()

    return search_cell
