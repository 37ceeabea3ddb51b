"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefilter: a document with too many shingles that occur nowhere else cannot match. Counting
   shingles in a subrange of the hash space rules out most documents, and only the remaining
   *candidates* are indexed.
2. Deduplication: candidates with identical shingle sets collapse into one *node*, so exact
   duplicates add no further cost.
3. Blocking: matching sets share one of their rarest shingles. All sets with such a shingle go to
   one *block*, chosen so that a set is replicated to very few blocks rather than once per shingle.
4. Search: each block is split into slices, and each pair of slices is a *tile* of bounded size.
   Within a tile, DivideSkip answers each set's T-occurrence query against an inverted index.
5. Clustering: a tile emits one row per linked node instead of one per pair, and connected
   components merges the results across tiles.

A *link* is a pair that meets the similarity threshold. No step introduces false negatives.
Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from workferry.llm.arrays import (
    to_list_array,
    to_struct_array,
    find_in_sorted,
    lengths_to_row_indices,
    run_starts,
)
from workferry.llm.divide_skip import meets_overlap_threshold
from workferry.llm.shared_shingles import with_shared_shingle_counts
from workferry.llm.tasks import Batches, split_batches_by_key, make_text_udf
from workferry.llm.words import WordSpans
from workferry.operators.components import connected_components
from workferry.operators.graphs import Graph
from workferry.sources.scratch import StagedTable, materialize, stage

# Fraction of the hash space counted in step 1, as a multiple of the fraction of a set's shingles
# that a match may be missing.
_PREFILTER_MARGIN = 1.5
# Minimum load that a set adds to a slice. This also bounds the number of pairs per tile.
_MIN_LOAD = 1024
_TILE_KEYS = "block", "low", "high"
_SHINGLE_SET_SCHEMA = "size bigint, fingerprint binary, shingles array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and threshold settings for the Jaccard join.

    A shingle is ``shingle_words`` consecutive words. Two sets are linked if their intersection is
    at least ``min_percent`` percent of their union. ``slice_shingles`` controls the work per tile
    and does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    slice_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.slice_shingles < 1
        ):
            raise ValueError(
                f"sizes must be positive and the percentage from 1 to 100: {self}"
            )

    def least_overlap(self, size_col: str) -> Column:
        """Return the minimum number of shingles that a set must share with any match."""
        return expr(f"({self.min_percent} * {size_col} + 99) DIV 100")

    def overlap_needed(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the number of shingles that two sets of these sizes must share to be linked."""
        return -(-self.min_percent * (sizes + other_sizes) // (100 + self.min_percent))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        shingles, counts = WordSpans.of(texts).shingles(self.shingle_words)
        sorted_shingles = map(
            np.sort, np.split(shingles.view(np.int64), np.cumsum(counts[:-1]))
        )
        return [hashes[run_starts(hashes)] for hashes in sorted_shingles]


def find_jaccard_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` and optionally ``n_links`` for each row.

    The full text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than one
    shingle yields a single shingle. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and ``n_links`` is the number of other rows directly linked to this one.

    With ``count_links``, all distinct texts in a near-duplicate cluster are compared pairwise,
    distributed over many tasks. Without it, pairs already known to be connected are skipped.

    Null or blank texts have no shingles and no links. The similarity threshold is inclusive. Each
    row is a separate document, even if its id is duplicated or null; ``component_id`` is null only
    if every id in the component is null. Other columns are ignored, and empty input gives empty
    output.
    """
    components = _assign_components(documents, similarity, count_links)
    return components.select(
        "row.doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`find_jaccard_components`.

    Rows are returned unchanged. Rows with the same id and text are deduplicated to one.
    """
    components = _assign_components(documents, similarity, count_links=False)
    canonical_keys = materialize(
        components.filter("row = keeper").select("row").distinct()
    )
    # Cast the key to its stored type so that the window and the join share one shuffle.
    row_key = _row_key().cast(canonical_keys.schema["row"].dataType).alias("row")
    keyed_docs = documents.select(row_key, struct("*").alias("document"))
    # Spark also applies this limit before the shuffle, so duplicate rows do not create a hot key.
    row_number = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    deduplicated = keyed_docs.withColumn("repeat", row_number).filter("repeat = 1")
    return deduplicated.join(canonical_keys, "row").select("document.*")


def _assign_components(
    documents: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    rows, sets = _prefilter_candidates(documents.select("doc_id", "text"), similarity)
    block_members = stage(_assign_blocks(sets.rows, similarity))
    search = partial(_search_blocks, sets=sets.rows, similarity=similarity)
    if count_links:
        links = search(block_members.rows.withColumn("is_passive", lit(False)))
    else:
        links = _find_spanning_links(block_members.rows, search, similarity)
    block_members.discard()

    nodes = sets.rows.select("node", "fingerprint", "row", "copies")
    node_components = materialize(nodes.join(_compute_components(links, nodes), "node"))
    sets.discard()
    canonical_keys = materialize(
        node_components.groupBy("component").agg(F.min("row").alias("keeper"))
    )
    assignments = node_components.join(canonical_keys, "component").select(
        "fingerprint", "keeper", expr("links + copies - 1").alias("n_links")
    )
    singletons = rows.filter("fingerprint IS NULL").withColumns(
        {"keeper": col("row"), "n_links": lit(0)}
    )
    return (
        rows.join(assignments, "fingerprint")
        .unionByName(singletons)
        .withColumns({"n_shingles": col("size"), "component_id": col("keeper.doc_id")})
    )


def _row_key() -> Column:
    """Build the key that identifies and sorts rows: by id with nulls last, then by text hash."""
    id_is_null = isnull("doc_id").alias("lacks_id")
    return struct(id_is_null, "doc_id", xxhash64("text").alias("text_hash")).alias(
        "row"
    )


def _prefilter_candidates(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, StagedTable]:
    """Select candidates and deduplicate them by shingle set (steps 1 and 2).

    Returns every ``row`` with its ``size`` and ``fingerprint`` (null for non-candidates), along
    with the staged table of nodes.
    """
    sample_fraction = min(
        1.0, _PREFILTER_MARGIN * max(1, 100 - similarity.min_percent) / 100
    )
    max_sampled_hash = int(sample_fraction * 2**64) - 2**63 - 1

    def sample_shingles(hashes: np.ndarray) -> np.ndarray:
        return hashes[: hashes.searchsorted(max_sampled_hash, "right")]

    def prefilter_batch(batch: pa.Array, shared_counts: pa.Array) -> pa.Array:
        sets = similarity.sets(batch)
        sizes = np.array([len(hashes) for hashes in sets])
        unshared_counts = [
            len(sample_shingles(hashes)) for hashes in sets
        ] - shared_counts.to_numpy()
        is_candidate = (sizes > 0) & (
            100 * (sizes - unshared_counts) >= similarity.min_percent * sizes
        )
        candidate_sets = [
            hashes[:size] for hashes, size in zip(sets, sizes * is_candidate)
        ]
        fingerprints = [xxhash.xxh3_128_digest(hashes) for hashes in candidate_sets]
        return to_struct_array(
            size=sizes,
            fingerprint=pa.array(fingerprints, pa.binary(), mask=~is_candidate),
            shingles=to_list_array(
                np.concatenate(candidate_sets), sizes * is_candidate
            ),
        )

    with_counts = with_shared_shingle_counts(
        documents, lambda batch: [*map(sample_shingles, similarity.sets(batch))]
    )
    shingle_set_col = make_text_udf(prefilter_batch, _SHINGLE_SET_SCHEMA)(
        "text", "shared"
    ).alias("found")
    prefiltered = stage(
        with_counts.select(_row_key(), shingle_set_col).select("row", "found.*")
    )
    rows = materialize(prefiltered.rows.drop("shingles"))
    nodes = stage(
        prefiltered.rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "size")
        .agg(
            F.min("row").alias("row"),
            count("*").alias("copies"),
            any_value("shingles").alias("shingles"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    prefiltered.discard()
    return rows, nodes


def _assign_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign nodes to blocks using prefix filtering (step 3).

    Returns ``block, node, size`` and the ``earlier`` blocks that also contain the node.

    With shingles ranked from most to least frequent, the rarest shingle that two linked sets share
    has a rank of at least their overlap in both sets. Such a shingle's *head* is its smallest node,
    and its block is the smallest head among that node's shingles. This places a cluster of near
    duplicates in a single block.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = stage(postings.groupBy("shingle").count().filter("count > 1"))
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    prefix_postings = stage(
        postings.join(shared_shingles.rows, "shingle")
        .withColumn("place", frequency_rank)
        .filter(col("place") >= similarity.least_overlap("size"))
        .select(*postings.columns)
    )
    shingle_stats = prefix_postings.rows.groupBy("shingle").agg(
        F.min("node").alias("head"), count("*").alias("n")
    )
    shingle_heads = stage(shingle_stats.filter("n > 1").drop("n"))
    node_heads = stage(
        prefix_postings.rows.join(shingle_heads.rows, "shingle")
        .drop("shingle")
        .distinct()
    )
    head_blocks = stage(
        node_heads.rows.groupBy("node").agg(F.min("head")).toDF("head", "block")
    )
    node_blocks = materialize(
        node_heads.rows.join(head_blocks.rows, "head")
        .groupBy("node", "size")
        .agg(sort_array(collect_set("block")).alias("blocks"))
    )
    for table in (
        shared_shingles,
        prefix_postings,
        shingle_heads,
        node_heads,
        head_blocks,
    ):
        table.discard()
    return node_blocks.select(
        "*", posexplode("blocks").alias("before", "block")
    ).select("block", "node", "size", F.slice("blocks", 1, "before").alias("earlier"))


def _num_slices(similarity: SimilarityConfig, condition: Column) -> Column:
    """Return the number of slices needed for the block members that satisfy ``condition``."""
    load = when(condition, greatest("size", lit(_MIN_LOAD))).otherwise(0)
    return least(ceil(F.sum(load) / similarity.slice_shingles), count_if(condition))


def _find_spanning_links(
    block_members: DataFrame, search: partial, similarity: SimilarityConfig
) -> DataFrame:
    """Find enough links to span every component, in time linear in a near-duplicate cluster's size.

    The first pass compares each block with one of its own slices. Nodes that end up in the block's
    largest component need not be compared with each other again. The second pass compares the
    remaining nodes with the whole block.
    """
    slice_counts = stage(
        block_members.groupBy("block").agg(
            _num_slices(similarity, lit(True)).alias("slices")
        ),
        most=F.max("slices"),
    )
    with_slice_counts = block_members.join(slice_counts.rows, "block")
    links = search(
        with_slice_counts.withColumn(
            "is_passive", xxhash64("block", "node") % col("slices") != 0
        )
    )
    if (slice_counts.metrics["most"] or 0) <= 1:
        return links
    large_blocks = materialize(
        with_slice_counts.filter("slices > 1").join(
            _compute_components(links, block_members), "node"
        )
    )
    component_sizes = large_blocks.groupBy("block", "component").count()
    largest_components = materialize(
        component_sizes.groupBy("block").agg(max_by("component", "count").alias("main"))
    )
    second_pass = large_blocks.join(largest_components, "block").withColumn(
        "is_passive", expr("component = main")
    )
    return links.unionByName(search(second_pass))


def _search_blocks(
    block_members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the members of each block, skipping pairs in which both are passive (step 4).

    Returns one row per tile and linked ``node``, with the number of rows it is linked to
    (``links``) and a ``root`` node in the same component.
    """
    is_passive = col("is_passive")
    block_members = materialize(
        block_members.select("block", "node", "size", "earlier", "is_passive")
    )
    slice_counts = block_members.groupBy("block").agg(
        _num_slices(similarity, ~is_passive).alias("active"),
        _num_slices(similarity, is_passive).alias("passive"),
    )
    node_hash = xxhash64("node")
    passive_slice = when(is_passive, col("active") + pmod(node_hash, "passive"))
    num_partner_slices = col("active") + when(is_passive, 0).otherwise(col("passive"))
    sliced_members = block_members.join(
        materialize(slice_counts.filter("active > 0")), "block"
    ).withColumns(
        {
            "slice": passive_slice.otherwise(pmod(node_hash, "active")),
            "partners": num_partner_slices,
        }
    )
    tiles = (
        sliced_members.join(sets.drop("size"), "node")
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .select(*_TILE_KEYS, "slice", "node", "copies", "earlier", "shingles")
    )
    # Partition each block's tiles round-robin; hashing would give some tasks several full tiles.
    tile_index = F.hash("block") + expr("high * (high + 1) DIV 2 + low")
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tiles.repartitionById(
        num_partitions, (tile_index % num_partitions).cast("int")
    ).sortWithinPartitions(*_TILE_KEYS)
    output_schema = "node bigint, root bigint, links bigint"
    return materialize(
        partitioned.mapInArrow(partial(_search_tiles, similarity), output_schema)
    )


def _compute_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with its ``component`` and total ``links`` (step 5)."""
    link_counts = nodes.select("node", lit(0).alias("links")).unionByName(
        links.drop("root")
    )
    vertices = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    edges = links.filter("node != root").selectExpr("node AS src", "root AS dst")
    return connected_components(Graph(vertices, edges))


def _search_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for (_, low, high), chunks in groupby(
        split_batches_by_key(batches, *_TILE_KEYS), itemgetter(0)
    ):
        tile = pa.concat_batches([chunk for _, chunk in chunks])
        roots, link_counts = _search_tile(tile, low, high, similarity)
        if link_counts.any():
            nodes = tile["node"].to_numpy()
            has_links = link_counts > 0
            yield pa.record_batch(
                {
                    "node": nodes[has_links],
                    "root": nodes[roots[has_links]],
                    "links": link_counts[has_links],
                }
            )


def _search_tile(
    tile: pa.RecordBatch, low: int, high: int, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Index slice ``low`` and query it with each set in slice ``high``.

    Pairs that share an earlier block are handled there, so each pair is compared only once.
    """
    slices = tile["slice"].to_numpy()
    copies = tile["copies"].to_numpy()
    sets, earlier_blocks = (
        _to_numpy_arrays(tile[name]) for name in ("shingles", "earlier")
    )
    indexed = np.flatnonzero(slices == low)
    queries = np.flatnonzero(slices == high)
    link_counts = np.zeros(len(tile), np.int64)
    pair_mask = (indexed < queries[:, None]) | (low != high)
    if not pair_mask.any():
        return np.arange(len(tile)), link_counts
    flat_blocks = np.concatenate([earlier_blocks[member] for member in indexed])
    member_indices = lengths_to_row_indices(
        [len(earlier_blocks[member]) for member in indexed]
    )
    for row, query in enumerate(queries.tolist()):
        if len(earlier_blocks[query]):
            pair_mask[
                row,
                member_indices[find_in_sorted(earlier_blocks[query], flat_blocks) >= 0],
            ] = False

    sizes = np.array([len(hashes) for hashes in sets])
    min_overlap = similarity.overlap_needed(sizes[queries, None], sizes[indexed])
    is_linked = meets_overlap_threshold(sets, queries, indexed, min_overlap, pair_mask)
    link_counts[queries] += is_linked @ copies[indexed]
    link_counts[indexed] += copies[queries] @ is_linked
    return _find_component_roots(len(tile), queries, indexed, is_linked), link_counts


def _find_component_roots(
    num_nodes: int, rows: np.ndarray, columns: np.ndarray, is_linked: np.ndarray
) -> np.ndarray:
    """Return, for each tile member, the smallest index in its component within the tile."""
    roots = np.arange(num_nodes, dtype=np.int32)
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        for nodes, neighbours, adjacency in (
            (rows, columns, is_linked),
            (columns, rows, is_linked.T),
        ):
            roots[nodes] = np.minimum(
                roots[nodes],
                np.where(adjacency, roots[neighbours], num_nodes).min(axis=1),
            )
        roots = roots[roots]
    return roots


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    offsets = list_array.offsets.to_pylist()
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]
