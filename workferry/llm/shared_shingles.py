"""Compute an upper bound on the number of shingles each document shares with other documents.

Each shingle is shuffled once, as the low 32 bits of its hash in a bucket chosen by the high bits.
Hash collisions and duplicate ids can only raise the bound, so it is safe for pruning candidates.
"""

from collections.abc import Callable
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from workferry.llm.arrays import run_starts, mix64
from workferry.llm.exchange import PACK_SCHEMA, Exchange, unpack_partition
from workferry.llm.tasks import Batches, chunk_batches, chunk_texts
from workferry.sources.scratch import materialize

ShingleFunction = Callable[[pa.Array], list[np.ndarray]]

# Bytes of input text per hash bucket, which limits the distinct shingles a task holds in memory.
_RANGE_BYTES = 16 << 20
_OWNERS_PER_KEY = 1 << 15
# Records are (owner, shingle, weight). This sentinel makes shingle 0 always count as shared.
_ALWAYS_SHARED = np.zeros((3, 1), np.int64)


def with_shared_shingle_counts(texts_df: DataFrame, sets: ShingleFunction) -> DataFrame:
    """Add ``shared`` to each ``doc_id, text`` row: an upper bound on its shingles in other rows."""
    keyed_df = texts_df.withColumn(
        "owner", coalesce(col("doc_id").cast("long"), lit(0))
    )
    num_rows, text_bytes = texts_df.agg(count("*"), F.sum(octet_length("text"))).first()
    shingle_exchange = Exchange((text_bytes or 0) // _RANGE_BYTES + 1)
    owner_exchange = Exchange(num_rows // _OWNERS_PER_KEY + 1)
    shingles_df = keyed_df.select("owner", "text").mapInArrow(
        partial(_emit_shingles, sets, shingle_exchange), PACK_SCHEMA
    )
    counts_df = shingle_exchange.deal(shingles_df).mapInArrow(
        partial(_count_shared_shingles, owner_exchange), PACK_SCHEMA
    )
    totals_df = materialize(
        owner_exchange.deal(counts_df).mapInArrow(
            _aggregate_shared_counts, "owner bigint, shared bigint"
        )
    )
    # Totals grow with the corpus, so don't broadcast; a shuffle hash join avoids sorting the texts.
    joined_df = keyed_df.join(totals_df.hint("shuffle_hash"), "owner", "left")
    return joined_df.drop("owner").fillna({"shared": 0})


def _emit_shingles(
    sets: ShingleFunction, shingle_exchange: Exchange, batches: Batches
) -> Batches:
    """For each chunk, emit one record per distinct shingle and each owner's local shared count."""
    for chunk in chunk_batches(batches):
        texts = chunk["text"]
        shingle_sets = [
            shingles
            for text_slice in chunk_texts(texts)
            for shingles in sets(texts[text_slice])
        ]
        owners = np.repeat(
            chunk["owner"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        if len(owners):
            shared_counts, deduped = _settle(
                np.stack([owners, np.concatenate(shingle_sets), np.ones_like(owners)])
            )
            keys = (
                np.concatenate([deduped[1] >> 32, shared_counts[0]])
                % shingle_exchange.keys
            )
            deduped[1] &= 0xFFFFFFFF
            yield shingle_exchange.pack(keys, np.hstack([deduped, shared_counts]))


def _count_shared_shingles(owner_exchange: Exchange, batches: Batches) -> Batches:
    for _, chunks in groupby(unpack_partition(batches), itemgetter(0)):
        deduped = _ALWAYS_SHARED
        for _, chunk in chunks:
            shared_counts, deduped = _settle(np.hstack([deduped, chunk]))
            if shared_counts.size:
                yield owner_exchange.pack(
                    (mix64(shared_counts[0]) % owner_exchange.keys).view(np.int64),
                    shared_counts,
                )


def _aggregate_shared_counts(batches: Batches) -> Batches:
    for _, chunks in groupby(unpack_partition(batches), itemgetter(0)):
        totals = _ALWAYS_SHARED[:, :0]
        for _, chunk in chunks:
            totals = _sum_per_document(np.hstack([totals, chunk]))
        yield pa.record_batch({"owner": totals[0], "shared": totals[2]})


def _settle(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum each owner's weight in duplicate shingles and deduplicate the records by shingle.

    Returns the sums as records with shingle 0, and one record per distinct shingle. The record kept
    for a duplicate shingle has weight 0, so it can match later records without being recounted.
    """
    order = np.argsort(records[1])
    group_starts = run_starts(records[1][order])
    group_sizes = np.diff(group_starts, append=len(order))
    is_shared, is_first = np.zeros((2, len(order)), bool)
    is_shared[order], is_first[order[group_starts]] = (
        np.repeat(group_sizes > 1, group_sizes),
        True,
    )

    shared_counts = _sum_per_document(records.compress(is_shared, axis=1))
    records[2][is_shared] = 0
    return shared_counts, records.compress(is_first, axis=1)


def _sum_per_document(records: np.ndarray) -> np.ndarray:
    owners, owner_indices = np.unique(records[0], return_inverse=True)
    weights = np.bincount(owner_indices, records[2]).astype(np.int64)
    return np.stack([owners, np.zeros_like(owners), weights])
