"""Partition-local path computation within blocks of neighbouring nodes.

A global pass advances by only one dependency. Most dependencies connect items that are stored
close together, so a task holding a bounded block of them can advance by thousands.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from workferry.sources.tables import create_local_df

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERM = ("node", "source", "weight", "distance")

# Target terms per partition. A partition is one block, and is split only if it is twice this size.
_PARTITION_TERMS = 1 << 19
_LONG = np.iinfo(np.int64)

Batches = Iterator[pa.RecordBatch]


def solve_blocks_locally(
    terms: DataFrame, longest: bool, count: int | None = None
) -> DataFrame:
    """Return the same terms, updated with the distances that can be derived within each block.

    If the term ``count`` is given, the partition count scales with it, so blocks keep their size
    and propagation range as the graph shrinks.
    """
    # A block's first and last node may have terms in other blocks. Two sentinel nodes take those
    # boundary positions at either end of the graph.
    sentinels = create_local_df(
        terms.sparkSession, [(_LONG.min,), (_LONG.max,)], "node long"
    )
    padded = terms.select(*TERM).unionByName(sentinels, allowMissingColumns=True)
    partition_args = [] if count is None else [count // _PARTITION_TERMS + 1]
    ordered = padded.repartitionByRange(
        *partition_args, "node", "source"
    ).sortWithinPartitions("node")
    solved = ordered.mapInArrow(partial(_settle, longest), padded.schema)
    return solved.filter(~solved["node"].isin(_LONG.min, _LONG.max))


def _settle(longest: bool, batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * _PARTITION_TERMS:
            yield _Block(pa.concat_batches(buffer), longest).settled()
            buffer = []
    if buffer:
        yield _Block(pa.concat_batches(buffer), longest).settled()


class _Block:
    """Terms as NumPy arrays, with each node's best distance and an index of its dependent terms."""

    def __init__(self, terms: pa.RecordBatch, longest: bool):
        self.terms, self.longest = terms, longest
        values = {name: np.array(terms[name].fill_null(0)) for name in TERM}
        valid = {name: np.array(terms[name].is_valid()) for name in TERM}
        self.sources, self.weights, self.distances = (values[name] for name in TERM[1:])
        self.waits = valid["source"]
        self.is_known = valid["distance"]

        nodes, self.owners = np.unique(values["node"], return_inverse=True)
        self.better = np.maximum if longest else np.minimum
        self.best = np.full(len(nodes), 0 if longest else _LONG.max)
        self.distances[~self.is_known] = self.best[0]
        self.better.at(self.best, self.owners, self.distances)

        pending = np.flatnonzero(self.waits & valid["weight"])
        self.by_source = pending[np.argsort(self.sources[pending])]
        self.firsts = np.searchsorted(self.sources[self.by_source], nodes)
        self.stops = np.searchsorted(self.sources[self.by_source], nodes, "right")

    def settled(self) -> pa.RecordBatch:
        if self.longest:
            self._finish_in_order()
        else:
            self._relax()
        sources = pa.array(self.sources, mask=~self.waits)
        distances = pa.array(self.distances, mask=~self.is_known)
        return pa.record_batch(
            [self.terms["node"], sources, self.terms["weight"], distances], TERM
        )

    def _finish_in_order(self) -> None:
        """Resolve nodes in topological order (Kahn's algorithm), one frontier at a time."""
        in_degree = np.bincount(self.owners[self.waits], minlength=len(self.best))
        in_degree[[0, -1]] += 1
        frontier = np.flatnonzero(in_degree == 0)
        while len(frontier):
            term_indices = self._waiting_for(frontier)
            self._extend(frontier, term_indices)
            self.waits[term_indices] = False
            np.subtract.at(in_degree, self.owners[term_indices], 1)
            successors = np.unique(self.owners[term_indices])
            frontier = successors[in_degree[successors] == 0]

    def _relax(self) -> None:
        """Run Bellman-Ford relaxation from the nodes whose distance has just improved."""
        frontier = np.unique(self.owners[self.is_known])
        while len(frontier):
            term_indices = self._waiting_for(frontier)
            successors = np.unique(self.owners[term_indices])
            previous_best = self.best[successors]
            self._extend(frontier, term_indices)
            frontier = successors[self.best[successors] < previous_best]

    def _waiting_for(self, nodes: np.ndarray) -> np.ndarray:
        counts = self.stops[nodes] - self.firsts[nodes]
        positions = np.repeat(
            self.stops[nodes] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        return self.by_source[positions]

    def _extend(self, nodes: np.ndarray, term_indices: np.ndarray) -> None:
        """Propagate distances from ``nodes`` to their dependent terms, skipping any overflows."""
        source_dists = np.repeat(
            self.best[nodes], self.stops[nodes] - self.firsts[nodes]
        )
        new_dists = source_dists + self.weights[term_indices]
        term_indices = term_indices[new_dists >= source_dists]
        new_dists = new_dists[new_dists >= source_dists]
        self.distances[term_indices] = self.better(
            self.distances[term_indices], new_dists
        )
        self.is_known[term_indices] = True
        self.better.at(self.best, self.owners[term_indices], new_dists)
