"""Shuffle small integer records in compressed packs.

A job that shuffles one record per token would spend most of its time and disk space on Spark's row
format. Instead, each task serializes its records for a key into a single binary row (a pack), and
Spark shuffles those rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from workferry.llm.arrays import run_starts
from workferry.llm.tasks import Batches

PACK_SCHEMA = "key bigint, records bigint, data binary"

# Target number of records to unpack per chunk.
_GROUP_RECORDS = 1 << 19
_FIELD_BYTES = 8


@dataclass(frozen=True)
class Exchange:
    """Shuffles records by a key in ``[0, keys)``. Records are the columns of an int64 matrix.

    With very many keys, a task's packs would be tiny. Each task therefore writes to at most
    ``fan_out`` key ranges, which later shuffles subdivide, like the passes of a radix sort.
    """

    keys: int
    fan_out: int = 2048

    def pack(self, keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Encode records as :data:`PACK_SCHEMA` rows for :meth:`deal`.

        The first field is delta-encoded, so it compresses best in ascending order.
        """
        return _pack_records(keys, records, self._strides()[0])

    def deal(self, packs_df: DataFrame, may_split: bool = False) -> DataFrame:
        """Partition and sort packs by key. With ``may_split``, a skewed key can span several tasks."""
        strides = self._strides()
        for wide, narrow in zip(strides, strides[1:]):
            packs_df = _shuffle_and_sort(packs_df, True).mapInArrow(
                partial(_split_packs, wide, narrow), PACK_SCHEMA
            )
        return _shuffle_and_sort(packs_df, may_split)

    def _strides(self) -> list[int]:
        """Return the number of keys per range for each shuffle pass."""
        strides = [1]
        while strides[0] * self.fan_out < self.keys:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def unpack_partition(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(key, records)`` from a shuffled partition, splitting large groups into chunks."""
    return ((key, fields[:-1]) for key, fields in _iter_record_chunks(batches))


def _shuffle_and_sort(packs_df: DataFrame, may_split: bool) -> DataFrame:
    shuffled_df = (
        packs_df.hint("rebalance", "key") if may_split else packs_df.repartition("key")
    )
    return shuffled_df.sortWithinPartitions("key")


def _split_packs(wide: int, narrow: int, batches: Batches) -> Batches:
    for key, fields in _iter_record_chunks(batches):
        yield _pack_records(key * wide + fields[-1], fields[:-1], narrow)


def _pack_records(keys: np.ndarray, records: np.ndarray, stride: int) -> pa.RecordBatch:
    """Build one pack per range of ``stride`` keys, with the in-range key offset as the last field."""
    range_ids = keys // stride
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max())), kind="stable"
    )
    fields = [field[order] for field in (*records, keys - range_ids * stride)]
    starts = run_starts(range_ids[order])
    deltas = np.diff(fields[0], prepend=0)
    deltas[starts] = fields[0][starts]
    encoded_fields = [_BytePlanes(field) for field in (deltas, *fields[1:])]

    compressor = zstandard.ZstdCompressor(level=1)
    packs = []
    stops = [*starts[1:].tolist(), len(keys)]
    for start, stop in zip(starts.tolist(), stops):
        stream, blocks = compressor.compressobj(), []
        # Flush each byte plane as a separate block so that it gets its own entropy code.
        for part in (
            part for field in encoded_fields for part in field.parts(start, stop)
        ):
            blocks += [
                stream.compress(part),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        header = bytes(
            [len(encoded_fields), *(field.width for field in encoded_fields)]
        )
        packs.append(b"".join([header, *blocks, stream.flush()]))
    return pa.record_batch(
        {"key": range_ids[order[starts]], "records": stops - starts, "data": packs}
    )


class _BytePlanes:
    """A field split into ``width`` byte planes, lowest byte first, with ``width`` minimizing size.

    Outliers that do not fit are replaced by an all-ones escape value and stored at full width.
    """

    def __init__(self, field: np.ndarray):
        values = field.view(np.uint64)
        sample = values[:: max(1, len(values) // 1024)]
        costs = [
            width + _FIELD_BYTES * np.mean(sample >= _escape_value(width))
            for width in range(1, _FIELD_BYTES + 1)
        ]
        self.width = 1 + int(np.argmin(costs)) if values.any() else 0
        self.places = np.flatnonzero(values >= max(1, _escape_value(self.width)))
        self.whole = values[self.places].astype("<u8")
        clamped = np.minimum(values, _escape_value(self.width)).astype(
            "<u8", copy=False
        )
        self.planes = (
            clamped.view(np.uint8).reshape(-1, _FIELD_BYTES).T[: self.width].copy()
        )

    def parts(self, start: int, stop: int) -> list[np.ndarray]:
        outlier_start, outlier_stop = self.places.searchsorted((start, stop))
        return [*self.planes[:, start:stop], self.whole[outlier_start:outlier_stop]]


def _escape_value(width: int) -> int:
    return (1 << 8 * width) - 1


def _unpack(data: bytes, num_records: int) -> np.ndarray:
    widths = data[1 : 1 + data[0]]
    body = zstandard.ZstdDecompressor().decompressobj().decompress(data[1 + data[0] :])
    field_bytes = np.zeros((len(widths), num_records, _FIELD_BYTES), np.uint8)
    fields = field_bytes.view("<u8")[..., 0]
    cursor = 0
    for field_idx, width in enumerate(widths):
        for plane in range(width):
            field_bytes[field_idx, :, plane] = np.frombuffer(
                body, np.uint8, num_records, cursor
            )
            cursor += num_records
        outlier_idx = np.flatnonzero(fields[field_idx] == max(1, _escape_value(width)))
        fields[field_idx, outlier_idx] = np.frombuffer(
            body, "<u8", len(outlier_idx), cursor
        )
        cursor += _FIELD_BYTES * len(outlier_idx)
    np.cumsum(fields[0], out=fields[0])
    return fields.view(np.int64)


def _iter_record_chunks(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    current_key, buffer, num_buffered = None, [], 0
    for batch in batches:
        for key, num_records, data in zip(
            batch["key"].to_pylist(), batch["records"], batch["data"]
        ):
            if buffer and (key != current_key or num_buffered >= _GROUP_RECORDS):
                chunk = np.concatenate(buffer, axis=1)
                buffer = []
                num_buffered = 0
                yield current_key, chunk
            current_key = key
            num_buffered = num_buffered + num_records.as_py()
            buffer.append(_unpack(data.as_py(), num_records.as_py()))
    if buffer:
        chunk, buffer = np.concatenate(buffer, axis=1), []
        yield current_key, chunk
