"""Store a corpus as rANS-encoded token ids, in ascending order of ``doc_id``.

A token folder contains:

- ``frequencies``: the corpus-wide frequency table shared by all blocks, as Parquet;
- ``tokens/*.rans``: whole documents, a few million tokens per file;
- ``manifest``: the ordered list of files with the offset of each file's first token, as Parquet.
  It is written last and lists only the output of successful tasks, so executor loss and task
  retries are safe.

Each file consists of a header, one entry per document, one checkpoint per block, a CRC-32 of those
sections, and the blocks' encoded words. All values are little-endian.
"""

import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from workferry.llm.arrays import to_list_array, lengths_to_offsets, slice_by_size
from workferry.llm.rans import (
    CHECKPOINT_DTYPE,
    CorruptTokenFile,
    FrequencyTable,
    checksum,
)
from workferry.llm.running import with_exclusive_prefix_sums
from workferry.llm.tasks import Batches, broadcast_model, make_text_udf, chunk_texts
from workferry.llm.tokenizing import TokenEncoder
from workferry.sources.named_files import resolve_file_system
from workferry.sources.paths import Location, SharedPath
from workferry.sources.scratch import stage, write_new_table

_MAGIC = b"TOKRANS1"
_HEADER_DTYPE = np.dtype(
    [
        ("magic", "S8"),
        ("table_crc32", "<u4"),
        ("words_crc32", "<u4"),
        ("documents", "<u4"),
        ("blocks", "<u4"),
    ]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("tokens", "<u4"), ("lacks_id", "<u4")])
_CRC_BYTES = 4
# Large chunks have fewer distinct words per byte, but need about 10x their size in memory.
_ENCODE_BYTES = 8 << 20
_ENCODE_BATCH_ROWS = 1 << 16


def write_token_files(
    documents: DataFrame,
    folder: Location,
    encoder: TokenEncoder,
    end_id: int,
    max_file_tokens: int = 1 << 22,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the ids to a new token folder.

    A file holds at most ``max_file_tokens`` tokens, unless a single document exceeds that. A null
    or empty text yields only ``end_id``. Rows are not deduplicated: null ids sort last, and rows
    sharing an id are ordered by a hash of their tokens. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    folder = SharedPath(spark, folder)
    if (folder / "frequencies").exists():
        raise FileExistsError(f"{folder} already holds tokens")
    if not 0 <= end_id < encoder.size:
        raise ValueError(f"end_id {end_id} is not in the vocabulary")

    encoded = stage(_encode_documents(documents, encoder, end_id))
    table = _build_frequency_table(encoded.rows, encoder.id_type, encoder.size)
    columns = {"id": np.arange(len(table.frequencies)), "frequency": table.frequencies}
    write_new_table(
        spark.createDataFrame(pa.table(columns)).coalesce(1), folder / "frequencies"
    )

    sort_keys = asc_nulls_last("doc_id"), "content", "serial"
    sorted_df = encoded.rows.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tokens_uri = (folder / "tokens").make_folder().uri
    write = partial(
        _write_files,
        tokens_uri,
        broadcast_model(table),
        encoder.id_type,
        max_file_tokens,
    )
    files = stage(
        sorted_df.mapInArrow(write, "file string, documents bigint, tokens bigint")
    )
    encoded.discard()
    manifest_df = with_exclusive_prefix_sums(files.rows, ["file"], ["tokens"])
    write_new_table(
        manifest_df.withColumnRenamed("tokens_before", "start"), folder / "manifest"
    )


def read_token_files(
    spark: SparkSession, folder: Location, with_ids: bool = True
) -> DataFrame:
    """Decode all files in parallel into ``doc_id, start, n_tokens, ids_crc32``.

    ``ids`` is included if ``with_ids`` is set. ``start`` is the total token count of all preceding
    documents. A checksum mismatch in any file fails the job.
    """
    folder = SharedPath(spark, folder)
    frequencies = (
        spark.read.parquet(str(folder / "frequencies")).toArrow().sort_by("id")
    )
    table = FrequencyTable(frequencies["frequency"].to_numpy())
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files_df = (
        spark.read.parquet(str(folder / "manifest"))
        .select("file", "start")
        .repartition(num_partitions)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    read = partial(
        _read_files, (folder / "tokens").uri, broadcast_model(table), with_ids
    )
    return files_df.mapInArrow(read, schema + ", ids array<int>" * with_ids)


def encode_file(table: FrequencyTable, documents: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize document entries and their token ids to the token file format."""
    checkpoints, words = table.encode(ids)
    header = (
        _MAGIC,
        checksum(table.frequencies),
        checksum(words),
        len(documents),
        len(checkpoints),
    )
    index = (
        np.array(header, _HEADER_DTYPE).tobytes()
        + documents.tobytes()
        + checkpoints.tobytes()
    )
    return index + zlib.crc32(index).to_bytes(_CRC_BYTES, "little") + words.tobytes()


def decode_file(table: FrequencyTable, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Validate a token file and return its document entries and token ids."""
    if len(data) < _HEADER_DTYPE.itemsize or not data.startswith(_MAGIC):
        raise CorruptTokenFile("not a token file")
    _, table_crc32, words_crc32, num_documents, num_blocks = np.frombuffer(
        data, _HEADER_DTYPE, 1
    ).item()
    checkpoints_offset = (
        _HEADER_DTYPE.itemsize + num_documents * _DOCUMENT_DTYPE.itemsize
    )
    crc_offset = checkpoints_offset + num_blocks * CHECKPOINT_DTYPE.itemsize
    words_offset = crc_offset + _CRC_BYTES
    if (
        zlib.crc32(data[:crc_offset]).to_bytes(_CRC_BYTES, "little")
        != data[crc_offset:words_offset]
    ):
        raise CorruptTokenFile("the index does not match its checksum")
    if table_crc32 != checksum(table.frequencies):
        raise CorruptTokenFile("the file was written with another frequency table")
    words = np.frombuffer(data, "<u4", (len(data) - words_offset) // 4, words_offset)
    if words_crc32 != checksum(words):
        raise CorruptTokenFile("the words do not match their checksum")
    ids = table.decode(
        np.frombuffer(data, CHECKPOINT_DTYPE, num_blocks, checkpoints_offset), words
    )
    return (
        np.frombuffer(data, _DOCUMENT_DTYPE, num_documents, _HEADER_DTYPE.itemsize),
        ids,
    )


def _encode_documents(
    documents: DataFrame, encoder: TokenEncoder, end_id: int
) -> DataFrame:
    """Tokenize each row into a binary ``ids`` column and add tie-breaking sort keys.

    ``content`` orders rows that share an id; ``serial`` spreads exact duplicates across partitions.
    """
    broadcast_encoder = broadcast_model(encoder)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_encoder.value.encode(texts)
        # Arrow would otherwise retain the freed buffers for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        byte_offsets = (
            (offsets + np.arange(len(offsets))) * terminated_ids.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(terminated_ids)]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    ids = make_text_udf(encode, "binary", _ENCODE_BYTES, _ENCODE_BATCH_ROWS)(
        make_valid_utf8("text")
    )
    return documents.select(col("doc_id").cast("long"), ids.alias("ids")).withColumns(
        {"content": xxhash64("ids"), "serial": monotonically_increasing_id()}
    )


def _unpack_token_ids(
    ids: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of a binary column and the token count per row."""
    rows = ids.to_pylist()
    byte_lengths = np.array([len(row) for row in rows])
    return np.frombuffer(b"".join(rows), id_type), byte_lengths // id_type.itemsize


def _build_frequency_table(
    encoded_df: DataFrame, id_type: np.dtype, vocab_size: int
) -> FrequencyTable:
    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["ids"]):
                counts += np.bincount(
                    _unpack_token_ids(batch["ids"][chunk], id_type)[0],
                    minlength=vocab_size,
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_tokens, "id bigint, uses bigint"
    )
    token_counts = (
        partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[token_counts["id"].to_numpy()] = token_counts["uses"].to_numpy()
    return FrequencyTable.from_counts(totals)


def _rebatch_by_file_size(
    batches: Batches, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch's ``ids`` fill one file."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        *full_slices, last_slice = slice_by_size(
            pc.binary_length(rows["ids"]).to_numpy(), max_file_bytes
        )
        yield from (rows[file_slice] for file_slice in full_slices)
        remainder = [rows[last_slice]]
    yield from remainder


def _write_files(
    folder_uri: str,
    table: Broadcast,
    id_type: np.dtype,
    max_file_tokens: int,
    batches: Batches,
) -> Batches:
    fs, folder = resolve_file_system(folder_uri)
    partition_id = TaskContext.get().partitionId()
    for file_index, rows in enumerate(
        _rebatch_by_file_size(batches, max_file_tokens * id_type.itemsize)
    ):
        ids, token_counts = _unpack_token_ids(rows["ids"], id_type)
        documents = np.zeros(len(rows), _DOCUMENT_DTYPE)
        documents["doc_id"] = rows["doc_id"].fill_null(0)
        documents["lacks_id"] = rows["doc_id"].is_null()
        documents["tokens"] = token_counts
        # File names sort in corpus order and are unique across task attempts.
        file_name = f"{partition_id:08}-{file_index:06}-{uuid.uuid4().hex}.rans"
        with fs.open_output_stream(f"{folder}/{file_name}") as out:
            out.write(encode_file(table.value, documents, ids))
        yield pa.record_batch(
            {"file": [file_name], "documents": [len(rows)], "tokens": [len(ids)]}
        )


def _read_files(
    folder_uri: str, table: Broadcast, with_ids: bool, batches: Batches
) -> Batches:
    fs, folder = resolve_file_system(folder_uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_stream(f"{folder}/{entry['file']}") as stream:
            try:
                documents, ids = decode_file(table.value, stream.read())
            except CorruptTokenFile as error:
                raise CorruptTokenFile(f"{entry['file']}: {error}") from None
        token_counts = documents["tokens"].astype(np.int64)
        offsets = lengths_to_offsets(token_counts)
        columns = {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["lacks_id"] > 0
            ),
            "start": entry["start"] + offsets[:-1],
            "n_tokens": token_counts,
            "ids_crc32": [
                checksum(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ],
        }
        yield pa.record_batch(
            columns | ({"ids": to_list_array(ids, token_counts)} if with_ids else {})
        )
