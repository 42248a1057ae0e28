"""Shuffle integer arrays between numbered shards, packed into DataFrame rows (packets).

Shuffling one row per n-gram costs Spark about 30 bytes and a microsecond per n-gram. Batching all
n-grams with the same source and destination shard into one compressed row cuts this to about four
bytes each. With very many shards the batches are small, so they are left uncompressed and are
serialized and deserialized in bulk. The cost per n-gram therefore never rises much above that of an
ordinary row.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duetide.llm.arrays import to_binary_array, sort_with_indices, run_start_mask
from duetide.llm.texts import flatten_bytes, rebatch_by_bytes

# A row holds either compressed byte planes (with column sums for single-shard packets), or
# uncompressed integers with their column names.
PACKET_SCHEMA = """kind string, shard bigint, sender bigint, size bigint, sums map<string, bigint>,
    planes map<string, array<binary>>, names string, plain binary"""

_PACKET_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "shard": pa.int64(),
        "sender": pa.int64(),
        "size": pa.int64(),
        "sums": pa.map_(pa.string(), pa.int64()),
        "planes": pa.map_(pa.string(), pa.list_(pa.binary())),
        "names": pa.string(),
        "plain": pa.binary(),
    }
)

_COMPRESSION_THRESHOLD = 256

Columns = Mapping[str, np.ndarray]
Inbox = Mapping[str, Columns]


class Packet(NamedTuple):
    """Named integer arrays tagged with a ``kind``. The packet size is the first array's length.

    ``shard`` is either a single destination for the whole packet or an array with one per row.
    """

    kind: str
    shard: int | np.ndarray
    columns: Columns


def partition_by_shard(
    kind: str, shards: np.ndarray, **columns: np.ndarray
) -> Iterator[Packet]:
    """Route each row of ``columns`` to its shard, preserving row order within each shard."""
    if len(shards):
        yield Packet(kind, shards, columns)


def map_chunks(
    df: DataFrame,
    column: str,
    chunk_bytes: int,
    handler: Callable[[int, pa.RecordBatch], Iterable[Packet]],
) -> DataFrame:
    """Split ``df`` into numbered chunks and return the packets that ``handler`` emits for each.

    Chunks hold about ``chunk_bytes`` of ``column``. Their boundaries depend on row order, so the
    result must be materialized before use.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_chunk_id = TaskContext.get().partitionId() << 24
        for chunk_id, chunk in enumerate(
            rebatch_by_bytes(batches, column, chunk_bytes), first_chunk_id
        ):
            yield from _serialize_packets(chunk_id, handler(chunk_id, chunk))

    return df.mapInArrow(process_partition, PACKET_SCHEMA)


def filter_by_kind(packets: DataFrame, kind: str) -> DataFrame:
    return packets.where(col("kind") == kind)


def collect_totals(packets: DataFrame, *columns: str) -> list[int]:
    """Return the total size of single-shard ``packets``, followed by the sum of each of ``columns``."""
    sums = [F.sum("size"), *[F.sum(col("sums")[name]) for name in columns]]
    return [total or 0 for total in packets.agg(*sums).first()]


def map_packets(
    packets: DataFrame, handler: Callable[[int, Columns], Iterable[Packet]]
) -> DataFrame:
    """Apply ``handler`` to the shard and columns of each single-shard packet, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shard in enumerate(batch["shard"].to_pylist()):
                yield from _serialize_packets(
                    shard,
                    handler(shard, _decompress_byte_planes(batch["planes"][i : i + 1])),
                )

    return packets.select("shard", "planes").mapInArrow(
        process_partition, PACKET_SCHEMA
    )


def exchange(
    inputs: Iterable[DataFrame], handler: Callable[[int, Inbox], Iterable[Packet]]
) -> DataFrame:
    """Shuffle packets to their shards and return the packets that ``handler`` emits for each shard."""

    def process_inbox(shard: int, inbox: Inbox) -> pa.Table:
        return pa.Table.from_batches(
            _serialize_packets(shard, handler(shard, inbox)), _PACKET_ARROW_SCHEMA
        )

    return apply_per_shard(inputs, process_inbox, PACKET_SCHEMA)


def apply_per_shard(
    inputs: Iterable[DataFrame], handler: Callable[[int, Inbox], pa.Table], schema: str
) -> DataFrame:
    """Group packets by shard and return the rows that ``handler`` produces from each shard's inbox.

    The inbox concatenates the packets of each kind in sender order and adds a ``sender`` column.
    Missing kinds and columns default to empty.
    """

    def process_shard(table: pa.Table) -> pa.Table:
        inbox = defaultdict(lambda: defaultdict(_empty_array))
        for kind in table["kind"].unique():
            inbox[kind.as_py()] = _deserialize_packets(
                table.filter(pc.equal(table["kind"], kind))
            )
        return handler(table["shard"][0].as_py(), inbox)

    all_packets = reduce(DataFrame.unionByName, inputs).drop("sums")
    return all_packets.groupBy("shard").applyInArrow(process_shard, schema)


def _serialize_packets(
    sender: int, packets: Iterable[Packet]
) -> Iterator[pa.RecordBatch]:
    for kind, shard, columns in packets:
        fields = (
            _serialize_partitioned(shard, columns)
            if isinstance(shard, np.ndarray)
            else _serialize_single_shard(shard, columns)
        )
        n_rows = len(fields["shard"])
        fields |= {"kind": pa.repeat(kind, n_rows), "sender": pa.repeat(sender, n_rows)}
        null_defaults = {
            field.name: pa.nulls(n_rows, field.type) for field in _PACKET_ARROW_SCHEMA
        }
        yield pa.record_batch(null_defaults | fields, _PACKET_ARROW_SCHEMA)


def _serialize_single_shard(shard: int, columns: Columns) -> dict:
    size = len(next(iter(columns.values())))
    sums = {name: int(values.sum(dtype=np.int64)) for name, values in columns.items()}
    planes = _compress_byte_planes(columns, slice(None))
    return {"shard": [shard], "size": [size], "sums": [sums], "planes": [planes]}


def _serialize_partitioned(shards: np.ndarray, columns: Columns) -> dict:
    shards, order = sort_with_indices(shards)
    offsets = np.append(np.flatnonzero(run_start_mask(shards)), len(shards))
    fields = {"shard": shards[offsets[:-1]], "size": np.diff(offsets)}
    if fields["size"].mean() >= _COMPRESSION_THRESHOLD:
        return fields | {
            "planes": [
                _compress_byte_planes(columns, row_indices)
                for row_indices in np.split(order, offsets[1:-1])
            ]
        }
    matrix = np.stack(
        [values[order] for values in columns.values()], axis=1, dtype="<i8"
    )
    names = pa.repeat(" ".join(columns), len(offsets) - 1)
    return fields | {
        "names": names,
        "plain": to_binary_array(matrix, offsets * len(columns)),
    }


def _compress_byte_planes(
    columns: Columns, row_indices: np.ndarray | slice
) -> dict[str, list[bytes]]:
    """Compress each byte plane of the integers separately, since the high bytes vary least."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = {}
    for name, values in columns.items():
        values = np.ascontiguousarray(values[row_indices], "<i8")
        byte_width = -(-int(values.view("<u8").max(initial=1)).bit_length() // 8)
        planes[name] = [
            compress(values.view(np.uint8)[byte_index::8].copy())
            for byte_index in range(byte_width)
        ]
    return planes


def _deserialize_packets(table: pa.Table) -> Columns:
    compressed = table.filter(table["plain"].is_null()).sort_by("sender")
    uncompressed = table.filter(table["plain"].is_valid())
    columns = _decompress_byte_planes(compressed["planes"])
    senders = np.concatenate(
        [np.repeat(part["sender"], part["size"]) for part in (compressed, uncompressed)]
    )
    if len(uncompressed):
        names = uncompressed["names"][0].as_py().split()
        matrix = (
            flatten_bytes(uncompressed["plain"].combine_chunks())[0]
            .view("<i8")
            .reshape(-1, len(names))
        )
        senders, order = sort_with_indices(senders)
        for name, values in zip(names, matrix.T):
            columns[name] = np.concatenate([columns[name], values])[order]
    return columns | {"sender": senders}


def _decompress_byte_planes(compressed: pa.Array) -> dict[str, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    column_chunks = defaultdict(list)
    for columns in compressed.to_pylist():
        for name, planes in columns:
            planes = [np.frombuffer(decompress(plane), np.uint8) for plane in planes]
            values = np.zeros(len(planes[0]), "<i8")
            for byte_index, plane in enumerate(planes):
                values.view(np.uint8)[byte_index::8] = plane
            column_chunks[name].append(values)
    return defaultdict(
        _empty_array,
        {name: np.concatenate(values) for name, values in column_chunks.items()},
    )


def _empty_array() -> np.ndarray:
    return np.zeros(0, np.int64)
