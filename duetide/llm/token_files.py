"""Write the token ids of a corpus as entropy-coded files, and read them back in parallel.

The output is three Parquet tables, so Spark can commit and split them on any file system:

``counts``
    Corpus-wide ``id`` and ``count``, used to build the shared frequency table.
``frames``
    One file per shard, with shards and rows in ascending ``doc_id`` order. Each row holds the
    ``doc_ids`` and ``lengths`` of a batch of whole documents, the ``offset`` of their first token
    in the shard, and the ``checkpoints`` and ``words`` that encode their token ids (see ``rans``).
``shards``
    ``shard_start``, the global token offset of each shard. This table is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from duetide.llm import rans
from duetide.llm.arrays import to_binary_array, lengths_to_offsets
from duetide.llm.runtime import WIDE_ROW_PARQUET_OPTIONS, store
from duetide.llm.texts import flatten_bytes, rebatch_by_bytes
from duetide.sources import files
from duetide.sources.scratch import scratch_scope

_COUNTS_SCHEMA = "id bigint, count bigint"
_FRAMES_SCHEMA = """shard int, offset bigint, n_ids bigint, first_doc_id bigint, last_doc_id bigint,
    doc_ids array<bigint>, lengths array<bigint>, checkpoints binary, words binary"""


def write_token_files(
    docs: DataFrame, path: str, id_bytes: int = 4, frame_ids: int = 1 << 20
) -> None:
    """Write ``doc_id`` and ``ids`` (little-endian, ``id_bytes`` each) to a new directory ``path``.

    Every row is a document, including duplicates. Null ``doc_id`` values sort first, and ties are
    broken by a hash of the token ids. Null ``ids`` are treated as empty. Each frame holds about
    ``frame_ids`` ids, or more to avoid splitting a long document. Other columns are ignored, and
    empty input produces a dataset that reads back as empty. Token ids must be below
    ``rans.MAX_VOCABULARY``, which bounds the size of the frequency table sent to every task.
    """
    spark, dtype = docs.sparkSession, f"<u{id_bytes}"
    if files.exists(spark, path):
        raise FileExistsError(path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(rans.MAX_VOCABULARY, np.int64)
        for batch in rebatch_by_bytes(batches, "ids", frame_ids * id_bytes):
            ids = flatten_bytes(batch["ids"])[0].view(dtype)
            if ids.max(initial=0) >= len(totals):
                raise ValueError(f"token ids must be below {len(totals)}")
            batch_counts = np.bincount(ids)
            totals[: len(batch_counts)] += batch_counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": seen_ids, "count": totals[seen_ids]})

    with scratch_scope(spark):
        ids = coalesce("ids", lit(b""))
        # The unique row id lets range partitioning spread duplicate rows across partitions.
        tiebreaker = struct(xxhash64(ids), monotonically_increasing_id()).alias("place")
        staged = store(
            docs.select(col("doc_id").cast("bigint"), tiebreaker, ids.alias("ids")),
            "ids",
        )
        partial_counts = staged.select("ids").mapInArrow(count_tokens, _COUNTS_SCHEMA)
        partial_counts.groupBy("id").agg(F.sum("count").alias("count")).write.parquet(
            f"{path}/counts"
        )
        counts = _read_counts(spark, path)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            freq_table = rans.FrequencyTable(counts)
            offset = 0
            for batch in rebatch_by_bytes(batches, "ids", frame_ids * id_bytes):
                yield (frame := _encode_frame(batch, dtype, freq_table, offset))
                offset += frame["n_ids"][0].as_py()

        sorted_docs = staged.repartitionByRange("doc_id", "place").sortWithinPartitions(
            "doc_id", "place"
        )
        frames = sorted_docs.select("doc_id", "ids").mapInArrow(encode, _FRAMES_SCHEMA)
        frames.write.options(**WIDE_ROW_PARQUET_OPTIONS).parquet(
            f"{path}/frames", compression="none"
        )

    # An unpartitioned window is safe here: there is only one row per shuffle partition.
    shard_sizes = (
        _read_frames(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_sizes.select("shard", start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and 32-bit ``ids``.

    ``start`` is the global token offset. If ``doc_ids`` gives an inclusive id range, only the
    blocks containing those documents are decoded. A block checksum mismatch fails the job.
    """
    counts = _read_counts(spark, path)
    frames = _read_frames(spark, path)
    if doc_ids:
        min_id, max_id = doc_ids
        frames = frames.where(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
    # The shards table is small enough to broadcast: one row per partition of the write job.
    joined = frames.join(broadcast(spark.read.parquet(f"{path}/shards")), "shard")
    start = (col("shard_start") + col("offset")).alias("start")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freq_table = rans.FrequencyTable(counts)
        for batch in batches:
            for frame in batch.to_struct_array():
                yield _decode_frame(frame, freq_table, doc_ids)

    return joined.select(
        start, "doc_ids", "lengths", "checkpoints", "words"
    ).mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAMES_SCHEMA).parquet(f"{path}/frames")


def _read_counts(spark: SparkSession, path: str) -> np.ndarray:
    counts_table = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/counts").toArrow()
    ids = counts_table["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = counts_table["count"].to_numpy()
    return counts


def _encode_frame(
    docs: pa.RecordBatch, dtype: str, freq_table: rans.FrequencyTable, offset: int
) -> pa.RecordBatch:
    content, sizes = flatten_bytes(docs["ids"])
    ids = content.view(dtype)
    checkpoints, words = rans.encode_blocks(ids, freq_table)
    doc_id_range = pc.min_max(docs["doc_id"])
    list_offsets = [0, len(docs)]
    return pa.record_batch(
        {
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "n_ids": [len(ids)],
            "first_doc_id": pa.array([doc_id_range["min"]]),
            "last_doc_id": pa.array([doc_id_range["max"]]),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, docs["doc_id"]),
            "lengths": pa.ListArray.from_arrays(list_offsets, sizes // ids.itemsize),
            "checkpoints": [checkpoints.tobytes()],
            "words": [words.tobytes()],
        }
    )


def _decode_frame(
    frame: pa.StructScalar,
    freq_table: rans.FrequencyTable,
    doc_id_range: tuple[int, int] | None,
) -> pa.RecordBatch:
    doc_ids = frame["doc_ids"].values
    offsets = lengths_to_offsets(frame["lengths"].values.to_numpy())
    if doc_id_range:
        non_null_ids = doc_ids.drop_null().to_numpy()
        start = doc_ids.null_count + np.searchsorted(non_null_ids, doc_id_range[0])
        end = max(
            start,
            doc_ids.null_count
            + np.searchsorted(non_null_ids, doc_id_range[1], "right"),
        )
        doc_ids = doc_ids[start:end]
        offsets = offsets[start : end + 1]
    blocks = slice(offsets[0] // rans.BLOCK_IDS, -(-offsets[-1] // rans.BLOCK_IDS))
    ids = rans.decode_blocks(
        np.frombuffer(frame["checkpoints"].as_py(), rans.CHECKPOINT_DTYPE)[blocks],
        np.frombuffer(frame["words"].as_py(), "<u4"),
        freq_table,
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": frame["start"].as_py() + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets - blocks.start * rans.BLOCK_IDS),
        }
    )
