"""Batched shuffling of billions of small records between blocks of documents.

A *block* is a Spark row that holds about 2 MB of documents, compressed. A *message* is a Spark row that
packs all fixed-size records from one sender to one receiver. Spark partitions, shuffles and groups the
messages, and a task processes one receiver's records at a time as a NumPy array. Batching amortizes the
per-row shuffle overhead, which is several times the size of a six-byte record.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.arrays import find_equal_runs, lengths_to_offsets

BLOCK_BYTES = 1 << 21
BLOCK_SCHEMA = "block long, rows binary"
MESSAGE_SCHEMA = "receiver long, sender long, records binary"

LOCAL_COUNT_DTYPE = np.dtype([("fingerprint", "<u4"), ("count", "<u2")])
TOTAL_COUNT_DTYPE = np.dtype([("fingerprint", "<u4"), ("count", "<u4")])


def serialize_block(rows: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize a block's rows as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(content: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_buffer(), options=options).read_all()


def deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Lazily deserialize blocks, yielding ``(block_id, rows)`` for each."""
    for batch in batches:
        yield from zip(batch["block"].to_pylist(), map(unpack_rows, batch["rows"]))


def build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def pack_messages(receivers: np.ndarray, sender: int, records: np.ndarray) -> pa.Table:
    """Pack records into one message per receiver, preserving their order within each message."""
    order = np.argsort(receivers, kind="stable")
    starts, counts = find_equal_runs(receivers[order])
    offsets = (lengths_to_offsets(counts) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order).tobytes())]
    return pa.table(
        {
            "receiver": receivers[order[starts]].astype(np.int64),
            "sender": np.full(len(starts), sender, np.int64),
            "records": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def unpack_messages(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(messages["records"].to_pylist()), dtype)


def _record_senders(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Return the sender id of each record."""
    counts = pc.binary_length(messages["records"]).to_numpy() // dtype.itemsize
    return np.repeat(messages["sender"].to_numpy(), counts)


def exchange_messages(
    messages_df: DataFrame, handler: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Shuffle messages by receiver and call ``handler`` on each group to produce new messages."""

    def process_group(messages: pa.Table) -> pa.Table:
        return handler(messages["receiver"][0].as_py(), messages)

    return messages_df.groupBy("receiver").applyInArrow(process_group, MESSAGE_SCHEMA)


def cogroup_with_blocks(
    messages_df: DataFrame,
    blocks_df: DataFrame,
    handler: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup blocks with their messages and call ``handler(block_id, documents, messages)`` per block."""

    def process_group(block: pa.Table, messages: pa.Table) -> pa.Table:
        return handler(
            block["block"][0].as_py(), unpack_rows(block["rows"][0]), messages
        )

    return (
        blocks_df.groupBy("block")
        .cogroup(messages_df.groupBy("receiver"))
        .applyInArrow(process_group, schema)
    )


class DocumentFrequencyCounter:
    """Computes the corpus-wide document frequency of each 64-bit hash.

    Each block sends one pre-aggregated count per distinct hash and receives totals only for hashes that
    occur in multiple documents. Hashes are shuffled as a bucket id plus a 32-bit fingerprint, so about one
    in 10,000 collides with another. A count can therefore be overestimated but never underestimated, and
    is consistent across blocks. With one bucket per block, each bucket is the size of a block.
    """

    def __init__(self, buckets: int):
        self.buckets = max(buckets, 1)

    def count(
        self, blocks_df: DataFrame, extract_hashes: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Compute document frequencies and return them as messages for ``lookup``.

        ``extract_hashes`` must return a block's hashes, each once per document that contains it.
        """

        def count_locally(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, rows in deserialize_blocks(batches):
                keys, counts = np.unique(
                    self._keys(extract_hashes(rows)), return_counts=True
                )
                records = build_records(
                    LOCAL_COUNT_DTYPE, keys, np.minimum(counts, 0xFFFF)
                )
                yield from pack_messages(keys >> 32, block_id, records).to_batches()

        def merge_counts(bucket_id: int, messages: pa.Table) -> pa.Table:
            records = unpack_messages(messages, LOCAL_COUNT_DTYPE)
            _, group_ids = np.unique(records["fingerprint"], return_inverse=True)
            totals = np.minimum(np.bincount(group_ids, records["count"]), 0xFFFFFFFF)[
                group_ids
            ]
            is_shared = totals > 1
            responses = build_records(
                TOTAL_COUNT_DTYPE, records["fingerprint"][is_shared], totals[is_shared]
            )
            return pack_messages(
                _record_senders(messages, LOCAL_COUNT_DTYPE)[is_shared],
                bucket_id,
                responses,
            )

        return exchange_messages(
            blocks_df.mapInArrow(count_locally, MESSAGE_SCHEMA), merge_counts
        )

    def lookup(self, hashes: np.ndarray, messages: pa.Table) -> np.ndarray:
        """Return the document frequencies of a block's hashes from the ``messages`` that block received."""
        records = unpack_messages(messages, TOTAL_COUNT_DTYPE)
        keys, inverse_indices = np.unique(self._keys(hashes), return_inverse=True)
        counts = np.ones(len(keys), np.int64)
        shared_keys = (
            _record_senders(messages, TOTAL_COUNT_DTYPE) << 32 | records["fingerprint"]
        )
        counts[np.searchsorted(keys, shared_keys)] = records["count"]
        return counts[inverse_indices]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        signed = hashes.view(np.int64)
        return (signed >> 32) % self.buckets << 32 | signed & 0xFFFFFFFF
