"""Binary shards of token ids, written in training order.

The documents' tokens are concatenated into one stream and split into fixed-length sequences. A
keyed permutation assigns each sequence a global position, its *slot*, and each shard stores a range
of slots at a fixed stride. A trainer can therefore read shuffled data sequentially and resume from
any step with a single seek.

Texts are tokenised once and materialised to a table in the shared folder. Every later step is a
pure function of that table, so tasks are idempotent: a retried or duplicate task writes the same
bytes.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, make_valid_utf8, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from snapwatch.llm.feistel import Permutation
from snapwatch.llm.ragged import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
)
from snapwatch.llm.vocabulary import Encoder, Vocabulary
from snapwatch.llm.words import chunk_slices
from snapwatch.session import estimate_task_count, materialize_to_table
from snapwatch.sources.files import Folder, escape_glob
from snapwatch.sources.task_files import resolve_uri, open_file, whole_file

Batches = Iterator[pa.RecordBatch]

_ENCODE_BATCH_BYTES = 16 << 20
_LAYOUT_FILE = "layout.json"
_TOKENISED_SCHEMA = "doc_id long, start long, n_tokens long, tokens binary"
_FRAGMENTS_SCHEMA = "slot long, start long, tokens binary, doc_ids array<long>"
_INDEX_SCHEMA = pa.schema(
    [
        ("slot", pa.int64()),
        ("sequence", pa.int64()),
        ("file", pa.string()),
        ("byte_offset", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class Layout:
    """The metadata needed to locate any slot. It is written last and acts as the commit marker."""

    vocabulary: str
    dtype: str
    end_of_text: int
    sequence_length: int
    sequences_per_shard: int
    n_tokens: int
    key: int

    @classmethod
    def of(cls, uri: str) -> "Layout":
        """Load the layout from the shard folder at `uri`."""
        with open_file(f"{uri}/{_LAYOUT_FILE}") as stream:
            return cls(**json.load(stream))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def place(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of `slot`."""
        shard, position = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:08d}.bin", position * self.stride


def write_training_shards(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: int = 0,
) -> DataFrame:
    """Write the shards, an `index` table and `layout.json` to the new or empty folder `path`.

    Returns the index, with one row per `slot`: its `sequence` number in the stream, its `file` and
    `byte_offset`, its `n_tokens`, and the `doc_ids` it contains, in order. Only the last sequence
    can be short, and it is padded with the end-of-text id. The stream follows the input row order,
    and `key` seeds the slot permutation.

    Every row is written, including duplicates, and long texts span as many sequences as needed. A
    null or empty text becomes a single end-of-text id. Document ids may be null, and other columns
    are ignored. An empty table produces an empty index and no shards.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("sequences and shards must not be empty")

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    tokenised = texts.mapInArrow(partial(_tokenise, vocabulary), _TOKENISED_SCHEMA)
    tokenised = tokenised.withColumn("task", spark_partition_id())
    tokenised = materialize_to_table(tokenised, compression_level=6)
    tokens_per_task = dict(tokenised.groupBy("task").agg(F.sum("n_tokens")).collect())
    task_starts = lengths_to_offsets(
        [tokens_per_task.get(n, 0) for n in range(max(tokens_per_task, default=0) + 1)]
    )
    layout = Layout(
        vocabulary=vocabulary.name,
        dtype=vocabulary.dtype.str,
        end_of_text=vocabulary.end_of_text,
        sequence_length=sequence_length,
        sequences_per_shard=sequences_per_shard,
        n_tokens=int(task_starts[-1]),
        key=key,
    )

    # Slots are contiguous, so equal shard ranges balance the write tasks without any sampling.
    n_writers = max(
        1, min(layout.n_shards, max(len(tokens_per_task), estimate_task_count(spark)))
    )
    partition_expr = f"int(slot DIV {sequences_per_shard} * {n_writers} DIV {max(layout.n_shards, 1)})"
    index = (
        tokenised.mapInArrow(
            partial(_split_at_sequence_boundaries, layout, task_starts),
            _FRAGMENTS_SCHEMA,
        )
        .repartitionById(n_writers, expr(partition_expr))
        .sortWithinPartitions("slot", "start")
        .mapInArrow(
            partial(_write, layout, folder.uri()), from_arrow_schema(_INDEX_SCHEMA)
        )
    )
    index.write.parquet(f"{folder.path}/index")
    folder.write_text(_LAYOUT_FILE, json.dumps(asdict(layout), indent=2))
    return spark.read.schema(index.schema).parquet(escape_glob(f"{folder.path}/index"))


def read_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences stored at `uri` in training order, starting from `first_slot`."""
    layout = Layout.of(uri)
    slot = first_slot
    while slot < layout.n_sequences:
        file_name, byte_offset = layout.place(slot)
        with open_file(f"{uri}/{file_name}") as stream:
            stream.seek(byte_offset)
            while slot < layout.n_sequences and layout.place(slot)[0] == file_name:
                sequence_bytes = stream.read(layout.stride)
                yield np.frombuffer(
                    sequence_bytes, layout.dtype, layout.sequence_length
                )
                slot += 1


def _tokenise(vocabulary: Vocabulary, batches: Batches) -> Batches:
    """Tokenise each document and record its `start` offset in this task's token stream."""
    encoder, task_offset = Encoder(vocabulary), 0
    for batch in filter(len, batches):
        for chunk in chunk_slices(batch["text"], _ENCODE_BATCH_BYTES):
            token_ids, offsets = encoder.encode(batch["text"][chunk])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "start": task_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "tokens": to_binary_array(token_ids, offsets).cast(pa.binary()),
                }
            )
            task_offset += offsets[-1]


def _split_at_sequence_boundaries(
    layout: Layout, task_starts: np.ndarray, batches: Batches
) -> Batches:
    """Split contiguous token runs at sequence boundaries, and assign each fragment its slot.

    Spark's fast shuffle codec barely compresses token ids, so each fragment is compressed here.
    """
    permutation = Permutation(layout.n_sequences, layout.key)
    seq_len = layout.sequence_length
    compress = zstandard.ZstdCompressor().compress
    for batch in filter(len, batches):
        starts = task_starts[batch["task"].to_numpy()] + batch["start"].to_numpy()
        ends = starts + batch["n_tokens"].to_numpy()
        run_breaks = np.flatnonzero(starts[1:] != ends[:-1]) + 1
        for start_row, stop_row in pairwise([0, *run_breaks, len(batch)]):
            run_start = starts[start_row]
            run_end = ends[stop_row - 1]
            boundaries = (
                np.arange(run_start // seq_len, -(-run_end // seq_len) + 1) * seq_len
            ).clip(run_start, run_end)
            tokens, _ = from_binary_array(
                batch["tokens"][start_row:stop_row], layout.dtype
            )
            first_doc_idx = np.searchsorted(
                ends[start_row:stop_row], boundaries[:-1], "right"
            )
            n_docs = (
                np.searchsorted(starts[start_row:stop_row], boundaries[1:])
                - first_doc_idx
            )
            doc_ids = batch["doc_id"].take(
                concat_ranges(start_row + first_doc_idx, n_docs)
            )
            fragments = np.split(tokens, boundaries[1:-1] - run_start)
            yield pa.record_batch(
                {
                    "slot": permutation.forward(boundaries[:-1] // seq_len),
                    "start": boundaries[:-1],
                    "tokens": pa.array(map(compress, fragments), pa.binary()),
                    "doc_ids": to_list_array(doc_ids, lengths_to_offsets(n_docs)),
                }
            )


def _write(layout: Layout, uri: str, batches: Batches) -> Batches:
    """Stream the sorted fragments into shard files, and yield each shard's index rows."""
    filesystem, folder = resolve_uri(uri)
    decompress = zstandard.ZstdDecompressor().decompress
    padding = np.full(layout.sequence_length, layout.end_of_text, layout.dtype)
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for file_name, shard_fragments in groupby(
        fragments, lambda fragment: layout.place(fragment["slot"])[0]
    ):
        index_rows = []
        with whole_file(filesystem, f"{folder}/{file_name}") as shard_file:
            for slot, (*slot_fragments,) in groupby(
                shard_fragments, itemgetter("slot")
            ):
                token_bytes = b"".join(
                    decompress(fragment["tokens"]) for fragment in slot_fragments
                )
                n_tokens = len(token_bytes) // padding.itemsize
                shard_file.write(token_bytes + padding[n_tokens:].tobytes())
                sequence_idx = slot_fragments[0]["start"] // layout.sequence_length
                doc_ids = [
                    doc_id
                    for fragment in slot_fragments
                    for doc_id in fragment["doc_ids"]
                ]
                index_rows.append(
                    (slot, sequence_idx, *layout.place(slot), n_tokens, doc_ids)
                )
        yield pa.record_batch(list(zip(*index_rows)), _INDEX_SCHEMA)
