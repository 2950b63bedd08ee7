"""Store a tokenized corpus as compressed wavelet matrices and query it in place.

A token store is a folder with one file per shard and a Parquet ``manifest`` that lists the files
in corpus order. A shard file is one Zstandard frame with these little-endian sections:

    int64[5]          magic number, then the token, document, symbol and plane counts
    int64[documents]  document ids
    int64[documents]  token count of each document
    bytes             bit planes, each padded to a block boundary
    uint32[symbols]   token id of each symbol
    bool[documents]   null mask for the document ids
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasboard.llm.arrays import sizes_to_offsets
from gasboard.llm.byte_bpe import ByteBpe
from gasboard.llm.stages import broadcast_with_classes, stage
from gasboard.llm.texts import (
    SLICE_BYTES,
    split_bytes,
    select_id_and_text,
    slice_text_batches,
)
from gasboard.llm.wavelet import BitPlane, WaveletMatrix
from gasboard.sources.folders import open_folder
from gasboard.workspace import Folder

FORMAT_MAGIC = int.from_bytes(b"WAVELET1", "little")

_SHARDS_PER_TASK = 4
_ROWS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Shard:
    """The ids, token counts and tokens of a contiguous range of documents."""

    doc_ids: pa.Array
    sizes: np.ndarray
    tokens: WaveletMatrix

    def write(self, uri: str) -> None:
        alphabet = self.tokens.alphabet
        planes = self.tokens.planes
        header = [
            FORMAT_MAGIC,
            len(self.tokens),
            len(self.sizes),
            len(alphabet),
            len(planes),
        ]
        sections = [
            np.concatenate(
                [header, self.doc_ids.fill_null(0), self.sizes], dtype="<i8"
            ),
            *(plane.packed for plane in planes),
            alphabet,
            np.array(self.doc_ids.is_null()),
        ]
        frame = zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(sections)
        )
        fs, path = open_folder(uri)
        with fs.open_output_stream(path) as stream:
            stream.write(frame)

    @classmethod
    def read(cls, uri: str) -> Shard:
        fs, path = open_folder(uri)
        with fs.open_input_stream(path) as stream:
            reader = pa.BufferReader(zstandard.decompress(stream.read()))

        def read_section(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(count * np.dtype(dtype).itemsize), dtype
            )

        magic, n_tokens, n_docs, n_symbols, n_planes = read_section("<i8", 5).tolist()
        if magic != FORMAT_MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        doc_ids = read_section("<i8", n_docs)
        sizes = read_section("<i8", n_docs)
        plane_bytes = BitPlane.n_bytes(n_tokens)
        planes = [
            BitPlane(read_section("u1", plane_bytes), n_tokens) for _ in range(n_planes)
        ]
        tokens = WaveletMatrix(read_section("<u4", n_symbols), planes)
        return cls(pa.array(doc_ids, mask=read_section("?", n_docs)), sizes, tokens)


def _encode_shards(
    batches: Iterable[pa.RecordBatch],
    tokenizer: ByteBpe,
    end_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    pending = []

    def flush_shard() -> Shard:
        doc_ids, sizes, ids = zip(*pending)
        pending.clear()
        ids = np.concatenate(ids)
        return Shard(
            pa.concat_arrays(doc_ids), np.concatenate(sizes), WaveletMatrix.of(ids)
        )

    for batch in slice_text_batches(batches, min(4 * SLICE_BYTES, shard_tokens)):
        ids, offsets = tokenizer.encode(batch["text"])
        pending.append(
            (batch["doc_id"], np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id))
        )
        if sum(len(token_ids) for _, _, token_ids in pending) >= shard_tokens:
            yield flush_shard()
    if pending:
        yield flush_shard()


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> TokenStore:
    """Encode each row with a byte-level BPE tokenizer and write the ids in ``doc_id`` order.

    ``end_id`` is appended to each document, so a null or empty text encodes to just that token.
    A shard is flushed once it reaches ``shard_tokens``, always at a document boundary. Null ids
    sort first, and rows with duplicate ids are all kept, ordered by text hash. An empty input
    produces a store with no shards. If ``folder`` already contains a store, ``FileExistsError``
    is raised before any text is encoded.

    Each task attempt writes uniquely named files, and only committed attempts are listed in the
    manifest. Losing an executor can therefore leave orphaned files but cannot corrupt the store.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).names("manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    shards_dir = Folder(spark, f"{folder}/shards")
    shards_dir.create()
    shards_uri = shards_dir.uri
    tokenizer = broadcast_with_classes(ByteBpe(tokenizer_path))

    def write_partition(batches):
        start = 0
        for shard in _encode_shards(batches, tokenizer.value, end_id, shard_tokens):
            filename = f"{uuid.uuid4().hex}.wavelet"
            n_tokens = len(shard.tokens)
            shard.write(f"{shards_uri}/{filename}")
            yield pa.record_batch(
                {"file": [filename], "start": [start], "n_tokens": [n_tokens]}
            )
            start += n_tokens

    # The last key is only a salt: it spreads heavily duplicated rows across tasks to avoid skew.
    sort_keys = ["doc_id", "text_hash", "origin"]
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    partitioned_df = (
        select_id_and_text(docs).withColumns(tiebreakers).repartitionByRange(*sort_keys)
    )
    shards_df = stage(
        partitioned_df.sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write_partition, "file string, start long, n_tokens long")
        .withColumn("part", F.spark_partition_id())
    )
    totals_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    manifest = shards_df.join(
        totals_df.select("part", partition_offset.alias("before")), "part"
    ).select("file", (F.col("before") + F.col("start")).alias("start"), "n_tokens")
    manifest.write.parquet(f"{folder}/manifest")
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a token store. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.parquet(f"{folder}/manifest")
        self._shards_uri = Folder(spark, f"{folder}/shards").uri

    def _scan(
        self,
        read_fn: Callable[[Shard, int], Iterator[dict]],
        schema: str,
        shard_filter: Column | str = "true",
    ) -> DataFrame:
        """Load matching shards on executors and pass each to ``read_fn`` with its start offset."""
        shards_uri = self._shards_uri
        manifest = self.manifest.filter(shard_filter)

        def scan_partition(batches):
            for batch in batches:
                for entry in batch.to_pylist():
                    shard = Shard.read(f"{shards_uri}/{entry['file']}")
                    yield from map(pa.record_batch, read_fn(shard, entry["start"]))

        parallelism = manifest.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(parallelism, manifest.count() // _SHARDS_PER_TASK)
        return manifest.repartition(n_partitions).mapInArrow(scan_partition, schema)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""

        def read_documents(shard: Shard, start: int):
            offsets = sizes_to_offsets(shard.sizes)
            yield {
                "doc_id": shard.doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": shard.sizes,
                "ids": split_bytes(shard.tokens.values(), 4 * offsets).cast(
                    pa.binary()
                ),
            }

        return self._scan(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, first: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for the half-open range ``[first, stop)``."""

        def read_tokens(shard: Shard, start: int):
            end = min(stop, start + len(shard.tokens))
            for batch_start in range(max(first, start), end, _ROWS_PER_BATCH):
                positions = np.arange(
                    batch_start, min(batch_start + _ROWS_PER_BATCH, end)
                )
                ids = shard.tokens.access(positions - start)
                yield {"position": positions, "token_id": ids.astype(np.int64)}

        overlaps_range = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > first
        )
        return self._scan(read_tokens, "position long, token_id long", overlaps_range)

    def counts(self, token_ids: list[int]) -> DataFrame:
        """Return ``token_id`` and its occurrence count ``n`` for each of ``token_ids``."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def read_counts(shard: Shard, _start: int):
            token_counts = [
                shard.tokens.rank(token_id, len(shard.tokens))
                for token_id in unique_ids
            ]
            yield {"token_id": unique_ids, "n": np.array(token_counts, np.int64)}

        shard_counts_df = self._scan(read_counts, "token_id long, n long")
        return shard_counts_df.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and in-document index ``token_no`` per occurrence."""

        def read_occurrences(shard: Shard, start: int):
            offsets = sizes_to_offsets(shard.sizes)
            total = shard.tokens.rank(token_id, len(shard.tokens))
            for batch_start in range(0, total, _ROWS_PER_BATCH):
                ranks = np.arange(
                    batch_start, min(batch_start + _ROWS_PER_BATCH, total)
                )
                positions = shard.tokens.select(token_id, ranks)
                doc_indices = np.searchsorted(offsets, positions, "right") - 1
                yield {
                    "position": start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "token_no": positions - offsets[doc_indices],
                }

        return self._scan(read_occurrences, "position long, doc_id long, token_no long")
