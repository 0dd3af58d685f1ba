"""Tokenized corpus shards that can be read, counted and searched without decompression.

    <folder>/shard-<name>.wm     a wavelet matrix, with document ids and lengths as metadata
    <folder>/manifest/           Parquet: each shard file and the position of its first token

Documents are range-partitioned and sorted by id, and each task tokenizes its partition and writes
it as files of bounded size. Every task attempt uses unique file names, and only files listed in
the manifest are read, so a lost executor cannot expose partial or duplicate shards. Executors
access the folder through Arrow filesystems.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlprep.llm.arrays import offsets_of
from crawlprep.llm.batches import (
    binary_column,
    chunk_slices,
    map_batches,
    map_groups,
    slices_from_offsets,
)
from crawlprep.llm.piece_encoder import shared_encoder
from crawlprep.llm.wavelet import WaveletMatrix, write_matrix
from crawlprep.operators.joins import lookup_join
from crawlprep.operators.ordered import scan_groups, total
from crawlprep.storage import files
from crawlprep.storage.workspace import Workspace

SHARD_TOKENS = 2**23

_ENCODED_BYTES = 8 * 2**20
_TOKENS_PER_BATCH = 2**20
_WRITTEN_SHARDS_SCHEMA = """task int, number int, file string, n_tokens long, n_documents long,
    first_doc_id long, last_doc_id long, size_bytes long"""
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each ``text``, append ``end_id``, and write shards in ascending ``doc_id`` order.

    ``tokenizer_path`` is a JSON file in the ``tokenizers`` library format. A shard is closed after
    the document that brings it to ``shard_tokens``, so long texts are never truncated or split.
    A null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Null
    ids sort first. Rows with duplicate ids are all kept, ordered by a hash of their text. Other
    columns are ignored, and empty input produces no shards. Raises ``FileExistsError`` if
    ``folder`` already has a manifest.
    """
    spark = docs.sparkSession
    shards = TokenShards(docs.sparkSession, folder)
    if files.exists(spark, shards.manifest_path):
        raise FileExistsError(f"{folder} already holds token shards")
    tokenizer_json = spark.sparkContext.broadcast(
        files.read_bytes(spark, tokenizer_path).decode()
    )
    uri = files.to_arrow_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_batches(batches, tokenizer_json.value)
        for shard_index, shard in enumerate(_group_into_shards(encoded, shard_tokens)):
            shard_key = {"task": TaskContext.get().partitionId(), "number": shard_index}
            shard_key = {
                name: pa.array([value], pa.int32()) for name, value in shard_key.items()
            }
            yield pa.record_batch(shard_key | _write_shard(uri, shard, end_id))

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast(
        "binary"
    )
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    sort_keys = "doc_id", F.xxhash64("text")
    # Break ties by input partition id so that many identical rows are spread across tasks.
    partitioned = rows.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    partitioned = partitioned.sortWithinPartitions(*sort_keys).drop("origin")
    with Workspace(spark, "manifest") as scratch:
        shard_stats = scratch.save(
            map_batches(partitioned, write_partition, _WRITTEN_SHARDS_SCHEMA)
        ).withColumn("all", F.lit(0))
        order_by = ["task", "number"]
        prefix_sums = {"start": total("n_tokens")}
        manifest = scan_groups(
            shard_stats, ["all"], order_by, earlier=prefix_sums, workspace=scratch
        )
        manifest.drop("all", "task", "number").write.parquet(shards.manifest_path)
    return shards


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"], _ENCODED_BYTES):
            token_ids = shared_encoder(tokenizer_json).encode(batch["text"][chunk])
            yield pa.record_batch(
                {"doc_id": pa.concat_arrays([batch["doc_id"][chunk]]), "ids": token_ids}
            )


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[list[pa.RecordBatch]]:
    shard, remaining = [], shard_tokens
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            n_docs = min(int(end_offsets.searchsorted(remaining)) + 1, len(batch))
            shard.append(batch[:n_docs])
            batch = batch[n_docs:]
            remaining = remaining - end_offsets[n_docs - 1]
            if remaining <= 0:
                yield shard
                shard, remaining = [], shard_tokens
    if shard:
        yield shard


def _write_shard(
    uri: str, shard: list[pa.RecordBatch], end_id: int
) -> dict[str, Sequence]:
    doc_ids = pa.concat_arrays([batch["doc_id"] for batch in shard])
    lengths = [batch["ids"].value_lengths().to_numpy() for batch in shard]
    token_ids = np.concatenate(
        [
            np.insert(batch["ids"].flatten().to_numpy(), np.cumsum(doc_lengths), end_id)
            for batch, doc_lengths in zip(shard, lengths)
        ]
    )
    doc_index = pa.table({"doc_id": doc_ids, "n_tokens": np.concatenate(lengths) + 1})
    metadata = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(metadata, doc_index.schema, options=options) as writer:
        writer.write_table(doc_index)

    (filesystem, folder), file_name = (
        fs.FileSystem.from_uri(uri),
        f"{files.generate_unique_name('shard')}.wm",
    )
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(f"{folder}/{file_name}") as file:
        write_matrix(file, token_ids, metadata.getvalue().to_pybytes())
        size_bytes = file.tell()
    return {
        "file": [file_name],
        "n_tokens": [len(token_ids)],
        "n_documents": [len(doc_ids)],
        "first_doc_id": doc_ids[:1],
        "last_doc_id": doc_ids[-1:],
        "size_bytes": [size_bytes],
    }


class _ShardReader:
    """Reader for an open shard, with its document ``offsets`` and its ``start`` in the corpus."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.matrix = WaveletMatrix(file)
        self.start = start
        doc_index = pa.ipc.open_stream(self.matrix.note).read_next_batch()
        self.doc_ids = doc_index["doc_id"]
        self.offsets = offsets_of(doc_index["n_tokens"].to_numpy())

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, "right") - 1

    def documents(
        self, doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
    ) -> dict:
        """Build output columns for consecutive documents from their offsets and token ids."""
        return {
            "doc_id": doc_ids,
            "start": self.start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": binary_column(token_ids, offsets - offsets[0]),
        }

    def places(self, positions: np.ndarray) -> dict[str, Sequence]:
        doc_idx = self.document_at(positions)
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_idx),
            "offset": positions - self.offsets[doc_idx],
        }


@contextmanager
def _open_shard(uri: str, file_name: str, start: int) -> Iterator[_ShardReader]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(f"{folder}/{file_name}") as file:
        yield _ShardReader(file, start)


class TokenShards:
    """Query API for the shards in ``folder``. A ``position`` is a zero-based corpus token offset.

    Each read is a Spark job over the manifest rows, in which tasks open the shard files directly.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.manifest_path = files.join(folder, "manifest")

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its ``start``, token and document counts, size and id range."""
        return self.spark.read.parquet(self.manifest_path)

    def documents_between(self, first_id: int, last_id: int) -> DataFrame:
        """Return the rows of :meth:`documents` with ids from ``first_id`` to ``last_id`` inclusive.

        Shards outside the range are pruned, and only the blocks needed for the matching documents
        are read. Null ids never match.
        """

        def read_shard(shard: _ShardReader) -> Iterator[dict]:
            null_count = shard.doc_ids.null_count
            non_null_ids = shard.doc_ids.drop_null().to_numpy()
            first = null_count + int(non_null_ids.searchsorted(first_id))
            end = max(
                first, null_count + int(non_null_ids.searchsorted(last_id, "right"))
            )
            doc_ids = shard.doc_ids[first:end]
            doc_offsets = shard.offsets[first : end + 1]
            for chunk in slices_from_offsets(
                doc_offsets - doc_offsets[0], _TOKENS_PER_BATCH
            ):
                offsets = doc_offsets[chunk.start : chunk.stop + 1]
                token_ids = shard.matrix.access(np.arange(offsets[0], offsets[-1]))
                yield shard.documents(doc_ids[chunk], offsets, token_ids)

        starts_after_range = (F.col("first_doc_id") > last_id).eqNullSafe(True)
        matching_shards = self.manifest().filter(
            ~starts_after_range & (F.col("last_doc_id") >= first_id)
        )
        return self._from_each(read_shard, _DOCUMENTS_SCHEMA, matching_shards)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

        ``token_ids`` is packed as 32-bit little-endian integers.
        """

        def read_shard(shard: _ShardReader) -> Iterator[dict]:
            token_ids = shard.matrix.decode()
            for chunk in slices_from_offsets(shard.offsets, _TOKENS_PER_BATCH):
                offsets = shard.offsets[chunk.start : chunk.stop + 1]
                yield shard.documents(
                    shard.doc_ids[chunk], offsets, token_ids[offsets[0] : offsets[-1]]
                )

        return self._from_each(read_shard, _DOCUMENTS_SCHEMA)

    def count(self, token_ids: Sequence[int] | None = None) -> DataFrame:
        """Return the ``count`` of each ``token_id``, computed with wavelet matrix rank queries.

        If ``token_ids`` is None, every token that occurs in the corpus is counted.
        """
        requested_ids = (
            None if token_ids is None else np.unique(np.array(token_ids, np.int64))
        )

        def count_tokens(shard: _ShardReader) -> Iterator[dict]:
            present_ids, counts = shard.matrix.counts(requested_ids)
            yield {"token_id": present_ids.astype(np.int64), "count": counts}
            if requested_ids is not None:
                missing_ids = np.setdiff1d(requested_ids, present_ids)
                yield {"token_id": missing_ids, "count": np.zeros_like(missing_ids)}

        counts = self._from_each(count_tokens, "token_id long, count long")
        return counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the ``position``, ``doc_id`` and ``offset`` of each match of a token sequence.

        Matches never cross document boundaries. The rarest token is located with select queries,
        and the remaining tokens are verified with access queries.
        """
        if not len(token_ids):
            raise ValueError("Give at least one token id to look for")

        def find_matches(shard: _ShardReader) -> Iterator[dict]:
            matrix = shard.matrix
            rarest_idx, *other_indices = np.argsort(
                [matrix.count(token_id) for token_id in token_ids]
            )
            rarest_positions = matrix.locate(token_ids[rarest_idx])
            doc_idx = shard.document_at(rarest_positions)
            starts = rarest_positions - rarest_idx
            doc_start = shard.offsets[doc_idx]
            doc_end = shard.offsets[doc_idx + 1]
            starts = starts[
                (starts >= doc_start) & (starts + len(token_ids) <= doc_end)
            ]
            for i in other_indices:
                starts = starts[matrix.access(starts + i) == token_ids[i]]
            yield shard.places(starts)

        return self._from_each(find_matches, "position long, doc_id long, offset long")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up ``doc_id``, ``offset`` and ``token_id`` for each distinct corpus ``position``."""
        manifest = self.manifest()
        uri = files.to_arrow_uri(self.spark, self.folder)
        n_shards, mean_tokens = manifest.agg(
            F.count("*"), F.ceil(F.avg("n_tokens"))
        ).first()
        # Bin positions by the mean shard length to turn the range join into an equi-join.
        bin_width = mean_tokens or 1
        shard_end = F.col("start") + F.col("n_tokens")
        covered_bins = F.expr(
            f"sequence(start DIV {bin_width}, (start + n_tokens - 1) DIV {bin_width})"
        )
        shards_by_bin = (
            manifest.withColumn("stretch", F.explode(covered_bins))
            .groupBy("stretch")
            .agg(F.collect_list(F.struct("file", "start", "n_tokens")).alias("shards"))
        )
        requested = positions.select(F.col("position").cast("long")).distinct()
        requested = requested.withColumn("stretch", F.expr(f"position DIV {bin_width}"))
        shard_positions = (
            lookup_join(
                requested,
                shards_by_bin,
                "stretch",
                "inner",
                lookup_bytes=256 * n_shards,
            )
            .select("position", F.inline("shards"))
            .filter(
                (F.col("position") >= F.col("start")) & (F.col("position") < shard_end)
            )
        )

        def read_tokens(group: pa.Table) -> pa.Table:
            with _open_shard(
                uri, group["file"][0].as_py(), group["start"][0].as_py()
            ) as shard:
                local_positions = group["position"].to_numpy() - shard.start
                token_ids = shard.matrix.access(local_positions).astype(np.int64)
                return pa.table(shard.places(local_positions) | {"token_id": token_ids})

        # Positions are distinct, so each group has at most _TOKENS_PER_BATCH rows.
        shard_positions = shard_positions.withColumn(
            "batch", F.expr(f"position DIV {_TOKENS_PER_BATCH}")
        )
        schema = "position long, doc_id long, offset long, token_id long"
        return map_groups(shard_positions, ["start", "batch"], read_tokens, schema)

    def _from_each(
        self,
        read_fn: Callable[[_ShardReader], Iterable[dict]],
        schema: str,
        manifest: DataFrame | None = None,
    ) -> DataFrame:
        uri = files.to_arrow_uri(self.spark, self.folder)
        manifest = self.manifest() if manifest is None else manifest

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with _open_shard(uri, entry["file"], entry["start"]) as shard:
                    yield from map(pa.record_batch, read_fn(shard))

        n_partitions = max(
            1, min(manifest.count(), 8 * self.spark.sparkContext.defaultParallelism)
        )
        return map_batches(
            manifest.select("file", "start").repartition(n_partitions),
            read_partition,
            schema,
        )
