"""Pack related documents together into training sequences.

Each sequence starts with a seed document and is filled with its best unused BM25 neighbours from
the whole corpus. A single-shard corpus is packed in one task. A larger corpus is encoded and
indexed per shard, each seed searches all shards, and tokens are then shuffled to their sequences.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    octet_length,
    pmod,
    rank,
    row_number,
    shiftright,
    xxhash64,
)

from lakewarden.frames import broadcast_if_small, create_local_df, materialize
from lakewarden.llm.arrays import (
    to_string_array,
    slice_by_size,
    hash_spans,
    lengths_to_offsets,
    run_offsets,
    get_utf8_buffers,
)
from lakewarden.llm.bm25 import Bm25Index
from lakewarden.llm.bm25_shards import (
    POSTINGS,
    SPARE_MATCHES,
    ShardedBm25Index,
    joined_postings,
    shard_postings,
)
from lakewarden.llm.filling import MATCHES_AT_ONCE, Piece, fill_sequences
from lakewarden.llm.tasks import select_id_and_text, map_batches, release_memory
from lakewarden.llm.tokens import ID_BYTES, EncodedTexts, Segments, Tokenizer
from lakewarden.session import session_settings
from lakewarden.storage import new_scratch_path

# Added to each document's byte length when sizing shards, which also bounds the rows per shard.
ROW_OVERHEAD_BYTES = 256

_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, ids binary, pieces array<struct<
    doc_id: long, copy: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_PART_SCHEMA = f"""key long, {POSTINGS}, skipped long, documents array<struct<
    doc_id: long, first_copy: long, copies: long, doc_tokens: long, ids: binary>>"""
_PLACEMENT_SCHEMA = (
    "sequence_id long, place int, document long, copy long, start long, length long"
)
_WORD_STRIP_CHARS = string.whitespace + string.punctuation
_SEQUENCE_BATCH_SIZE = 256
_PLACEMENT_BATCH_SIZE = 50_000
_MAX_BROADCAST_PLACEMENTS = 1_000_000
_TOKEN_ID_BATCH_SIZE = 1 << 17
# Encoding needs several times the memory of the input text, so shards are encoded in chunks.
_MAX_BATCH_BYTES = 6 << 20
_SHARD_SETTINGS = {
    # Arrow batches are copied several times off-heap, so transfer each shard in small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    # Parquet pages are also copied during compression, and by default take 100 rows of any size.
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.check.estimate": "false",
    # Avoid combining files into one partition, so shards are spread evenly across cores.
    "spark.sql.files.openCostInBytes": str(1 << 30),
    # Every step is materialized, so its shuffle files can be cleaned up afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    end_id: int,
    pad_id: int = 0,
    max_tokens: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 24 << 20,
    max_tasks: int = 100_000,
) -> DataFrame:
    """Return one row per sequence, with ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    Each document is encoded as its tokens followed by ``end_id``, and each token belongs to exactly
    one piece. ``ids`` holds little-endian uint32 values, padded with ``pad_id`` to ``max_tokens``
    unless ``n_tokens`` is a power of two. Sequence ids are unique but not consecutive, and results
    are deterministic. Texts are indexed in shards of about ``shard_bytes`` and every shard is
    searched for neighbours, so search cost is quadratic in corpus size. The driver holds a few
    numbers per document. If there are more shards than ``max_tasks``, each task processes several,
    which does not affect the result.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many sequences as
    needed. Rows with duplicate ids are all packed and numbered by ``copy``; identical rows share a
    sequence only if no other documents remain. Rows with a null id are dropped. Other columns are
    ignored, and empty input returns no rows.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens is at least 1")
    texts = select_id_and_text(docs, id_col, text_col)
    row_bytes = octet_length("text").cast("long") + ROW_OVERHEAD_BYTES
    num_shards = (texts.agg(F.sum(row_bytes)).first()[0] or 0) // shard_bytes + 1
    shard = pmod(xxhash64("id"), lit(num_shards)).cast("int")
    num_tasks = min(num_shards, max_tasks)
    deduped_df = _deduplicate_with_counts(
        texts.withColumn("shard", shard).repartitionById(num_tasks, "shard")
    )
    packer = _SequencePacker(tokenizer, end_id, pad_id, max_tokens, 2 * shard_bytes)
    if num_shards == 1:
        return map_batches(deduped_df, packer.pack, _SEQUENCE_SCHEMA)
    with session_settings(docs.sparkSession, _SHARD_SETTINGS):
        parts = materialize(
            map_batches(deduped_df, packer.encode, _PART_SCHEMA), "encoded-shards"
        )
        pieces = _place_pieces_across_shards(parts, max_tokens, num_shards, num_tasks)
    partitioned_df = pieces.repartitionById(
        num_tasks, shiftright("sequence_id", 32).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("sequence_id", "place").drop(
        "place"
    )
    return map_batches(sorted_df, packer.assemble, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of the sequence's ``ids``."""
    ids_expr = (
        f"substring(ids, {ID_BYTES} * piece.offset + 1, {ID_BYTES} * piece.length)"
    )
    pieces_expr = (
        f"inline(transform(pieces, piece -> struct(piece, {ids_expr} AS ids)))"
    )
    return sequences.selectExpr("sequence_id", pieces_expr).select(
        "piece.*", "sequence_id", "ids"
    )


def _deduplicate_with_counts(sharded_df: DataFrame) -> DataFrame:
    """Deduplicate and sort rows, adding each row's first ``copy`` index and ``copies`` count."""
    id_window = Window.partitionBy("shard", "id").orderBy("text")
    copy_idx = row_number().over(id_window) - 1
    first_copy_idx = rank().over(id_window) - 1
    copy_cols = {
        "copy": copy_idx,
        "before": first_copy_idx,
        "copies": count("*").over(id_window) - first_copy_idx,
    }
    deduped_df = (
        sharded_df.withColumns(copy_cols).filter("copy = before").drop("before")
    )
    return deduped_df.sortWithinPartitions("shard", "id", "text")


def _place_pieces_across_shards(
    parts: DataFrame, max_tokens: int, num_shards: int, num_tasks: int
) -> DataFrame:
    """Search all parts and return each piece with its token ids and sequence position (``place``)."""
    spark = parts.sparkSession
    sizes = parts.select(
        "key", "skipped", "documents.doc_tokens", "documents.copies"
    ).dropna()
    sizes = sizes.toArrow().sort_by([("key", "ascending"), ("skipped", "ascending")])
    lengths, copies = (
        pc.list_flatten(sizes[name]).to_numpy() for name in ("doc_tokens", "copies")
    )
    keys, first_rows = np.unique(sizes["key"].to_numpy(), return_index=True)
    part_offsets = lengths_to_offsets(pc.list_value_length(sizes["copies"]).to_numpy())[
        first_rows
    ]
    layout = (
        {"key": key, "part": part, "first": part_offsets[part]}
        for part, key in enumerate(keys)
    )
    layout = create_local_df(spark, layout, "key long, part int, first long")
    parts = parts.join(broadcast(layout), "key")

    index = ShardedBm25Index(parts.filter("skipped IS NULL"), num_tasks)
    max_seeds = max(MATCHES_AT_ONCE // (SPARE_MATCHES * len(keys)), 1)
    sequences = fill_sequences(
        lambda *request: index.search(*request).neighbours,
        lengths,
        copies,
        max_tokens,
        max_seeds,
    )
    placements = _materialize_placements(
        spark, sequences, int(lengths @ copies) // (max_tokens * num_shards) + 1
    )

    exploded_df = parts.selectExpr("first + skipped AS first", "posexplode(documents)")
    documents = exploded_df.selectExpr("first + pos AS document", "col.*")
    placed_df = documents.join(
        broadcast_if_small(placements, _MAX_BROADCAST_PLACEMENTS), "document"
    )
    bytes_per_token = "(octet_length(ids) DIV doc_tokens)"
    ids_expr = f"substring(ids, {bytes_per_token} * start + 1, {bytes_per_token} * length) AS ids"
    piece_exprs = (
        "doc_id",
        "first_copy + copy AS copy",
        "start",
        "length",
        "doc_tokens",
        ids_expr,
    )
    return placed_df.selectExpr("sequence_id", "place", *piece_exprs)


def _materialize_placements(
    spark: SparkSession, sequences: Iterable[list[Piece]], per_shard: int
) -> DataFrame:
    """Write piece placements to Parquet incrementally, with ``per_shard`` sequences per shard."""
    path = new_scratch_path(spark, "piece-places")
    column_names = ["sequence_id", "place", *Piece._fields]
    rows = (
        ((sequence_idx // per_shard << 32) + sequence_idx % per_shard, position, *piece)
        for sequence_idx, pieces in enumerate(sequences)
        for position, piece in enumerate(pieces)
    )
    while len(
        chunk := np.fromiter(
            islice(rows, _PLACEMENT_BATCH_SIZE), (np.int64, len(column_names))
        )
    ):
        placements = spark.createDataFrame(
            pa.table(list(chunk.T), column_names), _PLACEMENT_SCHEMA
        )
        placements.write.mode("append").parquet(path)
    return spark.read.schema(_PLACEMENT_SCHEMA).parquet(path)


@dataclass(frozen=True)
class _SequencePacker:
    tokenizer: Tokenizer
    end_id: int
    pad_id: int
    max_tokens: int
    max_load: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Pack a single-shard corpus into sequences."""
        if non_empty_batches := list(filter(len, batches)):
            yield from self._sequences(
                self._pieces(pa.Table.from_batches(non_empty_batches))
            )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """For each part of a shard, yield rows of tokenized documents and one row of postings.

        A shard has a single part, unless duplicates of one id have made it too large.
        """
        for shard, shard_batches in groupby(
            _split_batches_by_shard(batches), lambda b: b["shard"][0].as_py()
        ):
            for key, part in enumerate(
                _group_batches_by_size(shard_batches, self.max_load), shard << 32
            ):
                yield from ([[key], *row] for row in self._encoded_part(part))
                release_memory()

    def assemble(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Assemble sequences from pieces that are already sorted by sequence and position."""
        columns = (batch.to_pydict().values() for batch in batches)
        return self._sequences(
            piece for values in columns for piece in zip(*values, strict=True)
        )

    def _encoded_part(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        postings, doc_offset = [], 0
        for batch_group in _group_batches_by_size(batches, _MAX_BATCH_BYTES):
            chunk = pa.concat_batches(list(batch_group))
            encoded = self.tokenizer.encode(to_string_array(chunk["text"]))
            postings.append(_build_postings(encoded.segments))
            for start, documents in self._documents(chunk, encoded):
                yield [*([None] for _ in postings[-1]), [doc_offset + start], documents]
            doc_offset += len(chunk)
            del chunk, encoded
            release_memory()
        yield [[value] for value in (*joined_postings(postings), None, None)]

    def _documents(
        self, chunk: pa.RecordBatch, encoded: EncodedTexts
    ) -> Iterator[tuple]:
        """Yield ``(start index, documents)`` for small batches of documents with their token ids."""
        lengths = encoded.counts() + 1
        for rows in slice_by_size(lengths, _TOKEN_ID_BATCH_SIZE):
            token_arrays = (
                self._ids(encoded, doc_idx) for doc_idx in range(rows.start, rows.stop)
            )
            # Store and shuffle token ids in the narrowest dtype that fits each document's ids.
            packed_ids = [
                ids.astype(np.min_scalar_type(ids.max())).tobytes()
                for ids in token_arrays
            ]
            input_cols = (chunk[name][rows] for name in ("id", "copy", "copies"))
            field_names = ["doc_id", "first_copy", "copies", "doc_tokens", "ids"]
            documents = pa.StructArray.from_arrays(
                [*input_cols, lengths[rows], packed_ids], field_names
            )
            yield rows.start, pa.ListArray.from_arrays([0, len(documents)], documents)

    def _pieces(self, corpus: pa.Table) -> Iterator[tuple]:
        doc_ids = corpus["id"].to_pylist()
        first_copies = corpus["copy"].to_pylist()
        encoded = self.tokenizer.encode(to_string_array(corpus["text"]))
        index = Bm25Index(_extract_terms(encoded.segments)[1])
        lengths = encoded.counts() + 1
        copies = corpus["copies"].to_numpy()
        get_token_ids = lru_cache(1)(lambda doc_idx: self._ids(encoded, doc_idx))
        sequences = fill_sequences(
            lambda *_: index.neighbours, lengths, copies, self.max_tokens
        )
        for sequence_id, pieces in enumerate(sequences):
            for doc_idx, copy, start, length in pieces:
                doc_key = (doc_ids[doc_idx], first_copies[doc_idx] + copy)
                ids = get_token_ids(doc_idx)
                yield sequence_id, *doc_key, start, length, len(ids), ids[start:][
                    :length
                ].tobytes()

    def _ids(self, encoded: EncodedTexts, doc_idx: int) -> np.ndarray:
        return np.append(encoded.ids_of(doc_idx), np.uint32(self.end_id))

    def _sequences(self, pieces: Iterable[tuple]) -> Iterator[list]:
        rows = (
            self._sequence(*sequence) for sequence in groupby(pieces, itemgetter(0))
        )
        return (
            list(zip(*batch, strict=True))
            for batch in batched(rows, _SEQUENCE_BATCH_SIZE)
        )

    def _sequence(self, sequence_id: int, pieces: Iterable[tuple]) -> tuple:
        ids = np.full(self.max_tokens, self.pad_id, "<u4")
        offset = 0
        placements = []
        for _, doc_id, copy, start, length, doc_tokens, token_bytes in pieces:
            ids[offset : offset + length] = np.frombuffer(
                token_bytes, f"u{len(token_bytes) // length}"
            )
            placements.append((doc_id, copy, start, length, doc_tokens, offset))
            offset += length
        return (
            sequence_id,
            offset,
            (ids[:offset] if offset.bit_count() == 1 else ids).tobytes(),
            placements,
        )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(run_offsets(batch["shard"].to_numpy())):
            yield batch[start:stop]


def _group_batches_by_size(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[Iterator]:
    """Lazily group batches, ending each group once it exceeds ``max_bytes``.

    The groups share one underlying iterator, so they must be consumed in order.
    """

    def iter_group(first_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        total_bytes = 0
        for batch in chain([first_batch], batches):
            yield batch
            total_bytes += batch.nbytes + ROW_OVERHEAD_BYTES * len(batch)
            if total_bytes > max_bytes:
                return

    return map(iter_group, batches)


def _build_postings(segments: Segments) -> list:
    vocabulary, doc_terms = _extract_terms(segments)
    data, offsets = get_utf8_buffers(vocabulary)
    return shard_postings(
        doc_terms, hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)
    )


def _extract_terms(
    segments: Segments,
) -> tuple[pa.LargeStringArray, Iterator[np.ndarray]]:
    """Return the vocabulary and each text's term ids, derived from the tokenizer's segments."""
    words = pc.utf8_lower(pc.ascii_trim(segments.distinct, _WORD_STRIP_CHARS))
    is_word = pc.binary_length(words).to_numpy() > 0
    dict_encoded = words.dictionary_encode()
    term_ids = np.where(is_word, dict_encoded.indices.to_numpy(), np.int32(-1))
    release_memory()
    doc_terms = (
        term_ids.take(segments.codes[start:stop])
        for start, stop in pairwise(segments.offsets)
    )
    return dict_encoded.dictionary, (terms[terms >= 0] for terms in doc_terms)
