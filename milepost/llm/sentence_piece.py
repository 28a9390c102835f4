"""SentencePiece encoding and decoding, producing the same ids as the ``sentencepiece`` library.

Texts are split into words at boundaries that no piece can span. Each input block emits its distinct
words, the relational lattice segments them, and the results are joined back to the block. The
lattice therefore processes a word once regardless of its frequency, no row is shuffled per
occurrence, and nothing that grows with the corpus is broadcast.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StructField,
    StructType,
)
from sentencepiece import SentencePieceProcessor

from milepost.llm.batches import (
    build_list_array,
    chunk_by_bytes,
    find_runs,
    text_or_empty,
    probe_blocks,
)
from milepost.llm.lattice import segment_words
from milepost.llm.piece_table import SPACE_MARK, PieceModel
from milepost.llm.words import TokenizedTexts, split_words
from milepost.session import get_shuffle_partitions
from milepost.sources.scratch import materialize

# Roughly this many blocks share a word's segmentation, which bounds the per-word block list.
BLOCKS_PER_REGION = 1024
# Keeps each task's lattice edges in memory and makes it rare for blocks to share a task.
TASKS_PER_BLOCK = 4
SHARDS_PER_PARTITION = 64
IDS_PER_CHUNK = 2**21


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Add an ``ids`` column with the token ids of each row's ``text``.

    If ``verify`` is set, the same task decodes the ids and adds a ``round_trip`` column indicating
    whether the result matches the text. This uses far less memory than a separate ``decode``.

    Null text is returned as an empty string with no ids. Texts and words are never truncated. All
    rows are preserved, including duplicates, as are all columns except those replaced by a new
    column of the same name. Empty input produces an empty result.
    """
    new_columns = {"ids": ArrayType(IntegerType())} | (
        {"round_trip": BooleanType()} if verify else {}
    )
    docs, block = _assign_block_ids(docs.drop(*new_columns))
    texts = docs.select(block.alias("block"), text_or_empty().alias("text"))
    row_struct = F.struct("*").withField("text", text_or_empty())
    rows = docs.select(block.alias("block"), row_struct.alias("row"))
    serialized = model.serialized
    n_pieces = model.n_pieces
    unknown_id = model.unknown_id
    can_split = model.may_cut()
    piece_bytes = model.spellings()
    decode_batch = _make_decoder(model)

    def pretokenize(
        processor: SentencePieceProcessor, strings: pa.Array
    ) -> TokenizedTexts:
        normalized = map(processor.normalize, strings.to_numpy(zero_copy_only=False))
        unescaped = pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalized], pa.string()
        )
        return split_words(unescaped, can_split)

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=serialized)
        for block_id, batch in _split_by_block(batches):
            strings = batch["text"]
            vocabularies = [
                pretokenize(processor, strings[chunk]).vocabulary
                for chunk in chunk_by_bytes(strings)
            ]
            # Sorted words compress much better in the shuffle.
            words = pa.chunked_array(vocabularies).unique().sort()
            yield pa.record_batch(
                {"word": words, "block": pa.repeat(block_id, len(words))}
            )

    def encode_block(
        encodings: pa.RecordBatch, compressed_batches: Iterable[pa.RecordBatch]
    ):
        processor = SentencePieceProcessor(model_proto=serialized)
        block_words = _concat_piece_bytes(encodings["ids"], piece_bytes)
        for batch in _decompress_batches(compressed_batches):
            words = pretokenize(processor, batch["row"].field("text"))
            ids_by_word = encodings["ids"].take(
                pc.index_in(words.vocabulary, block_words).to_numpy()
            )
            ids = _collapse_unknown_ids(
                words.substitute(ids_by_word), n_pieces, unknown_id
            )
            checks = (
                [pc.equal(decode_batch(ids), batch["row"].field("text"))]
                if verify
                else []
            )
            yield pa.record_batch([batch["row"], ids, *checks], ["row", *new_columns])

    n_blocks = max(1, docs.rdd.getNumPartitions())
    encodings = _encode_block_words(
        texts.mapInArrow(extract_distinct_words, "word binary, block long"),
        model,
        n_blocks,
    )
    compressed_batches = rows.mapInArrow(_compress_batches, "block long, parcel binary")
    schema = StructType(
        [rows.schema["row"], *map(StructField, new_columns, new_columns.values())]
    )
    encoded = probe_blocks(
        encodings, compressed_batches, encode_block, schema, TASKS_PER_BLOCK * n_blocks
    )
    return encoded.select("row.*", *new_columns)


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    This inverts ``encode`` up to the model's normalisation and unknown characters. Control, null
    and out-of-range ids produce no text. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return F.arrow_udf(_make_decoder(model), "string")(ids.cast("array<int>"))


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    processor = SentencePieceProcessor(model_proto=model.serialized)
    piece_bytes = pa.array(
        [_get_piece_bytes(processor, id_) for id_ in range(len(processor))] + [b""]
    )
    prefix = b" " if processor.normalize("a").startswith(SPACE_MARK) else b""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        end_offsets = np.cumsum(
            id_lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int64
        )
        texts = []
        for chunk in find_runs(end_offsets // IDS_PER_CHUNK):
            joined = _concat_piece_bytes(id_lists[chunk], piece_bytes).to_pylist()
            texts += [
                text.removeprefix(prefix).decode(errors="replace") for text in joined
            ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return decode_batch


def _assign_block_ids(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Return a DataFrame that is safe to scan twice and a block id that is stable across scans.

    A block is a file split. Input that is not file-backed is materialized first.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
        block = F.xxhash64(
            file_metadata["file_path"], file_metadata["file_block_start"]
        )
        docs.select(block)
    except AnalysisException:
        return _assign_block_ids(materialize(docs))
    return docs, block


def _encode_block_words(
    block_words: DataFrame, model: PieceModel, n_blocks: int
) -> DataFrame:
    """Encode each distinct ``block, word`` row as ``block, ids``. The ids reconstruct the word."""
    n_partitions = max(
        TASKS_PER_BLOCK * n_blocks, get_shuffle_partitions(block_words.sparkSession)
    )
    region = F.pmod("block", F.lit(math.ceil(n_blocks / BLOCKS_PER_REGION)))
    shard = F.pmod(
        F.xxhash64("word", region), F.lit(n_partitions * SHARDS_PER_PARTITION)
    )
    words = (
        block_words.repartition(n_partitions, shard)
        .groupBy("word", shard.alias("shard"))
        .agg(F.collect_set("block").alias("blocks"))
    )
    segmented = segment_words(words, model, partitioned_by=["shard"])
    return segmented.select(F.explode("blocks").alias("block"), "ids")


def _split_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for block_id in batch["block"].unique():
            yield block_id, batch.filter(pc.equal(batch["block"], block_id))


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress rows into Arrow IPC chunks, which are much smaller to shuffle than single rows."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for block_id, batch in _split_by_block(batches):
        rows = batch.select(["row"])
        for chunk in chunk_by_bytes(rows["row"].field("text")):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows[chunk])
            yield pa.record_batch(
                {"block": [block_id], "parcel": [sink.getvalue().to_pybytes()]}
            )


def _decompress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pa.ipc.open_stream(payload.as_py())


def _concat_piece_bytes(ids: pa.ListArray, piece_bytes: pa.Array) -> pa.Array:
    """Concatenate each id list's piece bytes. Null and out-of-range ids map to the last entry."""
    ids = pa.concat_arrays([ids])
    unsigned_ids = ids.values.fill_null(-1).to_numpy().view(np.uint32)
    pieces = piece_bytes.take(np.minimum(unsigned_ids, len(piece_bytes) - 1))
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces), b"")


def _collapse_unknown_ids(
    ids: pa.ListArray, n_pieces: int, unknown_id: int
) -> pa.ListArray:
    """Replace each run of out-of-vocabulary bytes with a single unknown id."""
    values = ids.values.to_numpy()
    if not (is_unknown := values >= n_pieces).any():
        return ids
    text_indices = ids.value_parent_indices().to_numpy()
    keep_mask = ~(
        is_unknown & np.roll(is_unknown, 1) & (np.diff(text_indices, prepend=-1) == 0)
    )
    return build_list_array(
        np.where(is_unknown, unknown_id, values)[keep_mask],
        text_indices[keep_mask],
        len(ids),
    )


def _get_piece_bytes(processor: SentencePieceProcessor, id_: int) -> bytes:
    piece = processor.id_to_piece(id_)
    if processor.is_byte(id_):
        return bytes([int(piece[1:-1], 16)])
    if processor.is_control(id_) or processor.is_unknown(id_):
        piece = processor.decode([id_])
    return piece.replace(SPACE_MARK, " ").encode()
