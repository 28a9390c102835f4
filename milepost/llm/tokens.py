"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm.batches import chunk_by_bytes, with_memory_release, text_or_empty
from milepost.llm.words import split_words

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 256
# Smaller than the default chunk size, since the tokenizer and the word cache also use memory.
BYTES_PER_ENCODING = 2 * 2**20

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ID_LIST_TYPE = pa.list_(pa.uint32())


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into ``doc_id, piece, start, length, ids`` rows.

    Each document is encoded with the given ``tokenizers`` file and terminated with ``eos_id``.
    Only documents longer than ``max_length`` are split, and only the first piece may be shorter
    than that. ``start`` is the piece's token offset in the document, and ``ids`` holds its token
    ids as little-endian 32-bit integers.

    Null or empty text yields only ``eos_id``. Each row is a separate document, even if it is a
    duplicate or has a null id. Other columns are ignored. Empty input produces an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = _WordEncoder if _is_plain_byte_level(tokenizer_json) else _TextEncoder

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_cls(tokenizer_json)
            for chunk in chunk_by_bytes(batch["text"], BYTES_PER_ENCODING):
                # Arrow's pool retains freed memory, which numpy and the tokenizer cannot reuse.
                pa.default_memory_pool().release_unused()
                ids = encoder.encode(batch["text"][chunk])
                yield _split_into_pieces(
                    batch["doc_id"][chunk], ids, max_length, eos_id
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(with_memory_release(tokenize_batches), _PIECES_SCHEMA)


class _TextEncoder:
    """Encodes whole texts, single-threaded by default because each task has one core."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encoded], _ID_LIST_TYPE)


class _WordEncoder(_TextEncoder):
    """Produces the same ids as ``_TextEncoder`` several times faster by caching word encodings.

    Text is split only where byte-level BPE always splits: between an ASCII letter and a following
    ASCII non-letter, and at the start of a whitespace run. Added tokens are never split.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        byte_values = np.arange(256)
        is_letter = np.array([bytes([value]).isalpha() for value in byte_values])
        self._may_cut = np.outer(is_letter, ~is_letter & (byte_values < 0x80))
        space_last_bytes = [
            chr(codepoint).encode()[-1]
            for codepoint in range(0x3001)
            if chr(codepoint).isspace()
        ]
        self._may_cut[np.ix_(~np.isin(byte_values, space_last_bytes), list(b" \n"))] = (
            True
        )

        byte_lengths = {
            id_: len(token) for token, id_ in self.tokenizer.get_vocab().items()
        }
        for id_, token in self.tokenizer.get_added_tokens_decoder().items():
            token_bytes = list(token.content.encode())
            self._may_cut[token_bytes[:-1], token_bytes[1:]] = False
            byte_lengths[id_] = len(token_bytes)
        self._n_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        words = split_words(texts, self._may_cut)
        cache_indices = (
            pc.index_in(words.vocabulary, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        return words.substitute(self._ids.take(cache_indices))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], _ID_LIST_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then use byte offsets to split the token ids by word."""
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            strings[i : i + WORDS_PER_CALL]
            for i in range(0, len(words), WORDS_PER_CALL)
        )
        options = {"is_pretokenized": True, "add_special_tokens": False}
        encoded = (
            self.tokenizer.encode_batch_fast([batch], **options)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        word_bounds = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        offsets = np.searchsorted(
            np.cumsum(self._n_bytes[ids]), word_bounds, side="right"
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _is_plain_byte_level(tokenizer_json: str) -> bool:
    """Return whether the tokenizer uses the standard byte-level regex and preserves all bytes."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    n_ids = ids.value_lengths().to_numpy().astype(np.int64)
    flat_ids = np.insert(ids.flatten().to_numpy(), np.cumsum(n_ids), eos_id).astype(
        ID_TYPE
    )
    n_pieces = n_ids // max_length + 1
    doc_indices = np.repeat(np.arange(len(ids)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
    )
    end = n_ids[doc_indices] % max_length + 1 + piece_indices * max_length
    start = np.maximum(end - max_length, 0)
    byte_offsets = ID_TYPE.itemsize * np.append(0, np.cumsum(end - start))
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(flat_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
