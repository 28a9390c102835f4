"""Batch word tokenization, dictionary-encoded so each distinct word is processed only once."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_FIRST_COMBINING_MARK = 0x300


class WordCounts(NamedTuple):
    """Word frequencies per text, ordered by text index."""

    owners: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the text index of each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def tally(self) -> WordCounts:
        """Count the occurrences of each word in each text."""
        packed_keys, counts = np.unique(
            self.owners() << 32 | self.codes, return_counts=True
        )
        return WordCounts(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        encoded = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64).view(
            np.int64
        )

    def substitute(self, replacements: pa.ListArray) -> pa.ListArray:
        """Look up each word's replacement list by vocabulary index and concatenate per text."""
        expanded = replacements.take(self.codes)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.offsets), expanded.values
        )


def dictionary_encode_words(token_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode pre-split texts, dropping empty tokens."""
    tokens = token_lists.flatten()
    nonempty_indices = np.flatnonzero(pc.binary_length(tokens).to_numpy())
    offsets = token_lists.offsets.to_numpy()
    return _words(
        tokens.take(nonempty_indices),
        np.searchsorted(nonempty_indices, offsets - offsets[0]),
    )


def split_words(texts: pa.Array, split_table: np.ndarray) -> TokenizedTexts:
    """Split losslessly between adjacent bytes ``a, b`` wherever ``split_table[a, b]`` is true."""
    data, text_starts = _to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return _words(
        _array_from_buffers(data, boundaries, pa.binary()),
        np.searchsorted(boundaries, text_starts),
    )


def extract_letter_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return lowercased runs of letters and combining marks, with their character offsets."""
    data, text_byte_offsets = _to_utf8_buffers(texts)
    char_byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
    text_starts = np.searchsorted(char_byte_offsets, text_byte_offsets)
    code_points = to_code_points(data.tobytes().decode())
    is_letter = np.strings.isalpha(code_points.view("U1"))

    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[1:-1] = np.diff(is_letter | _is_combining_mark(code_points, ~is_letter))
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    letter_runs = np.flatnonzero(np.logical_or.reduceat(is_letter, boundaries[:-1]))
    word_starts = boundaries[letter_runs]

    tokens = _array_from_buffers(data, char_byte_offsets[boundaries], pa.string()).take(
        letter_runs
    )
    cased = _words(tokens, np.searchsorted(word_starts, text_starts))
    lower = pc.utf8_lower(cased.vocabulary).dictionary_encode()
    words = TokenizedTexts(
        lower.dictionary, lower.indices.to_numpy()[cased.codes], cased.offsets
    )
    return words, word_starts - text_starts[words.owners()]


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _is_combining_mark(code_points: np.ndarray, mask: np.ndarray) -> np.ndarray:
    candidates = np.unique(
        code_points[mask & (code_points >= _FIRST_COMBINING_MARK)]
    ).tolist()
    return np.isin(
        code_points, [p for p in candidates if unicodedata.category(chr(p))[0] == "M"]
    )


def _words(tokens: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte offsets that delimit each text."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
