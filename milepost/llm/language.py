"""Word-level language identification for texts that may mix languages.

A word's script determines its candidate languages, and character n-gram models score the word for
each candidate. Viterbi decoding then assigns a language to every word, penalising language switches
to produce contiguous spans rather than noisy per-word labels.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import (
    CHUNK_BYTES,
    build_list_array,
    chunk_by_bytes,
    make_text_udf,
    text_or_empty,
)
from milepost.llm.words import to_code_points, extract_letter_words

UNDETERMINED = "und"
MAX_NGRAM = 4
BUCKET_BITS = 17
# A language is a candidate for a script if at least this share of its words use that script.
MIN_SCRIPT_SHARE = 0.01
# Cap each word's penalty against a candidate so that a proper name cannot force a language switch.
MAX_WORD_EVIDENCE = 6.0

# Inclusive Unicode code point ranges per script. Unlisted scripts are treated as a single script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_N_BUCKETS = 2**BUCKET_BITS
_N_FEATURES = _N_BUCKETS + len(SCRIPT_RANGES) + 1
_SPAN_SCHEMA = "struct<start: long, end: long, lang: string>"
_RESULT_SCHEMA = f"struct<lang: string, score: double, spans: array<{_SPAN_SCHEMA}>>"


class LanguageModel(NamedTuple):
    """N-gram bucket log-probabilities and script usage flags, with one column per language."""

    languages: list[str]
    log_chances: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Score each word per language: 0 for the best match, -inf for a script mismatch.

        A word in a script that no language uses scores 0 for every language.
        """
        code_points, starts = _pad_words(vocabulary)
        scores = np.zeros((len(code_points), len(self.languages)), np.float32)
        for buckets in _hash_ngrams(code_points, starts):
            scores += self.log_chances.take(buckets, axis=0)
        scores = np.add.reduceat(scores, starts)
        is_candidate = self.uses_script[_get_script_ids(code_points[starts + 1])]
        scores = np.where(is_candidate, scores / MAX_NGRAM, -np.inf)
        scores[~is_candidate.any(axis=1)] = 0
        scores -= scores.max(axis=1, keepdims=True)
        return np.where(is_candidate, np.maximum(scores, -MAX_WORD_EVIDENCE), scores)


def fit_language_model(docs: DataFrame, rows_per_language: int = 5000) -> LanguageModel:
    """Fit a model on the ``doc_id, text, lang`` rows with a non-null language.

    About ``rows_per_language`` documents per language are sampled by id hash, or all of them if
    there are fewer. N-grams are counted on the executors, and only the totals are collected. If no
    labelled text contains letters, the model's only language is ``und``.
    """
    labelled_docs = docs.filter(F.col("lang").isNotNull())
    doc_counts = labelled_docs.groupBy("lang").count().collect()
    fractions = [
        F.lit(value)
        for lang, n in doc_counts
        for value in (lang, rows_per_language / n)
    ]
    sample_fraction = F.create_map(*fractions).cast("map<string, double>")[
        F.col("lang")
    ]
    totals = (
        labelled_docs.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < sample_fraction * 2**40
        )
        .select("lang", text_or_empty().alias("text"))
        .mapInArrow(_count_features, "lang string, feature long, n double")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((_N_FEATURES, len(languages)))
    columns = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    counts[totals["feature"].to_numpy(), columns] = totals["n"].to_numpy()
    tables = np.vsplit(counts, [_N_BUCKETS])
    ngram_freqs, script_freqs = (
        table / np.maximum(table.sum(axis=0), 1) for table in tables
    )
    # Smooth all languages equally so unseen n-grams do not favour the one with the least text.
    log_probs = np.log(ngram_freqs + 0.1 / _N_BUCKETS).astype(np.float32)
    return LanguageModel(languages, log_probs, script_freqs >= MIN_SCRIPT_SHARE)


def identify_language(model: LanguageModel, switch_penalty: float = 10.0) -> Column:
    """Identify the language of ``text``, returning a struct of ``lang``, ``score`` and ``spans``.

    The ``(start, end, lang)`` spans cover the text without gaps, using zero-based character offsets.
    ``lang`` is the language with the most letters in its spans, with ties broken alphabetically,
    and ``score`` is its share of the letters. Texts are never truncated. A text that is null or has
    no letters gets ``und``, a score of 0 and no spans. No other column is read, so identical texts
    produce identical results.
    """
    n_languages = len(model.languages)

    def identify(texts: pa.Array) -> pa.Array:
        names = pa.array([*model.languages, UNDETERMINED])
        words, word_starts = extract_letter_words(texts)
        scores = model.word_scores(words.vocabulary).take(words.codes, axis=0)
        labels = viterbi_decode(scores, words.offsets, switch_penalty)
        text_ids = words.owners()

        lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        n_letters = np.bincount(
            text_ids * n_languages + labels, lengths, len(texts) * n_languages
        )
        n_letters = n_letters.reshape(len(texts), n_languages)
        main_lang = np.where(
            n_letters.any(axis=1), n_letters.argmax(axis=1), n_languages
        )
        share = n_letters.max(axis=1) / np.maximum(n_letters.sum(axis=1), 1)

        is_text_start = np.diff(text_ids, prepend=-1) != 0
        boundaries = np.flatnonzero(is_text_start | (np.diff(labels, prepend=-1) != 0))
        starts = np.where(is_text_start[boundaries], 0, word_starts[boundaries])
        text_ends = pc.utf8_length(texts).to_numpy()[text_ids[boundaries]]
        ends = np.where(
            np.roll(is_text_start[boundaries], -1), text_ends, np.roll(starts, -1)
        )
        spans = pa.StructArray.from_arrays(
            [starts, ends, names.take(labels[boundaries])], ["start", "end", "lang"]
        )
        fields = [
            names.take(main_lang),
            share,
            build_list_array(spans, text_ids[boundaries], len(texts)),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "spans"])

    # Memory for the score matrix grows with both text size and the number of languages.
    max_bytes = min(CHUNK_BYTES, 8 * CHUNK_BYTES // n_languages)
    return make_text_udf(identify, _RESULT_SCHEMA, max_bytes)(text_or_empty())


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi path through each text's rows of ``scores``, as a column index per row.

    Texts are sorted longest first, so each step is vectorised over the texts that are still active.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    n_active = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()
    text_ids = np.arange(len(order))
    states = np.arange(scores.shape[1], dtype=np.int16)

    rel_scores = np.zeros((len(order), len(states)), scores.dtype)
    best_state = np.zeros(len(order), np.int16)
    backpointers = []
    for step, n in enumerate(n_active):
        backpointers.append(
            np.where(rel_scores[:n] >= -switch_penalty, states, best_state[:n, None])
        )
        totals = np.maximum(rel_scores[:n], -switch_penalty) + scores.take(
            starts[:n] + step, axis=0
        )
        best_state[:n] = best = totals.argmax(axis=1)
        rel_scores[:n] = totals - totals[text_ids[:n], best, None]

    labels = np.empty(len(scores), np.int64)
    for step, n in reversed(list(enumerate(n_active))):
        labels[starts[:n] + step] = best_state[:n]
        best_state[:n] = backpointers[step][text_ids[:n], best_state[:n]]
    return labels


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per language: n-gram buckets first, then scripts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            counts = totals.setdefault(lang, np.zeros(_N_FEATURES))
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_by_bytes(texts):
                words, _ = extract_letter_words(texts[chunk])
                word_counts = np.bincount(words.codes)
                code_points, starts = _pad_words(words.vocabulary)
                counts += np.bincount(
                    _N_BUCKETS + _get_script_ids(code_points[starts + 1]),
                    word_counts,
                    _N_FEATURES,
                )
                weights = np.repeat(
                    word_counts, np.diff(starts, append=len(code_points))
                )
                for buckets in _hash_ngrams(code_points, starts):
                    counts += np.bincount(buckets, weights, _N_FEATURES)
    for lang, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        langs = pa.repeat(lang, len(feature_ids))
        yield pa.record_batch(
            {"lang": langs, "feature": feature_ids, "n": counts[feature_ids]}
        )


def _pad_words(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and start offsets."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    sizes = pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 2
    return (
        to_code_points(f" {'  '.join(words)} ")[: sizes.sum()],
        np.cumsum(sizes) - sizes,
    )


def _hash_ngrams(code_points: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the hash bucket of the within-word n-gram ending at each character."""
    hashes = np.zeros(len(code_points), np.uint32)
    for _ in range(MAX_NGRAM):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[starts] = 0
        hashes = (prefix_hashes + code_points) * np.uint32(0x9E3779B1)
        yield hashes >> 32 - BUCKET_BITS


def _get_script_ids(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's one-based script index in ``SCRIPT_RANGES``, or 0 if unlisted."""
    script_ids = np.zeros(len(code_points), np.int64)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script_ids[(code_points >= first) & (code_points <= last)] = script_id
    return script_ids
