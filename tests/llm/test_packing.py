import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm import packing, tokens
from milepost.llm.genetic import UNASSIGNED, Island
from milepost.llm.packing import pack_pieces, build_sequences
from milepost.llm.queries import packed_pieces
from milepost.llm.tokens import tokenize_documents
from milepost.sources.tables import load_table
from tests.llm.texts import make_documents_df, edge_case_rows, with_clashing_columns
from tests.support import rows, make_df


def expected_pieces(path, docs, capacity):
    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_sequences(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the count."""
    pieces_by_sequence = defaultdict(list)
    for row in packed:
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(pieces_by_sequence)


def exact_fit_lengths(n_bins, capacity=1000):
    """Generate lengths with a perfect packing, three per bin, that greedy packing misses."""
    rng, lengths = random.Random(0), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (capacity - first) // 2)
        lengths += [first, second, capacity - first - second]
    return sorted(lengths, reverse=True)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, tokenizer_dir, name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 100)
    rng = random.Random(0)
    fragments = [
        *"ab  \n\n\t\r'.1é日🙂\xa0 \x1c\x85",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    docs = edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=20))) for n in range(3000)
    ]
    pieces = tokenize_documents(
        make_documents_df(spark, docs), tokenizer_dir / name, 16, 2
    ).collect()
    expected = expected_pieces(tokenizer_dir / name, docs, 16)
    assert sorted(map(tuple, pieces), key=repr) == sorted(expected, key=repr)


def test_crossover_injects_full_bins_and_assigns_each_item_once():
    lengths = np.array([6, 5, 5, 4, 3, 3, 2, 2])
    island = Island(lengths, 10, np.random.default_rng(0))
    host = island.best_fit(np.array([0, 1, 2, 1, 0, 2, 3, 3]))
    donor = island.best_fit(np.array([0, 1, 1, 0, 2, 3, 2, 3]))
    child = island.crossover(host, donor)
    assert (host.n_bins, donor.n_bins, child.n_bins) == (4, 4, 3)
    assert np.bincount(child.bin_of, lengths).tolist() == [10, 10, 10]


def test_evolution_improves_on_initial_population():
    island = Island(np.array(exact_fit_lengths(60)), 1000, np.random.default_rng(0))
    initial_population = island.found()
    best = island.evolve(initial_population, 300)[0]
    assert np.bincount(best.bin_of, island.lengths).max() <= 1000
    assert best.n_bins <= 61 and best.cost() < min(
        packing.cost() for packing in initial_population
    )


def test_island_model_beats_best_fit_decreasing_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 300)
    monkeypatch.setattr(packing, "SHARDS_PER_POOL", 2)
    lengths = exact_fit_lengths(400)
    packed = pack_pieces(
        make_df(spark, enumerate(lengths), "id int, length int"), 1000
    ).collect()
    greedy = Island(np.array(lengths), 1000, None).best_fit(
        np.full(len(lengths), UNASSIGNED)
    )
    assert sorted(row[:2] for row in packed) == list(enumerate(lengths))
    assert count_sequences(packed, 1000) <= 415 < greedy.n_bins


@pytest.mark.parametrize("lengths", [[], [10], [None, 0, -1, 11, 10, 5, 5, 5, 5, 3]])
def test_packs_each_edge_case_row_once(spark, lengths):
    pieces = with_clashing_columns(make_df(spark, zip(lengths), "length int"))
    packed_df = pack_pieces(pieces.withColumn("offset", F.lit("stale")), 10)
    assert packed_df.columns == [*pieces.columns, "sequence_id", "offset"]
    packed = packed_df.collect()
    assert sorted((row.length for row in packed), key=str) == sorted(lengths, key=str)
    short_pieces = [row for row in packed if row.length in (3, 5)]
    n_shared = count_sequences(short_pieces, 10)
    assert n_shared == (3 if short_pieces else 0)
    assert (
        len({row.sequence_id for row in packed})
        == len(packed) - len(short_pieces) + n_shared
    )


def test_build_sequences_concatenates_token_ids(spark):
    packed_df = make_df(
        spark,
        [(7, 2, 20, b"cc"), (7, 0, 10, b"aabb"), (8, 0, 30, b"dd")],
        "sequence_id long, offset long, doc_id long, ids binary",
    )
    assert rows(build_sequences(packed_df)) == [
        (7, [10, 20], [0, 2], b"aabbcc"),
        (8, [30], [0], b"dd"),
    ]


def test_sample_documents_pack_close_to_lower_bound(spark, sample_data, tokenizer_dir):
    data_dir = str(sample_data / "sf0.01")
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = expected_pieces(tokenizer_dir / "byte_bpe_50k.json", docs, 1024)
    packed = packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    assert (
        count_sequences(packed, 1024) < 1.01 * sum(row.length for row in packed) / 1024
    )
