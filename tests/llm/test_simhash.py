import random
import re
import string
from itertools import product

import numpy as np
import pytest
import xxhash

from milepost.llm import gray_index, simhash
from milepost.llm.gray_index import GrayIndex, Nodes, Probes
from milepost.llm.queries import near_duplicates
from milepost.llm.simhash import find_hamming_edges, find_near_duplicate_groups
from milepost.sources.tables import load_table
from tests.llm.texts import make_documents_df, edge_case_rows, generate_prose
from tests.support import rows, make_df


def reference_fingerprint(text, shingle_size=3):
    lower = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def find_close_pairs(fingerprints, max_distance):
    pairs = product(fingerprints, repeat=2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints():
    """Generate fingerprints from random walks that flip a few bits per step.

    The starting points include signed 64-bit boundary values.
    """
    rng, fingerprints = random.Random(0), set()
    for value in [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(9))]:
        bits = rng.sample(range(64), rng.choice([10, 64]))
        for _ in range(70):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 3)))
    return dict(enumerate(fingerprints))


def to_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def test_index_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(gray_index, "FRONTIER", 500)
    fingerprints = dict(enumerate(sorted(generate_clustered_fingerprints().values())))
    bits = to_int64(fingerprints.values())
    ranks = np.arange(len(fingerprints))
    index = GrayIndex(Nodes(np.full_like(bits, -1), bits, ranks, ranks))
    batches = index.search(Probes(bits, ranks * 0, ranks * 0 + len(ranks)), 3)
    pairs = [pair for batch in batches for pair in zip(*batch, strict=True)]
    assert sorted(pairs) == find_close_pairs(fingerprints, 3)
    assert np.bitwise_count(index.levels[-1].mask.view(np.uint64)).mean() < 32


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_components_across_blocks_match_brute_force(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 170)
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = make_df(
        spark, enumerate(to_int64(fingerprints.values())), "node long, fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_groups_edge_cases_duplicates_and_transitive_matches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 20)
    words = generate_prose(1, 700).split()
    records = [
        *edge_case_rows(),
        *((100 + n, " ".join(words[n : n + 600])) for n in range(60)),
        *((200 + n, "Two WORDS") for n in range(200)),
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in records
        if doc_id is not None
    }
    groups = reference_components(fingerprints, find_close_pairs(fingerprints, 2))
    actual = rows(find_near_duplicate_groups(make_documents_df(spark, records)))
    expected = sorted(
        (doc_id, fingerprints[doc_id], groups[doc_id])
        for doc_id, _ in records
        if doc_id is not None
    )
    assert [
        (doc_id, bits % 2**64, group) for doc_id, bits, group, _ in actual
    ] == expected
    assert all(is_kept == (doc_id == group) for doc_id, _, group, is_kept in actual)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[group]).bit_count() > 2
        for doc_id, group in groups.items()
    )


def test_duplicate_doc_id_does_not_merge_groups(spark):
    first = generate_prose(4, 3000)
    second = generate_prose(8, 3000)
    records = [(3, f"{first} ta"), (5, first), (5, second), (7, f"{second} ta")]
    fingerprints = [reference_fingerprint(text) for _, text in records]
    assert len(set(fingerprints)) == 4
    actual = rows(find_near_duplicate_groups(make_documents_df(spark, records)))
    assignments = {bits % 2**64: (group, is_kept) for _, bits, group, is_kept in actual}
    assert [assignments[bits] for bits in fingerprints] == [
        (3, True),
        (3, False),
        (5, True),
        (5, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_groups(make_documents_df(spark, []))) == []


def test_sample_documents_match_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    texts = rows(load_table(spark, data_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    groups = reference_components(fingerprints, find_close_pairs(fingerprints, 2))
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert rows(near_duplicates(spark, data_dir)) == expected
