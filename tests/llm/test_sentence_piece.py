import random
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from milepost.llm import sentence_piece
from milepost.llm.piece_table import PieceModel
from milepost.llm.queries import piece_ids
from milepost.llm.sentence_piece import decode, encode
from milepost.sources.tables import load_table
from tests.llm.texts import make_documents_df, edge_case_rows
from tests.support import rows, make_df


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel(tokenizer_dir / "piece_bpe_32k.model")


def assert_equals_library(encoded_df, model):
    reference = SentencePieceProcessor(model_proto=model.serialized)
    results = encoded_df.select("text", "ids", decode(F.col("ids"), model)).collect()
    assert [text for text, ids, _ in results if ids != reference.encode(text)] == []
    assert [
        text
        for text, ids, decoded in results
        if ids and decoded != reference.decode(ids)
    ] == []


def test_encodes_edge_case_rows_and_preserves_columns(spark, model):
    docs = make_documents_df(spark, edge_case_rows())
    encoded_df = encode(docs, model).cache()
    assert_equals_library(encoded_df, model)
    assert rows(encoded_df.drop("ids")) == rows(docs.drop("ids").fillna("", "text"))
    assert encoded_df.filter(decode(F.col("ids"), model) != F.col("text")).isEmpty()


def test_viterbi_reproduces_bpe_merges(spark, model, monkeypatch):
    monkeypatch.setattr(sentence_piece, "BLOCKS_PER_REGION", 2)
    rng = random.Random(1)
    pieces = [piece.decode() for piece in model.edges if len(piece) > 1]
    texts = [
        *("".join(rng.choices(pieces, k=6)) for _ in range(1500)),
        *(
            "".join(rng.choices(rng.choice(["aehnrst", " =-.*"]), k=30))
            for _ in range(500)
        ),
        *(character * n for character in " a=" for n in range(1, 70)),
        "".join(rng.choices("aenrst", k=20_000)),
        "marked ▁space",
    ]
    assert_equals_library(
        encode(make_documents_df(spark, enumerate(texts)).repartition(5), model), model
    )


def serialize_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model to protobuf, with default settings and an <unk> piece."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*entry, 1) for entry in scores.items()
    )


def test_viterbi_finds_most_likely_unigram_segmentation(spark, tmp_path):
    rng = random.Random(2)
    subwords = ["".join(rng.choices("abcé", k=rng.randint(2, 4))) for _ in range(60)]
    pieces = [*"abcé▁", *subwords[:40], *(f"▁{subword}" for subword in subwords[40:])]
    # These synthetic scores sum exactly in floating point, so rounding cannot affect ties.
    (tmp_path / "model").write_bytes(
        serialize_unigram_model({p: -rng.randint(8, 64) / 8 for p in pieces})
    )
    model = PieceModel(tmp_path / "model")
    texts = ["".join(rng.choices("aabbccéé  xü", k=25)) for _ in range(300)]
    assert model.is_unigram
    assert_equals_library(
        encode(make_documents_df(spark, enumerate(texts)), model), model
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encode_handles_empty_and_null_input(spark, model, texts):
    encoded_df = encode(make_documents_df(spark, enumerate(texts)), model)
    assert rows(encoded_df, "ids") == [([],)] * len(texts)


def test_decode_handles_edge_case_ids(spark, model):
    a_id = model.edges[b" a"].id
    lead_byte_id = model.edges[b"\xe2"].id
    id_lists = [None, [], [1, a_id, None, -5, 10**6, a_id, 2], [a_id, lead_byte_id]]
    ids_df = make_df(spark, enumerate(id_lists), "no int, ids array<int>")
    decoded_df = ids_df.select("no", decode(F.col("ids"), model).alias("text"))
    assert rows(decoded_df) == [(0, None), (1, ""), (2, "a a"), (3, "a�")]


def test_sample_documents_round_trip(spark, model, sample_data):
    data_dir = str(sample_data / "sf0.001")
    encoded_df = piece_ids(spark, data_dir).cache()
    assert encoded_df.filter("round_trip").count() == 200
    assert_equals_library(
        encoded_df.join(load_table(spark, data_dir, "documents"), "doc_id"), model
    )
