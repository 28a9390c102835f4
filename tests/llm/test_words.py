import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.batches import chunk_by_bytes
from milepost.llm.words import TokenizedTexts, split_words, extract_letter_words

TEXTS = st.lists(st.text("abÄé日́ि🙂1 .\n", max_size=12), min_size=1, max_size=5)


def to_word_lists(tokenized: TokenizedTexts) -> list[list]:
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:], strict=False)
    ]


@given(TEXTS)
@settings(deadline=None)
def test_extract_letter_words_matches_reference_regex(texts):
    words, starts = extract_letter_words(pa.array(["skipped", *texts])[1:])
    matches_by_text = [
        list(regex.finditer(r"\p{M}*\p{L}[\p{L}\p{M}]*", text)) for text in texts
    ]
    assert to_word_lists(words) == [
        [match[0].lower() for match in matches] for matches in matches_by_text
    ]
    assert starts.tolist() == [
        match.start() for matches in matches_by_text for match in matches
    ]


@given(TEXTS)
@settings(deadline=None)
def test_split_words_preserves_all_bytes(texts):
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, ord(" ")] = True
    words = to_word_lists(split_words(pa.array(["skipped", *texts])[1:], is_boundary))
    assert words == [regex.findall(rb" [^ ]*|[^ ]+", text.encode()) for text in texts]


def test_chunks_cover_all_texts_within_byte_limit():
    texts = pa.array(["", "a" * 4, "b" * 4, "c" * 50, "", "d" * 9, "e"])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in chunk_by_bytes(texts, 10)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(len("".join(chunk[1:])) <= 10 for chunk in chunks)
