"""Main-text extraction from web pages using maximum subsequence segmentation.

Words get positive scores and tags negative scores, based on how often similar tokens appear in the
main text of labelled pages. A linear scan finds the contiguous region with the highest total. See
Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation"
(2009).
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import make_text_udf, text_or_empty
from milepost.llm.markup import Token, tokenize_html

# Penalty, measured in words, for a tag that never appears in the main text.
TAG_COSTS = {"inline": 0.25, "paragraph": 1.0, "layout": 8.0, "frame": 60.0}
# Discount tags inside boilerplate so that an embedded advert does not split an article.
BOILERPLATE_DISCOUNT = 0.1

# Prior probability that each token kind is main text, for pages that declare no article. Explicit
# article or boilerplate markup is treated as almost certainly correct.
PRIOR_PROBABILITIES = dict(
    words=0.9, link=0.3, inline=0.9, paragraph=0.9, layout=0.3, frame=0.1
)
MIN_PROBABILITY = 0.001
# Weight of the prior, as a pseudo-count of observations.
PRIOR_WEIGHT = 10

_BLOCK_BREAK_KINDS = ("paragraph", "layout", "frame")
_FEATURE_FIELDS = Token._fields[:4]
_COUNTS_SCHEMA = (
    ", ".join(f"{name} string" for name in _FEATURE_FIELDS) + ", n_main long, n long"
)


class ExtractionModel(NamedTuple):
    """Main-text probabilities keyed by ``(place, zone, kind)``, with and without the element."""

    chances: dict[tuple[str, ...], float]

    def chance(self, token: Token) -> float:
        """Return the probability for the token's most specific known feature, or its prior."""
        return (
            self.chances.get(token[:4])
            or self.chances.get(token[:3])
            or _prior_probability(*token[:3])
        )

    def score(self, token: Token) -> float:
        """Return the token's score: positive for words, negative for tags."""
        if token.text:
            return self.chance(token) * len(token.text.split())
        discount = BOILERPLATE_DISCOUNT if token.zone == "furniture" else 1
        return (self.chance(token) - 1) * TAG_COSTS[token.kind] * discount

    def extract(self, page: str) -> str:
        """Return the text of the highest-scoring region, excluding likely boilerplate blocks."""
        tokens = tokenize_html(page)
        region = tokens[find_max_subarray(map(self.score, tokens))]
        return "\n".join(
            text
            for text, block in _iter_blocks(region)
            if sum((self.chance(token) - 0.5) * len(token.text) for _, token in block)
            > 0
        )


def label_declared_articles(pages: DataFrame, max_rows: int = 5000) -> DataFrame:
    """Build ``html, text`` training rows, using the article each page's markup declares as a label.

    At most ``max_rows`` pages are sampled, using a hash of ``page_id``.
    """

    def extract_declared_text(htmls: pa.Array) -> pa.Array:
        texts = []
        for page in htmls.to_pylist():
            tokens = [
                t
                for t in tokenize_html(page)
                if not t.text or (t.place, t.zone) == ("inside", "body")
            ]
            texts.append("\n".join(text for text, _ in _iter_blocks(tokens)))
        return pa.array(texts, pa.string())

    sampled_ids = (
        pages.select("page_id")
        .orderBy(F.xxhash64("page_id"), "page_id")
        .limit(max_rows)
    )
    return (
        pages.join(F.broadcast(sampled_ids), "page_id", "semi")
        .groupBy("page_id")
        .agg(F.max(text_or_empty("html")).alias("html"))
        .select(
            "html", make_text_udf(extract_declared_text, "string")("html").alias("text")
        )
    )


def fit_extraction_model(
    labelled_pages: DataFrame, max_features: int = 20_000
) -> ExtractionModel:
    """Fit a model on each page's ``html`` and main ``text`` (one block per line).

    A page that declares its article is counted twice, with and without the declaration. Pages with
    a null or empty label are ignored. Tokens are counted on the executors, and only the
    ``max_features`` most frequent features are collected. With no labelled pages, the model falls
    back to the priors.
    """
    counts = (
        labelled_pages.select(
            text_or_empty("html").alias("html"), text_or_empty().alias("text")
        )
        .mapInArrow(_count_features, _COUNTS_SCHEMA)
        .groupingSets([_FEATURE_FIELDS[:3], _FEATURE_FIELDS], *_FEATURE_FIELDS)
        .agg(F.sum("n_main").alias("n_main"), F.sum("n").alias("n"))
        .orderBy(F.col("element").isNotNull(), F.desc("n"), *_FEATURE_FIELDS)
        .limit(max_features)
        .collect()
    )
    probabilities = {}
    for *base_feature, element, n_main, n in counts:
        feature = tuple(base_feature) if element is None else (*base_feature, element)
        prior = probabilities.get(tuple(base_feature)) or _prior_probability(
            *base_feature
        )
        probabilities[feature] = (n_main + PRIOR_WEIGHT * prior) / (n + PRIOR_WEIGHT)
    return ExtractionModel(probabilities)


def extract_main_text(model: ExtractionModel) -> Column:
    """Extract the main text from the ``html`` column, one block per line in page order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Pages are never truncated. Pages that are null, empty or have no main text produce an empty
    string. Ties go to the first region. No other column is read, so identical pages produce
    identical results.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(map(model.extract, pages.to_pylist()), pa.string())

    return make_text_udf(extract, "string")(text_or_empty("html"))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm), or an empty one if no sum is positive."""
    best_slice = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            start, total = i + 1, 0.0
        elif total > best_total:
            best_slice = slice(start, i + 1)
            best_total = total
    return best_slice


def _prior_probability(place: str, zone: str, kind: str) -> float:
    if place == "inside" and (zone == "body" or kind in TAG_COSTS):
        return 1 - MIN_PROBABILITY
    return (
        PRIOR_PROBABILITIES[kind]
        if (place, zone) == ("undeclared", "body")
        else MIN_PROBABILITY
    )


def _iter_blocks(
    tokens: Sequence[Token],
) -> Iterator[tuple[str, list[tuple[int, Token]]]]:
    """Yield the text and ``(index, token)`` pairs of each non-blank block."""
    runs = groupby(enumerate(tokens), lambda item: item[1].kind in _BLOCK_BREAK_KINDS)
    for block in (list(run) for is_break, run in runs if not is_break):
        if text := " ".join("".join(token.text for _, token in block).split()):
            yield text, block


def _label_tokens(page: str, main_text: str) -> Iterator[tuple[Token, bool]]:
    """Yield ``(token, is_main)``, true for words in main-text blocks and tags in their span."""
    tokens = tokenize_html(page)
    lines = set(main_text.split("\n"))
    main_indices = {
        i for text, block in _iter_blocks(tokens) if text in lines for i, _ in block
    }
    if not main_indices:
        return
    main_span = range(min(main_indices) - 1, max(main_indices) + 2)
    for i, token in enumerate(tokens):
        if not token.text.isspace():
            is_main = i in (main_indices if token.text else main_span)
            yield token._replace(place="undeclared"), is_main
            if token.place != "undeclared":
                yield token, is_main or (token.place == "inside" and not token.text)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, main_counts = Counter(), Counter()
        for page, label in zip(
            batch["html"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            for token, is_main in _label_tokens(page, label):
                counts[token[:4]] += 1
                main_counts[token[:4]] += is_main
        if counts:
            columns = zip(
                *((*key, main_counts[key], n) for key, n in counts.items()), strict=True
            )
            yield pa.record_batch(
                list(map(pa.array, columns)), [*_FEATURE_FIELDS, "n_main", "n"]
            )
