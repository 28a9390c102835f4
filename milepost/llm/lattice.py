"""Subword segmentation using only joins, aggregations and array folds.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The matches
form the edges of the word's lattice. Edges are grouped by word, and Viterbi runs as two folds: a
forward pass finds the best edge ending at each position, and a backward pass recovers the path.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.piece_table import PieceModel

# Each append copies the array, so very long words are folded in chunks of this size.
FOLD_CHUNK_SIZE = 512

_START_EDGE_SQL = (
    "named_struct('score', 0F, 'length', 0, 'id', 0, 'back', 0, 'low', 0F, 'high', 0F)"
)


def segment_words(
    words: DataFrame, model: PieceModel, partitioned_by: Sequence[str]
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each ``word``, a non-empty byte string.

    The input must be hash-partitioned by the ``partitioned_by`` columns to avoid shuffling edges.
    """
    # Safe to broadcast: a model has at most a few hundred thousand pieces, regardless of corpus size.
    pieces = F.broadcast(words.sparkSession.createDataFrame(model.table()))
    word = F.col("row.word")
    end = F.col("end")
    size = F.col("size")
    is_longest = (size == end) | ~F.contains(
        "extensions", F.substring(word, end - size, 1)
    )
    lattices = (
        words.select(
            *partitioned_by,
            F.monotonically_increasing_id().alias("no"),
            F.struct("*").alias("row")
        )
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.length(word))))
        .withColumn(
            "size",
            F.explode(F.sequence(F.lit(1), F.least(end, F.lit(model.max_length)))),
        )
        .join(
            pieces,
            (F.substring(word, end - size + 1, size) == F.col("ending")) & is_longest,
        )
        .select(
            *partitioned_by,
            "no",
            F.when(end == 1, F.col("row")).alias("row"),
            "end",
            "edges"
        )
        .groupBy("no", *partitioned_by)
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.sort_array(F.collect_list(F.struct("end", "edges")))["edges"].alias(
                "points"
            ),
        )
    )
    select_best_edge = _best_unigram_edge if model.is_unigram else _best_bpe_edge

    def forward_step(best: Column, edges: Column) -> Column:
        return F.array_append(best, select_best_edge(best, edges))

    last_position = F.size("best")
    backtrack_start = F.struct(last_position.alias("start"), F.lit(0).alias("id"))
    return (
        lattices.select(
            "row", _scan("points", F.expr(_START_EDGE_SQL), forward_step).alias("best")
        )
        .withColumn("ends", F.sequence(last_position, F.lit(1), F.lit(-1)))
        .select(
            "row.*",
            F.reverse(_scan("ends", backtrack_start, _backtrack_step)["id"]).alias(
                "ids"
            ),
        )
    )


def _best_unigram_edge(best: Column, edges: Column) -> Column:
    """Return the last edge of the highest-scoring path, with the path total as its score."""

    def add_path_score(edge: Column) -> Column:
        return edge.withField(
            "score", F.element_at(best, -edge["length"])["score"] + edge["score"]
        )

    return F.array_max(F.transform(edges, add_path_score))


def _best_bpe_edge(best: Column, edges: Column) -> Column:
    """Return the first, and therefore longest, edge allowed by the BPE merge order."""

    def is_allowed(edge: Column) -> Column:
        return F.element_at(best, -edge["back"])["score"].between(
            edge["low"], edge["high"]
        )

    return F.filter(edges, is_allowed)[0]


def _backtrack_step(path: Column, end: Column) -> Column:
    """Append the best edge ending at ``end`` if backtracking has reached that position."""
    edge = F.element_at("best", end)
    step = F.struct((end - edge["length"]).alias("start"), edge["id"].alias("id"))
    is_reached = F.element_at(path, -1)["start"] == end
    return F.when(is_reached, F.array_append(path, step)).otherwise(path)


def _scan(
    items: str, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold ``step`` over the ``items`` column and return everything it appends after ``initial``.

    For long arrays, ``step`` sees only the output of the previous and current chunks.
    """

    def scan_chunk(context: Column, chunk: Column | str) -> Column:
        return F.slice(
            F.aggregate(chunk, context, step), F.size(context) + 1, FOLD_CHUNK_SIZE
        )

    def append_chunk(acc: Column, chunk_start: Column) -> Column:
        chunk = F.slice(items, chunk_start, FOLD_CHUNK_SIZE)
        return F.array_append(acc, scan_chunk(F.element_at(acc, -1), chunk))

    chunked_scan = F.aggregate(
        F.sequence(F.lit(1), F.size(items), F.lit(FOLD_CHUNK_SIZE)),
        F.array(F.array(initial)),
        append_chunk,
        lambda acc: F.flatten(F.slice(acc, 2, F.size(acc))),
    )
    return F.when(
        F.size(items) <= FOLD_CHUNK_SIZE, scan_chunk(F.array(initial), items)
    ).otherwise(chunked_scan)
