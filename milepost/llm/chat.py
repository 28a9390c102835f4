"""Format conversations for training using a declarative chat template.

A finite-state machine validates the role order. Its state is always the previous turn's role, even
after an invalid transition. Each transition therefore depends only on the preceding turn, so
slices of a very long conversation can be formatted in parallel.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.batches import text_or_empty
from milepost.operators.sequences import following, previous, with_neighbours

ESCAPE = "\\"
ROWS_PER_BATCH = 1000

_LAST_TURN = 2**63 - 1
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_faults": pa.int64(),
        "first_fault": pa.string(),
    }
)


class Role(NamedTuple):
    """A role's allowed successors, loss mask flag, and whether it can end a conversation."""

    followed_by: tuple[str, ...]
    loss: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The role state machine and the control strings used to format a turn.

    A turn consists of ``opening``, the role, ``separator``, the text and ``closing``. Control strings
    inside a role or text are escaped with a backslash after their first character, and backslashes
    are doubled. This prevents turn injection and keeps the original text recoverable.
    """

    first_roles: tuple[str, ...]
    roles: Mapping[str, Role]
    opening: str
    separator: str
    closing: str

    def __post_init__(self):
        referenced_roles = {
            *self.first_roles,
            *(r for role in self.roles.values() for r in role.followed_by),
        }
        if undefined := referenced_roles - self.roles.keys():
            raise ValueError(f"undefined roles: {sorted(undefined)}")
        markers = self.control_strings()
        if len(set(markers)) < 3 or any(
            len(marker) < 2 or ESCAPE in marker for marker in markers
        ):
            raise ValueError(
                "control strings must differ, have two characters and no backslash"
            )
        prefixes = {
            marker[:size] for marker in markers for size in range(1, len(marker))
        }
        if any(
            marker[size:] in prefixes
            for marker in markers
            for size in range(1, len(marker))
        ):
            raise ValueError("no control string may end as one begins")

    def control_strings(self) -> list[str]:
        """Return the markers stripped of surrounding whitespace, which is only for layout."""
        return [
            marker.strip() for marker in (self.opening, self.separator, self.closing)
        ]


ASSISTANT_TEMPLATE = ChatTemplate(
    first_roles=("system", "user"),
    roles={
        "system": Role(followed_by=("user",)),
        "user": Role(followed_by=("assistant",)),
        "assistant": Role(followed_by=("user", "tool"), loss=True, may_end=True),
        "tool": Role(followed_by=("assistant", "tool")),
    },
    opening="<turn>",
    separator="<text>\n",
    closing="</turn>\n",
)


def format_chats(
    turns: DataFrame, template: ChatTemplate = ASSISTANT_TEMPLATE
) -> DataFrame:
    """Format each ``conv_id, turn, role, text`` row as ``conv_id, place, fault, segments``.

    Concatenating the ``(text, loss)`` segments in ``place`` order gives the conversation. ``fault``
    is null, ``unknown role``, ``out of order`` or ``unfinished``; invalid turns are still formatted.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort
    last, and rows with a null ``conv_id`` form one conversation. Rows with the same turn number,
    including duplicates, are all kept and ordered deterministically by content. Other columns are
    ignored, and empty input gives an empty result.
    """
    normalized_df = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("tie", F.xxhash64("role", "text"))
    transitions_df = with_neighbours(
        normalized_df,
        ["conv_id"],
        ["turn", "tie"],
        state=previous("role"),
        next_role=following("role"),
    )
    loss_roles = [name for name, role in template.roles.items() if role.loss]
    role = _escape(F.col("role"), template)
    segments = [
        (
            F.concat(F.lit(template.opening), role, F.lit(template.separator)),
            F.lit(False),
        ),
        (_escape(F.col("text"), template), F.col("role").isin(loss_roles)),
        (F.lit(template.closing), F.lit(False)),
    ]
    structs = (
        F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments
    )
    return transitions_df.select(
        "conv_id",
        F.struct("turn", "tie").alias("place"),
        _transition_error(template).alias("fault"),
        F.array(*structs).alias("segments"),
    )


def summarize_formatted_chats(
    formatted_df: DataFrame, template: ChatTemplate = ASSISTANT_TEMPLATE
) -> DataFrame:
    """Parse formatted turns and summarize each conversation to verify the training data.

    Returns ``conv_id, n_turns``, the SHA-256 of all roles and texts (each followed by a newline),
    the length and SHA-256 of the unescaped text under the loss mask, ``formatted_chars``,
    ``n_faults`` and ``first_fault``. Digests must be computed sequentially, so each conversation is
    streamed through a single task in sorted order, without being held in memory.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        chats = groupby(turns, itemgetter("conv_id"))
        summaries = (
            _summarize_conversation(conv_id, conv_turns, template)
            for conv_id, conv_turns in chats
        )
        while rows := list(islice(summaries, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _SUMMARY_SCHEMA)

    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .drop("place")
        .mapInArrow(summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA))
    )


def parse_turns(
    formatted_text: str, template: ChatTemplate = ASSISTANT_TEMPLATE
) -> Iterator[tuple[str, str]]:
    """Yield the unescaped ``(role, text)`` of each turn in the formatted text."""
    for turn in formatted_text.split(template.closing)[:-1]:
        role, text = turn.removeprefix(template.opening).split(template.separator)
        yield _unescape(role), _unescape(text)


def _transition_error(template: ChatTemplate) -> Column:
    """Return the error for the transition from ``state`` to ``role``, or null if it is valid."""
    role = F.col("role")
    is_allowed = F.when(F.col("state").isNull(), role.isin(*template.first_roles))
    for name, state in template.roles.items():
        is_allowed = is_allowed.when(
            F.col("state") == name, role.isin(list(state.followed_by))
        )
    may_end = role.isin(
        [name for name, state in template.roles.items() if state.may_end]
    )
    return (
        F.when(~role.isin(*template.roles), "unknown role")
        .when(~is_allowed.otherwise(True), "out of order")
        .when(F.col("next_role").isNull() & ~may_end, "unfinished")
    )


def _escape(text: Column, template: ChatTemplate) -> Column:
    marker_start_pattern = "|".join(
        rf"\Q{marker[0]}\E(?=\Q{marker[1:]}\E)" for marker in template.control_strings()
    )
    return F.regexp_replace(text, rf"\\|{marker_start_pattern}", r"$0\\")


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _summarize_conversation(
    conv_id: int | None, turns: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_faults"), 0)
    first_fault = None
    for turn in turns:
        formatted_text = "".join(segment["text"] for segment in turn["segments"])
        loss_text = "".join(
            _unescape(segment["text"])
            for segment in turn["segments"]
            if segment["loss"]
        )
        for role, text in parse_turns(formatted_text, template):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        loss_hash.update(loss_text.encode())
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted_text)
        totals["n_faults"] += turn["fault"] is not None
        first_fault = first_fault or turn["fault"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, "first_fault": first_fault, **totals, **digests}
