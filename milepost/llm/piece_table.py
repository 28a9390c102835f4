"""Convert a SentencePiece model into a lookup table of lattice edges to join words against."""

import math
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "\u2581"
# In a unigram model, an unknown character scores this much lower than the rarest piece.
UNKNOWN_PENALTY = 10.0


class Edge(NamedTuple):
    """A lattice edge for a piece of ``length`` bytes.

    In a BPE model, the edge is valid only if the best path to the position ``back`` bytes before
    its end has a score between ``low`` and ``high``.
    """

    score: float
    length: int
    id: int
    back: int = 1
    low: float = -math.inf
    high: float = math.inf


EDGE_TYPE = pa.struct(
    (name, pa.float32() if field_type is float else pa.int32())
    for name, field_type in Edge.__annotations__.items()
)


class PieceModel:
    """A loaded unigram or BPE model. Pieces are UTF-8 bytes, with spaces replacing ``SPACE_MARK``.

    If the model has no byte fallback pieces, byte edges get ids starting at ``n_pieces``, so a
    path's ids always decode to the original word. User-defined symbols get no special handling.
    """

    def __init__(self, path: str):
        self.serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self.serialized)
        self.is_unigram = _is_unigram(processor)
        self.n_pieces = len(processor)
        self.unknown_id = processor.unk_id()

        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
        )
        vocab = {}
        byte_ids = [self.n_pieces + byte for byte in range(256)]
        for piece_id in range(self.n_pieces):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
            elif not any(is_special(piece_id) for is_special in special_checks):
                piece_bytes = piece.replace(SPACE_MARK, " ").encode()
                vocab[piece_bytes] = Edge(
                    processor.get_score(piece_id), len(piece_bytes), piece_id
                )
        edges = vocab if self.is_unigram else _build_bpe_edges(vocab)

        # Out-of-vocabulary characters fall back to byte edges, with the penalty on the first byte.
        unknown_score = min(edge.score for edge in edges.values()) - UNKNOWN_PENALTY
        fallback = {
            bytes([byte]): Edge(
                0.0 if byte & 0xC0 == 0x80 else unknown_score, 1, piece_id
            )
            for byte, piece_id in enumerate(byte_ids)
        }
        self.edges: dict[bytes, Edge] = fallback | edges
        self.max_length = max(map(len, self.edges))

    def may_cut(self) -> np.ndarray:
        """Return a mask of splittable byte pairs: character boundaries that no piece spans."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.edges for pair in pairwise(piece)}:
            can_split[pair] = False
        return can_split

    def spellings(self) -> pa.Array:
        """Return the bytes of each edge, indexed by id."""
        pieces_by_id = {edge.id: piece for piece, edge in self.edges.items()}
        return pa.array(
            [
                pieces_by_id.get(piece_id, b"")
                for piece_id in range(max(pieces_by_id) + 1)
            ]
        )

    def table(self) -> pa.Table:
        """Return one row per piece suffix (``ending``), with ``edges`` for the pieces it ends with.

        ``extensions`` holds the bytes that can be prepended to form a longer suffix. The row for
        the longest matching suffix lists all edges into a position in a word, longest first.
        """
        extensions = defaultdict(set)
        for piece in self.edges:
            for start in range(len(piece)):
                extensions[piece[start:]].update(piece[:start][-1:])
        edges = [
            [
                self.edges[suffix[i:]]
                for i in range(len(suffix))
                if suffix[i:] in self.edges
            ]
            for suffix in extensions
        ]
        return pa.table(
            {
                "ending": list(extensions),
                "extensions": [
                    bytes(sorted(preceding)) for preceding in extensions.values()
                ],
                "edges": pa.array(edges, pa.list_(EDGE_TYPE)),
            }
        )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by attempting n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _build_bpe_edges(vocab: dict[bytes, Edge]) -> dict[bytes, Edge]:
    """Build lattice edges whose best path reproduces the BPE segmentation.

    BPE scores are merge priorities, so summing them is meaningless. Instead, a text's last piece
    is the longest one whose merge is applied. A merge is applied if, at that step, its left half
    is the last symbol of the prefix before its right half. That prefix must therefore end in the
    left half, or in a piece that the left half is later merged into.

    Make each piece a child of its right half, later merges first, and number the forest in DFS
    preorder. The qualifying pieces then form a contiguous range, and of two pieces that end a
    text, the longer has the higher index. These indices are used as scores.
    """
    merges = {
        piece: merge for piece in vocab if (merge := _find_last_merge(piece, vocab))
    }
    children = defaultdict(list)
    for piece in sorted(merges, key=merges.get):
        children[merges[piece].right].append(piece)

    preorder: dict[bytes, int] = {}
    subtree_end: dict[bytes, int] = {}

    def visit(piece: bytes) -> None:
        preorder[piece] = len(preorder) + 1
        for child in children[piece]:
            visit(child)
        subtree_end[piece] = len(preorder)

    for piece in vocab:
        if len(piece.decode()) == 1:
            visit(piece)

    edges = {
        piece: vocab[piece]._replace(score=index) for piece, index in preorder.items()
    }
    for piece, (priority, left, right) in merges.items():
        later_ends = (
            subtree_end[child]
            for child in children[left]
            if merges[child].priority < priority
        )
        high = max(later_ends, default=preorder[left])
        edges[piece] = edges[piece]._replace(
            back=len(right), low=preorder[left], high=high
        )
    return edges


class _Merge(NamedTuple):
    priority: float
    left: bytes
    right: bytes


def _find_last_merge(piece: bytes, vocab: dict[bytes, Edge]) -> _Merge | None:
    """Return the piece's final merge, if any, with the minimum priority across all its merges."""
    symbols = [character.encode() for character in piece.decode()]
    merge, priority = None, math.inf
    while len(symbols) > 1:
        pairs = enumerate(map(b"".join, pairwise(symbols)))
        candidates = [(-vocab[pair].score, i) for i, pair in pairs if pair in vocab]
        if not candidates:
            return None
        rank, i = min(candidates)
        priority = min(priority, -rank)
        merge = _Merge(priority, *symbols[i : i + 2])
        symbols[i : i + 2] = [merge.left + merge.right]
    return merge
