"""Loads a SentencePiece vocabulary as a unigram model, which encodes text as its most probable sequence of pieces."""

from __future__ import annotations

import math
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from porchlight.llm.arrays import (
    code_points,
    offsets_to_row_indices,
    pack_ragged,
    unpack,
)
from porchlight.llm.words import Words

# An unbroken run, such as a line of dashes, is split into pre-tokens of at most this many characters.
MAX_PRE_TOKEN_LENGTH = 256

# Costs are fixed-point integers: the low bits hold the token count and the high bits a negative log probability.
# This keeps sums exact and breaks ties between equally probable encodings in favor of the shorter one.
COUNT_BITS = 12
_UNITS_PER_NAT = 1 << 20
# SentencePiece scores an out-of-vocabulary character this many nats below its least probable piece.
_UNKNOWN_PENALTY = 10
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_PAIR_BITS = 18


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with byte fallback.

    Texts are not normalized, and non-empty texts are prefixed with a space. Out-of-vocabulary characters are encoded
    as bytes. So is a literal U+2581, to distinguish it from the space it represents inside pieces.
    """

    table: pa.Table
    surfaces: list[bytes]
    first_byte_id: int
    unknown_cost: int
    joined_pairs: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a local model file. ``table`` has ``piece``, ``id`` and ``cost``; ``surfaces`` is indexed by id."""
        model = SentencePieceProcessor(model_file=path)
        first_byte_id = model.piece_to_id("<0x00>")
        if not model.is_byte(first_byte_id):
            raise ValueError(
                f"{path} has no byte pieces, so it cannot encode every text"
            )

        surfaces, ids = [b""] * len(model), []
        for piece_id in range(len(model)):
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes([piece_id - first_byte_id])
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces[piece_id] = (
                    model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
                )
                ids.append(piece_id)

        pieces = pa.array([surfaces[piece_id] for piece_id in ids], pa.string())
        nats = -_log_probabilities(
            np.array([model.get_score(piece_id) for piece_id in ids])
        )
        table = pa.table(
            {
                "piece": pieces,
                "id": pa.array(ids, pa.int32()),
                "cost": _to_fixed_point_cost(nats) + 1,
            }
        )
        return cls(
            table,
            surfaces,
            first_byte_id,
            int(_to_fixed_point_cost(nats.max() + _UNKNOWN_PENALTY)),
            _build_char_pair_mask(pieces),
        )

    @property
    def longest_piece(self) -> int:
        return pc.max(pc.utf8_length(self.table["piece"])).as_py()

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split texts into pre-tokens whose concatenated encodings equal the encoding of the full text.

        Splits fall between characters that are never adjacent in any piece, with a few extra splits in long runs.
        """
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        points, offsets = code_points(prefixed)
        is_split = np.ones(len(points) + 1, bool)
        is_split[1:-1] = ~self.joined_pairs[_hash_char_pairs(points)]
        is_split[offsets] = True
        splits = self._cut_long_runs(points, np.flatnonzero(is_split))

        data = unpack(prefixed, np.uint8)[0]
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        return Words.of(
            pack_ragged(data, byte_offsets[splits]).view(pa.string()),
            np.searchsorted(splits, offsets),
        )

    def _cut_long_runs(self, points: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Backtrack along each long run's Viterbi path, splitting where another piece would exceed the length limit."""
        extra_splits = []
        for run in np.flatnonzero(np.diff(splits) > MAX_PRE_TOKEN_LENGTH):
            backpointers = self._last_steps(
                points[splits[run] : splits[run + 1]].tobytes().decode("utf-32-le")
            )
            position = pre_token_end = len(backpointers) - 1
            while position:
                if (
                    pre_token_end - position + backpointers[position]
                    > MAX_PRE_TOKEN_LENGTH
                ):
                    extra_splits.append(splits[run] + (pre_token_end := position))
                position -= backpointers[position]
        return np.union1d(splits, extra_splits) if extra_splits else splits

    def _last_steps(self, run: str) -> array:
        """Return the length of the last piece on the lowest-cost path to each position. Ties go to the longest."""
        costs = self._beginning_costs
        backpointers = array("H", [0]) * (len(run) + 1)
        best_costs = {0: 0}
        for start, character in enumerate(run):
            path_cost, stop = best_costs.pop(start), start + 1
            cost = min(
                costs.get(character, math.inf),
                self.unknown_cost + len(character.encode()),
            )
            while cost is not None and stop <= len(run):
                if path_cost + cost < best_costs.get(stop, math.inf):
                    best_costs[stop], backpointers[stop] = (
                        path_cost + cost,
                        stop - start,
                    )
                stop += 1
                cost = costs.get(run[start:stop])
        return backpointers

    @cached_property
    def _beginning_costs(self) -> dict[str, float]:
        """Map each piece to its cost, and each prefix that is not itself a piece to infinity."""
        costs = dict(
            zip(self.table["piece"].to_pylist(), self.table["cost"].to_pylist())
        )
        return {
            piece[:length]: math.inf
            for piece in costs
            for length in range(1, len(piece))
        } | costs


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert a BPE model's integer ranks to log probabilities using Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    frequencies = 1 / np.arange(1, len(scores) + 1)
    return np.log(frequencies / frequencies.sum())


def _to_fixed_point_cost(nats: np.ndarray) -> np.ndarray:
    return np.round(nats * _UNITS_PER_NAT).astype(np.int64) << COUNT_BITS


def _hash_char_pairs(points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only causes a split to be skipped."""
    return (points[:-1] * np.uint32(521) + points[1:]) & ((1 << _PAIR_BITS) - 1)


def _build_char_pair_mask(pieces: pa.Array) -> np.ndarray:
    points, offsets = code_points(pieces)
    mask = np.zeros(1 << _PAIR_BITS, bool)
    mask[_hash_char_pairs(points)[np.diff(offsets_to_row_indices(offsets)) == 0]] = True
    return mask
