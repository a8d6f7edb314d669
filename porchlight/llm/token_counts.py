"""Count tokens without materializing them, using a Viterbi forward pass over a trie of the distinct pre-tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from porchlight.llm.arrays import Ragged, code_points, find, lengths_to_offsets
from porchlight.llm.pieces import COUNT_BITS, PieceModel
from porchlight.llm.tasks import map_texts, worker_cache

_CODE_POINT_BITS = 21
_INFINITE_COST = 1 << 61
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def token_count(text: Column | str, model: PieceModel) -> Column:
    """Return the number of tokens in each text's unigram encoding, without a shuffle.

    Null or empty texts count as 0, and long texts are not truncated. Ties between equally probable encodings go to the
    shortest. Duplicate rows each get a count, and an empty table yields no rows.
    """
    forward_pass = _ForwardPass(model)
    get_cache = worker_cache()

    def count_tokens(texts: pa.Array) -> pa.Array:
        words = model.pre_tokens(texts)
        counts, _ = get_cache().look_up(words.distinct, forward_pass.terminal_counts)
        return pa.array(np.diff(lengths_to_offsets(counts[words.codes])[words.offsets]))

    return map_texts(count_tokens, "bigint", text)


class _ForwardPass:
    """Builds a trie of pre-tokens level by level, scoring each node once.

    Each node has one column for itself, followed by one for each of its nearest ancestors. ``forward_costs`` holds the
    minimum cost of that ancestor's prefix. ``matches`` holds the id of the piece prefix that matches the characters
    after that ancestor, or -1 if there is none.
    """

    def __init__(self, model: PieceModel):
        pieces = model.table["piece"].to_pylist()
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        prefix_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        transitions = np.array(
            [
                prefix_ids[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        order = np.argsort(transitions)
        # The target and cost tables each end with a sentinel for index -1 (no match).
        self._steps = transitions[order]
        self._targets = np.append(order + 1, -1)
        self._costs = np.full(len(prefixes) + 1, _INFINITE_COST)
        self._costs[[prefix_ids[piece] for piece in pieces]] = model.table[
            "cost"
        ].to_numpy()
        self._unknown_cost = model.unknown_cost

    def terminal_counts(self, words: pa.Array) -> Ragged:
        """Return the token count at each pre-token's terminal node, as a ragged array with one item per pre-token."""
        points, offsets = code_points(words)
        lengths = np.diff(offsets)
        counts = np.zeros(len(words), np.int32)
        active_words = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        forward_costs = matches = np.zeros((1, 1), np.int64)
        for depth in range(lengths.max(initial=0)):
            edges, nodes = np.unique(
                nodes << _CODE_POINT_BITS | points[offsets[active_words] + depth],
                return_inverse=True,
            )
            parents, characters = np.divmod(edges, 1 << _CODE_POINT_BITS)
            forward_costs, matches = self._extend(
                forward_costs[parents], matches[parents], characters
            )
            is_terminal = lengths[active_words] == depth + 1
            counts[active_words[is_terminal]] = forward_costs[nodes[is_terminal], 0] % (
                1 << COUNT_BITS
            )
            active_words = active_words[~is_terminal]
            nodes = nodes[~is_terminal]
        return counts, np.arange(len(words) + 1)

    def _extend(
        self, forward_costs: np.ndarray, matches: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the forward costs and matches of child nodes from those of their parents."""
        has_match = matches >= 0
        transitions = (matches << _CODE_POINT_BITS | characters[:, None])[has_match]
        matches[has_match] = self._targets[find(self._steps, transitions)]

        costs = self._costs[matches]
        byte_fallback_costs = (
            self._unknown_cost
            + 1
            + np.searchsorted(_UTF8_LENGTH_THRESHOLDS, characters, "right")
        )
        costs[:, 0] = np.minimum(costs[:, 0], byte_fallback_costs)
        min_costs = (forward_costs + costs).min(axis=1, keepdims=True)

        width = np.flatnonzero((matches >= 0).any(axis=0)).max(initial=-1) + 1
        return np.hstack([min_costs, forward_costs[:, :width]]), np.hstack(
            [np.zeros_like(min_costs), matches[:, :width]]
        )
