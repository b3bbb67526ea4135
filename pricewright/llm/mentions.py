"""Build a graph of candidate PII tokens for the skip-chain model.

A token is a run of letters and digits that may contain single connector characters, as in ``a.b@c.org`` or
``555-0142``. It is *marked* if it starts with a capital or contains a digit or an ``@``. A token becomes a node if it
is marked, is in a caseless script, is one of the two tokens after a name cue, or matches the word of another such node
in the same text. All other tokens only provide context.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.llm.arrays import (
    lengths_to_offsets,
    classify_code_points,
    to_code_points,
    segment_sums,
    splitmix64,
    offsets_to_parent_indices,
    hash_spans,
    split_words,
    find_true_runs,
)
from pricewright.llm.personal_patterns import PATTERNS, Span
from pricewright.llm.skip_chain import Edges, TokenGraph
from pricewright.llm.weak_labels import CUES

_SMALL, _CAPITAL, _DIGIT, _AT, _DOT, _DASH, _OTHER_JOINER, _CASELESS = (
    1 << bit for bit in range(8)
)
_CONNECTOR_FLAGS = {
    "@": _AT,
    ".": _DOT,
    "-": _DASH,
    "_": _OTHER_JOINER,
    "%": _OTHER_JOINER,
    "+": _OTHER_JOINER,
}

# Characters allowed between two tokens of the same name or number.
_INNER_SEPARATORS = " ()'’"

_NAME_CUES = split_words(pc.utf8_lower(pa.array(CUES["name"])), np.strings.isalpha)


class MentionGraph(NamedTuple):
    """A token ``graph`` with per-text node offsets (``bounds``) and each node's start and end within its text."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    graph: TokenGraph

    def labels(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Label each node with the 1-based index in ``kinds`` of an overlapping span, or 0 if there is none."""
        labels = np.zeros(len(self.starts), np.int64)
        for first, stop, text_spans in zip(self.bounds, self.bounds[1:], spans):
            for kind, start, end in text_spans:
                node_range = self.ends[first:stop].searchsorted(
                    start, "right"
                ), self.starts[first:stop].searchsorted(end)
                labels[first:stop][slice(*node_range)] = 1 + kinds.index(kind)
        return labels


def build_mention_graph(
    texts: pa.Array, matched_spans: Sequence[Sequence[Span]]
) -> MentionGraph:
    """Build the mention graph for ``texts``, given the spans that ``PATTERNS`` matched in each one."""
    tokens = _Tokens(texts)
    offsets = tokens.text_bounds[tokens.owners[tokens.nodes]]
    mentions = MentionGraph(
        tokens.nodes.searchsorted(tokens.bounds),
        tokens.starts - offsets,
        tokens.ends - offsets,
        None,
    )
    chain_edges = tokens.chain_edges()
    features = tokens.features(mentions.labels(matched_spans, list(PATTERNS)))
    return mentions._replace(
        graph=TokenGraph(features, [chain_edges, tokens.skip_edges(chain_edges)])
    )


class _Tokens:
    """A tokenised batch of texts. ``nodes`` indexes the graph's tokens, and ``starts`` and ``ends`` are their offsets.

    Tokens that differ only in case and connector characters have the same hash in ``words``. If they are nodes of the
    same text, they also have the same value in ``identities``.
    """

    def __init__(self, texts: pa.Array):
        self.codes, self.text_bounds = to_code_points(texts)
        char_flags = classify_code_points(self.codes, _classify_characters)
        self.is_core = is_alnum = (
            char_flags & (_SMALL | _CAPITAL | _CASELESS | _DIGIT) != 0
        )
        in_token = is_alnum | (
            (char_flags != 0) & np.roll(is_alnum, 1) & np.roll(is_alnum, -1)
        )
        starts, ends = find_true_runs(in_token)
        token_offsets = np.append(starts, len(self.codes))
        self.bounds = starts.searchsorted(self.text_bounds)
        self.owners = offsets_to_parent_indices(self.bounds)

        lowercased = to_code_points(pc.utf8_lower(texts))[0][is_alnum]
        word_offsets = lengths_to_offsets(segment_sums(is_alnum, token_offsets))
        self.words = hash_spans(lowercased, word_offsets[:-1], word_offsets[1:])
        shapes = np.bitwise_or.reduceat(char_flags * in_token, starts).astype(np.int64)
        self.is_marked = (char_flags[starts] == _CAPITAL) | (
            shapes & (_DIGIT | _AT) != 0
        )
        self.forms = (
            shapes
            | self.is_marked << 8
            | segment_sums(char_flags == _DIGIT, token_offsets).clip(max=20) << 9
        )
        self.cue_distances = self._cue_distances()

        text_word_keys = self.words + self.owners.view(np.uint64)
        is_candidate = (
            self.is_marked | (shapes & _CASELESS != 0) | (self.cue_distances > 0)
        )
        self.nodes = nodes = np.flatnonzero(
            pd.Index(text_word_keys).isin(text_word_keys[is_candidate])
        )
        self.starts = starts[nodes]
        self.ends = ends[nodes]
        self.identities = text_word_keys[nodes]

    def chain_edges(self) -> Edges:
        """Return edges between adjacent nodes that could belong to the same name or number."""
        separators = [ord(character) for character in _INNER_SEPARATORS]
        starts = self.starts[1:]
        ends = self.ends[:-1]
        is_adjacent = (np.diff(self.nodes) == 1) & (starts - ends <= 2)
        sources = np.flatnonzero(
            is_adjacent
            & np.isin(self.codes[ends], separators)
            & np.isin(self.codes[starts - 1], separators)
        )
        return sources, sources + 1

    def skip_edges(self, chain_edges: Edges) -> Edges:
        """Return edges from each node to the next occurrence of its word in the text, unless the two are adjacent.

        A repeated phrase is linked at its first token only. An edge for every token would create short cycles, in
        which message passing counts the same evidence repeatedly.
        """
        order = self.identities.argsort(kind="stable")
        sources, targets = order[:-1], order[1:]
        is_repeat = (self.identities[sources] == self.identities[targets]) & (
            self.nodes[targets] - self.nodes[sources] > 1
        )
        sources = sources[is_repeat]
        targets = targets[is_repeat]
        next_mention = np.full(len(order), -1)
        is_continuation = np.zeros(len(order), bool)
        next_mention[sources], is_continuation[chain_edges[1]] = targets, True
        is_parallel = (
            is_continuation[sources]
            & is_continuation[targets]
            & (next_mention[sources - 1] == targets - 1)
        )
        return sources[~is_parallel], targets[~is_parallel]

    def features(self, pattern_labels: np.ndarray) -> np.ndarray:
        """Return one row of hashed features per node, salted separately for numbers, marked words and other words.

        The features cover the node's shape and word, the surrounding words and punctuation, the pattern that matched
        it, whether it occurs both marked and unmarked in its text, its distance from a name cue, and whether it repeats
        an earlier word or phrase.
        """
        word = self.words[self.nodes]
        form = self.forms[self.nodes]
        at_offset = self._beside
        prev_word, second_prev_word, next_word = (
            at_offset(self.words, offset) for offset in (-1, -2, 1)
        )
        starts_line = self.codes[self.starts - 1] == ord("\n")
        prev_chars = (
            self._mark(self.starts - 1)
            | np.where(starts_line, 0, self._mark(self.starts - 2)) << 32
        )
        is_number = form & _DIGIT != 0
        is_marked = self.is_marked[self.nodes]
        group_ids = pd.factorize(self.identities)[0]
        is_mixed = (
            (np.bincount(group_ids, is_marked) > 0)
            & (np.bincount(group_ids, ~is_marked) > 0)
        )[group_ids]
        # Repetition alone is uninformative for numbers. Skip edges carry the evidence from earlier occurrences.
        repeats_word = pd.Index(self.identities).duplicated() & ~is_number
        repeats_phrase = pd.Index(
            splitmix64(splitmix64(splitmix64(self.identities) + prev_word) + next_word)
        ).duplicated()
        columns = [
            is_number,
            form,
            word,
            prev_word,
            splitmix64(prev_word) + second_prev_word,
            second_prev_word * at_offset(self.is_marked, -1),
            at_offset(self.forms, -1) << 16 | form,
            at_offset(self.forms, 1) << 16 | form,
            prev_chars,
            self._mark(self.ends),
            pattern_labels,
            is_mixed,
            self.cue_distances[self.nodes],
            repeats_phrase,
            (prev_word == word) | (next_word == word),
            prev_chars << 3 | is_mixed << 2 | repeats_word << 1 | repeats_phrase,
        ]
        token_type = is_number.astype(np.uint64) + is_marked
        salted = (
            splitmix64(splitmix64(column) + np.uint64(3 * index) + token_type)
            for index, column in enumerate(columns)
        )
        return np.column_stack(list(salted))

    def _cue_distances(self) -> np.ndarray:
        """Return each token's distance from a preceding name cue if it is 1 or 2, and 0 otherwise."""
        distances = np.zeros(len(self.words), np.int64)
        for start, stop in pairwise(_NAME_CUES.bounds):
            cue = _NAME_CUES.hashes[start:stop]
            cue_starts = np.flatnonzero(self.words[: -len(cue)] == cue[0])
            cue_starts = cue_starts[
                (self.words[cue_starts[:, None] + np.arange(len(cue))] == cue).all(
                    axis=1
                )
            ]
            for distance in (2, 1):
                positions = cue_starts + len(cue) - 1 + distance
                positions = positions[
                    positions < self.bounds[self.owners[cue_starts] + 1]
                ]
                distances[positions[distances[positions] != 1]] = distance
        return distances

    def _beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value of the token at ``offset`` from each node, or 0 if that falls outside the node's text."""
        indices = (self.nodes + offset).clip(0, len(values) - 1)
        return values[indices] * (
            (indices - self.nodes == offset)
            & (self.owners[indices] == self.owners[self.nodes])
        )

    def _mark(self, positions: np.ndarray) -> np.ndarray:
        """Return the code points at ``positions``, with letters and digits masked to 0."""
        return self.codes.take(positions, mode="wrap").astype(
            np.int64
        ) * ~self.is_core.take(positions, mode="wrap")


def _classify_characters(characters: np.ndarray) -> np.ndarray:
    is_letter = np.strings.isalpha(characters)
    conditions = [
        np.strings.isupper(characters),
        is_letter & np.strings.islower(characters),
        is_letter,
    ]
    conditions += [
        np.strings.isdecimal(characters),
        *(characters == connector for connector in _CONNECTOR_FLAGS),
    ]
    return np.select(
        conditions, [_CAPITAL, _SMALL, _CASELESS, _DIGIT, *_CONNECTOR_FLAGS.values()]
    ).astype(np.uint8)
