"""Count tokens under a unigram model without materializing them."""

import math
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pricewright.llm.arrays import to_code_points, segment_sums, concat_ranges
from pricewright.llm.batches import Columns, map_blocks, broadcast_worker_singleton
from pricewright.llm.chunks import ChunkCache
from pricewright.llm.corpus import select_texts

# Subtracted from the lowest piece score to score an out-of-vocabulary character, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

_BLOCK_BYTES = 4 * 2**20

# A node in the piece trie: [score of the piece ending at this node, children keyed by character].
_TrieNode = list


def read_pieces(path: str | Path) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model and their log-probabilities, with literal spaces restored.

    Unigram models store log-probabilities directly. BPE models store integer merge ranks instead, which are converted
    to probabilities using Zipf's law: the n-th piece is 1/n as likely as the first.
    """
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(index).replace("▁", " "): model.get_score(index)
        for index in range(model.get_piece_size())
        if not any(check(index) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_tokens`` and ``log_prob`` of its best segmentation into ``pieces``.

    Each text is prefixed with a space, and a pre-token is a word plus its leading whitespace. Out-of-vocabulary
    characters fall back to one token per UTF-8 byte. Ties go to the segmentation with the longest last piece.
    Null and empty texts have zero tokens. Null ``doc_id``s and duplicate rows are preserved.

    Each worker scores the distinct pre-tokens of its own texts, which avoids a shuffle and hot keys on frequent words.
    """
    get_counter = broadcast_worker_singleton(
        docs.sparkSession, _build_token_counter, dict(pieces)
    )

    def count_block(block: pa.RecordBatch) -> Columns:
        pre_token_stats, offsets = get_counter().apply(block["text"])
        return [
            block["doc_id"],
            *(
                segment_sums(field.to_numpy(), offsets)
                for field in pre_token_stats.flatten()
            ),
        ]

    prefixed_df = select_texts(docs).withColumn(
        "text", F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("")
    )
    return map_blocks(
        prefixed_df,
        count_block,
        "doc_id bigint, n_tokens bigint, log_prob double",
        _BLOCK_BYTES,
    )


def _build_token_counter(pieces: Mapping[str, float]) -> ChunkCache:
    root = _build_piece_trie(pieces)
    unknown_score = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
    return ChunkCache(
        lambda pre_tokens: _score_pre_tokens(pre_tokens, root, unknown_score)
    )


def _build_piece_trie(pieces: Mapping[str, float]) -> dict[str, _TrieNode]:
    root: _TrieNode = [-math.inf, {}]
    for piece, score in pieces.items():
        node = root
        for character in piece:
            node = node[1].setdefault(character, [-math.inf, {}])
        node[0] = score
    return root[1]


def _score_pre_tokens(
    pre_tokens: pa.Array, root: dict[str, _TrieNode], unknown_score: float
) -> pa.StructArray:
    """Return the token count and Viterbi score of each distinct pre-token, sharing work through a prefix trie.

    Each node represents a prefix. It holds the forward score and token count of that prefix's best segmentation, plus
    the partially matched pieces, each with the score and count at its start. All three derive from the parent node, so
    they are computed once per shared prefix. Inserting in sorted order traverses the trie depth-first, so only the
    path to the most recent terminal node needs to be kept.
    """
    sort_order = pc.sort_indices(pre_tokens).to_numpy()
    sorted_pre_tokens = pre_tokens.take(sort_order)
    path = [(0.0, 0, [(root, 0.0, 1)])]
    counts, scores = [], []
    for pre_token, prefix_length in zip(
        sorted_pre_tokens.to_pylist(), _common_prefix_lengths(sorted_pre_tokens)
    ):
        del path[prefix_length + 1 :]
        score, count, active_matches = path[-1]
        for character in pre_token[prefix_length:]:
            score += unknown_score
            count += len(character.encode())
            next_matches = []
            for children, start_score, count_with_piece in active_matches:
                if character in children:
                    piece_score, next_children = children[character]
                    if start_score + piece_score > score:
                        score = start_score + piece_score
                        count = count_with_piece
                    if next_children:
                        next_matches.append(
                            (next_children, start_score, count_with_piece)
                        )
            next_matches.append((root, score, count + 1))
            active_matches = next_matches
            path.append((score, count, active_matches))
        counts.append(count)
        scores.append(score)
    columns = [pa.array(counts, pa.int32()), pa.array(scores, pa.float64())]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "log_prob"]).take(
        np.argsort(sort_order)
    )


def _common_prefix_lengths(sorted_strings: pa.Array) -> list[int]:
    """Return the length of each string's longest common prefix with the previous string."""
    code_points, offsets = to_code_points(sorted_strings)
    lengths = np.diff(offsets) - 1
    min_lengths = np.minimum(lengths[1:], lengths[:-1])
    positions = concat_ranges(offsets[1:-1], min_lengths)
    mismatches = np.append(
        positions[
            code_points[positions]
            != code_points[concat_ranges(offsets[:-2], min_lengths)]
        ],
        len(code_points),
    )
    return [
        0,
        *np.minimum(
            mismatches[mismatches.searchsorted(offsets[1:-1])] - offsets[1:-1],
            min_lengths,
        ).tolist(),
    ]
