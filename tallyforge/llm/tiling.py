"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyforge.llm.words import counts_to_offsets, rolling_hashes


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def _unmarked_windows(
    tokens: np.ndarray, is_unmarked: np.ndarray, size: int
) -> Iterator[tuple[int, int]]:
    """Return the start and fingerprint of each window of ``size`` tokens that does not overlap a tile."""
    unmarked_cumsum = counts_to_offsets(is_unmarked)
    starts = np.flatnonzero(unmarked_cumsum[size:] - unmarked_cumsum[:-size] == size)
    return zip(starts.tolist(), rolling_hashes(tokens, size)[starts].tolist())


def _count_leading_true(flags: np.ndarray) -> int:
    return len(flags) if flags.all() else int(flags.argmin())


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match among unmarked tokens, until no match of at least ``min_match`` remains.

    Tokens are unsigned 64-bit hashes. Ties are broken by earliest position in the pattern, then in the text. The search
    length is halved on each pass, so long matches are found first and their tokens are excluded from later passes.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)

    def compute_match_mask(pattern_pos: int, text_pos: int, length: int) -> np.ndarray:
        pattern_slice = slice(pattern_pos, pattern_pos + length)
        text_slice = slice(text_pos, text_pos + length)
        return (
            (pattern[pattern_slice] == text[text_slice])
            & pattern_unmarked[pattern_slice]
            & text_unmarked[text_slice]
        )

    def find_maximal_matches(search_length: int) -> Iterator[tuple[int, int, int]]:
        starts_by_hash = defaultdict(list)
        end_by_diagonal = {}
        for pattern_pos, fingerprint in _unmarked_windows(
            pattern, pattern_unmarked, search_length
        ):
            starts_by_hash[fingerprint].append(pattern_pos)
        for text_pos, fingerprint in (
            _unmarked_windows(text, text_unmarked, search_length)
            if starts_by_hash
            else ()
        ):
            for pattern_pos in starts_by_hash.get(fingerprint, ()):
                if pattern_pos >= end_by_diagonal.get(text_pos - pattern_pos, 0):
                    length = _count_leading_true(
                        compute_match_mask(
                            pattern_pos,
                            text_pos,
                            min(len(pattern) - pattern_pos, len(text) - text_pos),
                        )
                    )
                    end_by_diagonal[text_pos - pattern_pos] = pattern_pos + length
                    yield -length, pattern_pos, text_pos

    tiles, search_length = [], 2 * max(min(len(pattern), len(text)), min_match)
    while search_length > min_match:
        search_length = max(search_length // 2, min_match)
        heap = sorted(find_maximal_matches(search_length))
        while heap and -heap[0][0] >= search_length:
            negated_length, pattern_pos, text_pos = heapq.heappop(heap)
            match_mask = compute_match_mask(
                pattern_pos, text_pos, length := -negated_length
            )
            if match_mask.all():
                tiles.append(Tile(pattern_pos, text_pos, length))
                pattern_unmarked[pattern_pos : pattern_pos + length] = text_unmarked[
                    text_pos : text_pos + length
                ] = False
                continue
            run_bounds = np.flatnonzero(
                np.diff(match_mask, prepend=False, append=False)
            ).tolist()
            for start, end in zip(run_bounds[::2], run_bounds[1::2]):
                heapq.heappush(
                    heap, (start - end, pattern_pos + start, text_pos + start)
                )
    return tiles
