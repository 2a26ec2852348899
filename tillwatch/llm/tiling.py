"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = (1 << 61) - 1
_INITIAL_SEARCH_LENGTH = 32

# Tokens are non-negative, so these sentinels match neither a real token nor each other.
_MARKED_IN_PATTERN = -1
_MARKED_IN_TEXT = -2


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Return ``(pattern_start, text_start, length)`` for matches that do not overlap in either sequence.

    Repeatedly marks the longest match of unmarked tokens until none of at least ``min_match`` tokens remains.
    Ties are broken by the earliest position in the pattern, then in the text.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(min(_INITIAL_SEARCH_LENGTH, len(pattern)), min_match)
    while True:
        match_heap = sorted(_find_maximal_matches(pattern, text, search_length))
        while match_heap:
            negative_length, p, t = heapq.heappop(match_heap)
            length = -negative_length
            if pattern[p : p + length] == text[t : t + length]:
                tiles.append((p, t, length))
                pattern[p : p + length] = [_MARKED_IN_PATTERN] * length
                text[t : t + length] = [_MARKED_IN_TEXT] * length
                continue
            for is_unmarked, run in groupby(
                range(length), lambda i, p=p, t=t: pattern[p + i] == text[t + i]
            ):
                if is_unmarked and len(offsets := list(run)) >= search_length:
                    heapq.heappush(
                        match_heap, (-len(offsets), p + offsets[0], t + offsets[0])
                    )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: list[int], text: list[int], search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for each maximal match of at least ``search_length`` tokens."""
    # Index start positions by hash and preceding token, so positions inside a long match are skipped in one step.
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for p, window_hash in enumerate(_rolling_hashes(pattern, search_length)):
        starts_by_hash[window_hash][pattern[p - 1] if p else _MARKED_IN_PATTERN].append(
            p
        )
    for t, window_hash in enumerate(_rolling_hashes(text, search_length)):
        for prev_token, positions in starts_by_hash.get(window_hash, {}).items():
            if t and prev_token == text[t - 1]:
                continue
            for p in positions:
                length = 0
                max_length = min(len(pattern) - p, len(text) - t)
                while length < max_length and pattern[p + length] == text[t + length]:
                    length += 1
                if length >= search_length:
                    yield -length, p, t


def _rolling_hashes(tokens: list[int], width: int) -> Iterator[int]:
    value = 0
    base_power = pow(_HASH_BASE, width, _HASH_MODULUS)
    for i, token in enumerate(tokens):
        value = (
            value * _HASH_BASE
            + token
            - (tokens[i - width] * base_power if i >= width else 0)
        ) % _HASH_MODULUS
        if i >= width - 1:
            yield value
