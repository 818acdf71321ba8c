"""Exact character-level Levenshtein distance, used to verify candidate pairs found by fingerprinting."""

from collections.abc import Sequence
from math import isqrt

import numpy as np

from entitylink.llm.batches import sizes_to_offsets

# Near-duplicates differ in at most this fraction of the longer text. Short texts are still allowed `SMALL_EDIT_LIMIT` edits.
MAX_EDIT_RATIO = 0.2
SMALL_EDIT_LIMIT = 16
# Up to this length, interpreter overhead dominates, so a text is compared with all its candidates in one batch.
SHORT_TEXT_LENGTH = 600
_BLOCK_SIZE = 512
_ANCHOR_LENGTH = 8


def within_edit_distance(
    text: str, candidates: Sequence[str], limit: int | None = None
) -> np.ndarray:
    """Return a mask of the `candidates` within `limit` edits of `text`. Cheaper than calling `edit_distance` on each."""
    lengths = np.array(list(map(len, candidates)), dtype=np.int64)
    default_limits = np.maximum(
        SMALL_EDIT_LIMIT,
        (MAX_EDIT_RATIO * np.maximum(lengths, len(text))).astype(np.int64),
    )
    limits = default_limits if limit is None else np.full(len(candidates), limit)
    within_limit = np.abs(lengths - len(text)) <= limits
    remaining = [candidates[i] for i in np.flatnonzero(within_limit)]
    if len(text) <= SHORT_TEXT_LENGTH and len(remaining) > 1:
        within_limit[within_limit.copy()] = (
            _batch_edit_distances(text, remaining) <= limits[within_limit]
        )
    else:
        within_limit[within_limit.copy()] = [
            _aligns_greedily(text, candidate, max_edits)
            or _banded_myers_distance(
                *_strip_common_affixes(text, candidate), max_edits
            )
            is not None
            for candidate, max_edits in zip(remaining, limits[within_limit].tolist())
        ]
    return within_limit


def edit_distance(left: str, right: str, limit: int | None = None) -> int | None:
    """Return the edit distance, or None if it exceeds `limit` (by default, the near-duplicate threshold for this length)."""
    if limit is None:
        limit = max(SMALL_EDIT_LIMIT, int(MAX_EDIT_RATIO * max(len(left), len(right))))
    longer, shorter = _strip_common_affixes(left, right)
    # Ukkonen's cost is quadratic in the distance, so once it exceeds the text length, switch to Myers with a widening band.
    current_limit = min(limit, isqrt(len(longer)) + 1)
    distance = _ukkonen_distance(longer, shorter, current_limit)
    while distance is None and current_limit < limit:
        current_limit = min(limit, 8 * current_limit)
        distance = _banded_myers_distance(longer, shorter, current_limit)
    return distance


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix and return the remainders as (longer, shorter)."""
    shorter, longer = sorted((left, right), key=len)
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(shorter, 0, longer, 0)
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]
    return longer, shorter


def _aligns_greedily(left: str, right: str, limit: int) -> bool:
    """Check whether a greedy alignment needs at most `limit` edits. A False result is inconclusive.

    Each mismatch is rewritten up to the next common substring, which gives an upper bound on the distance.
    """
    left_pos = right_pos = 0
    while limit >= 0:
        prefix_length = _common_prefix_length(left, left_pos, right, right_pos)
        left_pos = left_pos + prefix_length
        right_pos = right_pos + prefix_length
        skip = _ANCHOR_LENGTH // 2
        match_pos = -1
        if max(len(left) - left_pos, len(right) - right_pos) <= limit:
            return True
        while match_pos < 0:
            skip *= 2
            anchor = left[left_pos + skip : left_pos + skip + _ANCHOR_LENGTH]
            if not anchor or skip > 2 * limit + _ANCHOR_LENGTH:
                return False
            match_pos = right.find(anchor, right_pos, right_pos + 4 * skip)
        gaps = left[left_pos : left_pos + skip][::-1], right[right_pos:match_pos][::-1]
        limit -= max(map(len, gaps)) - _common_prefix_length(gaps[0], 0, gaps[1], 0)
        left_pos, right_pos = left_pos + skip, match_pos
    return False


def _batch_edit_distances(text: str, candidates: Sequence[str]) -> np.ndarray:
    """Compute the distances to all candidates in one bit-parallel pass, using the notation of `_banded_myers_distance`.

    The bit vectors are packed into one integer, separated by guard bits that absorb carries.
    """
    offsets = sizes_to_offsets([len(candidate) + 1 for candidate in candidates])
    code_points = np.frombuffer("\0".join([*candidates, ""]).encode("utf-32-le"), "<u4")
    mask = _pack_bits_to_int(np.bincount(offsets[1:] - 1) == 0)
    char_masks = {
        char: _pack_bits_to_int(code_points == ord(char)) & mask for char in set(text)
    }
    vp, vn, first_row_bits = mask, 0, mask & ~(mask << 1)
    for eq in map(char_masks.get, text):
        d0 = (((eq & vp) + vp) ^ vp | eq | vn) & mask
        hp = (vn | mask ^ (d0 | vp)) << 1 | first_row_bits
        vp, vn = ((vp & d0) << 1 | mask ^ (d0 | hp)) & mask, hp & d0
    packed = (
        np.frombuffer(bits.to_bytes(len(code_points) // 8 + 1, "little"), np.uint8)
        for bits in (vp, vn)
    )
    vp_counts, vn_counts = (
        np.add.reduceat(
            np.unpackbits(vector, bitorder="little"), offsets[:-1], dtype=np.int64
        )
        for vector in packed
    )
    return len(text) + vp_counts - vn_counts


def _pack_bits_to_int(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little"), "little")


def _banded_myers_distance(longer: str, shorter: str, limit: int) -> int | None:
    """Return the edit distance, or None if it exceeds `limit`, using bit vectors (Myers 1999) over a diagonal band.

    A column of the DP matrix is stored as its value `top_score` at row `low`, plus one bit per row up to `high` for
    positive (`vp`) and negative (`vn`) vertical deltas. `eq` marks matching characters, `d0` zero diagonal deltas and
    `hp` positive horizontal deltas.
    """
    length_diff = distance = len(longer) - len(shorter)
    code_points = np.frombuffer(longer.encode("utf-32-le"), "<u4")
    top_score = low = high = vp = vn = 0

    def get_score(row: int) -> int:
        prefix_mask = (1 << (row - low)) - 1
        return (
            top_score + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(shorter), _BLOCK_SIZE):
        if distance > limit:
            break
        block = shorter[start : start + _BLOCK_SIZE]
        next_low = max(start - limit, 0)
        next_high = min(start + len(block) + limit, len(longer))
        vp |= (1 << (next_high - low)) - (1 << (high - low))
        top_score, vp, vn = (
            get_score(next_low),
            vp >> (next_low - low),
            vn >> (next_low - low),
        )
        low, high, mask = next_low, next_high, (1 << (next_high - next_low)) - 1
        char_masks = {
            char: _pack_bits_to_int(code_points[low:high] == ord(char))
            for char in set(block)
        }
        for eq in map(char_masks.get, block):
            d0 = (((eq & vp) + vp) ^ vp | eq | vn) & mask
            hp = (vn | mask ^ (d0 | vp)) << 1 | 1
            vp, vn = ((vp & d0) << 1 | mask ^ (d0 | hp)) & mask, hp & d0
        top_score += len(block)
        # Scores never decrease along the diagonal ending in the final cell, so this lower bound allows an early exit.
        distance = get_score(start + len(block) + length_diff)
    return distance if distance <= limit else None


def _ukkonen_distance(left: str, right: str, limit: int) -> int | None:
    """Return the edit distance, or None if it exceeds `limit`, using furthest-reaching diagonals (Ukkonen 1985)."""
    target_diagonal = len(right) - len(left)
    furthest = {}
    if abs(target_diagonal) > limit:
        return None
    for distance in range(limit + 1):
        previous, furthest = furthest, {}
        for diagonal in range(
            max(-distance, -len(left)), min(distance, len(right)) + 1
        ):
            pos = max(
                previous.get(diagonal, -1) + 1,
                previous.get(diagonal + 1, -1) + 1,
                previous.get(diagonal - 1, 0),
            )
            pos = min(pos, len(left), len(right) - diagonal)
            furthest[diagonal] = pos + _common_prefix_length(
                left, pos, right, pos + diagonal
            )
        if furthest.get(target_diagonal) == len(left):
            return distance
    return None


def _common_prefix_length(left: str, left_pos: int, right: str, right_pos: int) -> int:
    """Return the common prefix length from the given positions, using galloping (exponential) search."""
    max_length = min(len(left) - left_pos, len(right) - right_pos)
    prefix_length = 0
    stride = 1
    while stride := min(stride, max_length - prefix_length):
        if left.startswith(
            right[right_pos + prefix_length : right_pos + prefix_length + stride],
            left_pos + prefix_length,
        ):
            prefix_length = prefix_length + stride
            stride = stride * 2
        else:
            stride //= 2
    return prefix_length
