"""Edit distance within a narrow band, many alignments to a machine word."""

from __future__ import annotations

import numpy as np

# Pairs that are aligned together, and characters after which those too far apart are left out.
PAIRS, ROWS = 1000, 32


def banded_edits(pattern: np.ndarray, text: np.ndarray, first: int, width: int, limit: int, starts: int, ends: int) -> int | None:
    """The fewest edits, up to ``limit``, that turn ``pattern`` into a slice of ``text``; None if more are needed.

    An alignment is at shift s when the next character of ``pattern``, number i, faces
    number i + first + s of ``text``. Only shifts 0 to ``width`` - 1 (at most 62) are
    followed; bit s of ``starts`` and of ``ends`` says whether an alignment may begin
    and end there. One integer for each number of edits holds which shifts are reached.
    """
    size, band = len(pattern), (1 << width) - 1
    padded = np.full(size + width, -1, np.int64)
    low, high = max(0, first), min(len(text), first + size + width)
    if high > low:
        padded[low - first : high - first] = text[low:high]
    equal = np.zeros(size, np.int64)
    for s in range(width):
        equal |= (pattern == padded[s : s + size]).astype(np.int64) << s
    inside = sum(1 << s for s in range(width) if 0 <= first + s <= len(text))
    reached = [starts & inside]
    for _ in range(limit):
        reached.append((reached[-1] | reached[-1] << 1) & band)
    for same in equal.tolist():
        before, reached[0] = reached[0], reached[0] & same
        for edits in range(1, limit + 1):
            now = reached[edits] & same | before | before >> 1 | reached[edits - 1] << 1 & band
            before, reached[edits] = reached[edits], now
        if not before and not reached[limit]:
            return None
    ends &= sum(1 << s for s in range(width) if first + s + size <= len(text))
    return next((edits for edits, shifts in enumerate(reached) if shifts & ends), None)


def edits_in_bands(characters: np.ndarray, text: np.ndarray, first: np.ndarray, width: int, begins: np.ndarray, size: int, limit: int) -> np.ndarray:
    """For each of many patterns, the fewest edits that turn it into a slice of ``text``; ``limit`` + 1 if more are needed.

    The patterns are the slices of ``size`` characters of ``characters`` at ``begins``, and
    may overlap. Character i of them faces number ``first``[i] + s of ``text`` at shift s; as in
    ``banded_edits``, shifts 0 to ``width`` - 1 are followed. Alignments begin and end anywhere.
    """
    band = (1 << width) - 1
    equal, inside, ending = np.zeros((3, len(characters)), np.int64)
    for s in range(width):
        at = first + s
        equal |= ((characters == text[np.clip(at, 0, len(text) - 1)]) & (at >= 0) & (at < len(text))).astype(np.int64) << s
        inside |= ((at >= 0) & (at <= len(text))).astype(np.int64) << s
        ending |= (at + size <= len(text)).astype(np.int64) << s
    reached = [inside[begins]]
    for _ in range(limit):
        reached.append((reached[-1] | reached[-1] << 1) & band)
    for i in range(size):
        same = equal[begins + i]
        before, reached[0] = reached[0], reached[0] & same
        for edits in range(1, limit + 1):
            now = reached[edits] & same | before | before >> 1 | reached[edits - 1] << 1 & band
            before, reached[edits] = reached[edits], now
    fewest = np.full(len(begins), limit + 1)
    for edits in range(limit, -1, -1):
        fewest[reached[edits] & ending[begins] != 0] = edits
    return fewest


def _gathered(text: np.ndarray, starts: np.ndarray, first: int, count: int, sizes: np.ndarray, missing: int) -> np.ndarray:
    """Characters ``first`` to ``first`` + ``count`` - 1 of slices of ``text``, a column for each; ``missing`` where a slice has none."""
    at = np.arange(first, first + count)[:, None]
    return np.where((at >= 0) & (at < sizes), text[np.clip(starts + at, 0, len(text) - 1)], missing)


def _shared_ends(text: np.ndarray, ones: np.ndarray, others: np.ndarray, sizes: np.ndarray, step: int) -> np.ndarray:
    """How many characters, up to ``sizes``, are equal from ``ones`` and ``others`` on, going by ``step``."""
    shared, at = np.zeros(len(ones), np.int64), np.arange(len(ones))
    while len(at := at[shared[at] < sizes[at]]):
        ahead = shared[at] + np.arange(32)[:, None]
        spots = [np.clip(side[at] + step * ahead, 0, len(text) - 1) for side in (ones, others)]
        differ = (text[spots[0]] != text[spots[1]]) | (ahead >= sizes[at])
        ended = differ.any(0)
        shared[at] += np.where(ended, differ.argmax(0), 32)
        at = at[~ended]
    return shared


def _within_band(a: np.ndarray, b: np.ndarray, limit: int) -> bool:
    """Whether ``limit`` edits turn ``a`` into ``b``; see ``within_edits``. One integer of any width holds the band."""
    # Bit ``limit`` + i of a character's places is set where it is number i of b.
    places = {c: int.from_bytes(np.packbits(b == c, bitorder="little").tobytes(), "little") << limit for c in np.unique(b).tolist()}
    band, end = (1 << 2 * limit + 1) - 1, 1 << limit + len(b) - len(a)
    distance, up, down = max(0, len(b) - len(a)), band & ~((1 << limit) - 1), 0
    for i, c in enumerate(a.tolist()):
        same = places.get(c, 0) >> i & band
        level = ((same & up) + up ^ up | same | down) & band
        distance += not level & end
        if distance > limit:
            return False
        grown, shrunk = down | band & ~(level | up), level & up
        up, down = shrunk | band & ~(level >> 1 | grown), level >> 1 & grown
    return distance <= limit


def _all_within_band(text: np.ndarray, ones: np.ndarray, sizes: np.ndarray, others: np.ndarray, lengths: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """``_within_band`` for many pairs of slices of ``text`` at a time, whose limits are 31 at most."""
    alike, limit, one = np.zeros(len(ones), bool), int(limits.max()), np.uint64(1)
    band = np.uint64((1 << 2 * limit + 1) - 1)
    at, end = np.arange(len(ones)), one << (limit + lengths - sizes).astype(np.uint64)
    distance = np.maximum(0, lengths - sizes)
    up, down = np.full(len(ones), band & ~np.uint64((1 << limit) - 1)), np.zeros(len(ones), np.uint64)
    for first in range(0, int(sizes.max()), ROWS):
        a = _gathered(text, ones[at], first, ROWS, sizes[at], -1)
        b = _gathered(text, others[at], first - limit, ROWS + 2 * limit, lengths[at], -2)
        equal = np.zeros(a.shape, np.uint64)
        for s in range(2 * limit + 1):
            equal |= (a == b[s : s + ROWS]).astype(np.uint64) << np.uint64(s)
        for i, same in enumerate(equal, first):
            level = ((same & up) + up ^ up | same | down) & band
            distance += (level & end == 0) & (i < sizes[at])
            grown, shrunk = down | band & ~(level | up), level & up
            up, down = shrunk | band & ~(level >> one | grown), level >> one & grown
        # The distance never shrinks along a diagonal, so that pairs beyond their limit are settled.
        near = distance <= limits[at]
        alike[at[near & (sizes[at] <= first + ROWS)]] = True
        rest = np.flatnonzero(near & (sizes[at] > first + ROWS))
        at, end, distance, up, down = at[rest], end[rest], distance[rest], up[rest], down[rest]
        if not len(at):
            break
    return alike


def slices_within_edits(text: np.ndarray, ones: np.ndarray, sizes: np.ndarray, others: np.ndarray, lengths: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """``within_edits`` for slices of ``text``: ``sizes`` characters from ``ones`` on, and ``lengths`` from ``others`` on."""
    alike = np.zeros(len(ones), bool)
    possible = np.flatnonzero(np.abs(sizes - lengths) <= limits)
    ones, sizes, others, lengths, limits = (c[possible] for c in (ones, sizes, others, lengths, limits))
    # What both begin with and both end with does not matter.
    head = _shared_ends(text, ones, others, np.minimum(sizes, lengths), 1)
    tail = _shared_ends(text, ones + sizes - 1, others + lengths - 1, np.minimum(sizes, lengths) - head, -1)
    ones, others, sizes, lengths = ones + head, others + head, sizes - head - tail, lengths - head - tail
    # Without characters on one side, all of the other's are edits.
    empty = np.minimum(sizes, lengths) == 0
    alike[possible[empty]] = True
    for i in np.flatnonzero(~empty & (limits > 31)):
        alike[possible[i]] = _within_band(text[ones[i] : ones[i] + sizes[i]], text[others[i] : others[i] + lengths[i]], int(limits[i]))
    rest = np.flatnonzero(~empty & (limits <= 31))
    rest = rest[np.lexsort((sizes[rest], limits[rest] // 4))]
    for start in range(0, len(rest), PAIRS):
        now = rest[start : start + PAIRS]
        alike[possible[now]] = _all_within_band(text, ones[now], sizes[now], others[now], lengths[now], limits[now])
    return alike


def within_edits(ones: list[np.ndarray], others: list[np.ndarray], limits: list[int]) -> np.ndarray:
    """For each pair, whether at most so many insertions, deletions and substitutions turn one into the other.

    Only the diagonals that such an alignment can touch are followed, 2 * limit + 1 of
    them: bits hold where the distance grows and where it shrinks along a row. Pairs of
    similar size are worked on together.
    """
    if not len(ones):
        return np.zeros(0, bool)
    sizes = np.array([len(t) for t in [*ones, *others]], np.int64)
    starts, n = np.cumsum(sizes) - sizes, len(ones)
    # One more character, so that there is a text if all are empty.
    text = np.concatenate([*ones, *others, [0]]).astype(np.int64)
    return slices_within_edits(text, starts[:n], sizes[:n], starts[n:], sizes[n:], np.asarray(limits, np.int64))
