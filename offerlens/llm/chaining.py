"""Seed chaining and word-level alignment between two texts."""

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

EDIT_PENALTY = 3
EXTENSION_PATIENCE = 3

Point = tuple[int, int]


class FenwickMaximum:
    """Fenwick tree for prefix maxima, with O(log n) updates and queries. Values can only increase."""

    def __init__(self, size: int, min_value):
        self.tree = [min_value] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        """Set the entry at ``index`` to the maximum of its current value and ``value``."""
        tree, index = self.tree, index + 1
        while index < len(tree) and tree[index] < value:
            tree[index] = value
            index += index & -index

    def before(self, index: int):
        """Return the maximum value at positions strictly before ``index``."""
        tree = self.tree
        prefix_max = tree[0]
        while index:
            if tree[index] > prefix_max:
                prefix_max = tree[index]
            index &= index - 1
        return prefix_max


def chain_scores(
    matches: Sequence[Point], reward: float, gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match (x, y) and the index of the match's predecessor.

    Matches must be in increasing order of x. A chain increases in both coordinates and scores ``reward`` per match,
    minus ``gap_cost`` per word advanced in either text. The gap cost separates into one term per endpoint, so the
    best predecessor can be found with a prefix maximum query over y.
    """
    ranks = {y: rank for rank, y in enumerate(sorted({y for _, y in matches}))}
    tree = FenwickMaximum(len(ranks), (float("-inf"), -1))
    scores, predecessors = [], []
    for index, (x, y) in enumerate(matches):
        position_cost = gap_cost * (x + y)
        prefix_max, predecessor = tree.before(ranks[y])
        scores.append(reward + max(prefix_max - position_cost, 0))
        predecessors.append(predecessor if prefix_max > position_cost else -1)
        tree.raise_to(ranks[y], (scores[-1] + position_cost, index))
    return scores, predecessors


def best_chains(
    matches: Sequence[Point], reward: float, gap_cost: float, max_gap: int
) -> Iterator[list[int]]:
    """Yield disjoint chains of match indices, highest score first, split at gaps of more than ``max_gap`` words."""
    scores, predecessors = chain_scores(matches, reward, gap_cost)
    used = [False] * len(matches)
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain, (last_x, last_y) = [], matches[index]
        while index >= 0 and not used[index]:
            x, y = matches[index]
            if last_x - x > max_gap or last_y - y > max_gap:
                break
            chain.append(index)
            used[index], index, last_x, last_y = True, predecessors[index], x, y
        if chain:
            yield chain[::-1]


def align_with_anchors(
    a: list, b: list, anchors: Sequence[Point], max_gap_edits: int
) -> Iterator[tuple[Point, Point, int]]:
    """Align two word lists through increasing anchors and yield (start, end, edits) for each alignment.

    A new alignment starts wherever the edit distance between consecutive anchors exceeds ``max_gap_edits``.
    Each alignment is extended in both directions.
    """

    def extend_both_ends(
        start: Point, end: Point, edits: int
    ) -> tuple[Point, Point, int]:
        left_a, left_b, left_edits = _extend_alignment(
            a[: start[0]][::-1], b[: start[1]][::-1]
        )
        right_a, right_b, right_edits = _extend_alignment(a[end[0] :], b[end[1] :])
        return (
            (start[0] - left_a, start[1] - left_b),
            (end[0] + right_a, end[1] + right_b),
            edits + left_edits + right_edits,
        )

    start, edits = anchors[0], 0
    for (x, y), (next_x, next_y) in pairwise(anchors):
        gap_edits = edit_distance(a[x:next_x], b[y:next_y], max_gap_edits)
        if gap_edits is None:
            yield extend_both_ends(start, (x, y), edits)
            start, edits = (next_x, next_y), 0
        else:
            edits += gap_edits
    yield extend_both_ends(start, anchors[-1], edits)


def edit_distance(a: list, b: list, limit: int) -> int | None:
    """Return the Levenshtein distance between two lists, or None if it exceeds ``limit``."""
    if a == b:
        return 0
    fronts = enumerate(islice(_wavefronts(a, b), limit + 1))
    return next(
        (edits for edits, front in fronts if front.get(len(b) - len(a)) == len(a)), None
    )


def _extend_alignment(a: list, b: list) -> tuple[int, int, int]:
    """Return (length in ``a``, length in ``b``, edits) for the best-scoring prefix alignment."""
    prefix_len, end = 0, min(len(a), len(b))
    while prefix_len < end and a[prefix_len] == b[prefix_len]:
        prefix_len += 1
    # Fast path: texts rarely realign after a mismatch. Edits only help if the lookahead windows share a word.
    lookahead = slice(prefix_len, prefix_len + EXTENSION_PATIENCE + 1)
    if set(a[lookahead]).isdisjoint(b[lookahead]):
        return prefix_len, prefix_len, 0

    best, best_score = (0, 0, 0), 0
    for edits, front in enumerate(_wavefronts(a, b)):
        for diagonal, x in front.items():
            if (score := x + diagonal / 2 - EDIT_PENALTY * edits) > best_score:
                best, best_score = (x, x + diagonal, edits), score
        if edits - best[2] == EXTENSION_PATIENCE:
            break
    return best


def _wavefronts(a: list, b: list) -> Iterator[dict[int, int]]:
    """Yield one wavefront per edit count from 0, mapping each diagonal y - x to its furthest offset in ``a``."""
    starts = {0: 0}
    while starts:
        front = {}
        for diagonal, x in starts.items():
            end = min(len(a), len(b) - diagonal)
            while x < end and a[x] == b[x + diagonal]:
                x += 1
            if end >= max(0, -diagonal):
                front[diagonal] = min(x, end)
        yield front
        starts = {
            diagonal: max(
                front.get(diagonal - 1, -1),
                front.get(diagonal, -2) + 1,
                front.get(diagonal + 1, -2) + 1,
            )
            for diagonal in range(min(front) - 1, max(front) + 2)
        }
