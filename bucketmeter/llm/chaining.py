"""Chain and align matches between a document and a source. Positions are zero-based word offsets."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Chaining penalty per word skipped in either text. Each matched word scores 1.
GAP_COST = 0.125
# Alignment penalty per edit, in words. An alignment is pruned once it scores more than X_DROP below the best.
EDIT_COST = 4
X_DROP = 24
# Maximum gap that a passage may span between two matches in a chain.
MAX_GAP = 24

# An edit advances by at most one word, so it lowers the alignment score by at least this much.
_MIN_EDIT_PENALTY = EDIT_COST - 1


class Match(NamedTuple):
    """A document span that matches a source span, with ``edits`` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


def find_collinear_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Group matches into collinear chains, highest score first (Abouelhoda and Ohlebusch, 2005).

    The gap cost separates into one term for the preceding match and one for the following match. In a sweep over
    the document, the best predecessor is therefore a prefix maximum over the source end offsets of completed matches.
    """
    matches = sorted(matches)
    if len(matches) == 1:
        return [matches]
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(
        range(len(matches)), key=lambda index: matches[index].end, reverse=True
    )
    tree = _MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            index = pending.pop()
            priority = scores[index] + GAP_COST * (
                matches[index].end + matches[index].source_end
            )
            tree.raise_to(
                bisect_right(source_ends, matches[index].source_end), (priority, index)
            )
        priority, index = tree.up_to(bisect_right(source_ends, match.source_start))
        gain = priority - GAP_COST * (match.start + match.source_start)
        scores.append(match.end - match.start + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    chains, unassigned = [], set(range(len(matches)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: Sequence[Match], words: Sequence, source: Sequence, min_similarity: float
) -> Iterator[Match]:
    """Yield a chain's local alignments, merging across short gaps when the result meets ``min_similarity``."""
    current = None
    for match in chain:
        prev_end, source_prev_end = (
            (current.end, current.source_end) if current else (0, 0)
        )
        overlap = max(0, prev_end - match.start, source_prev_end - match.source_start)
        pos = match.start + overlap
        source_pos = match.source_start + overlap
        if pos >= min(match.end, len(words)) or source_pos >= len(source):
            continue
        left = _extend_alignment(
            words,
            source,
            range(pos - 1, prev_end - 1, -1),
            range(source_pos - 1, source_prev_end - 1, -1),
        )
        right = _extend_alignment(
            words, source, range(pos, len(words)), range(source_pos, len(source))
        )
        alignment = Match(
            pos - left[0],
            pos + right[0],
            source_pos - left[1],
            source_pos + right[1],
            left[2] + right[2],
        )
        if alignment.start == alignment.end:
            continue
        if current:
            gap = max(
                alignment.start - current.end,
                alignment.source_start - current.source_end,
            )
            edits = current.edits + gap + alignment.edits
            merged = Match(
                current.start,
                alignment.end,
                current.source_start,
                alignment.source_end,
                edits,
            )
            if gap <= MAX_GAP and is_similar(merged, min_similarity):
                alignment = merged
            else:
                yield current
        current = alignment
    if current:
        yield current


def get_alignment_bounds(chain: Sequence[Match], source_length: int) -> tuple[int, int]:
    """Return the start and end offsets of the document span needed to align the chain.

    An alignment hits the X-drop cutoff well before it consumes two document words per source word.
    """
    start = min(match.start - 2 * match.source_start for match in chain)
    end = max(match.start + 2 * (source_length - match.source_start) for match in chain)
    return max(0, start - X_DROP), max(end, chain[-1].end) + X_DROP


def is_similar(match: Match, min_similarity: float) -> bool:
    """Return whether the edit similarity, normalized by the longer span, is at least ``min_similarity``."""
    length = max(match.end - match.start, match.source_end - match.source_start)
    return (length - match.edits) / length >= min_similarity


def _extend_alignment(
    words: Sequence, source: Sequence, indices: range, source_indices: range
) -> tuple[int, int, int]:
    """Return the document length, source length and edit count of the best X-drop extension (Zhang et al., 2000).

    For each edit count, ``frontier`` maps every active diagonal to the furthest offset reached. A diagonal is
    pruned if it could not beat the best score even by matching all remaining words.
    """
    start = indices.start
    source_start = source_indices.start
    step = indices.step
    length = len(indices)
    source_length = len(source_indices)
    best = (0, 0, 0)
    best_score = 0.0
    frontier = {0: 0}
    edits = 0
    while frontier:
        next_frontier: dict[int, int] = {}
        cost = EDIT_COST * edits
        for diagonal, offset in frontier.items():
            limit = (
                length
                if length < source_length - diagonal
                else source_length - diagonal
            )
            if offset > limit:
                continue
            while (
                offset < limit
                and words[start + step * offset]
                == source[source_start + step * (offset + diagonal)]
            ):
                offset += 1
            score = offset + diagonal / 2 - cost
            if score > best_score:
                best = (offset, offset + diagonal, edits)
                best_score = score
            if (
                score < best_score - X_DROP
                or score + limit - offset - _MIN_EDIT_PENALTY <= best_score
            ):
                continue
            if diagonal not in next_frontier or next_frontier[diagonal] <= offset:
                next_frontier[diagonal] = offset + 1
            if (
                diagonal - 1 not in next_frontier
                or next_frontier[diagonal - 1] <= offset
            ):
                next_frontier[diagonal - 1] = offset + 1
            if (
                diagonal + 1 not in next_frontier
                or next_frontier[diagonal + 1] < offset
            ):
                next_frontier[diagonal + 1] = offset
        if (
            next_frontier
            and not edits
            and _drops_off_before_match(
                words, source, indices[offset:], source_indices[offset:]
            )
        ):
            break
        frontier, edits = next_frontier, edits + 1
    return best


def _drops_off_before_match(
    words: Sequence, source: Sequence, indices: range, source_indices: range
) -> bool:
    """Return whether every alignment over the index ranges hits the X-drop cutoff before matching a word."""
    lookahead = X_DROP // _MIN_EDIT_PENALTY + 2
    return {words[i] for i in indices[:lookahead]}.isdisjoint(
        [source[i] for i in source_indices[:lookahead]]
    )


class _MaxFenwickTree:
    """Fenwick tree for prefix maxima of (score, item) over positions 1 to ``size``. Values can only increase."""

    _NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._tree = [self._NOTHING] * (size + 1)

    def raise_to(self, position: int, value: tuple[float, int]) -> None:
        while position < len(self._tree):
            self._tree[position] = max(self._tree[position], value)
            position += position & -position

    def up_to(self, position: int) -> tuple[float, int]:
        best = self._NOTHING
        while position:
            best = max(best, self._tree[position])
            position -= position & -position
        return best
