"""Per-document steps of repeated passage detection. The joins between these steps are in ``substrings``."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from bucketmeter.llm.chaining import (
    Match,
    align_chain,
    find_collinear_chains,
    is_similar,
    get_alignment_bounds,
)

_POSITION_MASK = 2**32 - 1
_ROUNDING_TOLERANCE = 1e-9
# Excerpt boundaries are rounded to multiples of this, so that copies of a passage request the same excerpt.
_EXCERPT_GRID = 32
# Bounds are computed over whole blocks of this many words, so that neighbouring chains can reuse them.
_BOUND_GRID = 256


@dataclass(frozen=True)
class PassageRules:
    """Match thresholds and seeding parameters for repeated passage detection.

    Attributes:
        min_words: Minimum passage length in words.
        similarity: Minimum fraction of a passage's words that must match without edits.
        seed_words: Number of words per k-mer.
        seed_window: Number of consecutive k-mers per winnowing window; the one with the smallest hash is a seed.
            Lowering this and ``seed_words`` finds more heavily edited passages at a higher cost. Exact repeats
            are found regardless of either setting.
    """

    min_words: int = 50
    similarity: float = 0.8
    seed_words: int = 7
    seed_window: int = 12

    def __post_init__(self) -> None:
        if min(self.seed_words, self.seed_window, self.seed_choices) < 1:
            raise ValueError(
                "a passage must be long enough to hold a whole window of k-mers"
            )

    @property
    def seed_choices(self) -> int:
        """Number of k-mer windows fully contained in a minimum-length passage."""
        return self.min_words - self.seed_words - self.seed_window + 2

    @property
    def margin(self) -> int:
        """Maximum number of words an alignment can extend beyond the outermost seeds of its chain."""
        return 2 * self.min_words


class Passage(NamedTuple):
    """A span of words that also appears in an earlier document. End offsets are exclusive."""

    source_doc_id: int
    first_word: int
    end_word: int
    source_first_word: int
    source_end_word: int
    edits: int


def seeds_of(text: bytes, rules: PassageRules) -> dict[str, np.ndarray]:
    """Return each winnowed k-mer's ``position``, hash (``seed``) and count of ``earlier`` occurrences in the text."""
    kmers, minimizer_positions = _winnow(_hash_words(text.lower().split()), rules)
    positions = np.concatenate(
        [
            minimizer_positions[:1],
            minimizer_positions[1:][
                minimizer_positions[1:] != minimizer_positions[:-1]
            ],
        ]
    )
    return _to_seed_columns(positions, kmers[positions])


def build_chains(
    anchors: np.ndarray, rules: PassageRules
) -> list[tuple[int, int, int, bytes]]:
    """Chain a document's (source id, position, source position) anchors and group the chains by source excerpt.

    Returns each excerpt's source id, offset and end, plus packed rows of (chain id, start, end, source start).
    """
    by_excerpt = defaultdict(list)
    for source_id, matches in _merge_anchors(anchors.tolist(), rules).items():
        for chain_id, chain in enumerate(find_collinear_chains(matches)):
            offset = max(0, chain[0].source_start - rules.margin)
            end = chain[-1].source_end + rules.margin
            excerpt = (
                source_id,
                offset - offset % _EXCERPT_GRID,
                end + -end % _EXCERPT_GRID,
            )
            by_excerpt[excerpt] += [(chain_id, *match[:3]) for match in chain]
    return [
        (*excerpt, np.array(rows, np.int32).tobytes())
        for excerpt, rows in by_excerpt.items()
    ]


def align_document(
    text: bytes, chains: Iterable[dict], repeated: Sequence[int], rules: PassageRules
) -> dict:
    """Align a document's chains and return its ``passages``, plus unresolved windows as seeds for another lookup.

    Each entry in ``chains`` has an ``excerpt`` of ``source_id`` starting at word ``offset``, and the ``matches``
    against it. A window of ``min_words`` words is unresolved if all its seeds are at ``repeated`` positions but no
    excerpt matches it exactly. The seeds at ``repeated`` positions are returned as ``shared``, for ``stretches_of``.
    """
    words = text.lower().split()
    hashes = _hash_words(words)
    kmers, minimizer_positions = _winnow(hashes, rules)
    is_repeated = np.isin(minimizer_positions, repeated)
    is_unresolved = _rolling_all(is_repeated, rules.seed_choices)
    candidates = []
    for group in chains:
        source = group["excerpt"].lower().split()
        offset = group["offset"]
        for start, end, src_start, src_end, edits in _align_chains(
            _unpack_chains(group), words, hashes, source, rules
        ):
            candidates.append(
                Passage(
                    group["source_id"],
                    start,
                    end,
                    src_start + offset,
                    src_end + offset,
                    edits,
                )
            )
            if not edits:
                is_unresolved[start : end - rules.min_words + 1] = False
    positions = np.flatnonzero(is_unresolved)
    window_hashes = (
        _hash_kmers(hashes, rules.min_words)[positions] if len(positions) else positions
    )
    passages = _select_minimum_cover(candidates)
    shared = _describe_shared_seeds(
        np.unique(minimizer_positions[is_repeated]), kmers, passages, rules
    )
    return {
        "passages": passages,
        "shared": shared,
        **_to_seed_columns(positions, window_hashes),
    }


def stretches_of(shared: np.ndarray, rules: PassageRules) -> dict:
    """Return the distinct spans between nearby seeds as ``stretches``, given a text's flattened ``shared`` seed rows.

    Each span has its seeds, the length of the surrounding run of repeated words, the endpoints of its first
    occurrence, and the endpoints of every occurrence that contains an uncovered seed.
    """
    rows = sorted(set(map(tuple, shared.reshape(-1, 5).tolist())))
    spans = {}
    for index, (start, first_seed, has_uncovered, run_start, _) in enumerate(rows):
        seeds = (first_seed,)
        for end, seed, is_uncovered, _, run_end in rows[
            index + 1 : index + 1 + rules.min_words
        ]:
            if end - start > rules.min_words or seed == first_seed:
                break
            has_uncovered |= is_uncovered
            if seed not in seeds:
                seeds += (seed,)
                _, uncovered_endpoints = spans.setdefault(
                    (seeds, run_end - run_start), ([start, end], [])
                )
                if has_uncovered:
                    uncovered_endpoints += start, end
    return {"stretches": [(*span, *occurrences) for span, occurrences in spans.items()]}


def _describe_shared_seeds(
    positions: np.ndarray,
    kmers: np.ndarray,
    passages: list[Passage],
    rules: PassageRules,
) -> dict:
    """Return each seed with its coverage flags and the bounds of the contiguous run of seeds around it.

    A seed is ``uncovered`` if the passages do not fully cover it, and ``wanted`` if it is within ``min_words`` of
    an uncovered seed.
    """
    is_covered = np.zeros(len(kmers) + rules.seed_words, bool)
    for passage in passages:
        is_covered[passage.first_word : passage.end_word] = True
    is_uncovered = ~_rolling_all(is_covered, rules.seed_words)[positions]
    low = positions - rules.min_words
    high = positions + rules.min_words
    uncovered = positions[is_uncovered]
    run_ids = np.cumsum(np.diff(positions, prepend=0) > rules.seed_window)
    return {
        "position": positions.astype(np.int32),
        "seed": kmers[positions],
        "uncovered": is_uncovered.astype(np.int8),
        "wanted": (
            uncovered.searchsorted(low) < uncovered.searchsorted(high, "right")
        ).astype(np.int8),
        "run_start": np.maximum(positions[run_ids.searchsorted(run_ids)], low).astype(
            np.int32
        ),
        "run_end": np.minimum(
            positions[run_ids.searchsorted(run_ids, "right") - 1], high
        ).astype(np.int32),
    }


def _unpack_chains(group: dict) -> Iterator[list[Match]]:
    """Yield the chains that ``build_chains`` packed for one excerpt, with source positions relative to the excerpt."""
    rows = (
        np.frombuffer(group["matches"], np.int32).reshape(-1, 4)
        - (0, 0, 0, group["offset"])
    ).tolist()
    for _, chain in groupby(rows, itemgetter(0)):
        yield [
            Match(start, end, src_start, src_start + end - start)
            for _, start, end, src_start in chain
        ]


def _align_chains(
    chains: Iterable[list[Match]],
    words: list[bytes],
    hashes: np.ndarray,
    source: list[bytes],
    rules: PassageRules,
) -> Iterator[Match]:
    """Yield the passages for all chains against one source. Recurring spans, as in periodic text, are aligned once."""
    source_hashes = _hash_words(source)
    bounds = {}
    alignment_cache = {}
    for chain in chains:
        low, high = get_alignment_bounds(chain, len(source))
        block_start, block_end = block = (
            low - low % _BOUND_GRID,
            high + -high % _BOUND_GRID,
        )
        if block not in bounds:
            bounds[block] = _passage_end_bounds(
                hashes[block_start:block_end], source_hashes, rules
            )
        if (
            block_start + bounds[block].take(chain[-1].end - block_start, mode="clip")
            < chain[0].start
        ):
            continue
        matches = [
            Match(start - low, end - low, src_start, src_end)
            for start, end, src_start, src_end, _ in chain
        ]
        key = xxh3_64_intdigest(hashes[low:high].tobytes()), *matches
        if key not in alignment_cache:
            alignment_cache[key] = _find_valid_alignments(
                matches, words[low:high], source, rules
            )
            for match in matches:
                alignment_cache[key] += _find_exact_runs(
                    match, hashes[low:high], source_hashes, rules.min_words
                )
        for start, end, src_start, src_end, edits in alignment_cache[key]:
            yield Match(start + low, end + low, src_start, src_end, edits)


def _passage_end_bounds(
    hashes: np.ndarray, source_hashes: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return an upper bound on the end of any passage starting at or before each position, or -1 if none is possible.

    At least a ``similarity`` fraction of a passage's words must occur in the source, and each source word can match
    only once.
    """
    vocabulary, counts = np.unique(source_hashes, return_counts=True)
    vocab_indices = vocabulary.searchsorted(hashes)
    in_source = vocabulary.searchsorted(hashes, "right") > vocab_indices
    prefix_scores = np.append(
        0, np.cumsum(in_source - rules.similarity + _ROUNDING_TOLERANCE)
    )
    ends = len(hashes) - np.maximum.accumulate(prefix_scores[::-1]).searchsorted(
        prefix_scores
    )
    starts = np.arange(len(ends))
    ends = np.maximum.accumulate(np.where(ends - starts >= rules.min_words, ends, -1))
    doc_counts = np.bincount(
        vocab_indices[in_source & (ends > starts)[:-1]], minlength=len(counts)
    )
    has_min_overlap = (
        np.minimum(doc_counts, counts).sum() + _ROUNDING_TOLERANCE
        >= rules.similarity * rules.min_words
    )
    return np.where(has_min_overlap, ends, -1)


def _find_valid_alignments(
    chain: list[Match], words: Sequence, source: Sequence, rules: PassageRules
) -> list[Match]:
    """Return the alignments along a chain that meet the length and similarity thresholds.

    A chain can span consecutive copies of a passage, so any matches left uncovered are retried individually.
    """
    alignments = [
        match
        for match in align_chain(chain, words, source, rules.similarity)
        if match.end - match.start >= rules.min_words
        and is_similar(match, rules.similarity)
    ]
    for match in chain if len(chain) > 1 else ():
        if not any(
            alignment.start <= match.start and match.end <= alignment.end
            for alignment in alignments
        ):
            alignments += _find_valid_alignments([match], words, source, rules)
    return alignments


def _merge_anchors(
    anchors: list[list[int]], rules: PassageRules
) -> dict[int, list[Match]]:
    """Merge each run of consecutive seeds on a diagonal into one match, grouped by source id."""
    by_source = defaultdict(list)
    for source_id, shift, start in sorted(
        {(source, src_pos - pos, pos) for source, pos, src_pos in anchors}
    ):
        matches = by_source[source_id]
        end = start + rules.seed_words
        if (
            matches
            and matches[-1].source_end - matches[-1].end == shift
            and end - matches[-1].end <= rules.seed_window
        ):
            start = matches.pop().start
        matches.append(Match(start, end, start + shift, end + shift))
    return by_source


def _find_exact_runs(
    match: Match, hashes: np.ndarray, source_hashes: np.ndarray, min_words: int
) -> Iterator[Match]:
    """Yield exact matches of at least ``min_words`` words within and around ``match``, on the same diagonal."""
    shift = match.source_start - match.start
    low = max(match.start - min_words, 0, -shift)
    high = min(match.end + min_words, len(hashes), len(source_hashes) - shift)
    if low < high:
        mismatches = (
            low
            + np.flatnonzero(
                hashes[low:high] != source_hashes[low + shift : high + shift]
            )
        ).tolist()
        for prev_mismatch, end in zip([low - 1, *mismatches], [*mismatches, high]):
            if end - prev_mismatch > min_words:
                yield Match(
                    prev_mismatch + 1, end, prev_mismatch + 1 + shift, end + shift
                )


def _select_minimum_cover(passages: list[Passage]) -> list[Passage]:
    """Return the smallest subset of passages that covers the same words."""
    selected: list[Passage] = []
    for passage in sorted(
        passages, key=lambda passage: (passage.first_word, -passage.end_word, passage)
    ):
        if not selected or passage.end_word > selected[-1].end_word:
            if len(selected) > 1 and selected[-2].end_word >= passage.first_word:
                selected.pop()
            selected.append(passage)
    return selected


def _to_seed_columns(positions: np.ndarray, seeds: np.ndarray) -> dict[str, np.ndarray]:
    order = seeds.argsort(kind="stable")
    prior_counts = np.empty(len(seeds), np.int32)
    prior_counts[order] = np.arange(len(seeds)) - seeds[order].searchsorted(
        seeds[order]
    )
    return {
        "position": positions.astype(np.int32),
        "seed": seeds,
        "earlier": prior_counts,
    }


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def _hash_kmers(hashes: np.ndarray, length: int) -> np.ndarray:
    return (
        np.correlate(hashes, _hash_coefficients(length))
        if len(hashes) >= length
        else hashes[:0]
    )


@cache
def _hash_coefficients(length: int) -> np.ndarray:
    return _hash_words([b"%d" % index for index in range(length)]) | 1


def _winnow(hashes: np.ndarray, rules: PassageRules) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-mer hashes and the position of each window's minimizer (its leftmost smallest hash)."""
    kmers = _hash_kmers(hashes, rules.seed_words)
    minima = (kmers & ~_POSITION_MASK) | np.arange(len(kmers))
    width = 1
    while step := min(width, rules.seed_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return kmers, minima & _POSITION_MASK


def _rolling_all(flags: np.ndarray, length: int) -> np.ndarray:
    counts = np.append(0, np.cumsum(flags))
    return counts[length:] - counts[:-length] == length
