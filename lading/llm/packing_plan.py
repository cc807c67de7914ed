"""Plan sequence packing from a histogram of chunk lengths.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Runtime
and plan size depend on the window size, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 512
DEPTH = 3


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``slots`` as (length, multiplicity) pairs."""

    free: int
    repeats: int
    slots: tuple[tuple[int, int], ...]


def plan_patterns(
    histogram: Mapping[int, int],
    window: int,
    num_buckets: int = LENGTH_CLASSES,
    max_depth: int = DEPTH,
) -> list[PackingPattern]:
    """Return packing patterns that exactly cover the chunk counts per length in ``histogram``.

    Lengths are rounded up into ``num_buckets`` buckets. Non-negative least squares (NNLS) gives
    the repeat count for each combination of at most ``max_depth`` buckets that fills the window.
    The counts are rounded, and the remaining chunks are packed greedily with no depth limit.
    """
    remaining = +Counter(histogram)
    patterns = list(
        _pack_least_squares(remaining, window, min(num_buckets, window), max_depth)
    )
    return _pack_greedily(remaining, patterns, window)


def solve_repeats(
    combinations: np.ndarray, bucket_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Find repeat counts >= 0 that minimise the weighted squared error against ``bucket_counts``.

    Each row of ``combinations`` lists the buckets it uses. This is the Lawson-Hanson active-set
    method. The solution uses at most as many combinations as buckets, so rounding error is small.
    """
    target = bucket_counts * weights
    support, solution = np.empty(0, int), np.empty(0)
    columns = np.empty((0, len(bucket_counts)))
    gram = np.empty((0, 0))
    for _ in range(3 * len(bucket_counts)):
        gains = ((target - solution @ columns) * weights)[combinations].sum(axis=1)
        gains[support] = 0
        best = gains.argmax()
        if gains[best] <= 1e-7 * target.max():
            break
        column = np.bincount(combinations[best], minlength=len(bucket_counts)) * weights
        support = np.append(support, best)
        solution = np.append(solution, 0)
        columns = np.vstack([columns, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ column
        gram[-1, -1] *= 1 + 1e-12
        while ((candidate := np.linalg.solve(gram, columns @ target)) < 0).any():
            # Step towards the candidate until a coefficient reaches zero, then drop it.
            negative = np.flatnonzero(candidate < 0)
            step_sizes = solution[negative] / (solution[negative] - candidate[negative])
            solution = np.maximum(
                solution + step_sizes.min() * (candidate - solution), 0
            )
            keep_mask = np.arange(len(solution)) != negative[step_sizes.argmin()]
            support = support[keep_mask]
            solution = solution[keep_mask]
            columns = columns[keep_mask]
            gram = gram[np.ix_(keep_mask, keep_mask)]
        solution = candidate
    return np.bincount(support, solution, minlength=len(combinations))


def integer_partitions(
    total: int, num_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield partitions of ``total`` into ``num_parts`` non-increasing parts in 0..``max_part``."""
    if num_parts == 1:
        yield (total,)
        return
    for first in range(-(-total // num_parts), min(total, max_part) + 1):
        for rest in integer_partitions(total - first, num_parts - 1, first):
            yield (first, *rest)


def _pack_least_squares(
    remaining: Counter, window: int, num_buckets: int, max_depth: int
) -> Iterator[PackingPattern]:
    """Yield the NNLS patterns filled with actual lengths, decrementing ``remaining`` in place."""
    lengths_by_bucket = defaultdict(list)
    bucket_counts = np.zeros(num_buckets + 1)
    for length in sorted(remaining):
        bucket = -(-length * num_buckets // window)
        lengths_by_bucket[bucket].append(length)
        bucket_counts[bucket] += remaining[length]
    combinations = np.array(
        list(integer_partitions(num_buckets, max_depth, num_buckets))
    )
    # Weight long chunks higher, as they are harder to place if left over. Bucket 0 is an empty slot.
    weights = np.sqrt(np.arange(num_buckets + 1) / num_buckets)
    repeats = np.rint(solve_repeats(combinations, bucket_counts, weights)).astype(int)

    for index in np.flatnonzero(repeats)[::-1]:
        multiplicities, pending_repeats = Counter(
            filter(None, combinations[index].tolist())
        ), int(repeats[index])
        while pending_repeats:
            candidates = [
                [n for n in lengths_by_bucket[b] if remaining[n] >= mult]
                for b, mult in multiplicities.items()
            ]
            if not all(candidates):
                break
            slots = tuple(zip(map(max, candidates), multiplicities.values()))
            count = min(
                pending_repeats, *(remaining[length] // mult for length, mult in slots)
            )
            remaining.subtract({length: mult * count for length, mult in slots})
            pending_repeats -= count
            yield PackingPattern(
                window - sum(length * mult for length, mult in slots), count, slots
            )


def _pack_greedily(
    remaining: Counter, patterns: list[PackingPattern], window: int
) -> list[PackingPattern]:
    """Pack chunks by best-fit decreasing, updating all sequences of a pattern at once."""
    patterns = sorted(patterns)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(patterns, (length,))
            fits = best_fit_index < len(patterns)
            free, repeats, slots = (
                patterns.pop(best_fit_index) if fits else (window, count, ())
            )
            multiplicity = min(free // length, count)
            num_filled = min(repeats, count // multiplicity)
            insort(
                patterns,
                PackingPattern(
                    free - multiplicity * length,
                    num_filled,
                    (*slots, (length, multiplicity)),
                ),
            )
            if fits and num_filled < repeats:
                insort(patterns, PackingPattern(free, repeats - num_filled, slots))
            count -= num_filled * multiplicity
    return patterns
