"""Plan sequence packing using only the histogram of lengths (Krell et al., 2021).

Lengths are rounded to length classes. All patterns of a few classes that exactly fill a sequence are
enumerated, non-negative least squares fits their repeat counts to the histogram, and the counts are
rounded. The patterns are then filled with actual lengths, and the remaining pieces are packed with
best-fit decreasing. Identical sequences are processed as a group, so the cost depends on the
capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Number of length classes that span a sequence, and maximum number of pieces per pattern.
NUM_LENGTH_CLASSES = 64
MAX_PATTERN_PIECES = 5


class Layout(NamedTuple):
    """A group of `repeats` sequences with identical `parts`, given as (length, piece count) pairs."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def enumerate_full_patterns(
    total: int, max_pieces: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield every integer partition of `total` into at most `max_pieces` descending terms, each up to `max_size`."""
    if total == 0:
        yield ()
    elif max_pieces:
        for first in range(min(total, max_size), (total - 1) // max_pieces, -1):
            yield from (
                (first, *rest)
                for rest in enumerate_full_patterns(
                    total - first, max_pieces - 1, first
                )
            )


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    support = np.empty(0, np.int64)
    tolerance = 1e-10 * np.abs(target).max()
    previous_error = np.inf
    while True:
        residual = target - matrix[:, support] @ solution[support]
        neg_gradient = residual @ matrix
        neg_gradient[support] = 0
        # Each iteration reduces the error unless floating-point rounding dominates, so the loop terminates.
        if neg_gradient.max() <= tolerance or residual @ residual >= previous_error:
            return solution
        support = np.append(support, neg_gradient.argmax())
        previous_error = residual @ residual
        while (unconstrained := np.linalg.lstsq(matrix[:, support], target)[0]).min(
            initial=0
        ) < 0:
            current = solution[support]
            step_sizes = np.divide(
                current,
                current - unconstrained,
                out=np.full(len(unconstrained), np.inf),
                where=unconstrained < 0,
            )
            solution[support] = (
                current + step_sizes.min() * (unconstrained - current)
            ).clip(min=0)
            solution[support[step_sizes.argmin()]] = 0
            support = np.delete(support, step_sizes.argmin())
        solution[support] = unconstrained


def fit_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Return (pattern, rounded repeat count) pairs fitted to a histogram of classes from 0 to a full sequence."""
    n_classes = len(histogram) - 1
    patterns = list(enumerate_full_patterns(n_classes, MAX_PATTERN_PIECES, n_classes))
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=n_classes + 1) for pattern in patterns], float
    ).T
    # Weight residuals by token count, since short pieces are easy to pack afterwards.
    weights = np.arange(n_classes + 1.0)
    repeats = np.rint(
        nonnegative_least_squares(
            packing_matrix * weights[:, None], histogram * weights
        )
    )
    return [(patterns[i], int(repeats[i])) for i in np.flatnonzero(repeats)]


def _fill_pattern(
    pattern: tuple[int, ...],
    repeats: int,
    piece_counts: np.ndarray,
    classes: np.ndarray,
) -> Iterator[Layout]:
    """Yield layouts for up to `repeats` sequences of a pattern, stopping early if a slot can't be filled.

    Each slot takes the most frequent length in its class, except the last, which takes the longest
    length that fits. Decrements `piece_counts` in place.
    """
    while repeats:
        selected = np.zeros_like(piece_counts)
        free_space = len(piece_counts) - 1
        for slot, target_class in enumerate(pattern, start=1):
            available = (piece_counts - selected)[: free_space + 1]
            if slot < len(pattern):
                candidates = np.flatnonzero(
                    (available > 0) & (classes[: free_space + 1] == target_class)
                )
                candidates = candidates[
                    np.argsort(available[candidates], kind="stable")
                ]
            else:
                candidates = np.flatnonzero(
                    (available > 0)
                    & (
                        classes[: free_space + 1]
                        >= min(target_class, classes[free_space])
                    )
                )
            if not len(candidates):
                return
            selected[candidates[-1]] += 1
            free_space -= candidates[-1]
        lengths = np.flatnonzero(selected)[::-1]
        n_sequences = min(
            repeats, int((piece_counts[lengths] // selected[lengths]).min())
        )
        piece_counts -= selected * n_sequences
        repeats -= n_sequences
        yield Layout(
            tuple(zip(lengths.tolist(), selected[lengths].tolist())), n_sequences
        )


def _pack_best_fit(layouts: list[Layout], piece_counts: np.ndarray) -> list[Layout]:
    """Pack the remaining pieces into the layouts with best-fit decreasing, adding new sequences as needed."""
    capacity = len(piece_counts) - 1
    bins = sorted(
        (capacity - sum(length * n for length, n in layout.parts), layout)
        for layout in layouts
    )
    bins.append((capacity, Layout((), int(piece_counts.sum()))))
    for length in np.flatnonzero(piece_counts)[::-1].tolist():
        remaining = int(piece_counts[length])
        while remaining:
            free_space, layout = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_sequences = min(layout.repeats, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    Layout((*layout.parts, (length, per_sequence)), n_sequences),
                ),
            )
            if n_sequences < layout.repeats:
                insort(
                    bins,
                    (free_space, layout._replace(repeats=layout.repeats - n_sequences)),
                )
            remaining -= n_sequences * per_sequence
    return [layout for _, layout in bins if layout.parts]


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts of at most `capacity` tokens per sequence that hold exactly the pieces in the length histogram."""
    piece_counts = np.zeros(capacity + 1, np.int64)
    piece_counts[list(histogram)] = list(histogram.values())
    classes = np.rint(
        np.arange(capacity + 1) * min(NUM_LENGTH_CLASSES, capacity) / capacity
    ).astype(np.int64)
    fitted_patterns = fit_patterns(np.bincount(classes, piece_counts))
    layouts = [
        layout
        for pattern, repeats in fitted_patterns
        for layout in _fill_pattern(pattern, repeats, piece_counts, classes)
    ]
    return _pack_best_fit(layouts, piece_counts)
