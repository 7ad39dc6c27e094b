"""Reference implementations of the series jobs: gap filling, integrals, turning points, slopes and bucketing."""

from itertools import groupby, pairwise
from statistics import linear_regression

from tests.plain import all_finite, group_rows


def _iter_series(tables):
    """Return (series ID, points sorted by index) pairs, keeping the latest finite point for each index."""
    valid_rows = (row for row in tables.series_points if all_finite(row.x, row.y))
    latest = {
        row[:2]: row
        for row in sorted(valid_rows, key=lambda row: (row.received_at, row.y, row.x))
    }
    return group_rows(sorted(latest.values()), "series_id").items()


def series_gap_fill(tables):
    for series_id, points in _iter_series(tables):
        yield from ((*point[:4], False) for point in points)
        for a, b in pairwise(points):
            for i in range(a.i + 1, b.i) if b.i - a.i <= 101 else ():
                fraction = (i - a.i) / (b.i - a.i)
                yield series_id, i, a.x + (b.x - a.x) * fraction, a.y + (
                    b.y - a.y
                ) * fraction, True


def series_integral(tables):
    for series_id, points in _iter_series(tables):
        total = 0.0
        for a, b in pairwise([points[0], *points]):
            total += (b.x - a.x) * (a.y + b.y) / 2
            yield series_id, b.i, b.x, total


def series_turning_points(tables):
    for series_id, points in _iter_series(tables):
        plateaus = [
            list(plateau) for _, plateau in groupby(points, lambda point: point.y)
        ]
        for (before, *_), plateau, (after, *_) in zip(
            plateaus, plateaus[1:], plateaus[2:]
        ):
            if (is_peak := plateau[0].y > before.y) == (plateau[0].y > after.y):
                yield series_id, plateau[0].i, plateau[-1].i, (
                    "peak" if is_peak else "trough"
                ), plateau[0].x, plateau[0].y


def series_smoothed_slope(tables):
    for series_id, points in _iter_series(tables):
        for idx, point in enumerate(points):
            xs, ys = zip(
                *(
                    (neighbor.x, neighbor.y)
                    for neighbor in points[max(idx - 5, 0) : idx + 6]
                    if abs(neighbor.i - point.i) <= 5
                )
            )
            yield series_id, point.i, len(xs), (
                linear_regression(xs, ys).slope
                if len(xs) > 2 and len({*xs}) > 1
                else None
            )


def series_plot_buckets(tables):
    for series_id, points in _iter_series(tables):
        min_index, span = points[0].i, points[-1].i - points[0].i + 1
        for bucket, group in group_rows(
            points, lambda point: (point.i - min_index) * 100 // span
        ).items():
            ys = [point.y for point in group]
            yield series_id, bucket, len(group), min(ys), max(ys), group[0].x, group[
                0
            ].y, group[-1].x, group[-1].y
