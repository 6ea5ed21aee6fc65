"""Areas enclosed by closed lines, under the even-odd rule.

This module imports nothing from the package, so that it can be sent to Python
workers by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_CELLS = 1 << 20             # of a matrix that is worked on at once


def shared_area(*outlines: np.ndarray) -> float:
    """The area inside all ``outlines``, each an array of (x, y) points in order.

    The plane is cut into strips at every corner and crossing.  Between these,
    widths change evenly, so each strip's area is its height times the width in
    its middle.  Lines may cross themselves, and may run in either direction."""
    origin = np.mean([o.mean(axis=0) for o in outlines], axis=0)
    edges, owner = [], []
    for i, outline in enumerate(outlines):
        points = outline - origin                    # differences of nearby numbers keep their digits
        edges.append(np.hstack([points, np.roll(points, -1, axis=0)]))
        owner += [i] * len(points)
    edges, owner = np.vstack(edges), np.array(owner)
    low = max(o[:, 1].min() for o in outlines) - origin[1]
    high = min(o[:, 1].max() for o in outlines) - origin[1]
    reach = np.minimum(edges[:, 1], edges[:, 3]), np.maximum(edges[:, 1], edges[:, 3])
    level = (reach[0] < reach[1]) & (reach[0] < high) & (reach[1] > low)
    edges, owner = edges[level], owner[level]
    if low >= high or not len(edges):
        return 0.0
    bottom, top = np.minimum(edges[:, 1], edges[:, 3]), np.maximum(edges[:, 1], edges[:, 3])
    slope = (edges[:, 2] - edges[:, 0]) / (edges[:, 3] - edges[:, 1])
    start = edges[:, 0] - slope * edges[:, 1]        # x = start + slope * y
    cuts = np.concatenate([bottom, top, *_crossings(start, slope, bottom, top)])
    cuts = np.unique(np.concatenate([[low, high], cuts[(cuts > low) & (cuts < high)]]))
    area, step = 0.0, max(1, _CELLS // len(edges))
    for lo in range(0, len(cuts) - 1, step):
        some = cuts[lo:lo + step + 1]
        middle = (some[1:, None] + some[:-1, None]) / 2
        x = np.where((bottom < middle) & (middle < top), start + slope * middle, np.inf)
        order = np.argsort(x, axis=1)
        x = np.take_along_axis(x, order, axis=1)
        inside = np.logical_and.reduce([np.cumsum(owner[order] == i, axis=1) % 2 == 1 for i in range(len(outlines))])
        x[np.isinf(x)] = 0                           # edges of other strips, behind all of this one
        width = np.diff(x, axis=1, append=0)
        area += float(np.diff(some) @ np.where(inside, width, 0).sum(axis=1))
    return area


def _crossings(start: np.ndarray, slope: np.ndarray, bottom: np.ndarray, top: np.ndarray) -> list[np.ndarray]:
    """Heights at which two edges cross."""
    found, step = [], max(1, _CELLS // len(start))
    for lo in range(0, len(start), step):
        own = slice(lo, lo + step)
        apart = slope[own, None] - slope[None]
        with np.errstate(divide="ignore", invalid="ignore"):
            y = (start[None] - start[own, None]) / apart
        both = (y > np.maximum(bottom[own, None], bottom)) & (y < np.minimum(top[own, None], top))
        found.append(y[both])
    return found


def areas(x: pd.Series, y: pd.Series) -> pd.Series:
    """The area of each outline; one without points has none."""
    return pd.Series([shared_area(np.column_stack(o)) if len(o[0]) else 0.0 for o in zip(x, y)], dtype="float64")


def shared_areas(x_a: pd.Series, y_a: pd.Series, x_b: pd.Series, y_b: pd.Series) -> pd.Series:
    """The area that two outlines share, row by row."""
    return pd.Series([shared_area(np.column_stack([xa, ya]), np.column_stack([xb, yb]))
                      for xa, ya, xb, yb in zip(x_a, y_a, x_b, y_b)], dtype="float64")
