"""Places of points on a Hilbert curve, so that points near each other mostly get near places."""

from __future__ import annotations

import numpy as np


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells``, whole numbers of ``bits`` bits per dimension.

    Dimensions times bits may be 63 at most. The cells' axes are turned and mirrored level by
    level, from the coarsest bit on, and their bits are then read in turn as a Gray code.
    """
    axes = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        top, lower = 1 << bit, (1 << bit) - 1
        for axis in axes:
            mirror = axis & top != 0
            swapped = np.where(mirror, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(mirror, lower, swapped)
            axis ^= swapped  # nothing for the first axis itself
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    place = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | axis >> bit & 1
    return place
