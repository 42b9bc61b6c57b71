"""Exact area resizing and tensor layout of 8-bit pixels.

On an axis of ``n`` inputs and ``m`` outputs, input ``i`` contributes to output
``j`` with the integer weight ``max(0, min((i+1)*m, (j+1)*n) - max(i*m, j*n))``,
the overlap of the two cells on a grid of ``n*m`` steps. With ``S`` the sum of
pixels times both axes' weights and ``H x W`` the input size, the output pixel
is ``(2*S + H*W) // (2*H*W)``: the area mean rounded half up. The same rule
enlarges and shrinks, and an image already at the target size is unchanged.

Sums stay below 2**53, so the float64 matrix products are exact.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=256)
def axis_weights(n: int, m: int) -> np.ndarray:
    """``(m, n)`` matrix of overlap weights from ``n`` inputs to ``m`` outputs."""
    i = np.arange(n, dtype=np.int64)[None, :]
    j = np.arange(m, dtype=np.int64)[:, None]
    w = np.minimum((i + 1) * m, (j + 1) * n) - np.maximum(i * m, j * n)
    return np.maximum(w, 0).astype(np.float64)


def area_resize(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an ``(H, W, C)`` uint8 array to ``(height, width, C)``."""
    h, w, c = pixels.shape
    if (h, w) == (height, width):
        return pixels
    wy, wx = axis_weights(h, height), axis_weights(w, width)
    planes = pixels.astype(np.float64).transpose(2, 0, 1)
    s = np.rint(wy @ planes @ wx.T).astype(np.int64)
    area = h * w
    out = (2 * s + area) // (2 * area)
    return out.transpose(1, 2, 0).astype(np.uint8)


def resize_bytes(height: int, width: int, data: bytes, out_h: int, out_w: int) -> bytes:
    px = np.frombuffer(data, dtype=np.uint8).reshape(height, width, 3)
    return np.ascontiguousarray(area_resize(px, out_h, out_w)).tobytes()


def hwc_to_chw(pixels: np.ndarray) -> np.ndarray:
    """Channels-first layout: value ``(c, y, x)`` is ``pixels[y, x, c]``."""
    return np.ascontiguousarray(pixels.transpose(2, 0, 1))
