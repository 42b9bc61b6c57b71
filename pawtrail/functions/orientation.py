"""What the headers of JPEG files say: whether an image follows, and how the camera was held."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np

# The header segments that precede the pixels; an orientation lies in one of at most 64 KiB.
HEADER_BYTES = 1 << 17
_ORIENTATION_TAG = 0x0112


def _segments(header: bytes) -> Iterator[tuple[int, bytes]]:
    """Marker and content of each header segment that is whole, up to the one before the pixels."""
    place = 2
    while header[:2] == b"\xff\xd8" and header[place:place + 1] == b"\xff" and place + 4 <= len(header):
        marker, end = header[place + 1], place + 2 + int.from_bytes(header[place + 2:place + 4], "big")
        if end > len(header) or end < place + 4:
            return
        yield marker, header[place + 4:end]
        if marker == 0xDA:
            return
        place = end


def has_whole_header(data: bytes) -> bool:
    """Whether a JPEG file gives the size of its image (in a frame header) and gets as far as its pixels."""
    markers = [marker for marker, _ in _segments(data)]
    frame = any(0xC0 <= m <= 0xCF and m not in (0xC4, 0xC8, 0xCC) for m in markers)
    return frame and markers[-1] == 0xDA


def stored_orientation(header: bytes) -> int:
    """The EXIF orientation (1 to 8) in the first bytes of a JPEG file; 1 if there is none."""
    for marker, content in _segments(header):
        if marker == 0xE1 and content[:6] == b"Exif\0\0":
            return _tag_value(content[6:])
    return 1


def _tag_value(tiff: bytes) -> int:
    order = {b"II": "<", b"MM": ">"}.get(tiff[:2])
    try:
        start, = struct.unpack_from(order + "I", tiff, 4)
        count, = struct.unpack_from(order + "H", tiff, start)
        for k in range(count):
            tag, _, _, value = struct.unpack_from(order + "HHIH", tiff, start + 2 + 12 * k)
            if tag == _ORIENTATION_TAG:
                return value if 1 <= value <= 8 else 1
    except (struct.error, TypeError):  # a damaged header says nothing about the pixels
        pass
    return 1


def upright(pixels: np.ndarray, orientation: int) -> np.ndarray:
    """Pixels (height, width, channels) as the photographer saw them."""
    if orientation >= 5:
        pixels = pixels.swapaxes(0, 1)
    if orientation in (3, 4, 7, 8):
        pixels = pixels[::-1]
    if orientation in (2, 3, 6, 7):
        pixels = pixels[:, ::-1]
    return pixels
