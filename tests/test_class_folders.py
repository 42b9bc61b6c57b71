"""Preparing a folder of image files that the test makes: photos turned in every way, odd names and broken files."""

from __future__ import annotations

import struct

import numpy as np
import pytest

from pawtrail.functions.codec import encode_png
from pawtrail.functions.orientation import stored_orientation, upright

# What a camera does to an upright picture for each stored orientation.
STORED = {1: lambda p: p, 2: np.fliplr, 3: lambda p: np.rot90(p, 2), 4: np.flipud, 5: lambda p: p.transpose(1, 0, 2),
          6: np.rot90, 7: lambda p: np.rot90(p.transpose(1, 0, 2), 2), 8: lambda p: np.rot90(p, -1)}


def picture() -> np.ndarray:
    """Blue, green, red and white quarters, 16 high and 32 wide, as B, G, R."""
    quarters = np.array([[[255, 0, 0], [0, 255, 0]], [[0, 0, 255], [255, 255, 255]]], np.uint8)
    return quarters.repeat(8, axis=0).repeat(16, axis=1)


def file_bytes(spark, pixels: np.ndarray, kind: str = "jpg", grey: bool = False) -> bytes:
    jvm = spark._jvm
    height, width = pixels.shape[:2]
    image = jvm.java.awt.image.BufferedImage(width, height, 10 if grey else 1)
    for y in range(height):
        for x in range(width):
            b, g, r = map(int, pixels[y, x])
            image.setRGB(x, y, (r << 16) | (g << 8) | b)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(image, kind, out)
    return bytes(out.toByteArray())


def with_orientation(jpeg: bytes, orientation: int, order: str = ">") -> bytes:
    tiff = {">": b"MM", "<": b"II"}[order] + struct.pack(order + "HIHHHIHHI", 42, 8, 1, 0x0112, 3, 1, orientation, 0, 0)
    body = b"Exif\0\0" + tiff
    return jpeg[:2] + b"\xff\xe1" + struct.pack(">H", len(body) + 2) + body + jpeg[2:]


@pytest.mark.parametrize("orientation", STORED)
def test_every_orientation_is_undone(orientation):
    assert np.array_equal(upright(STORED[orientation](picture()), orientation), picture())


@pytest.mark.parametrize("order", "<>")
def test_orientation_is_read_and_damage_ignored(order):
    jpeg = b"\xff\xd8\xff\xe0\x00\x04ab\xff\xda\x00\x02"
    turned = with_orientation(jpeg, 6, order)
    assert stored_orientation(turned) == 6 and stored_orientation(jpeg) == 1
    assert stored_orientation(with_orientation(jpeg, 9, order)) == 1
    for end in range(len(turned)):
        assert stored_orientation(turned[:end]) in (1, 6)
