"""The image codec and the area-resize kernel, on images built in the test."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pawtrail.functions import codec
from pawtrail.functions.pixels import area_resize, hwc_to_chw


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def make_png(px: np.ndarray, ctype: int, filt: int) -> bytes:
    """A PNG whose every row uses filter ``filt``; px is (h, w, samples) uint8."""
    h, w, n = px.shape
    raw = bytearray()
    prior = [0] * (w * n)
    for y in range(h):
        line = px[y].reshape(-1).astype(int).tolist()
        out = []
        for x, v in enumerate(line):
            a = line[x - n] if x >= n else 0
            b = prior[x]
            c = prior[x - n] if x >= n else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][filt]
            out.append((v - pred) & 0xFF)
        raw.append(filt)
        raw.extend(out)
        prior = line
    header = struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)
    return (codec.PNG_SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(bytes(raw)))
            + _chunk(b"IEND", b""))


def make_bmp(bgr: np.ndarray, top_down: bool = False) -> bytes:
    h, w, _ = bgr.shape
    stride = (w * 3 + 3) // 4 * 4
    rows = [bgr[y].tobytes() + b"\0" * (stride - w * 3) for y in range(h)]
    body = b"".join(rows if top_down else rows[::-1])
    info = struct.pack("<IiiHHIIiiII", 40, w, -h if top_down else h, 1, 24, 0, len(body), 0, 0, 0, 0)
    return b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54) + info + body


RNG = np.random.default_rng(3)


@pytest.mark.parametrize("filt", [0, 1, 2, 3, 4])
@pytest.mark.parametrize("ctype,samples", [(0, 1), (2, 3), (4, 2), (6, 4)])
def test_png_filters_and_colour_types(filt, ctype, samples):
    px = RNG.integers(0, 256, size=(5, 7, samples), dtype=np.uint8)
    h, w, channels, data = codec.decode(make_png(px, ctype, filt))
    got = np.frombuffer(data, np.uint8).reshape(h, w, 3)
    if samples in (1, 2):
        want = np.repeat(px[:, :, :1], 3, axis=2)
    else:
        want = px[:, :, 2::-1]
    assert (h, w) == (5, 7)
    assert channels == {0: 1, 2: 3, 4: 2, 6: 4}[ctype]
    assert np.array_equal(got, want)


@pytest.mark.parametrize("top_down", [False, True])
def test_bmp_rows_in_either_order(top_down):
    bgr = RNG.integers(0, 256, size=(3, 5, 3), dtype=np.uint8)
    h, w, channels, data = codec.decode(make_bmp(bgr, top_down))
    assert (h, w, channels) == (3, 5, 3)
    assert np.frombuffer(data, np.uint8).reshape(3, 5, 3).tolist() == bgr.tolist()


def test_red_png_is_bgr():
    red = np.zeros((2, 4, 3), np.uint8)
    red[:, :, 0] = 255
    _, _, _, data = codec.decode(make_png(red, 2, 0))
    assert list(data[:3]) == [0, 0, 255]


@pytest.mark.parametrize("blob", [
    b"",
    b"hello, this is text and not an image",
    b"<html><body>not found</body></html>",
])
def test_non_images_are_rejected(blob):
    with pytest.raises(codec.ImageError):
        codec.decode(blob)


def test_truncated_files_are_rejected():
    png = make_png(RNG.integers(0, 256, size=(20, 20, 3), dtype=np.uint8), 2, 0)
    for cut in (len(png) // 2, len(png) - 13, 40):
        with pytest.raises(codec.ImageError):
            codec.decode(png[:cut])
    bmp = make_bmp(RNG.integers(0, 256, size=(4, 4, 3), dtype=np.uint8))
    with pytest.raises(codec.ImageError):
        codec.decode(bmp[:-5])


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 12), st.integers(1, 12), st.integers(0, 2**31))
def test_png_round_trip(h, w, seed):
    bgr = np.random.default_rng(seed).integers(0, 256, size=(h, w, 3), dtype=np.uint8).tobytes()
    assert codec.decode(codec.encode_png(h, w, bgr))[3] == bgr


def _one(values):
    return np.array(values, dtype=np.uint8)[:, :, None]


@pytest.mark.parametrize("src,size,want", [
    ([[0, 10, 20, 30], [40, 50, 60, 70], [80, 90, 100, 110], [120, 130, 140, 150]], (2, 2), [[25, 45], [105, 125]]),
    ([[0, 90, 180]], (1, 2), [[30, 150]]),
    ([[0, 1]], (1, 1), [[1]]),
    ([[0, 100]], (1, 3), [[0, 50, 100]]),
])
def test_area_resize_examples(src, size, want):
    assert area_resize(_one(src), *size)[:, :, 0].tolist() == want


def _brute_resize(px: np.ndarray, m_h: int, m_w: int) -> np.ndarray:
    h, w, c = px.shape
    out = np.zeros((m_h, m_w, c), np.uint8)
    for j in range(m_h):
        for l in range(m_w):
            for k in range(c):
                s = 0
                for i in range(h):
                    wy = max(0, min((i + 1) * m_h, (j + 1) * h) - max(i * m_h, j * h))
                    if not wy:
                        continue
                    for x in range(w):
                        wx = max(0, min((x + 1) * m_w, (l + 1) * w) - max(x * m_w, l * w))
                        s += int(px[i, x, k]) * wy * wx
                out[j, l, k] = (2 * s + h * w) // (2 * h * w)
    return out


@settings(max_examples=30, deadline=None)
@given(st.integers(1, 9), st.integers(1, 9), st.integers(1, 9), st.integers(1, 9), st.integers(0, 2**31))
def test_area_resize_matches_the_rule(h, w, m_h, m_w, seed):
    px = np.random.default_rng(seed).integers(0, 256, size=(h, w, 3), dtype=np.uint8)
    assert np.array_equal(area_resize(px, m_h, m_w), _brute_resize(px, m_h, m_w))


@settings(max_examples=20, deadline=None)
@given(st.integers(1, 30), st.integers(1, 30), st.integers(0, 2**31))
def test_resize_to_same_size_is_identity(h, w, seed):
    px = np.random.default_rng(seed).integers(0, 256, size=(h, w, 3), dtype=np.uint8)
    assert np.array_equal(area_resize(px, h, w), px)


def test_channels_first_order():
    px = np.arange(12, dtype=np.uint8).reshape(2, 2, 3)
    assert hwc_to_chw(px).reshape(-1).tolist() == [0, 3, 6, 9, 1, 4, 7, 10, 2, 5, 8, 11]


def test_damaged_palettes_are_rejected():
    # Files made up for the test: a palette of 4 bytes, and one cut off.
    header = struct.pack(">IIBBBBB", 1, 1, 8, 3, 0, 0, 0)
    png = (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + _chunk(b"PLTE", b"\0\1\2\3")
           + _chunk(b"IDAT", zlib.compress(b"\0\0")) + _chunk(b"IEND", b""))
    info = struct.pack("<IiiHHIIiiII", 40, 1, 1, 1, 8, 0, 4, 0, 0, 200, 0)
    bmp = b"BM" + struct.pack("<IHHI", 70, 0, 0, 54) + info + b"\0" * 16
    for blob in (png, bmp):
        with pytest.raises(codec.ImageError):
            codec.decode(blob)
