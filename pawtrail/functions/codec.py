"""A small image codec for file bytes held in a table: PNG and BMP.

Decoding returns 8-bit pixels row-major as height x width x 3 in B, G, R
order, the layout of Spark's image schema. Grey is copied to all three
channels and alpha is dropped (not blended). Anything else - empty, truncated,
or a format not handled here - raises :class:`ImageError`, which callers turn
into a per-row error.

Supported: PNG with bit depth 8 or 16 (16 keeps the high byte), colour types
grey, grey+alpha, RGB, RGBA and palette, all five row filters, no interlace;
BMP with 24 or 32 bits per pixel uncompressed, or 8-bit palette.

Encoding writes an RGB PNG (filter 0, zlib level 6) from B, G, R pixels.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class ImageError(ValueError):
    """The bytes are not a complete image in a supported format."""


def decode(data: bytes) -> tuple[int, int, int, bytes]:
    """Return ``(height, width, source_channels, bgr_bytes)``."""
    if not data:
        raise ImageError("empty file")
    if data[:8] == PNG_SIGNATURE:
        pixels, channels = _decode_png(data)
    elif data[:2] == b"BM":
        pixels, channels = _decode_bmp(data)
    else:
        raise ImageError("unrecognised image format")
    h, w = pixels.shape[:2]
    return h, w, channels, np.ascontiguousarray(pixels, dtype=np.uint8).tobytes()


def _unfilter(raw: np.ndarray, h: int, stride: int, bpp: int) -> np.ndarray:
    rows = raw[: h * (stride + 1)].reshape(h, stride + 1)
    kinds = rows[:, 0]
    out = rows[:, 1:].copy()
    if not kinds.any():
        return out
    prior = np.zeros(stride, dtype=np.uint8)
    for y in range(h):
        kind = int(kinds[y])
        line = out[y]
        if kind == 1:
            line[:] = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
        elif kind == 2:
            line += prior
        elif kind in (3, 4):
            cur = line.astype(np.int32).tolist()
            up = prior.astype(np.int32).tolist()
            for x in range(stride):
                left = cur[x - bpp] if x >= bpp else 0
                if kind == 3:
                    cur[x] = (cur[x] + ((left + up[x]) >> 1)) & 0xFF
                else:
                    ul = up[x - bpp] if x >= bpp else 0
                    p = left + up[x] - ul
                    pa, pb, pc = abs(p - left), abs(p - up[x]), abs(p - ul)
                    pred = left if pa <= pb and pa <= pc else (up[x] if pb <= pc else ul)
                    cur[x] = (cur[x] + pred) & 0xFF
            line[:] = np.asarray(cur, dtype=np.uint8)
        elif kind != 0:
            raise ImageError(f"bad PNG filter {kind}")
        prior = line
    return out


def _decode_png(data: bytes) -> tuple[np.ndarray, int]:
    pos, header, palette, alpha_table, idat = 8, None, None, None, []
    ended = False
    while pos + 8 <= len(data):
        length, kind = struct.unpack_from(">I4s", data, pos)
        start, end = pos + 8, pos + 8 + length
        if end + 4 > len(data):
            raise ImageError("truncated PNG chunk")
        body = data[start:end]
        if kind == b"IHDR":
            header = body
        elif kind == b"PLTE":
            if len(body) % 3:
                raise ImageError("bad PNG palette")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS":
            alpha_table = body
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end + 4
    if header is None or len(header) != 13 or not idat:
        raise ImageError("incomplete PNG")
    w, h, depth, ctype, _, _, interlace = struct.unpack(">IIBBBBB", header)
    if ctype not in PNG_CHANNELS or depth not in (8, 16) or (ctype == 3 and depth != 8):
        raise ImageError(f"unsupported PNG depth {depth} colour type {ctype}")
    if interlace:
        raise ImageError("interlaced PNG is not supported")
    if w == 0 or h == 0:
        raise ImageError("empty PNG")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise ImageError(f"corrupt PNG data: {exc}") from None
    samples = PNG_CHANNELS[ctype]
    bpp = samples * depth // 8
    stride = w * bpp
    if not inflater.eof or len(raw) < h * (stride + 1) or not ended:
        raise ImageError("truncated PNG data")
    rows = _unfilter(np.frombuffer(raw, dtype=np.uint8), h, stride, bpp)
    if depth == 16:
        rows = rows[:, 0::2]
    px = rows.reshape(h, w, samples)
    if ctype == 0 or ctype == 4:
        return np.repeat(px[:, :, :1], 3, axis=2), 1 if ctype == 0 else 2
    if ctype == 3:
        if palette is None or int(px.max()) >= len(palette):
            raise ImageError("PNG palette index out of range")
        return palette[px[:, :, 0]][:, :, ::-1], 4 if alpha_table else 3
    return px[:, :, 2::-1], samples


def _decode_bmp(data: bytes) -> tuple[np.ndarray, int]:
    if len(data) < 54:
        raise ImageError("truncated BMP header")
    offset, header_size = struct.unpack_from("<II", data, 10)
    if header_size < 40:
        raise ImageError("unsupported BMP header")
    w, h, _, bits, compression = struct.unpack_from("<iiHHI", data, 18)
    if compression not in (0, 3) or bits not in (8, 24, 32) or (compression == 3 and bits != 32):
        raise ImageError(f"unsupported BMP {bits} bits, compression {compression}")
    top_down, h = h < 0, abs(h)
    if w <= 0 or h == 0:
        raise ImageError("empty BMP")
    stride = (w * bits + 31) // 32 * 4
    if len(data) < offset + stride * h:
        raise ImageError("truncated BMP pixels")
    rows = np.frombuffer(data, dtype=np.uint8, count=stride * h, offset=offset).reshape(h, stride)
    if bits == 8:
        n_colors = struct.unpack_from("<I", data, 46)[0] or 256
        if len(data) < 14 + header_size + 4 * n_colors:
            raise ImageError("truncated BMP palette")
        table = np.frombuffer(data, dtype=np.uint8, count=4 * n_colors, offset=14 + header_size)
        table = table.reshape(-1, 4)[:, :3]
        idx = rows[:, :w]
        if int(idx.max()) >= len(table):
            raise ImageError("BMP palette index out of range")
        px = table[idx]
    else:
        step = bits // 8
        px = rows[:, : w * step].reshape(h, w, step)[:, :, :3]
    return (px if top_down else px[::-1]), 3


def encode_png(height: int, width: int, bgr: bytes) -> bytes:
    """PNG file bytes (RGB, 8-bit) for B, G, R row-major pixels."""
    px = np.frombuffer(bgr, dtype=np.uint8).reshape(height, width, 3)[:, :, ::-1]
    rows = np.concatenate([np.zeros((height, 1), dtype=np.uint8), px.reshape(height, -1)], axis=1)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (PNG_SIGNATURE + chunk(b"IHDR", header)
            + chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + chunk(b"IEND", b""))
