"""Arrow-batched UDFs around the image codec and the resize kernel.

Every UDF is an iterator pandas UDF: Spark streams Arrow batches of file
bytes to one Python worker per task. Output is yielded in small slices, so that a
batch of enlarged images never has to sit in memory at once. A file that does not decode gives a row with null pixels and an
``error`` text; it never fails the task.

The UDFs are marked non-deterministic only so that Catalyst evaluates each
exactly once per row: a filter on their output (``error IS NULL``) is then
not pushed below them, which would copy and re-run the decode.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, pandas_udf

from pawtrail.functions import codec
from pawtrail.functions.orientation import HEADER_BYTES, has_whole_header, stored_orientation, upright
from pawtrail.functions.pixels import area_resize, hwc_to_chw

# What a yielded Arrow slice holds at most: rows, and bytes unless a single image has more.
SLICE_ROWS = 256
SLICE_BYTES = 8 << 20

DECODED_TYPE = ("height int, width int, source_channels int, data binary, error string")
TENSOR_TYPE = "tensor array<float>, error string"


def _slices(series: pd.Series) -> Iterator[pd.Series]:
    for start in range(0, len(series), SLICE_ROWS):
        yield series.iloc[start:start + SLICE_ROWS]


def _decoded(blob: bytes | None, size: tuple[int, int] | None, keep_pixels: bool) -> tuple:
    """Height, width, source channels, pixels and error of one file."""
    try:
        h, w, c, px = codec.decode(blob if blob is not None else b"")
    except codec.ImageError as exc:
        return None, None, None, None, str(exc)
    if size is not None and (h, w) != size:
        px = area_resize(np.frombuffer(px, np.uint8).reshape(h, w, 3), *size).tobytes()
        h, w = size
    return h, w, c, px if keep_pixels else None, None


def _decoded_frame(rows: list[tuple]) -> pd.DataFrame:
    height, width, channels, data, error = zip(*rows)
    return pd.DataFrame({
        "height": pd.array(height, "Int32"), "width": pd.array(width, "Int32"),
        "source_channels": pd.array(channels, "Int32"),
        "data": pd.Series(data, dtype=object), "error": pd.Series(error, dtype=object)})


def small_slices(rows: Iterable, size: Callable[[Any], int]) -> Iterator[list]:
    """``rows`` in lists that end once they hold ``SLICE_ROWS`` rows or, by ``size``, ``SLICE_BYTES``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if len(held) >= SLICE_ROWS or total >= SLICE_BYTES:
            yield held
            held, total = [], 0
    if held:
        yield held


def decode_column(content: Column, size: tuple[int, int] | None = None, keep_pixels: bool = True) -> Column:
    """Struct ``height, width, source_channels, data, error`` from file bytes.

    With ``size=(h, w)`` each image is area-resized right after decoding, so
    only the resized pixels leave the Python worker. ``keep_pixels=False``
    returns shapes and errors only, for reports.
    """

    @pandas_udf(DECODED_TYPE)
    def decode_images(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = (_decoded(blob, size, keep_pixels) for blob in batch)
            yield from map(_decoded_frame, small_slices(rows, lambda row: len(row[3] or b"")))

    return decode_images.asNondeterministic()(content)


def readable_column(content: Column) -> Column:
    """Whether file bytes hold a picture: a PNG or BMP that decodes, or a JPEG with its whole header."""

    def readable(blob: bytes | None) -> bool:
        if blob is not None and blob[:2] == b"\xff\xd8":
            return has_whole_header(blob)
        try:
            return bool(codec.decode(blob or b""))
        except codec.ImageError:
            return False

    @pandas_udf("boolean")
    def are_readable(contents: pd.Series) -> pd.Series:
        return contents.map(readable).astype(bool)

    return are_readable(content)


def upright_column(path: Column, height: Column, width: Column, channels: Column, data: Column) -> Column:
    """Struct ``height, width, data`` with three channels, turned by the orientation in the header of the file at ``path``.

    Grey is copied to all channels and alpha is dropped.
    """

    @pandas_udf("height int, width int, data binary")
    def turn_upright(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turned = []
            for name, h, w, c, px in zip(*batch):
                with open(name, "rb") as file:
                    orientation = stored_orientation(file.read(HEADER_BYTES))
                image = upright(np.frombuffer(px, np.uint8).reshape(h, w, c), orientation)
                image = np.repeat(image, 3, axis=2) if c == 1 else image[:, :, :3]
                turned.append((*image.shape[:2], image.tobytes()))
            yield pd.DataFrame(turned, columns=["height", "width", "data"])

    return turn_upright.asNondeterministic()(path, height, width, channels, data)


def resize_column(height: Column, width: Column, data: Column, size: tuple[int, int]) -> Column:
    """Area-resize decoded B, G, R pixels to ``size``; null stays null."""
    out_h, out_w = size

    def resized(h: int, w: int, px: bytes | None) -> bytes | None:
        if px is None or pd.isna(h):
            return None
        return area_resize(np.frombuffer(px, np.uint8).reshape(int(h), int(w), 3), out_h, out_w).tobytes()

    @pandas_udf("binary")
    def resize_images(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            for part in small_slices(map(resized, *batch), lambda px: len(px or b"")):
                yield pd.Series(part, dtype=object)

    return resize_images.asNondeterministic()(height, width, data)


def tensor_column(content: Column, size: tuple[int, int]) -> Column:
    """Decode, area-resize to ``size`` and lay out channels first as float32.

    Channel 0 is B, 1 is G, 2 is R; values are not rescaled. Undecodable
    files give a null tensor and an error.
    """

    @pandas_udf(TENSOR_TYPE)
    def image_tensors(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _slices(batch):
                tensors, errors = [], []
                for blob in part:
                    try:
                        h, w, _, px = codec.decode(blob if blob is not None else b"")
                    except codec.ImageError as exc:
                        tensors.append(None)
                        errors.append(str(exc))
                        continue
                    img = area_resize(np.frombuffer(px, np.uint8).reshape(h, w, 3), *size)
                    tensors.append(hwc_to_chw(img).reshape(-1).astype(np.float32))
                    errors.append(None)
                yield pd.DataFrame({"tensor": pd.Series(tensors, dtype=object),
                                    "error": pd.Series(errors, dtype=object)})

    return image_tensors.asNondeterministic()(content)


def encoded_slices(heights: pa.Array, widths: pa.Array, pixels: pa.Array) -> Iterator[pa.Array]:
    """PNG file bytes of one batch in small slices. The pixels leave Arrow's memory one image at a time."""

    def encoded(h: pa.Scalar, w: pa.Scalar, px: pa.Scalar) -> bytes | None:
        return codec.encode_png(h.as_py(), w.as_py(), px.as_py()) if px.is_valid else None

    for part in small_slices(map(encoded, heights, widths, pixels), lambda png: len(png or b"")):
        yield pa.array(part, pa.binary())


def encode_png_column(height: Column, width: Column, data: Column) -> Column:
    """PNG file bytes for decoded (or resized) B, G, R pixels."""

    @arrow_udf("binary")
    def encode_images(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from encoded_slices(*batch)

    return encode_images.asNondeterministic()(height, width, data)


def request_json_column(height: Column, width: Column, data: Column) -> Column:
    """Compact JSON ``{"data": rows}``: height rows of width pixels of [B, G, R] integers."""

    @pandas_udf("string")
    def pixels_to_json(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hs, ws, ds in batches:
            out = []
            for h, w, d in zip(hs, ws, ds):
                if d is None:
                    out.append(None)
                    continue
                rows = np.frombuffer(d, np.uint8).reshape(int(h), int(w), 3).tolist()
                out.append(json.dumps({"data": rows}, separators=(",", ":")))
            yield pd.Series(out, dtype=object)

    return pixels_to_json.asNondeterministic()(height, width, data)
