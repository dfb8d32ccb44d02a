"""Per-image NumPy kernels: PNG decoding, bilinear resizing and rotation.

These run inside Arrow-batched Python tasks (``pandas_udf`` / ``mapInArrow``);
Spark partitions the rows and each call handles one image.  Tensor columns keep
the row-major ``struct<shape, data>`` layout of :data:`modelyard.common.TENSOR`.
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


#: The reason given for files of any other format.
NOT_A_PNG = "not a PNG file"


class DecodeError(ValueError):
    """The bytes are not an image this decoder can read."""


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the per-scanline PNG filters of ``height`` rows; returns ``uint8[height, stride]``."""
    rows = raw.reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    above = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        kind, line = int(rows[y, 0]), rows[y, 1:]
        if kind == 0:
            out[y] = line
        elif kind == 1:  # a difference to the pixel before: its running sum, for each byte of a pixel
            for k in range(min(bpp, stride)):
                out[y, k::bpp] = np.cumsum(line[k::bpp], dtype=np.uint8)
        elif kind == 2:
            out[y] = line + above
        elif kind in (3, 4):
            out[y] = _predicted(line.tolist(), above.tolist(), bpp, average=kind == 3)
        else:
            raise DecodeError(f"unknown filter type {kind}")
        above = out[y]
    return out


def _predicted(line: list[int], above: list[int], bpp: int, average: bool) -> list[int]:
    """A scanline whose bytes are differences to the average or the Paeth prediction of their neighbours."""
    done = [0] * bpp  # the pixel before the first is zero
    above = [0] * bpp + above
    for x, value in enumerate(line):
        left, up, corner = done[x], above[x + bpp], above[x]
        if average:
            guess = (left + up) >> 1
        else:
            # the neighbour nearest to left + up - corner; left before up before corner
            guess = min((abs(up - corner), 0, left), (abs(left - corner), 1, up), (abs(left + up - 2 * corner), 2, corner))[2]
        done.append((value + guess) & 0xFF)
    return done[bpp:]


# First column and row, and the steps to the next, of the seven passes of an interlaced image.
PNG_PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


def _samples(raw: np.ndarray, at: int, width: int, height: int, channels: int, depth: int) -> tuple[np.ndarray, int]:
    """``uint8[height, width, channels]`` samples that start at byte ``at``, and where they end; of 16 bits the upper 8."""
    stride = (width * channels * depth + 7) // 8
    end = at + height * (stride + 1)
    if len(raw) < end:
        raise DecodeError("truncated image data")
    lines = _unfilter(raw[at:end], height, stride, max(1, channels * depth // 8))
    if depth == 16:
        lines = lines[:, ::2]
    elif depth < 8:
        bits = np.unpackbits(lines, axis=1).reshape(height, -1, depth)
        lines = (bits << np.arange(depth - 1, -1, -1, dtype=np.uint8)).sum(axis=2, dtype=np.uint8)
    return lines[:, : width * channels].reshape(height, width, channels), end


def decode_png(data: bytes) -> np.ndarray:
    """A PNG as ``uint8[height, width, channels]`` in B, G, R order.

    All bit depths are scaled to 8, interlaced or not. Grey images keep one channel; alpha is
    dropped; palette images are expanded. Anything else raises :class:`DecodeError`.
    """
    if not data.startswith(PNG_SIGNATURE):
        raise DecodeError(NOT_A_PNG)
    pos, header, palette, chunks = 8, None, None, []
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + length]
        if len(body) < length:
            raise DecodeError("truncated chunk")
        pos += 12 + length
        if (kind == b"IHDR" and length != 13) or (kind == b"PLTE" and (length % 3 or not length)):
            raise DecodeError(f"damaged {kind.decode()} chunk")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            chunks.append(body)
        elif kind == b"IEND":
            break
    if header is None or not chunks:
        raise DecodeError("missing header or image data")
    width, height, depth, ctype, _, _, interlace = header
    if ctype not in PNG_CHANNELS or depth not in (1, 2, 4, 8, 16) or interlace > 1 or not width or not height:
        raise DecodeError(f"damaged header: {width}x{height}, depth {depth}, colour type {ctype}, interlace {interlace}")
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(chunks)), dtype=np.uint8)
    except zlib.error as exc:
        raise DecodeError(f"corrupt image data: {exc}") from exc
    channels, at = PNG_CHANNELS[ctype], 0
    if interlace:
        # the data must be there before an image of the header's size is made
        if 8 * len(raw) < width * height * channels * depth:
            raise DecodeError("truncated image data")
        pixels = np.zeros((height, width, channels), dtype=np.uint8)
        for x, y, dx, dy in PNG_PASSES:
            part = pixels[y::dy, x::dx]
            if part.size:
                part[:], at = _samples(raw, at, part.shape[1], part.shape[0], channels, depth)
    else:
        pixels, _ = _samples(raw, at, width, height, channels, depth)
    if ctype == 3:
        if palette is None:
            raise DecodeError("palette image without palette")
        pixels = palette[np.minimum(pixels[..., 0], len(palette) - 1)]
    elif depth < 8:
        pixels = pixels * np.uint8(255 // ((1 << depth) - 1))
    if ctype in (4, 6):
        pixels = pixels[..., : channels - 1]
    if pixels.shape[2] == 3:
        pixels = pixels[..., ::-1]
    return np.ascontiguousarray(pixels)


def _sample_positions(src: int, dst: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half-pixel-centre source positions, clamped: lower index, upper index, weight."""
    pos = (np.arange(dst, dtype=np.float64) + 0.5) * src / dst - 0.5
    pos = np.clip(pos, 0.0, src - 1.0)
    lo = np.floor(pos).astype(np.int64)
    hi = np.minimum(lo + 1, src - 1)
    return lo, hi, pos - lo


def resize_bilinear(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize of ``[H, W]`` or ``[H, W, C]`` with half-pixel centres and clamped edges."""
    y0, y1, wy = _sample_positions(img.shape[0], height)
    x0, x1, wx = _sample_positions(img.shape[1], width)
    src = img.astype(np.float64)
    if src.ndim == 3:
        wy = wy[:, None, None]
        wx = wx[None, :, None]
    else:
        wy = wy[:, None]
        wx = wx[None, :]
    top = (1.0 - wx) * src[y0][:, x0] + wx * src[y0][:, x1]
    bottom = (1.0 - wx) * src[y1][:, x0] + wx * src[y1][:, x1]
    return (1.0 - wy) * top + wy * bottom


def _smoothed(values: np.ndarray, factor: float) -> np.ndarray:
    """``values`` smoothed along their first axis for shrinking it by ``factor``; pixels beyond the edge repeat it."""
    if factor <= 1:
        return values
    sigma = (factor - 1) / 2
    reach = math.ceil(4 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    padded = np.concatenate([values[:1].repeat(reach, axis=0), values, values[-1:].repeat(reach, axis=0)])
    return sum(w * padded[k : k + len(values)] for k, w in enumerate(weights / weights.sum()))


def shrink_smoothly(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """:func:`resize_bilinear` after a Gaussian filter on each axis that shrinks, so that fine lines don't vanish.

    The standard deviation is half the shrinking factor less 1, in source pixels.
    """
    smooth = _smoothed(img.astype(np.float64), img.shape[0] / height).swapaxes(0, 1)
    return resize_bilinear(_smoothed(smooth, img.shape[1] / width).swapaxes(0, 1), height, width)


def to_byte_range(values: np.ndarray) -> np.ndarray:
    """Round half up and clamp to 0..255."""
    return np.clip(np.floor(values + 0.5), 0.0, 255.0)


def rotate(img: np.ndarray, angle: float, center: tuple[float, float] | None = None) -> np.ndarray:
    """Counter-clockwise rotation of ``[H, W, C]`` about ``center``, same size, bilinear, zero fill.

    The default centre is ``(W / 2, H / 2)``.  Right angles use exact sines and
    cosines, so they only move pixels: for side ``n`` a quarter turn gives
    ``out[r][c] = in[c][n - r]``, with 0 where the source index is ``n``.
    """
    h, w = img.shape[:2]
    cx, cy = center if center is not None else (w / 2.0, h / 2.0)
    quarter = angle % 90 == 0
    rad = math.radians(angle)
    cos_a = float(round(math.cos(rad))) if quarter else math.cos(rad)
    sin_a = float(round(math.sin(rad))) if quarter else math.sin(rad)
    rows, cols = np.mgrid[0:h, 0:w].astype(np.float64)
    # Forward map (x, y) -> (a x + b y + tx, -b x + a y + ty); invert it for each output pixel.
    dx, dy = cols - cx, rows - cy
    src_x = cos_a * dx - sin_a * dy + cx
    src_y = sin_a * dx + cos_a * dy + cy
    x0 = np.floor(src_x).astype(np.int64)
    y0 = np.floor(src_y).astype(np.int64)
    fx, fy = src_x - x0, src_y - y0
    src = img.astype(np.float64)

    def tap(yy: np.ndarray, xx: np.ndarray) -> np.ndarray:
        inside = (yy >= 0) & (yy < h) & (xx >= 0) & (xx < w)
        vals = src[np.clip(yy, 0, h - 1), np.clip(xx, 0, w - 1)]
        return np.where(inside[..., None], vals, 0.0) if src.ndim == 3 else np.where(inside, vals, 0.0)

    if src.ndim == 3:
        fx, fy = fx[..., None], fy[..., None]
    top = (1 - fx) * tap(y0, x0) + fx * tap(y0, x0 + 1)
    bottom = (1 - fx) * tap(y0 + 1, x0) + fx * tap(y0 + 1, x0 + 1)
    return (1 - fy) * top + fy * bottom
