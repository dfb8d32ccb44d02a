"""Numeric arrays of MATLAB 5 files (``.mat``), the format in which scan volumes are published.

A file is a header and a list of elements, each a type, a length and a body. An element may be
compressed. An array is an element made of others: its flags, its sizes, its name and its values,
which run down the columns and may be stored in a narrower type than the array's.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

#: Element types that hold numbers, as NumPy types.
NUMBERS = {1: "i1", 2: "u1", 3: "i2", 4: "u2", 5: "i4", 6: "u4", 7: "f4", 9: "f8", 12: "i8", 13: "u8"}

#: Array classes that hold numbers, as NumPy types.
CLASSES = {6: "f8", 7: "f4", 8: "i1", 9: "u1", 10: "i2", 11: "u2", 12: "i4", 13: "u4", 14: "i8", 15: "u8"}

ARRAY, COMPRESSED, COMPLEX = 14, 15, 0x0800


def elements(data: bytes, order: str) -> Iterator[tuple[int, bytes]]:
    """Type and body of each element. Bodies of up to four bytes stand within the element's own head."""
    at = 0
    while at + 8 <= len(data):
        kind, size = (int(v) for v in np.frombuffer(data, f"{order}u4", 2, at))
        if kind >> 16:
            kind, size, start, step = kind & 0xFFFF, kind >> 16, at + 4, 8
        else:
            start, step = at + 8, 8 + (size if kind == COMPRESSED else -(-size // 8) * 8)
        if start + size > len(data):
            raise ValueError("the file ends within an element")
        yield kind, data[start : start + size]
        at += step


def read_arrays(data: bytes, names: set[str]) -> dict[str, np.ndarray]:
    """The arrays called ``names``; all others are skipped before their values are read."""
    order = {b"IM": "<", b"MI": ">"}.get(data[126:128])
    if order is None:
        raise ValueError("not a MATLAB 5 file")
    found = {}
    for kind, body in elements(data[128:], order):
        if kind == COMPRESSED:
            kind, body = next(elements(zlib.decompress(body), order))
        if kind != ARRAY:
            continue
        parts = elements(body, order)
        flags = int(np.frombuffer(next(parts)[1], f"{order}u4", 1)[0])
        shape = np.frombuffer(next(parts)[1], f"{order}i4")
        name = next(parts)[1].decode("ascii", "replace")
        if name in names:
            if flags & 0xFF not in CLASSES or flags & COMPLEX:
                raise ValueError(f"{name} is not an array of real numbers")
            stored, values = next(parts)
            numbers = np.frombuffer(values, order + NUMBERS[stored]).astype(CLASSES[flags & 0xFF])
            found[name] = numbers.reshape(shape, order="F")
    return found


def load_mat(data: bytes, image_key: str, mask_key: str) -> tuple[np.ndarray, np.ndarray]:
    """The two arrays of a volume file, for :func:`modelyard.sources.volumes.read_volumes`."""
    arrays = read_arrays(data, {image_key, mask_key})
    missing = {image_key, mask_key} - set(arrays)
    if missing:
        raise ValueError(f"no array called {', '.join(sorted(missing))}")
    return arrays[image_key], arrays[mask_key]
