"""Trained networks as state-dict archives (``.pt``, ``.pth``), read without running anything in them.

An archive is a zip file of raw number storages and a pickled dictionary from names to tensors.
Unpickling can call any function that a file names. Here the few names that such a dictionary
needs stand for plain functions of this module, and any other name refuses the file.
"""

from __future__ import annotations

import io
import pickle
import zipfile
from dataclasses import dataclass

import numpy as np

#: Storage classes by the last part of their name, as little-endian NumPy types.
STORAGES = {"FloatStorage": "<f4", "DoubleStorage": "<f8", "HalfStorage": "<f2", "LongStorage": "<i8", "IntStorage": "<i4", "ShortStorage": "<i2", "CharStorage": "i1", "ByteStorage": "u1", "BoolStorage": "?"}

#: A counter beside the running statistics of a layer; scoring doesn't use it.
BATCH_COUNTER = "num_batches_tracked"


@dataclass(frozen=True)
class StorageType:
    dtype: str


class Mapping(dict):
    """Stands for an ordered dictionary; attributes that a file sets on it are dropped."""

    def __setstate__(self, state: object) -> None:
        pass


def view(storage: np.ndarray, offset: int, size: tuple, stride: tuple, *_: object) -> np.ndarray:
    """A tensor as the part of its storage that ``offset``, ``size`` and ``stride`` describe."""
    numbers = (offset, *size, *stride)
    if not isinstance(storage, np.ndarray) or len(size) != len(stride) or any(type(n) is not int or n < 0 for n in numbers):
        raise pickle.UnpicklingError("a tensor is described wrongly")
    count = int(np.prod(size, dtype=object)) if size else 1
    last = offset + sum((n - 1) * step for n, step in zip(size, stride))
    if count and (last >= len(storage) or count > len(storage)):
        raise pickle.UnpicklingError("a tensor lies outside its storage")
    steps = [step * storage.itemsize for step in stride]
    return np.lib.stride_tricks.as_strided(storage[offset:], size, steps, writeable=False) if count else np.zeros(size, storage.dtype)


class TensorUnpickler(pickle.Unpickler):
    def __init__(self, archive: zipfile.ZipFile, folder: str):
        super().__init__(io.BytesIO(archive.read(f"{folder}data.pkl")))
        self.archive, self.folder, self.storages = archive, folder, {}

    def find_class(self, module: str, name: str) -> object:
        if (module, name) == ("collections", "OrderedDict"):
            return Mapping
        if (module, name) == ("torch._utils", "_rebuild_tensor_v2"):
            return view
        if module in ("torch", "torch.storage") and name in STORAGES:
            return StorageType(STORAGES[name])
        raise pickle.UnpicklingError(f"it asks for {module}.{name}")

    def persistent_load(self, key: object) -> np.ndarray:
        kind, storage, name = key[:3] if isinstance(key, tuple) and len(key) == 5 else (None, None, None)
        if kind != "storage" or not isinstance(storage, StorageType):
            raise pickle.UnpicklingError("it asks for an object outside the file")
        if name not in self.storages:
            self.storages[name] = np.frombuffer(self.archive.read(f"{self.folder}data/{name}"), storage.dtype)
        return self.storages[name]


def read_state_dict(data: bytes) -> dict[str, np.ndarray]:
    """Name to array of every tensor but batch counters; a ValueError says why a file is refused."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            pickled = [n for n in archive.namelist() if n.endswith("data.pkl")]
            if len(pickled) != 1:
                raise ValueError("it is no state-dict archive")
            held = TensorUnpickler(archive, pickled[0].removesuffix("data.pkl")).load()
    except ValueError:
        raise
    except Exception as exc:  # a damaged pickle can raise nearly anything
        raise ValueError(str(exc) or type(exc).__name__) from exc
    if not isinstance(held, dict) or not all(isinstance(k, str) and isinstance(v, np.ndarray) for k, v in held.items()):
        raise ValueError("it holds more than named tensors")
    return {name: array for name, array in held.items() if not (name.endswith(BATCH_COUNTER) and array.dtype.kind == "i")}
