"""MATLAB volumes and state-dict archives, written byte by byte from their formats."""

from __future__ import annotations

import os
import pickle
import struct
import zipfile
import zlib
from collections import OrderedDict

import numpy as np
import pytest

from modelyard.sources import state_dicts
from modelyard.sources.matlab import load_mat, read_arrays
from modelyard.sources.volumes import read_volumes


def mat_file(arrays: dict[str, tuple[np.ndarray, int, int, str]], order: str = "<", compressed: bool = True) -> bytes:
    """``arrays`` hold the values, the array class, and the type in which the values are stored."""

    def element(kind: int, body: bytes) -> bytes:
        if len(body) <= 4:  # short bodies stand in the element's head
            return struct.pack(order + "I", len(body) << 16 | kind) + body.ljust(4, b"\0")
        return struct.pack(order + "II", kind, len(body)) + body + b"\0" * (-len(body) % 8)

    out = b"made-up test file".ljust(124) + struct.pack(order + "HH", 0x0100, 0x4D49)
    for name, (values, array_class, kind, dtype) in arrays.items():
        parts = [(6, struct.pack(order + "II", array_class, 0)), (5, np.array(values.shape, order + "i4").tobytes()), (1, name.encode())]
        parts.append((kind, values.astype(order + dtype).tobytes(order="F")))
        array = element(14, b"".join(element(*p) for p in parts))
        packed = zlib.compress(array)
        out += struct.pack(order + "II", 15, len(packed)) + packed if compressed else array
    return out


@pytest.mark.parametrize("order", ["<", ">"])
@pytest.mark.parametrize("compressed", [True, False])
def test_matlab_volumes_in_every_storage(spark, scratch_dir, order, compressed):
    draw = np.random.default_rng(4)
    images = draw.integers(0, 60_000, (3, 4, 2))
    masks = draw.choice([0.0, 2.0, np.nan], (3, 4, 2))
    small = draw.integers(0, 200, (2, 1, 1))  # doubles, stored as bytes
    data = mat_file({"x": (small, 6, 2, "u1"), "images": (images, 11, 4, "u2"), "manualFluid1": (masks, 6, 9, "f8")}, order, compressed)
    assert read_arrays(data, {"x"})["x"].dtype.kind == "f" and np.array_equal(read_arrays(data, {"x"})["x"], small)
    folder = os.path.join(scratch_dir, f"mat{ord(order)}{compressed}")
    os.makedirs(folder)
    with open(os.path.join(folder, "Subject_12.mat"), "wb") as fh:
        fh.write(data)
    got = read_volumes(spark, folder, decoder=load_mat, file_glob="*.mat", wide=True).collect()
    assert sorted((r["subject_id"], r["slice_idx"], r["height"], r["width"]) for r in got) == [(12, 0, 3, 4), (12, 1, 3, 4)]
    for r in got:
        assert r["image"] == images[:, :, r["slice_idx"]].reshape(-1).tolist()
        assert np.array_equal(r["fluid_mask"], masks[:, :, r["slice_idx"]].reshape(-1), equal_nan=True)


def test_damaged_matlab_files_are_refused():
    data = mat_file({"images": (np.ones((4, 4, 4)), 6, 9, "f8")}, compressed=False)
    for bad, reason in ((b"text" * 50, "not a MATLAB"), (data[:-9], "ends within"), (data, "no array called")):
        with pytest.raises(ValueError, match=reason):
            load_mat(bad, "images", "manualFluid1")


class Call:
    """Pickles as a call of a function that has ``name``."""

    def __init__(self, name: str, *args: object):
        self.name, self.args = name, args


class Pickler(pickle._Pickler):
    """Writes names and calls without their modules being installed."""

    def persistent_id(self, obj: object) -> object:
        return obj.args if isinstance(obj, Call) and obj.name == "storage" else None

    def save(self, obj: object, save_persistent_id: bool = True) -> None:
        if isinstance(obj, Call) and obj.name != "storage":
            self.write(pickle.GLOBAL + obj.name.replace(" ", "\n").encode() + b"\n")
            if obj.args:
                super().save(obj.args[0])
                self.write(pickle.REDUCE)
        else:
            super().save(obj, save_persistent_id)


def tensor(key: str, numel: int, offset: int, size: tuple, stride: tuple, kind: str = "FloatStorage") -> Call:
    storage = Call("storage", "storage", Call(f"torch {kind}"), key, "cpu", numel)
    return Call("torch._utils _rebuild_tensor_v2", (storage, offset, size, stride, False, OrderedDict()))


def archive(path: str, held: object, storages: dict[str, np.ndarray]) -> bytes:
    with open(path + ".pkl", "wb") as fh:
        Pickler(fh, 2).dump(held)
    with zipfile.ZipFile(path, "w") as zf:
        zf.write(path + ".pkl", "net/data.pkl")
        for key, values in storages.items():
            zf.writestr(f"net/data/{key}", values.tobytes())
    with open(path, "rb") as fh:
        return fh.read()


def test_state_dict_tensors_may_share_and_turn_their_storage(scratch_dir):
    values = np.arange(12, dtype="<f4")
    held = OrderedDict(a=tensor("0", 12, 0, (3, 4), (4, 1)), turned=tensor("0", 12, 0, (4, 3), (1, 4)), part=tensor("0", 12, 5, (2,), (1,)))
    held["bn.num_batches_tracked"] = tensor("1", 1, 0, (), (), "LongStorage")
    got = state_dicts.read_state_dict(archive(os.path.join(scratch_dir, "good.pt"), held, {"0": values, "1": np.array([9])}))
    assert list(got) == ["a", "turned", "part"]
    assert np.array_equal(got["a"], values.reshape(3, 4)) and np.array_equal(got["turned"], got["a"].T) and got["part"].tolist() == [5, 6]


def test_nothing_in_a_state_dict_is_run(scratch_dir):
    trace = os.path.join(scratch_dir, "trace")
    storages = {"0": np.zeros(4, "<f4")}
    # files made up to do harm or to read beyond their data
    cases = {
        "posix.system": {"w": Call("posix system", (f"touch {trace}",))},
        "builtins.eval": OrderedDict(w=tensor("0", 4, 0, (4,), (1,)), x=Call("builtins eval", (f"open({trace!r}, 'w')",))),
        "outside its storage": {"w": tensor("0", 4, 1, (4,), (1,))},
        "described wrongly": {"w": tensor("0", 4, -1, (2,), (1,))},
        "more than named tensors": {"w": "text"},
    }
    for i, (reason, held) in enumerate(cases.items()):
        data = archive(os.path.join(scratch_dir, f"bad{i}.pt"), held, storages)
        with pytest.raises(ValueError, match=reason):
            state_dicts.read_state_dict(data)
    with pytest.raises(ValueError):
        state_dicts.read_state_dict(b"no zip file")
    assert not os.path.exists(trace)
