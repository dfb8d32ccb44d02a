"""Tokenizing by white-space chunks, each distinct chunk once per worker.

The tokenizers used here treat white space as a hard boundary and drop it, so a text's
tokens are its chunks' tokens in order. Words repeat far more than texts do.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np

#: Longer chunks are encoded each time they occur, so that a cache's size stays bounded.
LONGEST_CACHED = 256


def tokenizer_text(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content, read on the driver, so executors need no copy of the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_count(ids: bytes) -> int:
    return len(ids) // 4


class ChunkEncoder:
    """Values of chunks, made from their packed token ids, from a fixed table and a bounded cache."""

    def __init__(self, tokenizer_json: str, value: Callable[[bytes], object] = bytes, fixed: dict | None = None, limit: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.value, self.fixed, self.limit = value, fixed or {}, limit
        self.cache = dict(self.fixed)
        # a sign between chunks shows where each one's ids end
        self.mark = next(((sign, ids[0]) for sign in "|~^" if len(ids := self.tokenizer.encode(sign, add_special_tokens=False).ids) == 1), None)

    def encode(self, chunks: Iterable[bytes], together: int = 256) -> dict[bytes, object]:
        """Chunks are encoded many at a time, which takes a third of the time of one by one."""
        chunks, out = list(chunks), {}
        alone = [c for c in chunks if self.mark is None or self.mark[0].encode() in c]
        if alone:
            found = self.tokenizer.encode_batch_fast([c.decode("utf-8", "replace") for c in alone], add_special_tokens=False)
            out = {c: self.value(packed_ids(e.ids)) for c, e in zip(alone, found)}
            chunks = [c for c in chunks if c not in out]
        for i in range(0, len(chunks), together):
            some = chunks[i : i + together]
            text = f" {self.mark[0]} ".join(c.decode("utf-8", "replace") for c in some)
            ids = packed_ids(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
            ends = np.flatnonzero(np.frombuffer(ids, np.uint32) == self.mark[1]).tolist()
            for chunk, start, end in zip(some, [0, *(e + 1 for e in ends)], [*ends, len(ids) // 4], strict=True):
                out[chunk] = self.value(ids[4 * start : 4 * end])
        return out

    def values(self, texts: list[bytes]) -> list[list]:
        """For each text, its chunks' values in order."""
        split = [t.split() for t in texts]  # bytes split at ASCII white space only
        fresh = set(chain.from_iterable(split)).difference(self.cache)
        if len(self.cache) + len(fresh) > self.limit:
            self.cache = dict(self.fixed)
            fresh = set(chain.from_iterable(split)).difference(self.cache)
        self.cache.update(self.encode(fresh))
        out = [list(map(self.cache.__getitem__, chunks)) for chunks in split]
        for chunk in fresh:
            if len(chunk) > LONGEST_CACHED:
                del self.cache[chunk]
        return out


def packed_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return np.array(ids, "<u4").tobytes()
