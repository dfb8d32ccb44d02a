"""Token counts and packing against the tokenizer itself."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from modelyard.llm.chunk_tokens import ChunkEncoder, token_count, tokenizer_text
from modelyard.llm.packing import fullest_multiset, pack_documents
from modelyard.llm.token_counts import count_tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_text(None))


def test_chunks_give_the_tokens_of_the_text(tokenizer):
    texts = ["It's 3 o'clock|now ~ ^", "a <|endoftext|> b<|startoftext|>c", "́x é É ß y", "ΟΔΟΣ Σ", "  \x1c a\x0bb ", "", "| | ||"]
    found = ChunkEncoder(tokenizer_text(None), token_count).values([t.encode() for t in texts])
    assert [sum(v) for v in found] == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_counts(odd_docs, no_docs, texts, tokenizer):
    got = Counter(map(tuple, count_tokens(odd_docs).collect()))
    assert got == Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in texts)
    assert count_tokens(no_docs).count() == 0


def test_packing_holds_every_id_once(odd_docs, no_docs, texts, tokenizer):
    rows, window = pack_documents(odd_docs, window=64, shard_pieces=50).collect(), 64
    want = Counter()
    for i, t in texts:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for k in range(0, len(ids), window):
            want[i, k, len(ids[k : k + window]), zlib.crc32(ids[k : k + window].tobytes()), len(ids)] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= window
    assert pack_documents(no_docs).count() == 0


def test_fullest_multiset_is_the_best_one():
    draw = np.random.default_rng(3)
    for _ in range(60):
        counts = {int(k): int(draw.integers(1, 4)) for k in draw.integers(1, 30, 4)}
        room = int(draw.integers(0, 70))
        best = max(s for n in product(*(range(c + 1) for c in counts.values())) if (s := sum(k * m for k, m in zip(counts, n))) <= room)
        chosen = fullest_multiset(sorted(counts), counts, room)
        assert sum(k * n for k, n in chosen.items()) == best
        assert all(n <= counts[k] for k, n in chosen.items())
