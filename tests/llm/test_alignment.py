"""Aligned tokens of whole texts, found token by token."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from modelyard.llm.alignment import align_tokenizers


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def ends(parts: list[bytes]) -> list[int]:
    out, at = [], 0
    for part in parts:
        at += len(part)
        out.append(at)
    return out


def brute_force(texts, a, b):
    # a byte-level token that isn't valid UTF-8 alone has as many bytes as letters
    def a_length(token: str) -> int:
        return len(token)

    rows, linked = [], Counter()
    for i, text in texts:
        tokens_a = a.encode(" " + (text or ""), add_special_tokens=False)
        pieces = b.encode(text or "", out_type=str)
        part_bytes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(part_bytes) != (" " + text).encode():
            rows.append((i, 0, 0, [], ""))
            continue
        assert ByteLevel().decode(tokens_a.tokens) == " " + text
        at_a, at_b = ends([b"x" * a_length(t) for t in tokens_a.tokens]), ends(part_bytes)
        ids_b = b.encode(text)
        groups, group, links = [], ([], []), []
        by_end = defaultdict(lambda: [None, None])
        for side, (places, ids) in enumerate(((at_a, tokens_a.ids), (at_b, ids_b))):
            for place, token in zip(places, ids):
                by_end[place][side] = token
        for place in sorted(by_end):
            for side in (0, 1):
                if by_end[place][side] is not None:
                    group[side].append(str(by_end[place][side]))
            if None not in by_end[place]:
                links.append(tuple(by_end[place]))
                groups.append("|".join(",".join(ids) for ids in group))
                group = ([], [])
        linked.update(links)
        rows.append((i, len(at_a), len(at_b), links, ";".join(groups)))
    best = Counter()
    for (_, y), n in linked.items():
        best[y] = max(best[y], n)
    for i, n_a, n_b, links, groups in rows:
        yield i, n_a, n_b, len(links), len(links), sum(linked[p] == best[p[1]] for p in links), sum(linked[p] for p in links), groups


def test_alignment_is_that_of_whole_texts(spark, odd_docs, no_docs, texts, tokenizers):
    more = ["  two  blanks \n \n x ", "<|endoftext|> and </s> as text", "日本語のテキスト　と words　 end", "a  b   c", "▁ is changed", "naïve cafés — “quotes” … don't 12345", " ", "\n", "é è à ", "x\ty  \t z", "a " * 40 + " " * 30, "no-blank" * 30]
    more = [(200 + i, t) for i, t in enumerate(more)]
    docs = odd_docs.select("doc_id", "text", "size").unionByName(spark.createDataFrame(more, "doc_id long, text string").withColumn("size", F.lit("x")))
    want = Counter(brute_force(texts + more, *tokenizers))
    for part_bytes in (1 << 16, 37):
        got = Counter(map(tuple, align_tokenizers(docs, part_bytes=part_bytes).collect()))
        assert got == want
    assert align_tokenizers(no_docs).count() == 0
