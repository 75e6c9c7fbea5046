"""Packed sequences: nothing is lost, the ids are the tokenizer's, and no other cuts would cost less."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.helpers import SCHEMA, odd_rows
from tripline.llm import packing


@pytest.fixture(scope="module")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


def check_packed(rows, texts: list[tuple], folder: str, window: int) -> int:
    """The padding of all sequences, after every rule has been checked."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected = sorted((i is None, i or 0, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in texts)
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length > 0 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        sequences[r.sequence_id].append(r)
    found = []
    for pieces in (sorted(v, key=lambda r: r.offset) for _, v in sorted(sequences.items())):
        total = 0
        for r in pieces:
            assert r.offset == total
            total += r.length
            if r.start == 0:
                found.append((r.doc_id is None, r.doc_id or 0, [], r.doc_tokens))
            assert (r.doc_id is None, r.doc_id or 0) == found[-1][:2] and len(found[-1][2]) == r.start
            found[-1][2].extend(r.ids)
        assert total <= window
    assert all(len(ids) == n for *_, ids, n in found) and sorted(f[:3] for f in found) == expected
    return sum(packing.padding(sum(r.length for r in v), window) for v in sequences.values())


@pytest.mark.parametrize("block", [1 << 20, 3000])
def test_every_token_is_packed_once(spark, tables, tokenizers_folder, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block)
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").select("doc_id", "text")
    rows = packing.packed(docs, os.path.join(tokenizers_folder, "byte_bpe_50k.tiktoken")).collect()
    padding = check_packed(rows, [tuple(r) for r in docs.collect()], tokenizers_folder, 1024)
    assert padding < 0.01 * sum(r.length for r in rows) + 1024


def test_odd_documents(spark, tokenizers_folder):
    rows = [*odd_rows(), (99, "ends <|endoftext|> here. <|endoftext", None, None, 0, 0, 0)]
    out = packing.packed(spark.createDataFrame(rows, SCHEMA), os.path.join(tokenizers_folder, "byte_bpe_50k.tiktoken"), window=64)
    check_packed(out.collect(), [r[:2] for r in rows], tokenizers_folder, 64)
    assert packing.packed(spark.createDataFrame([], SCHEMA), os.path.join(tokenizers_folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_cuts_cost_least():
    draw = random.Random(5)
    for _ in range(200):
        places = np.array([0, *sorted(draw.sample(range(1, 120), 40)), 120])
        if np.diff(places).max() > 24:
            continue
        penalties = np.array([draw.choice([0, 4, 9]) for _ in places])
        cost = {0: 0}
        for j, at in enumerate(places[1:].tolist(), 1):
            cost[at] = int(penalties[j]) + min(cost[p] + packing.padding(at - p, 24) for p in places[:j].tolist() if at - p <= 24)
        price = dict(zip(places.tolist(), penalties.tolist()))
        cuts = packing.best_cuts(places, penalties, 24)
        assert sum(packing.padding(b - a, 24) + price[b] for a, b in zip(cuts, cuts[1:])) == cost[120]
        assert packing.best_cuts(places, penalties, 24, ends_here=False)[-1] > 96
