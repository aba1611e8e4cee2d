import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidyledger.llm.byte_bpe import ByteBpe
from tidyledger.llm.packing import best_fit_runs, pack_documents, read_definition


@pytest.fixture(scope="module")
def tokenizers():
    return ByteBpe(read_definition()), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@given(text=st.text(st.sampled_from(" \n\tab'sé 1.,<|endoftext|>😀"), max_size=40))
def test_ids_equal_those_of_tokenizers(tokenizers, text):
    fast, plain = tokenizers
    assert np.frombuffer(fast.encode(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_ids_equal_on_documents(spark, data_root, tokenizers):
    fast, plain = tokenizers
    for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect():
        text = row.text or ""
        assert np.frombuffer(fast.encode(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids


def best_fit_decreasing(lengths, capacity):
    """One item at a time into the smallest gap that holds it."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_runs_pack_as_well_as_single_items(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    fill = defaultdict(list)
    placed = sorted(best_fit_runs(counts, 20))
    for i, (length, rank0, first, each, offset) in enumerate(placed):
        after = placed[i + 1][1] if i + 1 < len(placed) and placed[i + 1][0] == length else counts[length]
        for turn in range(after - rank0):
            fill[first + turn // each].append((offset + turn % each * length, length))
    assert sum(map(len, fill.values())) == len(lengths)
    for items in fill.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= 20
    assert len(fill) == best_fit_decreasing(lengths, 20)


def test_documents_are_whole_and_sequences_gapless(spark, tokenizers):
    fast, _ = tokenizers
    texts = ["word " * n for n in (0, 1, 30, 63, 64, 65, 200)] + [None, "", "same text"] + ["same text"] * 40
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_documents(docs, read_definition(), capacity=64, keep_tokens=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id or 0].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(r.tokens) and len(r.tokens) == 4 * r.length
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert b"".join(p.tokens for p in pieces) == fast.encode(text or "") + (2).to_bytes(4, "little")
        assert [p.piece for p in pieces] == list(range(len(pieces))) and all(p.length == 64 for p in pieces[1:])
    for pieces in by_sequence.values():
        end = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == end
            end += p.length
        assert end <= 64
    assert len(by_sequence) == best_fit_decreasing([r.length for r in rows], 64)
    assert pack_documents(docs.limit(0), read_definition()).count() == 0


def test_long_sequences(spark):
    docs = spark.createDataFrame([(i, "to be or not to be " * 100 * i) for i in range(1, 40)], "doc_id long, text string")
    rows = pack_documents(docs, read_definition(), capacity=16_384).collect()
    used = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 16_384 and sum(used.values()) > 0.9 * 16_384 * (len(used) - 1)
