"""Backtracking BPE against the tokenizers library."""

from __future__ import annotations

from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidyledger.llm.backtracking_bpe import BacktrackingBpe, OffsetTable, with_decoded, with_token_ids
from tidyledger.llm.packing import read_definition


@pytest.fixture(scope="module")
def definition() -> str:
    return read_definition()


@pytest.fixture(scope="module")
def coders(definition) -> tuple[BacktrackingBpe, OffsetTable, Tokenizer]:
    return BacktrackingBpe(definition), OffsetTable(definition), Tokenizer.from_str(definition)


pieces = st.sampled_from(["a", "b", "e", "the", " ", "  ", "\n", "\t", "12", "''", "'s", "é", "日本", "ộ", "<|endoftext|>", "<|end", "🙂",
                          "ing", "==", "\x1c", "\x85", "\xa0"])
texts = st.one_of(st.text(), st.lists(pieces).map("".join), st.text("abcdefghijklmnopqrstuvwxyz", min_size=20))


@settings(max_examples=1500, deadline=None)
@given(texts)
def test_same_ids_and_exact_round_trip(coders, text):
    ours, table, theirs = coders
    ids = ours.encode(text)
    assert array("I", ids).tolist() == theirs.encode(text, add_special_tokens=False).ids
    assert table.decode(ids) == text


@pytest.mark.parametrize("text", ["ab" * 150_000, "=-" * 100_000, "ộ" * 100_000, "to be " * 60_000, " " * 100_000])
def test_very_long_texts(coders, text):
    ours, table, theirs = coders
    ids = ours.encode(text)
    assert array("I", ids).tolist() == theirs.encode(text, add_special_tokens=False).ids
    assert table.decode(ids) == text


def test_rows(spark, definition):
    rows = [(1, "one two", 0), (1, "one two", 0), (2, None, 0), (3, "", 0), (None, "<|endoftext|>", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    found = with_decoded(with_token_ids(df, definition), definition).collect()
    assert [(r.doc_id, r.decoded, len(r.token_ids) // 4, r.tokens) for r in found] == [
        (1, "one two", 2, 0), (1, "one two", 2, 0), (2, "", 0, 0), (3, "", 0, 0), (None, "<|endoftext|>", 1, 0)]
    assert with_decoded(with_token_ids(df.limit(0), definition), definition).collect() == []
