import hashlib
import random

import pytest

from tidyledger.llm.chat_tree import conversation_trees, escape, read_back, unescape
from tidyledger.llm.packing import read_definition

COLUMNS = "conv_id long, turn long, role string, text string, tokens string"


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|im_end|>", r"<\|im_end|> <\\|x", "<<SYS>> [\\INST]", "<s", ""])
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def expected(rows):
    """Each conversation's digests from its rows alone."""
    out = {}
    for conv in {r[0] for r in rows}:
        said = [(r[2] or "", r[3] or "") for r in sorted(
            (r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))]
        loss = "".join(t for r, t in said if r == "assistant")
        out[conv] = (len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(), len(loss),
                     hashlib.sha256(loss.encode()).hexdigest())
    return out


def test_conversations_read_back_as_they_were(spark):
    # made-up turns; the last rows are deliberately odd
    rng = random.Random(1)
    rows = [(c, t, ("user", "assistant")[t % 2], f"turn {t} {rng.randrange(2) if t else c % 3}\n  é  <|im_end|>", "x")
            for c in range(60) for t in range(rng.randrange(1, 6))]
    rows += [(100, 0, None, None, "x"), (100, 0, None, None, "x"), (101, None, "a\nb<|", "", "x"), (None, 1, "user", "?", "x")]
    definition = read_definition()
    trees = conversation_trees(spark.createDataFrame(rows, COLUMNS), definition)
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in read_back(trees, definition).collect()}
    assert found == expected(rows)
    small = conversation_trees(spark.createDataFrame(rows, COLUMNS), definition, max_tokens=30)
    assert read_back(small, definition).count() == len(found)


def test_shared_turns_are_stored_once_with_their_own_positions(spark):
    # made-up conversations: 1 and 2 share two turns, 3 is a beginning of both
    rows = [(c, t, "user", text, "") for c, texts in ((1, "abc"), (2, "abd"), (3, "ab")) for t, text in enumerate(texts)]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    tree, = conversation_trees(spark.createDataFrame(rows, COLUMNS), read_definition()).collect()
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len(tree.turns) == 4
    turns = {c.conv_id: c.turns for c in tree.conversations}
    assert turns[1][:2] == turns[2][:2] == turns[3]
    for path in turns.values():
        position = 0
        for depth, number in enumerate(path):
            turn = tree.turns[number]
            assert tree.positions[turn.start:turn.end] == list(range(position, position + turn.end - turn.start))
            position += turn.end - turn.start
            seen = {i for a in turn.ancestors for i in range(a.start, a.end)}
            assert seen == {i for n in path[:depth] for i in range(tree.turns[n].start, tree.turns[n].end)}


def test_no_conversations(spark):
    definition = read_definition()
    assert read_back(conversation_trees(spark.createDataFrame([], COLUMNS), definition), definition).collect() == []
