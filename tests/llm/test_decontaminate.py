import random

from hypothesis import given
from hypothesis import strategies as st

from tidyledger.llm.decontaminate import edit_search, find_leaks, with_leaks


def plain_search(pattern, text):
    """The edit-distance table, column by column, whose first row is free."""
    column = list(range(len(pattern) + 1))
    best = column[-1]
    for c in text:
        diagonal, column[0] = column[0], 0
        for i, p in enumerate(pattern, 1):
            diagonal, column[i] = column[i], min(diagonal + (p != c), column[i] + 1, column[i - 1] + 1)
        best = min(best, column[-1])
    return best


@given(st.text("ab", min_size=1, max_size=12), st.text("ab", max_size=30))
def test_edit_search_matches_the_table(pattern, text):
    assert edit_search(pattern, text)[0] == plain_search(pattern, text)


def made_up_tables(spark):
    rng = random.Random(3)

    def word():  # made up
        return "".join(rng.choice("etaoinsr") for _ in range(rng.randrange(2, 8)))

    items = [(i, " ".join(word() for _ in range(30))) for i in range(12)]
    filler = " ".join(word() for _ in range(80))
    near = items[3][1][:50] + "x" + items[3][1][52:100] + items[3][1][101:]
    far = items[4][1][:len(items[4][1]) // 2]
    docs = [(1, filler), (2, f"{filler} {items[0][1]} {filler}"), (3, items[1][1].upper().replace(" ", "\n ")),
            (4, f"{filler}{near}"), (5, f"{far} {filler}"), (6, None), (7, ""), (None, items[2][1]), (2, items[0][1])]
    odd = [(90, None), (91, ""), (92, "short"), (0, items[0][1])]
    return (spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string"),
            spark.createDataFrame([(*i, "x") for i in items + odd], "item_id long, text string, doc_id string"))


def test_finds_exact_and_edited_items_only(spark):
    docs, benchmark = made_up_tables(spark)
    found = sorted((r.doc_id or 0, r.item_id, r.distance) for r in find_leaks(docs, benchmark).collect())
    assert found == [(0, 2, 0), (2, 0, 0), (2, 0, 0), (3, 1, 0), (4, 3, 3)]
    blocks = with_leaks(docs, benchmark, block_chars=300)
    assert sum(len(r.leaks) for r in blocks.collect()) == len(found)


def test_empty_tables(spark):
    docs, benchmark = made_up_tables(spark)
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "so What is  17 * 24? you ask"), (2, "what is 17 * 23?"), (3, "Paris"), (4, "comparison"),
                                  (5, "in paris."), (6, "parisian or paris"), (7, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is 17 * 24?"), (2, "paris"), (3, " ")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(1, 1), (3, 2), (5, 2), (6, 2)]
