import re

from hypothesis import given
from hypothesis import strategies as st

from tidyledger.llm import pii

# all personal data below is made up for the tests


@given(st.lists(st.sampled_from(["a.b", "@", "x-1", ".", "_", " ", "1.22.255.4", "300", "+1 (217) 555-0143", "-",
                                 "4111 1111 1111 1111", "é", "0"]), max_size=12).map("".join))
def test_patterns_match_as_written(text):
    expected = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    expected += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if max(map(int, m[0].split("."))) <= 255]
    expected += [(*m.span(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 14 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d)]
    expected += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                 if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    assert sorted(pii.pattern_spans(text)) == sorted(expected)


def test_long_runs_and_long_lists():
    n = 300_000  # a search that starts anew at each character would take hours
    assert pii.pattern_spans("1" * n + " " + "a" * n + "@ " + "a@" * n) == []
    phones = "call +1 (217) 555-0143 or 217-555-0143, "
    found = pii.pattern_spans(phones * 5000)
    assert len(found) == 5000
    assert len(pii.learned_spans(phones * 5000, found, pii.train_finder())) == 5000


def test_neighbouring_numbers_are_each_found():
    models = pii.train_finder()
    for numbers in (["+1 (217) 555-0143", "190.0.2.204"], ["4111 1111 1111 1111", "5500 0000 0000 0004"],
                    ["4111111111111111", "5500000000000004", "4111111111111111"], ["217-555-0143", "217-555-0144"]):
        text = f"lorem {' '.join(numbers)} ipsum"
        known = pii.pattern_spans(text)
        assert [text[a:b] for a, b, _ in sorted(known + pii.learned_spans(text, known, models))] == numbers


def test_contacts_do_not_depend_on_the_other_text():
    models, text = pii.train_finder(), "write to jane.roe at\nexample dot org"
    for more in ("", " or stay at home"):
        assert pii.learned_spans(text + more, [], models) == [(9, len(text), "contact")]


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(digits[::-1])]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_redaction_of_odd_texts(spark):
    texts = {"mail a.b@c.example.org now": "mail [EMAIL] now", "é 10.0.0.1, +1 (217) 555-0143.": "é [IP], [PHONE].",
             "card 4111-1111-1111-1111": "card [CARD]", "call me: (217) 555-0143 today": "call me: [NUMBER] today",
             "order 4111111111111112 on 2024-01-31": None, "": None, None: None, "version 1.2.3, page 300": None,
             "they met at noon. Everybody left": None, "laughingly at somebodyelse. Nevertheless it": None,
             "write to jane.roe (at) example (dot) org": "write to [CONTACT]"}
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, kind string")
    found = pii.redacted(docs)
    assert found.columns == docs.columns
    assert [r.text for r in found.collect()] == [after or before for before, after in texts.items()]
    assert pii.redacted(docs.limit(0)).count() == 0


def test_models_are_calibrated():
    assert all(0.5 <= m.threshold < 1 for m in pii.train_finder().values())
