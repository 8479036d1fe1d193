"""Personal data: the strict patterns against plain ones, and the tagger on sentences it has not seen.

All addresses and numbers are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest

from tablewise.llm.private_data import KINDS, find_private_data, fit_tagger, strict_spans
from tablewise.llm.private_examples import SCHEMA, labelled_examples
from tablewise.llm.random_field import fit_random_field

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(labelled_examples(spark))


def _right(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        return all(int(part) <= 255 for part in text.split("."))
    if kind == 2:
        return 14 <= len(digits) <= 19 and sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def test_strict_spans_equal_plain_patterns():
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choices("0123456789.@+- ()ab_é", weights=[2] * 10 + [6, 3, 1, 3, 3, 1, 1, 3, 3, 1, 1], k=draw.randrange(5, 60)))
        want = sorted((m.start(), kind, m.end()) for kind, p in enumerate(PLAIN) for m in re.finditer(p, text) if _right(kind, m[0]))
        assert strict_spans(text) == want, text


@pytest.mark.parametrize("text", ["1" * 1_000_000, "a" * 1_000_000 + "@", "1." * 500_000, "+1" + " " * 1_000_000, "a@b.c " * 100_000])
def test_long_texts_take_linear_time(text):
    assert len(strict_spans(text)) in (0, 100_000, 125_000)


def test_field_decodes_and_sums_like_all_labellings():
    draw = random.Random(2)
    chains = [[["any", draw.choice("abc")] for _ in range(draw.randrange(1, 5))] for _ in range(60)]
    labels = [[("abc".index(word[1]) + i) % 3 for i, word in enumerate(chain)] for chain in chains]
    allowed = np.ones((3, 3), bool)
    allowed[2, 1] = False
    labels = [[0 if i and own[i - 1] == 2 and label == 1 else label for i, label in enumerate(own)] for own in labels]
    field = fit_random_field(chains, labels, allowed, rounds=50)

    def score(chain, own):
        path = [0, *own, 0]
        return sum(field.steps[a, b] for a, b in zip(path, path[1:])) + sum(field.weights[field.features[f], label] for word, label in zip(chain, own) for f in word)

    for chain, found in zip(chains, field.decode(chains)):
        best = max(score(chain, own) for own in itertools.product(range(3), repeat=len(chain)))
        assert np.isclose(score(chain, found), best)


def test_tagger_on_new_sentences(spark, tagger):
    test = labelled_examples(spark, rows=400, seed=99)
    rows = find_private_data(test.withColumnRenamed("spans", "labelled"), tagger).collect()
    want = {(r.text, s.kind, s.start, s.end) for r in rows for s in r.labelled}
    found = {(r.text, s.kind, s.start, s.end) for r in rows for s in r.spans if not s.strict}
    missed = [w for w in want if not any(s.start < w[3] and w[2] < s.end for r in rows if r.text == w[0] for s in r.spans)]
    assert len(missed) <= 0.02 * len(want) and len(found - want) <= 0.05 * len(want)


def test_spans_of_odd_rows(spark, tagger):
    text = "café é 4465758382889437 4465758382889437, a.b@c.example or +1 (743) 555-3824."
    rows = [(1, text, "old"), (2, None, None), (3, "", ""), (None, "no digits here", ""), (1, text, "old"), (4, "x" * 500_000 + " 10.1.2.3", "")]
    got = find_private_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), tagger).collect()
    spans = {(r.doc_id, len(r.text or "")): [(s.kind, r.text[s.start : s.end], s.strict) for s in r.spans] for r in got}
    card = ("card", "4465758382889437", False)  # two numbers in a row are none to the strict pattern
    assert len(got) == 6 and spans[1, len(text)] == [card, card, ("email", "a.b@c.example", True), ("phone", "+1 (743) 555-3824", True)]
    assert spans[2, 0] == spans[3, 0] == spans[None, 14] == [] and spans[4, 500_009] == [("ip", "10.1.2.3", True)]


def test_no_examples_find_nothing_more(spark):
    tagger = fit_tagger(spark.createDataFrame([], SCHEMA))
    docs = spark.createDataFrame([("call 743-555-3824 or +1 743-555-3824",)], "text string")
    assert [s.kind for s in find_private_data(docs, tagger).first().spans] == ["phone"] and KINDS[3] == "phone"
    assert find_private_data(docs.limit(0), tagger).count() == 0
