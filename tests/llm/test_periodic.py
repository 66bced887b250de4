"""Runs of repeated words against a search by the definition. All texts are made up."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.llm.periodic import find_runs, repeated_stretches
from claimflow.llm.words import mix


def runs_by_definition(words):
    """``start, length, period`` of each run, by comparing all words ``period`` apart."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for at, same in enumerate(equal):
            if same and start is None:
                start = at
            elif not same and start is not None:
                stretch = words[start : at + period]
                smaller = any(stretch[d:] == stretch[:-d] for d in range(1, period))
                if len(stretch) >= max(6, 4 * period) and not smaller:
                    found.append((start, len(stretch), period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed_by_definition(words):
    repeated = {at for start, length, period in runs_by_definition(words) for at in range(start + period, start + length)}
    return " ".join(w for at, w in enumerate(words) if at not in repeated)


repeats = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=24), st.integers(1, 9)).map(lambda x: x[0] * x[1])
texts = st.lists(st.lists(repeats, max_size=5).map(lambda parts: [w for part in parts for w in part]), max_size=4)


@settings(max_examples=150, deadline=None)
@given(texts)
def test_runs_equal_the_definition(columns):
    words = np.array([w for text in columns for w in text], np.uint64)
    rows = np.concatenate(([0], np.cumsum([len(t) for t in columns]))).astype(np.int64)
    wanted = [[k, *run] for k, text in enumerate(columns) for run in runs_by_definition(text)]
    assert find_runs(mix(words + np.uint64(7)), rows).tolist() == wanted


def test_documents_with_odd_rows(spark):
    loop = "one two three four five six seven "
    rows = [
        (1, "start " + loop * 9 + "end"), (2, None), (3, ""), (4, " \n\t"), (5, "a a a a a"), (6, "a a\na  a\ta a"),
        (7, "A a A a A a A a"), (7, "A a A a A a A a"), (None, "x y z"), (8, "é ß é ß é ß é ß 漢"), (9, " ".join("abc" * 20_000)),
    ]
    docs = spark.createDataFrame([(i, t, "mine", 5) for i, t in rows], "doc_id long, text string, runs string, words int")
    found = repeated_stretches(docs.withColumnRenamed("runs", "owner"), carry=["owner"]).collect()
    assert len(found) == len(rows)
    assert {r.owner for r in found} == {"mine"}
    wanted = [(i, runs_by_definition((t or "").split()) if i != 9 else [(0, 60_000, 3)], collapsed_by_definition((t or "").split()) if i != 9 else "a b c") for i, t in rows]
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert repeated_stretches(docs.limit(0)).count() == 0
