"""Line labels against all labellings, and counts against plain Python. All texts are made up."""

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from claimflow.llm import boilerplate
from claimflow.llm.boilerplate import Chain, _chances, judge_lines, split_lines, text_counts, train_chain


def counts_by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_the_definition():
    eight = "a b c d e f g h"
    texts = [None, "", " \n\t\n", eight, f"{eight} {eight}", f"x {eight}\n{eight}\r\n{eight} y", "é #漢|字\n é\né\né \né", "same\nsame\n\nsame\x0b", "w " * 3_000]
    found = text_counts(split_lines(pa.array(texts, pa.string())))
    assert list(zip(*(found[k].tolist() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), strict=True)) == [counts_by_definition(t) for t in texts]


def test_chances_and_best_labels_equal_all_labellings():
    random = np.random.default_rng(4)
    for size, penalty in [(1, 1.0), (4, 0.7), (6, 2.0)]:
        scores = random.normal(size=size) * 2
        weight = {y: sum(s * v for s, v in zip(scores, y, strict=True)) - penalty * sum(a != b for a, b in itertools.pairwise(y)) for y in itertools.product((0, 1), repeat=size)}
        total = sum(np.exp(w) for w in weight.values())
        label, change = _chances(scores[:, None], np.ones((size, 1), bool), penalty)
        for k in range(size):
            assert np.isclose(label[k, 0], sum(np.exp(w) for y, w in weight.items() if y[k]) / total)
        for k in range(size - 1):
            assert np.isclose(change[k, 0], sum(np.exp(w) for y, w in weight.items() if y[k] != y[k + 1]) / total)
        rows = scores[:, None].astype(np.float32)
        chain = Chain(np.zeros((0, 7)), np.zeros((0, 8)), 0.0, penalty)
        chain.scores = lambda x: x[:, 0]
        assert tuple(chain.content(rows, np.array([0, size])).astype(int)) == max(weight, key=weight.get)


def test_marks_a_menu_inside_an_article_and_keeps_the_article(spark):
    random = np.random.default_rng(5)
    words = [f"w{'aeiou'[k % 5]}{k}" for k in range(400)]
    prose = lambda: "\n".join(" ".join(random.choice(words, 14)).capitalize() + "." for _ in range(8))
    menu = lambda lines=8: "\n".join(" | ".join(random.choice(words, 5)) for _ in range(lines))
    train = [(k, prose() if k % 4 else menu(), int(k % 4 > 0)) for k in range(240)]
    table = spark.createDataFrame(train, "doc_id long, text string, quality int")
    chain = train_chain(table.drop("quality"), table.drop("text"))
    article, site = prose(), menu(30)
    top, bottom = article.split("\n")[:4], article.split("\n")[4:]
    cases = [(1, "\n".join([*top, "", *menu(3).split("\n"), *bottom])), (2, site), (3, None), (4, ""), (5, "few words"), (5, "few words"), (None, article)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in cases], "doc_id long, text string, n_words int").withColumnRenamed("n_words", "kept")
    found = judge_lines(docs.withColumnRenamed("kept", "mine"), chain, carry=["mine"]).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(cases) and {r.mine for r in found} == {7}
    assert by_id[1].kept and by_id[1].boilerplate == [5, 6, 7]
    assert not by_id[2].base_failed and not by_id[2].kept
    assert by_id[None].kept and by_id[None].boilerplate == []
    assert all(by_id[k].base_failed and not by_id[k].kept for k in (3, 4, 5))
    assert judge_lines(docs.limit(0), chain).count() == 0


def test_without_labels_every_line_is_content(spark):
    docs = spark.createDataFrame([(1, "word " * 5 + "\n" + " ".join(f"x{k}" for k in range(30)))], "doc_id long, text string")
    chain = train_chain(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert judge_lines(docs, chain).first().kept
    assert boilerplate.spliced([], []) == ([], [])
