"""Short test items, repeated ids, quoted first letters and lines that only look like introductions. All texts are made up."""

import os

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from claimflow.llm import contamination, language, records, threads
from claimflow.llm.words import split_words


def test_edited_and_short_items_equal_an_alignment_of_all_pairs(spark):
    random = np.random.default_rng(8)
    vocabulary = [f"v{k}" for k in range(300)]
    items = [(0, "alpha beta gamma"), (1, "ha ha ha ha ha"), (2, "two words")]
    items += [(k, " ".join(random.choice(vocabulary, random.integers(4, 40)))) for k in range(3, 20)]
    docs = []
    for k in range(160):
        words = items[k % 20][1].split()
        for _ in range(int(len(words) * (k // 20) * 0.04)):  # up to about a quarter edited
            at = random.integers(len(words))
            words[at : at + 1] = [[], ["new"], [words[at], "more"]][random.integers(3)]
        around = lambda: random.choice(vocabulary, random.integers(0, 90)).tolist()
        docs.append((k, " ".join([*around(), *words, *around()])))
    hashes = lambda rows: {i: split_words(pa.array([t])).hashes() for i, t in rows}
    texts, tests = hashes(docs), hashes(items)
    wanted = {(d, i) for d, text in texts.items() for i, item in tests.items() if len(item) > 2 and contamination.align(text, item)[0] >= len(item)}
    found = contamination.contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert got <= wanted
    exact = {(k, k % 20) for k in range(20) if k % 20 != 2}
    assert exact <= got and {(k, 0) for k in range(0, 160, 20)} & wanted <= got
    assert len(got) >= 0.9 * len(wanted)


@pytest.mark.parametrize("repeats", [10, 11, 13, 14])
def test_records_stay_in_order_when_an_id_fills_several_files(spark, repeats):
    rows = [(k, f"text {k}") for k in range(5)] + [(5, f"again {k}") for k in range(repeats)] + [(6, "last"), (7, "one")]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = records.write_records(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, end_id=1, file_bytes=60)
    ids = [r.doc_id for r in records.read_records(files).orderBy("start").collect()]
    assert ids == sorted(i for i, _ in rows)


def test_language_comes_from_letters(spark):
    lines = [("the cat is on the mat", "en"), ("der hund und die katze", "de"), ("el perro y la casa", "es")]
    train = spark.createDataFrame([(k, *lines[k % 3]) for k in range(90)], "doc_id long, text string, lang string")
    texts = ["“the” “cat”", "¿la ¡casa", "2the 3cats", "×", "÷ ×", "٣", "،", "“”", "2nd"]
    found = [x[0] for x in language.label_texts(pa.array(texts), language.train_languages(train))]
    assert found[:3] == ["en", "es", "en"]
    assert found[3:8] == ["und"] * 5
    assert found[8] in ("de", "en", "es")


def test_own_lines_that_end_in_a_colon_stay():
    text = "On the agenda for today:\n\nlunch\nOn Monday Ann wrote:\n\n> Am Montag:\n> food\nLe menu:"
    assert threads.read_message(text)[0] == "On the agenda for today:\n\nlunch\n\nLe menu:"


def test_one_row_of_each_group_goes_on(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(1, long), (2, long), (2, long), (3, long + " end"), (4, "other words entirely here today"), (4, "another text of the same id"), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5]
