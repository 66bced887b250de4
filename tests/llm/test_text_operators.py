"""Operators on training text against brute force, round trips and odd rows. All texts are made up."""

import itertools
import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimflow.llm import contamination, fluency, language, nearest, packing, quality, records, similar, threads, toxicity
from claimflow.llm.tokens import Encoder
from claimflow.llm.words import ngram_hashes, pieces, shingle_sets, split_words

SCHEMA = "doc_id long, text string, score string, digest int"  # the last two clash with names used inside
ODD = [(None, "no id here"), (90, None), (91, ""), (92, " \n\t"), (93, "one"), (94, "é É ß 漢字 🙂"), (95, "..."), (95, "..."), (96, "word " * 30_000)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_and_shingles():
    column = pa.array(["A b\tc", None, "", "a B c", "x"])
    words = split_words(column)
    assert np.diff(words.rows).tolist() == [3, 0, 0, 3, 1]
    assert words.hashes()[:3].tolist() == words.hashes()[3:6].tolist()
    assert [len(x) for x in shingle_sets(column, 2)] == [2, 0, 0, 2, 1]
    assert len(ngram_hashes(words.hashes(), 9)) == 0
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    assert [b.num_rows for b in pieces([batch], most=5)] == [3, 2]


def test_token_ids_equal_the_tokenizers(tokenizer):
    texts = ["Ab<|endoftext|>c d", "H̱ é É", "ΑΣ Σ. ΣΑ", "don't 'll., 12.3", "", None, "a\x1cb\r\nb. x.'s ,,b,"]
    whole, encoder = Tokenizer.from_file(tokenizer), Encoder(tokenizer)
    for column in (pa.array(texts), pa.array(texts[::-1])):
        ids, at = encoder.encode(column)
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(at)] == [whole.encode(t or "", add_special_tokens=False).ids for t in column.to_pylist()]


def test_records_round_trip(spark, tokenizer):
    rows = [r for r in ODD if r[0] is not None] + [(k, f"text number {k}") for k in range(40)]
    files = records.write_records(table(spark, rows), tokenizer, end_id=1, file_bytes=300)
    got = sorted(records.read_records(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(i for i, _ in rows)
    assert [r.start for r in got] == [0, *itertools.accumulate(r.n_tokens for r in got)][:-1]
    assert all(r.ids[-1] == 1 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) for r in got)
    first = files.orderBy("start").first()
    doc_id, ids = records.read_record(first.path, 1, first.width)
    assert (doc_id, ids.tolist()) == (got[1].doc_id, got[1].ids)
    with pytest.raises(ValueError, match="damaged"):
        records.unframe(memoryview(records.frame(b"abc")[:-1] + b"?"), 0)


def test_packing_fills_sequences_and_keeps_every_token(spark, tokenizer):
    packed = packing.pack_documents(table(spark, ODD), tokenizer, size=64)
    places = packed.orderBy("sequence_id", "offset").collect()
    for _, group in itertools.groupby(places, key=lambda r: r.sequence_id):
        group = list(group)
        assert [r.offset for r in group] == [0, *itertools.accumulate(r.length for r in group)][:-1]
        assert sum(r.length for r in group) <= 64
    tokens = sum(len(r.ids) for r in packing.sequences(packed).collect())
    assert tokens == sum(r.length for r in places)
    assert len({r.sequence_id for r in places}) == -(-tokens // 64)
    assert packing.pack_documents(table(spark, []), tokenizer).count() == 0


def test_similar_documents_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"w{k}" for k in rng.integers(0, 500, 60)]
    rows = list(ODD)
    for k in range(60):  # a crowd of near copies, many of which are only alike through others
        own = list(base)
        for place in rng.integers(0, 60, k % 4):
            own[place] = f"x{rng.integers(0, 40)}"
        rows.append((k, " ".join(own)))
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for i, t in rows if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = similar.similar_documents(table(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert similar.similar_documents(table(spark, [])).count() == 0


def test_a_pair_is_found_when_only_two_groups_share_its_shingles(spark, monkeypatch):
    base = [f"w{k}" for k in range(60)]
    texts = {1: [f"x{k}" if k in (20, 23) else w for k, w in enumerate(base)], 2: base, 3: [*base[:-1], "end"]}
    sets = dict(zip(texts, shingle_sets(pa.array([" ".join(t) for t in texts.values()])), strict=True))
    # An order in which 1 and 2, which are not alike, have the same first shingles, and 3, which is like 2, has one before them.
    counts = np.full(1 << similar._SLOT_BITS, 9)
    slot = lambda shingles: (shingles >> np.uint64(64 - similar._SLOT_BITS)).astype(np.int64)
    counts[slot(np.intersect1d(np.intersect1d(sets[1], sets[2]), sets[3])[:12])] = 1
    counts[slot(np.setdiff1d(sets[3], sets[2]))] = 0
    monkeypatch.setattr(similar, "shingle_frequencies", lambda docs, words: counts)
    got = similar.similar_documents(table(spark, [(k, " ".join(t)) for k, t in texts.items()])).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 2}


def test_copied_and_edited_test_items_are_found(spark):
    item = "the quick brown fox jumps over a very lazy dog near the old river bank today".split()
    edited = [w if k % 5 else "changed" for k, w in enumerate(item)]
    rows = [*ODD, (1, "start of it " + " ".join(item) + " and more"), (2, "before " + " ".join(edited)), (3, "the quick brown fox is a phrase that many texts have")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "a b")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.contaminated_passages(table(spark, rows), items).collect()}
    assert set(got) == {(1, 7), (2, 7)}
    assert got[1, 7].score == 1 and got[1, 7].passage == " ".join(item)


def test_repeated_edited_copies_of_a_test_item_are_all_found(spark):
    item = [f"w{k}" for k in range(60)]
    edited = [w if k % 5 else "changed" for k, w in enumerate(item)]
    rows = [(0, " ".join(item))] + [(k, f"page {k} says " + " ".join(edited) + f" and ends {k}") for k in range(1, 31)]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in contamination.contaminated_passages(table(spark, rows), items).collect()} == set(range(31))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_fluency_equals_a_direct_count(spark, order):
    texts = {k: f"a b c a b {'d' * (k % 3)} a c b" for k in range(8)} | {93: "one"}
    grams = {k: [Counter(tuple(w[i : i + n]) for i in range(len(w) - n + 1)) for n in range(1, order + 1)] for k, t in texts.items() for w in [t.split()]}
    total = [sum((g[n] for g in grams.values()), Counter()) for n in range(order)]
    got = {r.doc_id: r.log_score for r in fluency.score_fluency(table(spark, [*texts.items(), (90, None)]), order, chunk_bytes=40).collect()}
    for k, text in texts.items():
        words, expected = text.split(), 0.0
        count = lambda gram, own=grams[k]: total[len(gram) - 1][gram] - own[len(gram) - 1][gram]
        for i in range(len(words)):
            factor = 1.0
            for n in range(order, 0, -1):
                gram = tuple(words[max(0, i - n + 1) : i + 1])
                if n == 1:
                    value = max(count(gram), 0.5) / max(1, sum(total[0].values()) - len(words))
                elif len(gram) == n and count(gram) > 0:
                    value = count(gram) / count(gram[:-1])
                else:
                    factor *= 0.4
                    continue
                expected += math.log(factor * value)
                break
        assert got[k] == pytest.approx(expected)
    assert got[90] == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {k: rng.integers(-3, 4, 6).tolist() for k in range(200)} | {200: None, 201: [1, None], 202: []}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = nearest.nearest_vectors(frame, frame.where("vec_id % 20 = 0"), k=4, block=50, query_block=4).collect()
    whole = {k: v for k, v in vectors.items() if k < 200}
    expected = {(q, r + 1, k, s) for q in range(0, 200, 20) for r, (s, k) in enumerate(sorted(((int(np.dot(whole[q], v)), k) for k, v in whole.items() if k != q), key=lambda x: (-x[0], x[1]))[:4])}
    assert {tuple(r) for r in got} == expected


def test_replies_find_their_conversation(spark):
    rows = [(1, "Hello there"), (2, "> hello   there\n\nHi"), (3, ">> Hello there\n> Hi\nOn Monday she wrote:\nHow are you?"), (4, "> never written\nAlone"), (5, None), (6, "> Hello there\nMe too"), (None, "lost")]
    messages = spark.createDataFrame(rows, "message_id long, text string")
    got = {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.text) for r in threads.order_replies(threads.link_replies(messages)).collect()}
    assert got == {1: (1, 0, None, "Hello there"), 2: (1, 1, 1, "Hi"), 3: (1, 2, 2, "How are you?"), 4: (4, 0, None, "Alone"), 5: (5, 0, None, ""), 6: (1, 1, 1, "Me too")}


def test_partial_attributed_and_deep_quotes_find_their_parent(spark):
    rows = [
        (1, "First part.\n\nSecond part."),
        (2, "> Second part.\nAn answer"),
        (3, "On Monday Ann wrote:\n> On Sunday Bob wrote:\n>> Second part.\n> An answer\nMore"),
        (4, "> unknown\n>> unknown too\n>>> nor this\n>>>> First\n>>>> part.\nDeep"),
    ]
    messages = spark.createDataFrame(rows, "message_id long, text string")
    assert {r.message_id: r.parent_id for r in threads.link_replies(messages).collect()} == {1: None, 2: 1, 3: 2, 4: 1}


def test_repeated_turns_stay_in_their_conversation(spark):
    rows = [(1, "Red?"), (2, "Blue?"), (3, "> Red?\nThanks"), (4, "> Blue?\nThanks"), (5, ">> Red?\n> Thanks\nBye"), (6, ">> Blue?\n> Thanks\nBye")]
    rows += [(k + 10, text) for k, text in rows]  # a copy of both, later
    messages = spark.createDataFrame(rows, "message_id long, text string")
    parents = {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4}
    assert {r.message_id: r.parent_id for r in threads.link_replies(messages).collect()} == parents | {k + 10: p and p + 10 for k, p in parents.items()}


def test_languages_by_script_and_span(spark):
    rows = [(k, t, lang) for k in range(60) for t, lang in [("the cat is on the mat and the dog", "en"), ("der hund und die katze sind nicht da", "de"), ("это был очень хороший день", "ru")]]
    train = spark.createDataFrame([(k, t, lang) for k, (_, t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    profiles = language.train_languages(train)
    found = language.label_texts(pa.array(["the dog is on the mat and the cat der hund und die katze sind da", "хороший день", "12 ...", None]), profiles, penalty=4.0)
    assert [s["lang"] for s in found[0][2]] == ["en", "de"]
    assert [x[0] for x in found[1:]] == ["ru", "und", "und"]
    assert language.identify_languages(table(spark, ODD), profiles).count() == len(ODD)


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(2)
    rows = np.array([0, 5, 5, 6, 12])
    scores = rng.normal(size=(12, 3)).astype(np.float32)
    got = language.best_path(scores, rows, 0.7)
    for a, b in itertools.pairwise(rows):
        def value(path, a=a):
            return sum(scores[a + k, x] for k, x in enumerate(path)) - 0.7 * sum(x != y for x, y in itertools.pairwise(path))
        assert value(got[a:b]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=b - a))), abs=1e-4)


def test_classifiers_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    good = quality.score_quality(docs, quality.train_quality(docs, labels)).join(labels, "doc_id").where("held_out").toPandas()
    assert (good.predicted == good.quality).mean() > 0.98
    toxic = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).join(labels, "doc_id").where("held_out").toPandas()
    assert (toxic.predicted == toxic.toxic).mean() > 0.96
    for scored in (quality.score_quality(table(spark, ODD), quality.fit_trees(np.zeros((0, 14)), np.zeros(0))), toxicity.score_toxicity(table(spark, ODD), toxicity.fit_network([], np.zeros(0)))):
        assert scored.where("score between 0 and 1").count() == len(ODD)
