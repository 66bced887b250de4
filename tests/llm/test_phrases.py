"""Phrases against a count in plain Python. All texts are made up."""

import re
from collections import Counter, defaultdict

import numpy as np

from claimflow.llm.phrases import RANKED, count_pairs, score_phrases, top_phrases


def top_by_definition(rows, most, least, longest):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k : k + size]) for size in range(1, longest + 1) for k in range(len(words) - size + 1))
    found = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        own = []
        for p, a in frequent.items():
            score, cut = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            around = [b for q, b in frequent.items() if len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q) - len(p) + 1))]
            if not any(100 * b >= 50 * a for b in around):
                own.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(own)[:most], 1):
            found.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def test_phrases_equal_the_definition(spark):
    random = np.random.default_rng(2)
    words = ["the", "The", "of", "new", "york", "times", "é", "É", "漢字", "a-b", "x"] + [f"w{k}" for k in range(40)]
    weights = 1 / np.arange(1, len(words) + 1)
    rows = []
    for k in range(300):
        text = " ".join(random.choice(words, random.integers(0, 60), p=weights / weights.sum()))
        text = re.sub("w1([0-9])", r"New\tYork  Times, w\1. of", text)
        rows.append((["en", "fr", None, "und"][k % 4], text.replace("w2", "\n")))
    rows += [("en", None), ("en", ""), (None, " . ,"), ("xx", "word " * 30_000), ("xx", "one"), ("en", rows[0][1]), ("en", rows[0][1])]
    docs = spark.createDataFrame([(*r, "clash", 3) for r in rows], "lang string, text string, phrase string, n int")
    for longest, most in ((3, 40), (4, 2_000)):
        found = top_phrases(docs, most=most, least=4, longest=longest).collect()
        assert sorted(map(tuple, found)) == top_by_definition(rows, most, 4, longest)
    assert top_phrases(docs.limit(0)).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    random = np.random.default_rng(6)
    often = random.integers(0, 300, 200_000) * RANKED + random.integers(0, 300, 200_000)  # fills a tile
    rare = random.integers(0, RANKED, 5_000) * RANKED + random.integers(0, RANKED, 5_000)
    hashed = random.integers(0, 50, 1_000).astype(np.uint64) | np.uint64(1 << 63)
    keys = np.concatenate((often.astype(np.uint64), rare.astype(np.uint64), hashed))
    found, counts = count_pairs(keys)
    wanted, n = np.unique(keys, return_counts=True)
    order = np.argsort(found)
    assert found[order].tolist() == wanted.tolist() and counts[order].tolist() == n.tolist()


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3 * 10**14
    rows = [("en", "a", 1, 7 * big), ("en", "b", 1, 2 * big), ("en", "a b", 2, big)]
    score = score_phrases(spark.createDataFrame(rows, "lang string, phrase string, size int, n long")).first()
    assert score.score == 10**6 * big * big // (14 * big * big)
