"""The toxicity network against a plain convolution, and its thresholds. All texts are made up."""

import numpy as np

from claimflow.llm.toxicity import FUNCTION_WORDS, WIDTHS, Network, best_threshold, language_thresholds, score_toxicity, train_toxicity, unseen_logits, word_codes


def test_table_lookup_equals_a_plain_convolution():
    rng = np.random.default_rng(5)
    codes = word_codes(rng.integers(0, 2**63, 400, dtype=np.uint64))
    vectors = rng.normal(size=(2 << 17, 3))
    kernels = {w: rng.normal(size=(w, 3, 4)) for w in WIDTHS}
    bias, weights = {w: rng.normal(size=4) for w in WIDTHS}, rng.normal(size=4 * len(WIDTHS))
    network = Network({w: [vectors @ k for k in kernels[w]] for w in WIDTHS}, bias, weights, 0.25)
    sizes = [0, 1, 2, 3, 194, 0, 200, 0]
    rows, expected = np.cumsum([0, *sizes]), []
    for start, end in zip(rows[:-1], rows[1:], strict=True):
        words, pooled = vectors[codes[start:end]].sum(axis=1), []
        for w in WIDTHS:  # beyond the text's ends, words are zero vectors
            outputs = [np.einsum("js,jsf->f", words[at : at + w], kernels[w]) + bias[w] for at in range(len(words) - w + 1)]
            pooled.append(np.max([*outputs, np.maximum(bias[w], 0)], axis=0))
        expected.append(np.concatenate(pooled) @ weights + 0.25)
    assert np.allclose(network.logits(codes, rows), expected)


def test_each_language_has_its_own_threshold():
    rng = np.random.default_rng(2)
    groups = np.repeat(np.arange(len(FUNCTION_WORDS)), 200)
    labels = (np.arange(len(groups)) % 20 == 0).astype(float)
    logits = 4 * labels + groups + rng.uniform(-0.5, 0.5, len(groups))  # toxic texts of group g lie about 4 + g, others about g
    found = language_thresholds(logits, labels, groups, lean=0)
    assert np.allclose(found[:-1], 2 + np.arange(len(FUNCTION_WORDS)), atol=0.6)
    leaning = language_thresholds(logits, labels, groups, lean=10)
    assert (abs(leaning - leaning[-1]) <= abs(found - found[-1])).all() and len(set(leaning)) == len(leaning)
    assert len(set(language_thresholds(logits, np.where(groups == 1, labels, 0), groups, lean=10))) <= 2


def test_every_text_is_scored_by_a_network_that_did_not_see_it():
    rng = np.random.default_rng(3)
    codes = word_codes(rng.integers(0, 2**63, 60, dtype=np.uint64))
    labels = (np.arange(120) % 3 == 0).astype(float)
    texts = [codes[np.append(rng.integers(0, 50, 8), 50 + int(label))] for label in labels]
    logits = unseen_logits(texts, labels, 4)
    assert logits[labels == 1].min() > logits[labels == 0].max()
    assert unseen_logits([], np.zeros(0), 4).size == 0


def test_every_labelled_text_is_learned_from(spark):
    """Each of 60 made-up insults stands in few texts, so no share of the texts knows them all."""
    rng = np.random.default_rng(4)
    rows = []
    for k in range(1500):
        toxic = k % 3 == 0
        words = [f"plain{x}" for x in rng.integers(0, 40, 12)] + [f"insult{k // 3 % 60}"] * toxic
        rows.append((k, " ".join(rng.permutation(words)), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(table, train_toxicity(table, table, share=150)).join(table, "doc_id")
    assert scored.where("predicted != toxic").count() <= 15
    assert scored.where("held_out and toxic = 1 and predicted = 1").count() >= 0.9 * scored.where("held_out and toxic = 1").count()


def test_counted_logits_give_the_same_threshold():
    logits, labels = np.array([3.0, 3, 2, 2, 1, 0]), np.array([1.0, 1, 1, 1, 0, 0])
    assert best_threshold(np.array([3.0, 2, 1, 0]), np.array([2.0, 2, 0, 0]), np.array([2, 2, 1, 1])) == best_threshold(logits, labels) == 1.5
