"""Topic model and classifier invariants on small planted data."""

import tempfile

from pyspark.sql import functions as F

from claimflow.operators import classify as clf

# Three planted topics with disjoint vocabularies, made up for the test.
PLANTED = [
    ["river bank", "water board", "flood warning", "bridge closed"],
    ["rocket launch", "moon landing", "space agency", "star chart"],
    ["vaccine trial", "health office", "virus test", "hospital ward"],
]


def planted_rows(spark, n=90):
    rows = []
    for i in range(n):
        words = PLANTED[i % 3]
        rows.append((i % 3, [words[(i + j) % 4] for j in range(6)]))
    rows.append((9, []))  # a document with no counted bigram
    return spark.createDataFrame(rows, "topic int, bigrams array<string>")


def test_classifier_beats_majority_when_separable(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(float(i % 2), Vectors.sparse(4, [i % 2, 2 + (i % 3 == 0)], [1.0, 1.0])) for i in range(60)]
    train = spark.createDataFrame(rows, ["label", "features"])
    model = clf.fit_classifier(train)
    scored = clf.score(model, train)
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc == 1.0
    assert clf.majority_label(train).first()["majority"] == 1.0
    probs = [r["probability"] for r in scored.collect()]
    assert all(0 <= p <= 1 for p in probs)


def test_saved_classifier_predicts_the_same(spark):
    from pyspark.ml.feature import CountVectorizer

    rows = spark.createDataFrame([(float(k % 2), ["good", "news"] if k % 2 else ["bad", "news"]) for k in range(20)], "label double, bigrams array<string>")
    vectorizer = CountVectorizer(inputCol="bigrams", outputCol="features").fit(rows)
    model = clf.fit_classifier(vectorizer.transform(rows))
    path = tempfile.mkdtemp(prefix="classifier-") + "/saved"
    clf.save_classifier(model, vectorizer, path)
    again, words = clf.load_classifier(path)
    expected, got = (clf.score(m, v.transform(rows)).select("probability").collect() for m, v in ((model, vectorizer), (again, words)))
    assert got == expected


def test_training_rows_lie_in_few_even_partitions(spark):
    slots = spark.sparkContext.defaultParallelism
    rows = spark.range(1000, numPartitions=200)
    few = clf.in_few_partitions(rows, 1000)
    assert few.rdd.getNumPartitions() == 1 and few.distinct().count() == 1000
    sizes = clf.in_few_partitions(rows, 10**9).rdd.glom().map(len).collect()
    assert len(sizes) == slots and sum(sizes) == 1000 and min(sizes) > 0
    assert clf.in_few_partitions(rows, 10**9, fits=slots).rdd.getNumPartitions() == 1
