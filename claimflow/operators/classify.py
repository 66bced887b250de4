"""The fake-news classifier: logistic regression on bigram counts."""

from __future__ import annotations

from bisect import bisect_right
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import accumulate, product
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A partition of training rows holds about this many, or more where task slots are few.
PARTITION_ROWS = 10_000
# A fit is many short Spark jobs, so cross-validation runs this many at a time.
FITS = 8


def training_rows(labels: DataFrame, table: DataFrame) -> DataFrame:
    """Labelled titles found exactly in the rating table, with their stored content.

    Every labelled row is kept, conflicting labels of one title included.
    """
    stored = table.select("title", "content")
    return labels.where(F.col("label").isNotNull()).join(stored, "title")


def logistic_regression(features_col: str = "features", reg_param: float = 0.0) -> LogisticRegression:
    """Intercept, standardized features, an L2 penalty of strength ``reg_param``, 100 iterations, tol 1e-6."""
    return LogisticRegression(
        featuresCol=features_col, labelCol="label", maxIter=100, regParam=reg_param,
        elasticNetParam=0.0, tol=1e-6, fitIntercept=True, standardization=True, threshold=0.5,
    )


def in_few_partitions(train: DataFrame, rows: int, fits: int = 1) -> DataFrame:
    """Deal about ``rows`` training rows evenly to a few partitions, enough for ``fits`` at a time to fill the task slots.

    Each iteration of a fit moves a gradient as long as the vocabulary out of every
    partition, so what a fit moves depends on their number alone.
    """
    slots = train.sparkSession.sparkContext.defaultParallelism
    return train.repartition(min(ceil(slots / fits), 1 + rows // (PARTITION_ROWS * fits)))


def fit_classifier(train: DataFrame, reg_param: float = 0.0) -> LogisticRegressionModel:
    return logistic_regression(reg_param=reg_param).fit(train)


def deal(sizes: list[tuple[int, int]], folds: int) -> list[tuple[int, int]]:
    """Deal groups of rows to folds, the largest first, each to a fold with the fewest rows.

    ``sizes`` has each group size and how many groups have it. Returns pairs of
    a fold and how many groups, in descending order of size, it gets next.
    """
    rows, out = [0] * folds, []
    for size, count in sorted(sizes, reverse=True):
        # Fill all folds to the highest level that the groups suffice for, then deal out the few that are left.
        levels = range(min(rows), max(rows) + size * count + 1)
        level = levels[bisect_right(levels, count, key=lambda x: sum(max(0, x - n) // size for n in rows)) - 1]
        given = [max(0, level - n) // size for n in rows]
        for _ in range(count - sum(given)):
            given[min(range(folds), key=lambda k: rows[k] + size * given[k])] += 1
        rows = [n + size * more for n, more in zip(rows, given, strict=True)]
        out += [(k, more) for k, more in enumerate(given) if more]
    return out


def with_folds(train: DataFrame, folds: int = 5) -> DataFrame:
    """Add ``fold``: rows of equal content share one, and the folds are about equal in size.

    Only the number of contents of each size reaches the driver.
    """
    contents = train.groupBy("content").agg(F.count(F.lit(1)).alias("n"))
    sizes = [(r["n"], r["contents"]) for r in contents.groupBy("n").agg(F.count(F.lit(1)).alias("contents")).collect()]
    dealt = deal(sizes, folds)
    ends = list(accumulate(count for _, count in dealt))
    numbered = contents.orderBy(F.desc("n"), "content").select("content").rdd.zipWithIndex()
    fold = numbered.map(lambda x: (x[0]["content"], dealt[bisect_right(ends, x[1])][0]))
    return train.join(train.sparkSession.createDataFrame(fold, "content string, fold int"), "content")


def cross_validate(train: DataFrame, strengths: tuple[float, ...], folds: int = 5, parallel: int = FITS) -> DataFrame:
    """Per penalty strength: rows predicted by a model of the other folds, and the share that is right.

    ``parallel`` models are fit at a time.
    """

    def predicted(strength: float, k: int) -> DataFrame:
        model = fit_classifier(train.where(F.col("fold") != k), strength)
        right = (F.col("prediction") == F.col("label")).cast("double").alias("right")
        return score(model, train.where(F.col("fold") == k)).select(F.lit(strength).alias("reg_param"), right)

    with ThreadPoolExecutor(parallel) as pool:
        parts = pool.map(predicted, *zip(*product(strengths, range(folds)), strict=True))
        every = reduce(DataFrame.union, parts)
    return every.groupBy("reg_param").agg(F.count(F.lit(1)).alias("n_test"), F.avg("right").alias("accuracy"))


def save_classifier(model: LogisticRegressionModel, vectorizer: CountVectorizerModel, path: str) -> None:
    """Save the model with the vocabulary that its coefficients belong to."""
    model.write().save(f"{path}/model")
    vectorizer.write().save(f"{path}/vectorizer")


def load_classifier(path: str) -> tuple[LogisticRegressionModel, CountVectorizerModel]:
    """A saved model and its vectorizer; they give the same predictions as when saved."""
    return LogisticRegressionModel.load(f"{path}/model"), CountVectorizerModel.load(f"{path}/vectorizer")


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add the probability of label 1.0 and the 0/1 prediction."""
    out = model.transform(df)
    return out.withColumn("probability", vector_to_array(F.col("probability"))[1]).drop("rawPrediction")


def majority_label(train: DataFrame) -> DataFrame:
    """The most frequent training label, 1.0 on a tie, as a one-row frame."""
    return train.agg(
        F.when(
            F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0))
            >= F.sum(F.when(F.col("label") == 0.0, 1).otherwise(0)),
            F.lit(1.0),
        ).otherwise(F.lit(0.0)).alias("majority")
    )
