"""Text jobs over article content: documents, lemma dictionary, vocabulary.

Per-row text work is embarrassingly parallel and runs where the rows are;
only the vocabulary statistics shuffle, after a map-side partial count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.config import storage_root
from claimflow.functions import text as tx
from claimflow.operators.articles import with_content
from claimflow.sources.tables import spread

# Dictionaries up to this many forms are inlined as a literal map; larger ones
# are applied with a join, since a literal map lookup scans its keys.
LITERAL_LEMMA_LIMIT = 5_000
# CountVectorizer's default vocabulary size.
DEFAULT_VOCAB_SIZE = 1 << 18


def content_documents(articles: DataFrame) -> DataFrame:
    """Each distinct non-empty content string, with the number of rows carrying it."""
    return with_content(articles).groupBy("content").agg(F.count(F.lit(1)).alias("n_rows"))


def one_lemma_each(forms: DataFrame) -> DataFrame:
    """The dictionary with one lemma for each form: of several the smallest."""
    return forms.where("form is not null").groupBy("form").agg(F.min("lemma").alias("lemma"))


def lemma_column(forms: DataFrame) -> tx.LemmaLookup | None:
    """An inlined form->lemma lookup for a dictionary of checked, bounded size.

    Returns None for larger dictionaries; use ``lemmatize_by_join`` then.
    """
    n = forms.count()
    if n > LITERAL_LEMMA_LIMIT:
        return None
    rows = forms.where(F.col("form").isNotNull()).select("form", "lemma").collect()
    return tx.LemmaLookup({r["form"]: r["lemma"] for r in rows}) if rows else None


def lemmatize_by_join(docs: DataFrame, key: str, tokens: str, forms: DataFrame, out: str) -> DataFrame:
    """Lemmatize ``tokens`` of each ``key`` row through an equi-join with the dictionary.

    Used for dictionaries too large to inline. ``key`` must be unique: a
    document regroups its own tokens, in their original order.
    """
    exploded = docs.select(key, F.posexplode(tokens).alias("pos", "form"))
    looked = exploded.join(forms.select("form", "lemma"), "form", "left").select(
        key, "pos", F.coalesce("lemma", "form").alias("token")
    )
    regrouped = looked.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_t"))
    return docs.join(regrouped, key, "left").withColumn(
        out, F.coalesce(F.col("_t.token"), F.array().cast("array<string>"))
    ).drop("_t")


def with_bigrams(df: DataFrame, forms: DataFrame, text_col: str = "content", out: str = "bigrams") -> DataFrame:
    """Add the lemma bigrams of ``text_col``."""
    forms = one_lemma_each(forms)
    lemmas = lemma_column(forms)
    if lemmas is not None:
        staged = df.withColumn("_lemmas", tx.lemma_tokens(F.col(text_col), lemmas))
    else:
        # Tokens are regrouped by text, so each distinct text takes part once and rows get it back.
        texts = df.select(text_col).where(F.col(text_col).isNotNull()).distinct().withColumn("_clean", tx.clean_tokens(F.col(text_col)))
        staged = df.join(lemmatize_by_join(texts, text_col, "_clean", forms, "_lemmas").drop("_clean"), text_col, "left")
    return staged.withColumn(out, tx.bigrams(F.col("_lemmas"))).drop("_lemmas")


def term_statistics(corpus: DataFrame, terms: str = "bigrams") -> DataFrame:
    """Per term: total occurrences ``count`` and rows containing it ``doc_freq``.

    Each row's terms are sorted in place and flagged at their first occurrence,
    so one explode and one partially aggregated shuffle give both numbers.
    """
    staged = corpus.select(F.array_sort(F.col(terms)).alias("_sorted"))
    sorted_terms = F.col("_sorted")
    flagged = F.transform(
        sorted_terms,
        lambda t, i: F.struct(
            t.alias("term"),
            F.when((i == 0) | (F.get(sorted_terms, i - 1) != t), 1).otherwise(0).alias("first"),
        ),
    )
    return (
        staged.select(F.explode(flagged).alias("e"))
        .groupBy(F.col("e.term").alias("term"))
        .agg(F.count(F.lit(1)).alias("count"), F.sum("e.first").cast("bigint").alias("doc_freq"))
    )


def rank_vocabulary(stats: DataFrame, size: int = DEFAULT_VOCAB_SIZE, min_df: int = 1) -> DataFrame:
    """The ``size`` most frequent terms, ranked by count desc then term (binary).

    The cut-off count comes from a histogram of counts (one row per distinct
    count value), so only about ``size`` terms reach the final ordering, and
    the 0-based rank is numbered over at most ``size`` rows.  The term
    statistics are checkpointed first, so the text behind them is processed
    once for both passes.
    """
    storage_root(stats.sparkSession)
    kept = stats.where(F.col("doc_freq") >= min_df).checkpoint()
    hist = kept.groupBy("count").agg(F.count(F.lit(1)).alias("terms")).orderBy(F.desc("count")).collect()
    cut, seen = None, 0
    for row in hist:
        seen += row["terms"]
        cut = row["count"]
        if seen >= size:
            break
    if cut is None:
        return kept.select("term", F.lit(0).alias("rank"), "count", "doc_freq").limit(0)
    top = kept.where(F.col("count") >= cut).orderBy(F.desc("count"), "term").limit(size)
    w = Window.orderBy(F.desc("count"), "term")
    return top.select(
        "term", (F.row_number().over(w) - 1).cast("int").alias("rank"), "count", "doc_freq"
    )


def corpus_rows(articles: DataFrame, forms: DataFrame) -> DataFrame:
    """Every row with non-empty content, repeats kept, with its bigrams.

    Rows are spread over all task slots first when the input scans as fewer
    partitions, since the text steps are the costly part.
    """
    return with_bigrams(spread(with_content(articles)), forms)
