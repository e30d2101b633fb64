"""Predict sentiment labels from text for articles that arrive without a valid label.

The model is naive Bayes over the distinct words in the title and summary. Training computes one count per
word and label, and the model is saved as a human-readable Parquet table with one row per word and one weight
per label. Weights are fixed-point integers (scaled by 1e6), so their sums don't depend on summation order.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinweir.analytics.entities import get_dated_articles
from coinweir.folders import holds, read_folder
from coinweir.functions.labels import SENTIMENT_LABELS
from coinweir.functions.text import distinct_words
from coinweir.functions.times import as_utc
from coinweir.operators.joins import lookup_join
from coinweir.workspace import checkpoint

FALLBACK_LABEL = "Neutral"

# Feature selection: keep a word if its label distribution is significant in a chi-squared test at the 0.1%
# level (four degrees of freedom). Most words carry no sentiment signal and would only add noise.
_CHI_SQUARED_THRESHOLD = 18.47

# Additive smoothing: the pseudo-count for each word, split across labels by their share of all word counts.
_SMOOTHING = 5.0

# Sentinel token appended to every article. It can't occur in real text, and its weights encode the class priors.
_ALL_ARTICLES_TOKEN = ""

_LABEL_COLUMNS = {label: label.lower().replace("-", "_") for label in SENTIMENT_LABELS}
_MODEL_SCHEMA = "word string, " + ", ".join(
    f"{column} bigint" for column in _LABEL_COLUMNS.values()
)


def _explode_words() -> Column:
    return F.explode(
        F.array_append(distinct_words("title", "summary"), _ALL_ARTICLES_TOKEN)
    ).alias("word")


def train(train_df: DataFrame, model_folder: str) -> None:
    """Train on rows with ``title``, ``summary`` and a valid ``label``, and save the model to a new folder."""
    word_counts = checkpoint(
        train_df.select("label", _explode_words())
        .groupBy("word")
        .agg(
            *(
                F.count_if(F.col("label") == label).alias(column)
                for label, column in _LABEL_COLUMNS.items()
            )
        )
    )
    totals = (
        word_counts.agg(
            *(F.sum(column).alias(column) for column in _LABEL_COLUMNS.values())
        )
        .first()
        .asDict()
    )
    shares = {
        column: total / sum(totals.values())
        for column, total in totals.items()
        if total
    }

    is_prior = F.col("word") == _ALL_ARTICLES_TOKEN
    doc_freq = sum((F.col(column) for column in shares), F.lit(0))
    deviations = (
        F.pow(F.col(column) - doc_freq * share, 2) / (doc_freq * share)
        for column, share in shares.items()
    )
    chi_squared = sum(deviations, F.lit(0))

    def compute_weight(column: str) -> Column:
        if column not in shares:
            return F.lit(None).cast("bigint")
        log_likelihood = F.log(F.col(column) + _SMOOTHING * shares[column]) - math.log(
            shares[column]
        )
        return F.round(
            F.when(is_prior, F.log(column)).otherwise(log_likelihood) * 1e6
        ).cast("bigint")

    selected_words = word_counts.filter(
        is_prior | (chi_squared >= _CHI_SQUARED_THRESHOLD)
    )
    model = selected_words.withColumns(
        {column: compute_weight(column) for column in totals}
    )
    model.write.parquet(model_folder)


def predict(articles: DataFrame, model_folder: str) -> DataFrame:
    """Replace ``title`` and ``summary`` with the saved model's ``predicted_label``.

    The remaining columns must uniquely identify the article. A model trained on empty data predicts neutral.
    """
    model = read_folder(articles.sparkSession, model_folder, _MODEL_SCHEMA)
    key_columns = [
        name for name in articles.columns if name not in ("title", "summary")
    ]
    label_scores = (
        F.struct(
            F.sum(column).alias("evidence"),
            F.lit(label == FALLBACK_LABEL).alias("wins_ties"),
            F.lit(label).alias("label"),
        )
        for label, column in _LABEL_COLUMNS.items()
    )
    weighted = lookup_join(
        articles.select(*key_columns, _explode_words()), model, ["word"], "left"
    )
    matched = weighted.filter(
        (F.col("word") == _ALL_ARTICLES_TOKEN)
        | F.coalesce(*_LABEL_COLUMNS.values()).isNotNull()
    )
    return matched.groupBy(*key_columns).agg(
        F.greatest(*label_scores)["label"].alias("predicted_label")
    )


def train_and_label(news: DataFrame, cutoff_date: date, model_folder: str) -> DataFrame:
    """Train on validly labelled articles published before ``cutoff_date`` and predict labels for the rest.

    If ``model_folder`` already contains a model, it is reused and training is skipped.
    """
    label = F.col("overall_sentiment_label")
    articles = checkpoint(
        get_dated_articles(news, "title", "summary", "overall_sentiment_label").select(
            "url",
            "title",
            "summary",
            "time_published",
            F.when(label.isin(*SENTIMENT_LABELS), label).alias("label"),
        )
    )
    is_training = F.isnotnull("label") & (F.col("time_published") < as_utc(cutoff_date))
    if not holds(news.sparkSession, model_folder, "_SUCCESS"):
        train(articles.filter(is_training), model_folder)
    inference_df = articles.filter(~is_training).selectExpr(
        "url", "label AS given_label", "title", "summary"
    )
    return predict(inference_df, model_folder)
