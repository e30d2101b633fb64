"""Discover themes in article text that the feed's predefined topics don't cover.

Articles are clustered by cosine distance between their TF-IDF vectors. Feature hashing removes the need
for a vocabulary, so every word is included regardless of its frequency.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweir.analytics.entities import get_dated_articles
from coinweir.functions.numbers import finite
from coinweir.functions.text import distinct_words
from coinweir.functions.times import utc_month
from coinweir.models.layout import repartition_deterministically
from coinweir.workspace import checkpoint

THEME_COUNT = 20
TERMS_PER_THEME = 8
DIMENSIONS = 2**15

# Assigned to articles with a zero TF-IDF vector: no words, or only words that appear in every article.
NO_THEME = -1

_ARTICLES_PER_PARTITION = 25_000


def assign_themes(
    articles: DataFrame, theme_count: int = THEME_COUNT, num_features: int = DIMENSIONS
) -> DataFrame:
    """Add a ``theme`` to materialized articles (one row per ``url``) by clustering on their distinct ``words``."""
    default_theme = F.lit(NO_THEME)
    article_count = articles.count()
    if not article_count:
        return articles.withColumn("theme", default_theme)
    stages = [
        HashingTF(numFeatures=num_features, inputCol="words", outputCol="present"),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    repartitioned = repartition_deterministically(
        articles, "url", article_count, _ARTICLES_PER_PARTITION
    )
    vectors = checkpoint(
        Pipeline(stages=stages)
        .fit(articles)
        .transform(repartitioned)
        .drop("present", "weighted")
    )
    is_nonzero = F.zeroifnull(F.array_max(F.unwrap_udt("features")["values"])) > 0
    clustered = vectors.filter(~is_nonzero).withColumn("theme", default_theme)
    if not (nonzero_vectors := vectors.filter(is_nonzero)).isEmpty():
        kmeans = KMeans(
            k=theme_count, seed=1, distanceMeasure="cosine", predictionCol="theme"
        )
        clustered = clustered.unionByName(
            kmeans.fit(nonzero_vectors).transform(nonzero_vectors)
        )
    return clustered.drop("features")


def get_theme_top_terms(clustered: DataFrame) -> DataFrame:
    """Return each ``theme`` with its ``top_terms``: the words with the highest TF-IDF weight in its articles."""
    term_stats = (
        clustered.select(
            "theme",
            F.pow(F.array_size("words"), -0.5).alias("share"),
            F.explode("words").alias("word"),
        )
        .groupBy("word", "theme")
        .agg(F.count("*").alias("articles"), F.sum("share").alias("share"))
    )
    idf = F.log(
        (clustered.count() + 1) / F.sum("articles").over(Window.partitionBy("word"))
    )
    # Round to six decimals so that floating-point summation order can't affect tie-breaking.
    weighted = term_stats.withColumn("weight", F.round(F.col("share") * idf, 6)).filter(
        F.col("theme") != NO_THEME
    )
    rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("weight"), "word")
    )
    top_terms = weighted.withColumn("place", rank).filter(
        F.col("place") <= TERMS_PER_THEME
    )
    sorted_terms = F.array_sort(F.collect_list(F.struct("place", "word")))["word"]
    return top_terms.groupBy("theme").agg(
        F.array_join(sorted_terms, ", ").alias("top_terms")
    )


def monthly_themes(
    news: DataFrame, theme_count: int = THEME_COUNT, num_features: int = DIMENSIONS
) -> DataFrame:
    """Return the article count, share of the month's articles and mean sentiment per month and theme."""
    articles = get_dated_articles(
        news, "title", "summary", "overall_sentiment_score"
    ).select(
        "url",
        utc_month(F.col("time_published")).alias("month"),
        finite(F.col("overall_sentiment_score")).alias("score"),
        distinct_words("title", "summary").alias("words"),
    )
    clustered = assign_themes(checkpoint(articles), theme_count, num_features)
    share = F.col("article_count") / F.sum("article_count").over(
        Window.partitionBy("month")
    )
    return (
        clustered.groupBy("month", "theme")
        .agg(F.count("*").alias("article_count"), F.avg("score").alias("avg_sentiment"))
        .join(F.broadcast(get_theme_top_terms(clustered)), "theme", "left")
        .fillna("", "top_terms")
        .select(
            "month",
            "theme",
            "top_terms",
            "article_count",
            "avg_sentiment",
            share.alias("share"),
        )
    )
