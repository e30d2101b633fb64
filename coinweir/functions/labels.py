"""Mappings from the feeds' numeric scores to categorical labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fear and Greed Index bands in ascending order; each spans 20 points of the 0 to 100 scale.
FEAR_GREED_BANDS = ("Extreme fear", "Fear", "Neutral", "Greed", "Extreme greed")
FEAR_GREED_BAND_WIDTH = 20

# News sentiment labels in ascending order, and the absolute score thresholds for weak and strong sentiment.
SENTIMENT_LABELS = (
    "Bearish",
    "Somewhat-Bearish",
    "Neutral",
    "Somewhat-Bullish",
    "Bullish",
)
WEAK_SENTIMENT_THRESHOLD = 0.15
STRONG_SENTIMENT_THRESHOLD = 0.35


def mood_band(value: Column) -> Column:
    """Return the band for a Fear and Greed Index value from 0 to 100."""
    band_index = F.when(value >= 100, len(FEAR_GREED_BANDS) - 1).otherwise(
        F.floor(value / FEAR_GREED_BAND_WIDTH)
    )
    return F.get(F.lit(list(FEAR_GREED_BANDS)), band_index.cast("int"))


def sentiment_label(score: Column) -> Column:
    """Return the label for a sentiment score. A score exactly on a threshold gets the stronger label."""
    strength = (F.abs(score) >= WEAK_SENTIMENT_THRESHOLD).cast("int") + (
        F.abs(score) >= STRONG_SENTIMENT_THRESHOLD
    ).cast("int")
    label_index = (
        SENTIMENT_LABELS.index("Neutral") + F.signum(score).cast("int") * strength
    )
    return F.get(F.lit(list(SENTIMENT_LABELS)), label_index)
