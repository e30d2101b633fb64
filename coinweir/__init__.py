"""Load, validate and analyse digital-asset market feeds with Apache Spark."""

__version__ = "0.1.0"
