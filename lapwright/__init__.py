"""Motor-race data on Spark: from raw feed responses to a star schema, analyses and win models."""

__version__ = "0.1.0"
