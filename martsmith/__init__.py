"""Stage raw feeds and load, check and analyse a consumer data mart on Spark."""

__version__ = "0.1.0"
