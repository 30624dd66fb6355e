"""Bundled configurations for a directory of raw retail tables."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from martsmith.plans.config import Config, Feed, load_config
from martsmith.storage.scratch import new_scratch_path

CONFIG_DIR = Path(__file__).parent / "configs"


def load_retail_config(
    spark: SparkSession, data_dir: str, work_dir: str | None, *overlays: str
) -> Config:
    """Load ``retail.toml`` with the given overlays. ``work_dir`` defaults to a new shared scratch directory.

    Built-in jobs may run concurrently, so their tables are registered in the catalog only if an overlay enables it.
    """
    paths = [CONFIG_DIR / f"{name}.toml" for name in ("retail", "unnamed", *overlays)]
    return load_config(
        *paths, data_dir=data_dir, work_dir=work_dir or new_scratch_path(spark, "mart")
    )


def load_retail_feeds(data_dir: str) -> Mapping[str, Feed]:
    """Load the feed definitions from ``retail.toml``, for read-only jobs that need no output directory."""
    return load_config(CONFIG_DIR / "retail.toml", data_dir=data_dir, work_dir="").feeds
