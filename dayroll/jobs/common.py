"""Helpers the jobs share: reading inputs and choosing where to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayroll.plans.layout import Layout
from dayroll.session import run_root
from dayroll.sources.tables import read_table


def feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "boxoffice_feed")


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table(spark, sf_dir, name)


def fresh_layout(spark: SparkSession, name: str) -> Layout:
    """A new, empty table root for one run, inside the shared checkpoint folder."""
    return Layout(run_root(spark, name))
