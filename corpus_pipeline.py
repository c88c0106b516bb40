"""From raw documents to token records, in five stages.

Each stage takes the documents that the one before kept, and its result is
written before the next one reads it::

    python -c "import corpus_pipeline as p; p.run(spark, '/data/corpus')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayroll.llm import decontamination, mixing, quality_scorer, similar_texts, token_records
from dayroll.llm.storage import stored, table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects."""
    return quality_scorer.keep_good(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return similar_texts.drop_similar(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark items out of the texts."""
    return decontamination.remove_contamination(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to give each source its share of words."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token records, and list what they hold."""
    return token_records.tokenize_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("similar texts", keep_one_of_similar_texts),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mix", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
