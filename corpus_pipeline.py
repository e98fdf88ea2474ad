"""Pipeline that turns raw documents into packed training sequences.

The stages are quality filtering, exact deduplication, near deduplication, PII pseudonymization and
sequence packing. Each stage's output is materialized to the cluster's shared storage and read back
by the next, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from modelcensus.llm.exact_dedup import drop_exact_duplicates
from modelcensus.llm.jaccard import drop_near_duplicates
from modelcensus.llm.pseudonyms import pseudonymize
from modelcensus.llm.quality import filter_by_quality
from modelcensus.llm.queries import (
    configure_session,
    pack_documents,
    get_pseudonym_key,
    read_table,
)
from modelcensus.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    configure_session(spark)
    return filter_by_quality(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per group."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving the length of each text."""
    return pseudonymize(docs, get_pseudonym_key(spark))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk its token ids and its position in a training sequence."""
    configure_session(spark)
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory's ``documents`` table. Empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
