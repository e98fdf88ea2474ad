"""Queries that run each operator with production settings on the tables in a corpus folder.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic) and ``pages`` (page_id, url, html).
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    unhex,
)

from modelcensus.functions.values import is_true, named, empty_if_null, zero_if_null
from modelcensus.llm.exact_dedup import HashIndex
from modelcensus.llm.frames import broadcast_if_small
from modelcensus.llm.importance import resample_by_importance
from modelcensus.llm.jaccard import jaccard_join
from modelcensus.llm.languages import fit_languages, identify_languages
from modelcensus.llm.packing import tokenize_into_pieces, pack_pieces
from modelcensus.llm.pseudonyms import pseudonymize_text
from modelcensus.llm.quality import evaluate_quality
from modelcensus.llm.segmentation import load_vocabulary, sample_segmentations
from modelcensus.llm.sharding import link_by_column, shard_linked_documents
from modelcensus.llm.templates import extract_main_text
from modelcensus.operators.joins import lookup_join
from modelcensus.sources.files import join_path, escape_glob
from modelcensus.sources.scratch import Folder, materialize

log = logging.getLogger(__name__)

# Each text batch is held off-heap twice: once by the JVM and once by Python.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"

NUM_SHARDS = 40
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_KEY_CONF = "spark.modelcensus.pseudonym.secret"
DEMO_KEY = "a public key for trial runs"


def configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured. Results are unaffected."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session for full-text batches and read a table from the corpus folder."""
    configure_session(spark)
    return spark.read.parquet(escape_glob(join_path(folder, f"{name}.parquet")))


def resolve_tokenizer_path(filename: str, folder: Folder = None) -> str:
    """Resolve a file in ``folder``, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's secret key, or a public demo key whose pseudonyms anyone can reverse."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    log.warning(
        "%s is unset, so pseudonyms use a public key and protect nobody",
        PSEUDONYM_KEY_CONF,
    )
    return DEMO_KEY


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: Folder) -> DataFrame:
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: Folder = None) -> DataFrame:
    """Return each document piece with its packed position, token ``ids`` and their checksum."""
    return pack_pieces(_tokenize_with_checksums(docs, tokenizer_dir)).drop("row_key")


def build_packing_layout(docs: DataFrame, tokenizer_dir: Folder = None) -> DataFrame:
    """Return each document piece's packed position, with a checksum instead of its token ids."""
    return pack_pieces(_tokenize_with_checksums(docs, tokenizer_dir).drop("ids")).drop(
        "row_key"
    )


def best_fit_packing(
    spark: SparkSession, folder: str, *, tokenizer_dir: Folder = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, splitting only those that are longer."""
    return build_packing_layout(read_table(spark, folder, "documents"), tokenizer_dir)


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents by similarity to those labelled high-quality and non-toxic.

    The ``selected`` fraction equals the fraction of such labels. With no labels, all are selected.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    is_target = (col("quality") == 1) & (zero_if_null("toxic") == 0)
    (fraction,) = labels.agg(coalesce(avg(is_target.cast("int")), lit(1.0))).first()
    target_ids = broadcast_if_small(labels).filter(is_target).select("doc_id")
    return resample_by_importance(
        docs, lookup_join(docs, target_ids, "doc_id", "semi"), fraction
    )


def feistel_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each text and report the types of values replaced."""
    pseudonymized = pseudonymize_text(col("text"), get_pseudonym_key(spark)).alias(
        "found"
    )
    df = read_table(spark, folder, "documents").select("doc_id", pseudonymized)
    return df.select(
        "doc_id", "found.*", size("found.kinds").cast("long").alias("n_replaced")
    )


def adaptive_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against the quality thresholds for its language and source."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def sampled_segmentations(
    spark: SparkSession, folder: str, *, tokenizer_dir: Folder = None
) -> DataFrame:
    """Sample one segmentation per document and verify it with a round-trip decode."""
    vocabulary = load_vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    encoded = sample_segmentations(read_table(spark, folder, "documents"), vocabulary)
    return encoded.withColumn("n_pieces", zero_if_null(array_size("ids")).cast("long"))


def template_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.8."""
    clustered = jaccard_join(read_table(spark, folder, "documents")).documents
    return clustered.select("doc_id", "n_shingles", "component_id", "component_size")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return (
        HashIndex.build(read_table(spark, folder, "documents"))
        .verdicts()
        .drop("row_key")
    )


def linked_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Partition documents into 40 shards balanced by row count, co-locating identical texts."""
    text = empty_if_null("text")
    digests = named(
        size=octet_length(text).cast("long") + 16,
        text_crc32=crc32(text),
        digest=unhex(sha2(text, 256)),
    )
    df = materialize(read_table(spark, folder, "documents").select("doc_id", *digests))
    sharded = shard_linked_documents(
        df.drop("digest"), link_by_column(df, "digest"), NUM_SHARDS
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = is_true(crc32(col("doc_id").cast("string")) % 3 == 1)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )
