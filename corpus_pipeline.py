"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py IN OUT``.

Each stage reads the full output of the previous stage, which is materialized as Parquet. Every
stage except the last returns the ``documents`` schema and ignores extra columns. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, length, struct

from adweave.llm.corpus import DOCUMENT_COLUMNS, read_table, store
from adweave.llm.language import UNDETERMINED, fit_prototypes, identify_languages
from adweave.llm.mixing import document_sizes, compute_unimax_weights, mix
from adweave.llm.packing import pack_documents, explode_chunks
from adweave.llm.secrets import bootstrap_samples, fit_secret_model, mask_secrets
from adweave.llm.simhash import find_near_duplicates
from adweave.session import session_builder
from adweave.sinks.scratch import working_copies

# Minimum ratio of a text's cosine similarity to the similarity expected for its length.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language and fill null ``lang`` with the prediction.

    Null texts and texts with no letters are dropped. If no row has a ``lang`` label to train on,
    all rows are dropped. Duplicate rows get the same prediction.
    """
    predictions = identify_languages(docs, fit_prototypes(docs), keep=DOCUMENT_COLUMNS)
    valid_docs = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("fit") >= MIN_LANGUAGE_SCORE)
    )
    return valid_docs.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster.

    Texts with no words form one cluster. Rows with the same ID (including null) are kept or
    dropped together, and identical rows are deduplicated.
    """
    grouped_by_id = find_near_duplicates(docs).groupBy(struct("doc_id").alias("key"))
    id_stats = grouped_by_id.agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    # Most rows pass through unchanged. Full texts are only compared for retained IDs that repeat.
    flagged_ids = store(id_stats.filter(~col("kept") | (col("rows") > 1)))
    keyed_docs = _with_join_key(docs)
    deduplicated = keyed_docs.join(
        flagged_ids.filter("kept"), "key", "left_semi"
    ).distinct()
    return (
        keyed_docs.join(flagged_ids, "key", "left_anti").union(deduplicated).drop("key")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. All rows are kept, and clean rows are unchanged."""
    scanned = mask_secrets(
        docs, fit_secret_model(bootstrap_samples(docs)), keep=DOCUMENT_COLUMNS
    )
    text = coalesce("masked", "text")
    n_chars = coalesce(length("masked"), "n_chars")
    return scanned.withColumns({"text": text, "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 90% of the text, balancing sources with UniMax weights, and sort by mix position.

    Null is treated as a separate source. Rows with the same ID (including null) share the
    earliest position selected for that ID.
    """
    doc_sizes = document_sizes(docs)
    selected = mix(doc_sizes, compute_unimax_weights(doc_sizes)).filter("selected")
    positions = selected.groupBy(struct("doc_id").alias("key")).agg(
        F.min("position").alias("position")
    )
    return (
        _with_join_key(docs)
        .join(positions, "key")
        .orderBy("position")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences. Return one row per chunk, with token IDs."""
    return explode_chunks(pack_documents(docs))


def _with_join_key(docs: DataFrame) -> DataFrame:
    """Return the document columns plus a null-safe join ``key`` built from ``doc_id``."""
    return docs.select(struct("doc_id").alias("key"), *DOCUMENT_COLUMNS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    with working_copies(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
