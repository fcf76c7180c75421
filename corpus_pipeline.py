"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but
the last preserve the input schema. Null texts are treated as empty, empty input yields empty output,
and extra columns pass through regardless of their names. Exact deduplication also drops rows with a
null id and keeps only one row per id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, xxhash64

from tilth.llm.exact_dedup import find_exact_duplicates
from tilth.llm.jaccard_join import cluster_near_duplicates
from tilth.llm.jobs import (
    PACKING_VOCABULARY,
    QUALITY_THRESHOLD,
    sample_mixture,
    train_quality_classifier,
    read_corpus_table,
)
from tilth.llm.packing import (
    assemble_sequences,
    tokenise_and_chunk,
    assign_pieces_to_sequences,
)
from tilth.llm.tokenising import Vocabulary
from tilth.session import build_session
from tilth.workspace import make_unique_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. If there are no labels, all are kept."""
    return docs.filter(
        train_quality_classifier(docs, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest id."""
    deduplicated_df = find_exact_duplicates(
        docs, carry={"version": xxhash64("text")}
    ).filter("kept")
    versions_df = deduplicated_df.groupBy("doc_id").agg(
        F.min("version").alias("version")
    )
    is_other_version = xxhash64("row.text") != col("version")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        is_other_version, "row.source", "row.lang"
    )
    ranked_df = (
        _nest_rows(docs)
        .join(versions_df, "doc_id")
        .withColumn("place", row_number().over(dedup_window))
    )
    return ranked_df.filter("place = 1").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (shingle Jaccard similarity >= 0.75)."""
    return _filter_by_doc_ids(
        docs, cluster_near_duplicates(docs).filter("doc_id = component_id")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions."""
    return _filter_by_doc_ids(docs, sample_mixture(docs).filter("kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into one row per training sequence, with its token ids and source documents."""
    return assemble_sequences(
        assign_pieces_to_sequences(
            tokenise_and_chunk(docs, Vocabulary.named(PACKING_VOCABULARY))
        )
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written under ``folder`` (default: a new path in the shared directory) and read back.
    """
    folder = folder or make_unique_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}", compression="zstd")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def _filter_by_doc_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    return (
        _nest_rows(docs)
        .join(ids_df.select("doc_id"), "doc_id", "left_semi")
        .select("row.*")
    )


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``row`` struct of all columns, to avoid name collisions with temporary columns."""
    return docs.select("doc_id", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents and labels"
    )
    parser.add_argument(
        "--folder", required=True, help="a new folder for the result of each stage"
    )
    options = parser.parse_args()
    run(build_session("corpus"), options.data, options.folder)
