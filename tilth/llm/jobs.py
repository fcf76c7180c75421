"""Jobs that run each operator on a data directory's tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from tilth.llm.exact_dedup import find_exact_duplicates
from tilth.llm.jaccard_join import cluster_near_duplicates
from tilth.llm.learning import clean_binary_labels, in_fold
from tilth.llm.mixing import Tempered, with_token_count_and_topic, fit_mixture
from tilth.llm.packing import tokenise_and_chunk, assign_pieces_to_sequences
from tilth.llm.pseudonyms import pseudonymise
from tilth.llm.quality import QualityModel, fit_quality
from tilth.llm.token_files import read_token_files, write_token_files
from tilth.llm.tokenising import Vocabulary
from tilth.llm.top_k import quantise, top_inner_products
from tilth.llm.toxicity import fit_toxicity, estimate_toxic_prior
from tilth.llm.url_filter import UrlRule, extract_host_links, classify_urls
from tilth.sources.tables import get_table_path
from tilth.workspace import materialise, make_unique_path

TOKEN_FILE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
MIXTURE_TARGETS = {"source": Tempered(), "lang": Tempered(), "topic": Tempered()}
SURROGATE_KEY_SETTING = "spark.tilth.surrogates.secret"
QUALITY_HELD_OUT = {"fold": 0, "folds": 5}
QUALITY_THRESHOLD = 0.3
TOXICITY_HELD_OUT = {"fold": 1, "folds": 3}
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(get_table_path(data_dir, table))


def get_reference_sql(job: str) -> str:
    """Return the reference SQL (DuckDB dialect) that defines a job's expected result."""
    return files(__package__).joinpath(f"{job}.sql").read_text(encoding="utf-8")


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to binary token files, then read back each document's offset, length and checksum."""
    output_dir = output_dir or make_unique_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        Vocabulary.named(TOKEN_FILE_VOCABULARY),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's propagated trust and distrust scores."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, extract_host_links(pages), URL_RULES)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after normalising whitespace."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir), carry={"text_sha256": sha2("squeezed", 256)}
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for a more balanced mixture with half the corpus tokens."""
    return sample_mixture(read_corpus_table(spark, data_dir))


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Compute ``mixture_draws`` for any documents, materialising only the narrow columns needed to fit and sample."""
    annotated = with_token_count_and_topic(docs, Vocabulary.named(PACKING_VOCABULARY))
    docs = materialise(annotated.select("doc_id", *MIXTURE_TARGETS, "n_tokens"))
    mixture = fit_mixture(docs, MIXTURE_TARGETS)
    return mixture.draw(docs).withColumns(
        {"kept": col("copies") > 0, "misfit": lit(round(mixture.misfit, 6))}
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document's text with surrogates, using the secret key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    return pseudonymise(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        key.encode() if key else None,
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding, ranked by inner product after quantisation."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2,048 tokens and return each chunk's assignment."""
    chunks = tokenise_and_chunk(
        read_corpus_table(spark, data_dir), Vocabulary.named(PACKING_VOCABULARY)
    )
    return assign_pieces_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a byte-level network trained with one of five folds held out."""
    docs = read_corpus_table(spark, data_dir)
    return _build_predictions(
        docs,
        in_fold(**QUALITY_HELD_OUT),
        train_quality_classifier(docs, data_dir).score("text"),
        QUALITY_THRESHOLD,
    )


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the given documents, excluding labels in the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(docs, labels.filter(~in_fold(**QUALITY_HELD_OUT)))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of three folds held out.

    Negative labels are used only to estimate the class prior.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(**TOXICITY_HELD_OUT)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    positives = clean_binary_labels(labels, "toxic").filter("label = 1")
    model = fit_toxicity(
        docs.filter(~held_out), positives, estimate_toxic_prior(docs, labels)
    )
    return _build_predictions(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
