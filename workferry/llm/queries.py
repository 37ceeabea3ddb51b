"""Queries that run the corpus operators with production settings on a directory's full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from workferry.llm.decontamination import find_contamination
from workferry.llm.jaccard_join import find_jaccard_components
from workferry.llm.language_id import fit_language_identifier, identify_languages
from workferry.llm.language_model import score_documents, train_language_model
from workferry.llm.mixing import MixConfig, plan_mix
from workferry.llm.neighbours import build_index, search_neighbours
from workferry.llm.quality import fit_quality_model, score_quality
from workferry.llm.samples import Fold
from workferry.llm.token_counts import SpanEncoder, count_section_tokens
from workferry.llm.token_files import read_token_files, write_token_files
from workferry.llm.tokenizing import TokenEncoder, resolve_tokenizer_file
from workferry.llm.toxicity import fit_toxicity_classifier, score_toxicity
from workferry.sources.scratch import create_output_folder
from workferry.sources.tables import read_table

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
END_OF_DOCUMENT_ID = 1


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of every 20th vector, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    result = search_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), 20
    )
    return result.neighbours.withColumn("sample_recall", lit(result.recall))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    fold = Fold(7, 2)
    model = train_language_model(
        fold.training(documents), create_output_folder(spark, "language-model")
    )
    return _with_fold(score_documents(documents, model), fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark passages and summarise the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 3/4 of the labels."""
    documents = read_table(spark, data_dir, "documents")
    fold = Fold(4, 2)
    model = fit_quality_model(
        documents, fold.training(read_table(spark, data_dir, "labels"))
    )
    return _with_prediction(_with_fold(score_quality(documents, model), fold), 0.7)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read them back and return per-document metadata."""
    return tokenize_and_verify(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on all votes and 4/5 of the labels."""
    documents = read_table(spark, data_dir, "documents")
    fold = Fold(5, 0)
    labels = fold.training(read_table(spark, data_dir, "labels"))
    scores = score_toxicity(documents, fit_toxicity_classifier(documents, labels))
    return _with_prediction(_with_fold(scores, fold), 0.5)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's byte-level BPE tokens and allocate them to its lines."""
    encoder = SpanEncoder(resolve_tokenizer_file("byte_bpe_50k.tiktoken"))
    return count_section_tokens(read_table(spark, data_dir, "documents"), encoder)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on 2/3 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    fold = Fold(3, 1)
    model = fit_language_identifier(fold.training(documents))
    return _with_fold(identify_languages(documents, model), fold)


def tokenize_and_verify(documents: DataFrame) -> DataFrame:
    """Write token files to a new shared folder and return each document's location and checksum."""
    output_dir = create_output_folder(documents.sparkSession, "token-files")
    encoder = TokenEncoder(resolve_tokenizer_file("word_bpe_49k.json"), word_wise=True)
    write_token_files(documents, output_dir, encoder, END_OF_DOCUMENT_ID)
    return read_token_files(documents.sparkSession, output_dir, with_ids=False)


def _with_fold(df: DataFrame, fold: Fold) -> DataFrame:
    return df.select("doc_id", fold.held_out, *df.columns[1:])


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))
