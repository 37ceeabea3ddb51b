"""Build tokenized training data from raw documents using the ``workferry.llm`` operators.

Each stage consumes the full output of the previous stage. All stages except the last preserve the
document schema. Mixing upsamples by duplicating rows, so a ``doc_id`` may appear more than once.
"""

from pyspark.sql import DataFrame, SparkSession

from workferry.llm.decontamination import drop_contaminated
from workferry.llm.jaccard_join import drop_near_duplicates
from workferry.llm.language_id import fit_language_identifier, filter_by_language_score
from workferry.llm.mixing import mix_sources
from workferry.llm.queries import TRAINING_MIX, tokenize_and_verify
from workferry.sources.scratch import stage
from workferry.sources.tables import read_table

# Low enough to keep documents split evenly between two languages the model was trained on.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return filter_by_language_score(
        docs_df, fit_language_identifier(docs_df), MIN_LANGUAGE_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each cluster."""
    return drop_near_duplicates(docs_df)


def drop_benchmark_copies(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs_df, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_sources(docs_df, TRAINING_MIX)


def write_tokens(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, then read them back to get each document's location and checksum."""
    return tokenize_and_verify(docs_df)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs_df = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, transform in STAGES:
        output = stage(transform(spark, docs_df, sf_dir))
        if previous_output:
            previous_output.discard()
        docs_df, previous_output = output.rows, output
    return docs_df
