"""Lexicons and patterns for toxicity detection: built-in seeds and terms mined from labelled data."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    substring,
    try_divide,
    when,
)

from workferry.llm.arrays import matrix_to_list_array, lengths_to_offsets, mix64
from workferry.llm.tasks import make_text_udf
from workferry.llm.words import ALPHANUMERIC, WordSpans
from workferry.sources.scratch import stage


@dataclass(frozen=True)
class Lexicon:
    """Lowercase UTF-8 ``terms`` that match whole words, or prefixes of longer words if ``stems``."""

    name: str
    terms: tuple[bytes, ...]
    stems: bool = False


# Common abusive English words, grouped by category.
SEED_LEXICONS = tuple(
    Lexicon(name, tuple(words.encode().split()))
    for name, words in {
        "insults": "clown cretin dumb fool idiot idiots imbecile jerk loser losers"
        " moron morons stupid",
        "contempt": "disgusting filth garbage pathetic repulsive scum trash vermin vile worthless",
        "profanity": "asshole bastard bitch bullshit crap damn fuck fucking piss shit",
    }.items()
)
# RE2 patterns for phrases that target or threaten someone, matched against lowercased text.
SEED_PATTERNS = {
    "name calling": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|ugly)",
    "dismissal": r"\b(?:shut up|get lost|go to hell|nobody likes you|drop dead)\b",
    "threat": r"\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b",
    "masked word": r"\b[bfs][*#@]{2,}[a-z]",
}

_STEM_LENGTHS = range(4, 9)
# A stem must be a prefix of at least this many distinct words in toxic documents.
_MIN_WORD_FORMS = 3
_MIN_PRECISION = 0.75
# Log-likelihood ratio thresholds for the "possible" and "certain" confidence levels.
_POSSIBLE, _CERTAIN = 6.0, 12.0
_SIGNATURES, _SHINGLE_WORDS = 4, 5


def mine_lexicons(sample_df: DataFrame, max_terms: int) -> tuple[Lexicon, ...]:
    """Return the ``max_terms`` words and stems most associated with label 1, as four lexicons.

    ``sample_df`` has columns ``doc_id, label, text``. Near-duplicates are counted once; otherwise
    every rare word in a heavily duplicated toxic document would appear toxic.
    """
    staged_sample = stage(sample_df)
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(f"{ALPHANUMERIC}+"), 0)
    )
    staged_deduplicated = stage(
        _deduplicate_by_minhash(staged_sample.rows).select(
            "doc_id", "label", words.alias("words")
        )
    )
    occurrences_df = staged_deduplicated.rows.select(
        "doc_id", "label", explode("words").alias("word")
    )
    occurrences_df = occurrences_df.withColumn("term", col("word").cast("binary"))
    staged_counts = stage(
        occurrences_df.groupBy("term").agg(
            F.sum("label").alias("toxic"), count("*").alias("uses")
        ),
        share=try_divide(F.sum("toxic"), F.sum("uses")),
    )
    toxic_doc_counts_df = (
        _explode_stems(occurrences_df.filter("label = 1"))
        .groupBy("term")
        .agg(count_distinct("doc_id").alias("witnesses"))
    )
    stems_df = (
        _explode_stems(staged_counts.rows)
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("uses").alias("uses"),
            (count_if(col("toxic") > 0) >= _MIN_WORD_FORMS).alias("is_stem"),
        )
    )
    # Multiple forms of a stem in the same document count as a single observation.
    distinct_doc_ratio = try_divide("witnesses", "toxic")
    top_terms = (
        staged_counts.rows.withColumns(
            {"is_stem": lit(False), "witnesses": col("toxic")}
        )
        .unionByName(stems_df.filter("is_stem").join(toxic_doc_counts_df, "term"))
        .withColumn(
            "leaning",
            _log_likelihood_ratio(staged_counts.metrics["share"] or 0.0)
            * distinct_doc_ratio,
        )
        .filter(col("leaning") >= _POSSIBLE)
        .orderBy(desc("leaning"), "term", "is_stem")
        .limit(max_terms)
        .collect()
    )
    for table in (staged_sample, staged_deduplicated, staged_counts):
        table.discard()
    return tuple(
        Lexicon(
            f"{confidence} {term_type}",
            tuple(
                bytes(row["term"])
                for row in top_terms
                if (row["is_stem"], row["leaning"] >= _CERTAIN) == (is_stem, is_certain)
            ),
            is_stem,
        )
        for is_stem, term_type in ((False, "words"), (True, "stems"))
        for is_certain, confidence in ((True, "certain"), (False, "possible"))
    )


def _explode_stems(terms_df: DataFrame) -> DataFrame:
    """Explode each row into one row per candidate stem (prefix) of its ``term``."""
    exploded_df = terms_df.withColumn("size", explode(lit(list(_STEM_LENGTHS))))
    candidates_df = exploded_df.filter(length("term") > col("size"))
    return candidates_df.withColumn("term", substring("term", 1, col("size")))


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the overall ``base_rate``."""
    toxic_count = col("toxic")
    clean_count = col("uses") - col("toxic")
    precision = toxic_count / col("uses")
    clean_llr = when(
        clean_count > 0,
        clean_count * log(try_divide(1 - precision, lit(1 - base_rate))),
    )
    llr = toxic_count * log(
        try_divide(precision, lit(base_rate))
    ) + clean_llr.otherwise(0)
    return when(precision >= max(_MIN_PRECISION, base_rate), llr)


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Keep only the documents that have the lowest ``doc_id`` for each of their MinHash values."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        shingles, counts = WordSpans.of(texts).shingles(_SHINGLE_WORDS)
        signatures = np.zeros((len(texts), _SIGNATURES), np.uint64)
        for hash_index in range(_SIGNATURES):
            shingles = mix64(shingles)
            signatures[counts > 0, hash_index] = np.minimum.reduceat(
                shingles, lengths_to_offsets(counts[counts > 0])[:-1]
            )
        return matrix_to_list_array(signatures.view(np.int64))

    signatures_df = sample_df.select(
        "doc_id", make_text_udf(compute_minhashes, "array<bigint>")("text").alias("all")
    )
    min_ids_df = (
        signatures_df.select("doc_id", posexplode("all"))
        .groupBy("pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    canonical_ids_df = (
        min_ids_df.groupBy("doc_id").count().filter(col("count") == _SIGNATURES)
    )
    return sample_df.join(canonical_ids_df, "doc_id", "left_semi")
