"""Train/holdout splitting, label cleaning and sampling for model training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


@dataclass(frozen=True)
class Fold:
    """A holdout fold of the documents where ``crc32(str(doc_id)) % folds == remainder``."""

    folds: int
    remainder: int

    @property
    def held_out(self) -> Column:
        """Whether a row's ``doc_id`` is in the holdout fold. False for null ids."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.folds).eqNullSafe(self.remainder).alias("held_out")

    def training(self, df: DataFrame) -> DataFrame:
        """Return the training split: all rows outside the holdout fold."""
        return df.filter(~self.held_out)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id, label`` row per id, dropping non-binary labels and conflicting ids."""
    int_labels_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    return (
        int_labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def sampling_order() -> Column:
    """Return a deterministic pseudo-random sort key with no ties between distinct document ids."""
    return xxhash64(col("doc_id").cast("long"))


def join_texts(sample_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``text`` to a bounded set of ids, using a broadcast join to avoid shuffling the corpus.

    An id with multiple texts gets the minimum, and an id with only null texts is dropped.
    """
    texts_df = documents.select("doc_id", "text").filter("text IS NOT NULL")
    joined_df = texts_df.join(broadcast(sample_df), "doc_id")
    return joined_df.groupBy(*sample_df.columns).agg(F.min("text").alias("text"))


def sample_texts(df: DataFrame, documents: DataFrame, max_rows: int) -> DataFrame:
    """Uniformly sample up to ``max_rows`` rows that match a document, and add their ``text``."""
    matched_df = df.join(documents.select("doc_id"), "doc_id", "left_semi")
    return join_texts(matched_df.orderBy(sampling_order()).limit(max_rows), documents)
