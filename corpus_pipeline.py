"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the columns of the
documents table; the last returns packed token sequences. A stage works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.llm import decontamination, exact_dedup, language, packing, similarity_join
from cifload.llm.staging import free_names, staged


#: Text that travels to a Python task at once. Long documents fill Spark's usual 64 MB, which Spark, Arrow and the
#: task then hold several times over in each core.
BATCH_BYTES = str(8 << 20)


def _lean(spark: SparkSession) -> None:
    """Limit the session's Arrow batches; stages are planned only when their result is written, so it stays set."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold language, labelled or not; texts that are null or hold no letters go."""
    _lean(spark)
    model = language.fit(docs.where(~language.held_out(F.col("doc_id"))).select("text", "lang"))
    label, score = free_names(docs, "lang_pred", "score")
    found = language.identify(docs, model, label_column=label, score_column=score)
    return found.where(~F.col(label).eqNullSafe(language.UNDETERMINED)).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs).select(docs.columns)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by at least 80 percent common five-word shingles."""
    _lean(spark)
    return similarity_join.drop_similar(docs, words=5, similar=80).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    _lean(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 4096 token ids, with the documents they come from."""
    _lean(spark)
    return packing.pack(docs)


STAGES = [
    ("language", keep_identified),
    ("exact duplicates", keep_distinct),
    ("similar documents", keep_dissimilar),
    ("benchmark passages", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
