"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last only filter documents and leave the rows unmodified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from streamlayers.llm.exact_dedup import drop_exact_duplicates
from streamlayers.llm.jaccard_join import drop_near_duplicates
from streamlayers.llm.jobs import (
    sample_balanced_subset,
    train_corpus_toxicity_model,
    load_packing_encoder,
)
from streamlayers.llm.packing import tokenize_and_chunk, pack_chunks
from streamlayers.llm.tables import read_corpus_table
from streamlayers.llm.toxicity import drop_toxic
from streamlayers.storage import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster linked by a word 5-gram Jaccard similarity of at least 0.8."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents so that no source, language or topic dominates."""
    return sample_balanced_subset(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its packed position."""
    packed = pack_chunks(tokenize_and_chunk(docs, load_packing_encoder()))
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
