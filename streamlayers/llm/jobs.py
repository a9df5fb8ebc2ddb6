"""Corpus jobs. Each applies one operator to the full tables in the ``source`` directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    sha2,
    size,
    transform,
)

from streamlayers.llm.character_model import (
    build_labelled_samples,
    train_character_model,
)
from streamlayers.llm.exact_dedup import exact_duplicate_groups
from streamlayers.llm.expressions import working_name
from streamlayers.llm.fingerprints import add_fingerprints
from streamlayers.llm.jaccard_join import similarity_components
from streamlayers.llm.language_id import identify_languages, train_language_model
from streamlayers.llm.mixing import Marginal, Mix, mix_documents
from streamlayers.llm.packing import CAPACITY, tokenize_and_chunk, pack_chunks
from streamlayers.llm.profiles import keyword_topic, word_count
from streamlayers.llm.secret_scan import RULES, scan_secrets
from streamlayers.llm.tables import in_fold, read_corpus_table
from streamlayers.llm.token_counts import count_tokens
from streamlayers.llm.token_ids import TokenEncoder, tokenizer_file
from streamlayers.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from streamlayers.llm.warc import PAGE_ID_HEADER, payload_digest, read_warc, write_warc
from streamlayers.operators.skew import lookup
from streamlayers.storage import get_scratch_path, materialize_as_parquet

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
MIX_VOLUME = 0.5

# Folds held out from training so that each model can be evaluated on them.
LANGUAGE_TEST_FOLD = {"fold": 2, "folds": 4}
TOXICITY_TEST_FOLD = {"fold": 1, "folds": 3}


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the labelled documents.

    Returns ``doc_id``, ``held_out`` (excluded from training), ``lang_pred`` and ``score``.
    """
    docs = read_corpus_table(spark, source, "documents")
    held_out = in_fold(**LANGUAGE_TEST_FOLD)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def load_packing_encoder(tokenizer_dir: str | None = None) -> TokenEncoder:
    return TokenEncoder.from_file(
        tokenizer_file(PACKING_VOCABULARY, tokenizer_dir), by_word=True
    )


def sequence_layout(
    spark: SparkSession,
    source: str,
    capacity: int = CAPACITY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Bin-pack all documents into training sequences and return each chunk's position.

    Each chunk's token ids are replaced by a checksum, ``ids_crc32``, to avoid storing them.
    """
    docs = read_corpus_table(spark, source, "documents")
    chunks = tokenize_and_chunk(docs, load_packing_encoder(tokenizer_dir), capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def train_corpus_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    labels = read_corpus_table(spark, source, "labels").filter(
        ~in_fold(**TOXICITY_TEST_FOLD)
    )
    return train_toxicity_model(read_corpus_table(spark, source, "documents"), labels)


def toxicity_scores(
    spark: SparkSession, source: str, reject_at: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score each document for toxicity, training on two thirds of the labelled documents.

    Returns ``doc_id``, ``held_out`` (excluded from training), ``score`` and ``predicted`` (1 or 0).
    """
    docs = read_corpus_table(spark, source, "documents")
    return score_toxicity(docs, train_corpus_toxicity_model(spark, source)).select(
        "doc_id",
        in_fold(**TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= reject_at).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    Returns the number of spans per rule, ``spans`` (all as ``kind:start:end``) and ``base_sha256``,
    a digest of only the rule-based spans, which is stable when the model is retrained.
    A rule's span covers its full match, so an assignment's span starts at the variable name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_corpus_table(spark, source, "documents")
    kinds = [rule.kind for rule in RULES]
    model = train_character_model(build_labelled_samples(docs))
    return scan_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram vocabulary."""
    docs = read_corpus_table(spark, source, "documents")
    token_counts = count_tokens(docs, model_file or tokenizer_file(COUNTING_VOCABULARY))
    return token_counts.select("doc_id", "n_tokens")


def _rebalance_corpus(
    docs: DataFrame, topic_col: str, tokens_col: str, rate_col: str, volume: float
) -> DataFrame:
    """Sample a ``volume`` fraction of the words, reducing topic, language and source imbalance.

    ``topic_col``, ``tokens_col`` and ``rate_col`` name the three added columns.
    """
    marginals = [
        Marginal(topic_col, exponent=0.9),
        Marginal("lang", exponent=0.7),
        Marginal("source", exponent=0.5),
    ]
    text = col("text")
    annotated = docs.withColumns(
        {topic_col: keyword_topic(text), tokens_col: word_count(text)}
    )
    return mix_documents(annotated, Mix(marginals, volume), tokens_col, rate_col)


def sample_balanced_subset(docs: DataFrame) -> DataFrame:
    """Return the rows that ``training_mix`` samples, with their original columns."""
    temp_cols = [working_name(name) for name in ("topic", "tokens", "rate")]
    return _rebalance_corpus(docs, *temp_cols, MIX_VOLUME).drop(*temp_cols)


def training_mix(
    spark: SparkSession, source: str, volume: float = MIX_VOLUME
) -> DataFrame:
    """Sample a training mix in which no source, language or topic dominates.

    Returns the sampled documents with their source, language, topic, ``n_tokens`` (word count)
    and sampling ``probability``.
    """
    docs = read_corpus_table(spark, source, "documents")
    added_cols = "topic", "n_tokens", "probability"
    return _rebalance_corpus(docs, *added_cols, volume).select(
        "doc_id", "source", "lang", *added_cols
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one kept from its duplicates, ignoring whitespace differences."""
    groups = exact_duplicate_groups(read_corpus_table(spark, source, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_duplicate_classes(
    spark: SparkSession, source: str, width: int = 3, similarity: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents into connected components by word n-gram similarity."""
    return similarity_components(
        read_corpus_table(spark, source, "documents"), width, similarity
    )


def page_archive(
    spark: SparkSession, source: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC files and build an index by reading the files back.

    Returns each page's payload size and digest, its ``record_type`` and, for revisit records,
    the original page's id in ``refers_to``.
    """
    output_dir = archive_dir or get_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, source, "pages"), output_dir)
    headers = col("headers")
    records = materialize_as_parquet(
        read_warc(spark, output_dir).select(
            headers[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
            "record_type",
            coalesce(headers["warc-refers-to"], "record_id").alias("response_id"),
            length("payload").cast("long").alias("payload_bytes"),
            payload_digest(col("payload")).alias("payload_digest"),
        )
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "response_id", "page_id AS stored_with", "payload_bytes", "payload_digest"
    )
    pages = records.select("page_id", "record_type", "response_id")
    return lookup(pages, responses.distinct(), "response_id").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', stored_with, NULL) AS refers_to",
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 128-byte MinHash fingerprint per document for similarity estimation."""
    docs = read_corpus_table(spark, source, "documents")
    return add_fingerprints(docs).select("doc_id", "fingerprint")


JOBS = {
    job.__name__: job
    for job in (
        document_languages,
        toxicity_scores,
        secret_findings,
        document_token_counts,
        document_fingerprints,
        exact_duplicates,
        near_duplicate_classes,
        training_mix,
        sequence_layout,
        page_archive,
    )
}
