"""Tests for invariants shared by all corpus jobs and pipeline stages."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from streamlayers.llm import jobs
from streamlayers.specs import has_spec, build_spec_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text
from tests.warehouse import query_duckdb

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = """
    score lang_pred held_out toxic fold family digest claim place key leads size set_id cell rate
    copy topic n_tokens probability length offset ids piece secrets fingerprint payload sha1 a.b
""".split()


def write_corpus(spark, folder, docs, labels) -> str:
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS}
    tables = {
        "documents": make_df(spark, docs, DOCUMENT_SCHEMA).withColumns(extra_columns),
        "labels": make_df(spark, labels, "doc_id BIGINT, toxic INT").withColumn(
            "text", lit(1)
        ),
    }
    tables["pages"] = tables["documents"].withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(22)
    texts = (
        EDGE_CASE_TEXTS * 2
        + [generate_text(rng, 30) for _ in range(30)]
        + [generate_text(rng, 150_000)]
    )
    docs = [
        (
            doc_id,
            text,
            rng.choice(["en", "de", None]),
            rng.choice(["a", "b", None]),
            None,
        )
        for doc_id, text in enumerate(texts, start=-3)
    ]
    docs += docs[:25] + [(None, None, None, None, None), (None, "no id", "en", "a", 5)]
    docs += [
        (20, "another text of a known id", "en", "a", 1),
        (2**63 - 1, "last", "en", "a", 4),
    ]
    labels = [(doc_id, rng.choice([0] * 8 + [1, None])) for doc_id, *_ in docs]
    return write_corpus(spark, tmp_path_factory.mktemp("odd_corpus"), docs, labels)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.mark.parametrize("job", jobs.JOBS.values())
def test_jobs_handle_all_edge_case_rows(spark, odd_corpus, side_by_side, job):
    def check(job) -> None:
        input_df = spark.read.parquet(f"{odd_corpus}/documents.parquet").select(
            "doc_id"
        )
        input_ids = Counter(row[0] for row in input_df.collect())
        rows = job(spark, odd_corpus).collect()
        output_ids = Counter(row[0] for row in rows if not row.asDict().get("piece"))
        assert (
            Counter() < output_ids < input_ids
            if job is jobs.training_mix
            else output_ids == input_ids
        )

    side_by_side(check)


@pytest.mark.parametrize("job", [corpus_pipeline.run, *jobs.JOBS.values()])
def test_empty_input_returns_no_rows(spark, empty_corpus, side_by_side, job):
    def check(job) -> None:
        assert job(spark, empty_corpus).collect() == []

    side_by_side(check)


@pytest.mark.parametrize("job", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_return_unmodified_subset_of_input(spark, odd_corpus, side_by_side, job):
    def check(stage) -> None:
        docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
        result = stage(spark, docs, odd_corpus)
        assert result.dtypes == docs.dtypes
        assert Counter() < Counter(result.collect()) <= Counter(docs.collect())

    side_by_side(check)


@pytest.mark.parametrize("job", [job for job in jobs.JOBS.values() if has_spec(job)])
def test_jobs_match_sql_spec(spark, small_shop, job):
    expected = (
        query_duckdb(small_shop, build_spec_sql(job)).sort_by("doc_id").to_pylist()
    )
    assert job(spark, small_shop).toArrow().sort_by("doc_id").to_pylist() == expected


def test_each_stage_retains_expected_documents(spark, tmp_path):
    rng = random.Random(23)
    clean = [generate_text(rng, 120) for _ in range(200)]
    # The insults are made up for the test.
    toxic = [f"{generate_text(rng, 120)} you stupid zlurf" for _ in range(40)]
    duplicates = [text.replace(" ", "\n") for text in clean[:10]]
    near_duplicates = [f"{text} and so on" for text in clean[10:20]]
    docs = [
        (doc_id, text, "en", "rare" if doc_id % 20 == 0 else "common", len(text))
        for doc_id, text in enumerate(clean + near_duplicates + duplicates + toxic)
    ]
    source = write_corpus(
        spark, tmp_path, docs, [(n, int(n >= 220)) for n in range(260)]
    )

    df, ids_by_stage = spark.read.parquet(f"{source}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, source).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append({row.doc_id for row in df.collect()})
    assert ids_by_stage[:3] == [set(range(220)), set(range(210)), set(range(200))]
    assert set(range(0, 200, 20)) <= ids_by_stage[3] == ids_by_stage[4]
    assert 75 < len(ids_by_stage[3]) < 125
