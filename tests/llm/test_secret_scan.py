"""All keys, passwords and tokens in this module are synthetic test data."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from streamlayers.llm.character_model import (
    build_labelled_samples,
    train_character_model,
)
from streamlayers.llm.jobs import secret_findings
from streamlayers.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_df,
    get_physical_plan,
    generate_text,
    uses_python_workers,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_rule_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in (
            ("assign", f"(?ai){SECRET_ASSIGNMENT_PATTERN}", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20),
            ("hex", "[0-9a-f]+", 0, 24),
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    corpus_df = make_documents(
        spark, [generate_text(rng, 60) for _ in range(50)] + EDGE_CASE_TEXTS
    )
    return train_character_model(build_labelled_samples(corpus_df, max_phrases=1000))


def test_rule_spans_match_reference_regex_search(spark, model):
    rng = random.Random(14)
    parts = [
        "token",
        "API_key",
        "PassWord",
        "toKen",
        "ſecret",
        "=",
        ":",
        " ",
        " = '",
        '"',
    ]
    parts += ["AKIA", "Q7" * 4, "0123456789ab", "x", "\n", "😀", "é"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)] + EDGE_CASE_TEXTS
    texts += [
        "token: token: abcdefgh",
        "a" * 23,
        "a" * 24,
        "AKIA" + "B" * 15,
        "AKIA" + "B" * 16,
    ]
    texts.append("é secret=0123456789abcdef01234567 " * 8_000)
    findings = collect_by_doc_id(
        scan_secrets(make_documents(spark, texts), model), "secrets"
    )
    for text, spans in zip(texts, findings):
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == find_rule_spans(text)


def test_model_flags_random_tokens_but_not_identifiers(spark, model):
    rng = random.Random(15)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    non_secrets = [
        "calculateMonthlyInterestRate",
        "MAXIMUM_NUMBER_OF_RETRIES",
        "usr/share/applications/defaults",
        "quarterly-report-2024-final",
        "internationalization",
        "4026083977531332",
        "kalomirentushavonek",
        "-" * 40,
    ]
    texts = [f"né {token} ." for token in keys + non_secrets]
    findings = collect_by_doc_id(
        scan_secrets(make_documents(spark, texts), model), "secrets"
    )
    assert sum(spans == [("random", 3, 35)] for spans in findings[:200]) >= 196
    assert findings[200:] == [[]] * len(non_secrets)


def test_character_model_scores_reflect_training_labels(spark):
    rows = [
        ("abababab", True),
        ("aabbaabb", False),
        (None, True),
        ("", False),
        ("zz", None),
    ]
    char_model = train_character_model(
        make_df(spark, rows, "sample STRING, is_secret BOOLEAN")
    )
    ratios = (
        char_model.log_likelihood_ratio(lit(text)) for text in ("ababab", "aabb", "é")
    )
    alternating, doubled, unknown = spark.range(1).select(*ratios).first()
    assert doubled < unknown == 0 < alternating


def test_secret_findings_on_sample_corpus(spark, small_shop):
    findings_df = secret_findings(spark, small_shop)
    assert not uses_python_workers(findings_df) and "Exchange" not in get_physical_plan(
        findings_df
    )
    docs_df = spark.read.parquet(f"{small_shop}/documents.parquet")
    rows = findings_df.join(docs_df, "doc_id").collect()
    for row in rows:
        spans = find_rule_spans(row.text, whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
    assert sum("random" in row.spans for row in rows) <= len(rows) / 100


def test_findings_span_whole_assignments(spark, tmp_path):
    # These credentials are synthetic test data.
    key = "q7ZxK2vRw9LpT4mYb8NcJ3hF"
    cases = [
        ("😀 PassWord : 'hunter2'", (1, 0, 0), "assign:2:21", ""),
        (f'token = "{"0a" * 12}"', (1, 0, 1), "assign:0:33,hex:9:33", ""),
        (f"apikey=AKIA{'B' * 16}", (1, 1, 0), "assign:0:27,access:7:27", ""),
        (f"{'f' * 23}api_key=abcdef", (1, 0, 1), "hex:0:24,assign:23:37", ""),
        ("password=12345 secret=123456", (1, 0, 0), "assign:15:28", ""),
        (f"secret: {key} {key}", (1, 0, 0), "assign:0:32", ",random:33:57"),
        ("token: token: abcdefgh", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    make_documents(spark, [text for text, *_ in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(secret_findings(spark, str(tmp_path)).collect()) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(rule_spans.encode()).hexdigest(),
            rule_spans + model_spans,
        )
        for doc_id, (_, counts, rule_spans, model_spans) in enumerate(cases)
    ]
