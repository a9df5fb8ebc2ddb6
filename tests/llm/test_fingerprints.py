import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit
from xxhash import xxh64_intdigest

from streamlayers.llm.fingerprints import MinHash, add_fingerprints, as_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_df,
    uses_python_workers,
)


def spark_hash(*values: bytes | int) -> int:
    state = 42
    for value in values:
        packed = (
            value if isinstance(value, bytes) else (value % 2**64).to_bytes(8, "little")
        )
        state = xxh64_intdigest(packed, state)
    return state


def reference_fingerprint(text: str | None) -> str:
    words = (text or "").lower().encode().split()
    minima = {}
    for start in range(max(len(words) - 4, 1)):
        shingle_hash = spark_hash(*words[start : start + 5])
        minima[shingle_hash >> 57] = min(
            shingle_hash, minima.get(shingle_hash >> 57, shingle_hash)
        )

    def get_bin_value(bin_id: int) -> int:
        probe_order = sorted(
            range(128), key=lambda b: ((spark_hash(bin_id, b) << 7) + 2**63) % 2**64
        )
        source_bin = next(candidate for candidate in probe_order if candidate in minima)
        return minima.get(bin_id, spark_hash(bin_id, minima[source_bin]))

    return bytes(get_bin_value(bin_id) % 256 for bin_id in range(128)).hex()


def test_fingerprints_match_reference_implementation(spark):
    texts = EDGE_CASE_TEXTS + [
        " ".join(f"W{n}" for n in range(size)) for size in (5, 6, 90, 50_000)
    ]
    fingerprinted = add_fingerprints(make_documents(spark, texts))
    fingerprinted = fingerprinted.withColumn("hex", as_hex(col("fingerprint")))
    assert not uses_python_workers(fingerprinted)
    assert collect_by_doc_id(fingerprinted, "hex") == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    "scheme", [MinHash(64, 8, 1), MinHash(128, 1, 1), MinHash(16, 32, 1)]
)
def test_jaccard_estimate_is_unbiased_for_sparse_and_dense_sets(spark, scheme):
    def make_text(pair_id: int, start: int, end: int) -> str:
        return " ".join(f"p{pair_id}w{i}" for i in range(start, end))

    rows = [
        (
            1 - 2 * offset / union,
            make_text(pair_id, 0, union - offset),
            make_text(pair_id, offset, union),
        )
        for union, offset in ((4, 1), (30, 3), (400, 140), (50, 0))
        for pair_id in range(120)
    ]
    similarity = scheme.likeness(
        scheme.fingerprint(col("one")), scheme.fingerprint(col("other"))
    )
    pairs = make_df(spark, rows, "jaccard DOUBLE, one STRING, other STRING")
    for jaccard, estimate in pairs.groupBy("jaccard").agg(avg(similarity)).collect():
        assert estimate == pytest.approx(jaccard, abs=0.03)


def test_unrelated_short_texts_have_low_similarity(spark):
    scheme = MinHash()
    suffix = col("id").cast("string")
    similarity = scheme.likeness(
        *(scheme.fingerprint(concat(lit(p), suffix)) for p in "ab")
    )
    lowest, highest = (
        spark.range(1500).agg(F.min(similarity), F.max(similarity)).first()
    )
    assert lowest == 0 and highest < 0.06


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bits": 3}, {"bins": 4}, {"width": 0}]
)
def test_rejects_invalid_minhash_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
