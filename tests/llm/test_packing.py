import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamlayers.llm import words
from streamlayers.llm.bin_plan import BinPlan
from streamlayers.llm.jobs import (
    PACKING_VOCABULARY,
    load_packing_encoder,
    sequence_layout,
)
from streamlayers.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from streamlayers.llm.token_ids import TokenEncoder, pack_ids, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def reference_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    large = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large:
        loads.append(large.pop())
        if candidates := [length for length in large if loads[-1] + length <= capacity]:
            large.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (size for size in lengths if 3 * size <= capacity), reverse=True
    ):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return loads


def validate_bin_loads(placements) -> dict[int, int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return loads


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.data(), st.integers(1, 40))
def test_bin_plan_matches_reference_packing(data, capacity):
    histogram = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(0, 12)))
    items = [
        (length, rank) for length, count in histogram.items() for rank in range(count)
    ]
    lengths, ranks = np.array(items, np.int64).reshape(-1, 2).T
    plan = BinPlan(histogram, capacity)
    loads = validate_bin_loads(zip(*plan.place(lengths, ranks), lengths))
    assert sorted(loads) == list(range(plan.bins))
    assert sorted(loads.values()) == sorted(
        reference_bin_loads(lengths.tolist(), capacity)
    )


def test_bin_plan_is_near_optimal_for_billions_of_items():
    histogram = {length: 10**10 // (length + 50) for length in range(1, 2049)}
    total_tokens = sum(length * count for length, count in histogram.items())
    assert BinPlan(histogram, 2048).bins <= 1.0001 * total_tokens / 2048


@pytest.mark.parametrize("length", [0, 11, None])
def test_bin_plan_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        BinPlan({length: 1}, 10)


@pytest.mark.parametrize("remembered_bytes", [0, 10**6])
def test_per_word_encoding_matches_full_text_encoding(
    encode, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(words, "REMEMBERED_BYTES", remembered_bytes)
    rng = random.Random(5)
    alphabet = [*"aB's1 \n\t.é\u0301\u00a0\u2028Σ東\x1f\x85", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(500)]
    expected = [pack_ids(encode(text)[:-1]) for text in texts]
    for batch_slice in (slice(300), slice(200, None)):
        assert (
            load_packing_encoder().encode(pa.array(texts[batch_slice]))
            == expected[batch_slice]
        )


def test_whitespace_encoding_tokenizer_requires_full_text_mode():
    path = tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        TokenEncoder.from_file(path, by_word=True)
    expected = pack_ids(Tokenizer.from_file(path).encode("a  b\n").ids)
    assert TokenEncoder.from_file(path).encode(pa.array(["a  b\n"])) == [expected]


def test_packed_sequences_round_trip_all_documents(spark, encode):
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(80)] + [
        "a " * 63,
        "a " * 64,
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS + ["one length"] * 70))
    rows += rows[:5] + [(None, "nameless")]
    packed_df = pack_chunks(
        tokenize_and_chunk(make_df(spark, rows), load_packing_encoder(), 64), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()

    assert Counter(
        (
            c.doc_id,
            c.piece,
            c.start,
            sequences[c.sequence_id][4 * c.offset :][: 4 * c.length],
        )
        for c in chunks
    ) == Counter(
        (doc_id, start // 64, start, pack_ids(ids[start : start + 64]))
        for doc_id, ids in ((doc_id, encode(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )
    expected = reference_bin_loads([chunk.length for chunk in chunks], 64)
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(expected)


def test_sample_corpus_packs_with_minimal_padding(spark, small_shop, encode):
    chunks = sequence_layout(spark, small_shop).collect()
    docs = spark.read.parquet(f"{small_shop}/documents.parquet").collect()
    ids = {row.doc_id: encode(row.text) for row in docs}
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            pack_ids(ids[chunk.doc_id][chunk.start :][:2048])
        )
    loads = validate_bin_loads((c.sequence_id, c.offset, c.length) for c in chunks)
    assert sum(loads.values()) == sum(map(len, ids.values()))
    assert max(loads.values()) == 2048
    assert len(loads) <= 1.005 * sum(loads.values()) / 2048
