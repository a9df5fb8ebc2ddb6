import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from streamlayers.llm.jobs import COUNTING_VOCABULARY, document_token_counts
from streamlayers.llm.token_counts import UnigramCounter, count_tokens
from streamlayers.llm.token_ids import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
)

# Serialized protobuf fields of a SentencePiece model: the unigram model type and the <unk> piece.
UNIGRAM_TYPE = b"\x12\x02\x18\x01"
UNKNOWN_PIECE = b"\x0a\x09\x0a\x05<unk>\x18\x02"


def make_synthetic_model(scores: dict[str, float]) -> bytes:
    def encode_field(payload: bytes) -> bytes:
        return b"\x0a" + bytes([len(payload)]) + payload

    pieces = (
        encode_field(text.encode()) + b"\x15" + struct.pack("<f", scores[text])
        for text in scores
    )
    return UNKNOWN_PIECE + b"".join(map(encode_field, pieces)) + UNIGRAM_TYPE


def reference_token_counts(model: bytes, texts) -> list[int]:
    tokenizer = SentencePieceProcessor(model_proto=model + UNIGRAM_TYPE)
    return [len(tokenizer.encode(text or "")) for text in texts]


def test_tied_segmentations_prefer_longer_last_piece():
    scores = {"▁": -1, "a": -1, "b": -1, "c": -1, "▁ab": -3, "bc": -2}
    counts = UnigramCounter(make_synthetic_model(scores)).count(pa.array(["abc", "ab"]))
    assert counts.to_pylist() == [3, 1]


@pytest.mark.parametrize("unit", [1, 0.1, 777.7])
@pytest.mark.parametrize("letters", ["abc", "abc▁"])
def test_counts_match_sentencepiece_with_tied_scores(unit, letters):
    rng = random.Random(16)
    pieces = ["".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(70)]
    pieces += ["▁", "▁a", "éa"]
    model = make_synthetic_model(
        {piece: -unit * (len(piece) + rng.randint(0, 1)) for piece in pieces}
    )
    texts = [
        "".join(rng.choices("aaabbbccc é東", k=rng.randint(0, 400))) for _ in range(150)
    ]
    counter = UnigramCounter(model)
    expected = reference_token_counts(model, texts)
    assert counter.count(pa.array(texts)).to_pylist() == expected
    assert [counter.count(pa.array([text]))[0].as_py() for text in texts] == expected


def test_counts_match_sentencepiece_on_edge_cases_and_long_texts(spark):
    path = tokenizer_file(COUNTING_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41> ▁ a   b ",
        "7 " + generate_text(random.Random(17), 40_000),
    ]
    counts_df = count_tokens(make_documents(spark, texts), path)
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(
        Path(path).read_bytes(), texts
    )


def test_counts_match_sentencepiece_on_sample_corpus(spark, small_shop):
    texts = collect_by_doc_id(
        spark.read.parquet(f"{small_shop}/documents.parquet"), "text"
    )
    model = Path(tokenizer_file(COUNTING_VOCABULARY)).read_bytes()
    assert collect_by_doc_id(
        document_token_counts(spark, small_shop), "n_tokens"
    ) == reference_token_counts(model, texts)
