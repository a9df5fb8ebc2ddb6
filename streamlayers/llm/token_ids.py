"""Encode text with a ``tokenizers`` file, packing token IDs as little-endian 32-bit integers."""

import os
import struct
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from streamlayers.llm.words import WordCache, Words

ID_BYTES = 4

_WHITESPACE_PROBE_TEXT = " It's  two\twords,\r\nor 12 of them. "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _CachingTokenizer:
    """A tokenizer with a per-process cache of token IDs by word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.words = WordCache(
            lambda words: pa.array(self.encode(words.to_pylist()), pa.binary())
        )

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        encode = self._tokenizer.encode
        return [pack_ids(encode(text, add_special_tokens=False).ids) for text in texts]


_get_tokenizer = lru_cache(maxsize=1)(_CachingTokenizer)


@dataclass(frozen=True)
class TokenEncoder:
    """A serializable tokenizer that executors can use without access to the tokenizer file.

    Use ``by_word`` for tokenizers that split on whitespace and discard it. Encoding each distinct
    word only once produces the same IDs several times faster.
    """

    definition: str
    by_word: bool

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> "TokenEncoder":
        definition = Path(path).read_text(encoding="utf-8")
        if by_word:
            text_ids, *word_ids = _get_tokenizer(definition).encode(
                [_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split()]
            )
            if text_ids != b"".join(word_ids):
                raise ValueError(
                    f"{path} encodes white space, so it cannot be applied by word"
                )
        return cls(definition, by_word)

    def encode(self, texts: pa.Array) -> list[bytes]:
        tokenizer = _get_tokenizer(self.definition)
        if not self.by_word:
            return tokenizer.encode(texts.to_pylist())
        words = Words.of(texts)
        ids = tokenizer.words.of(words.vocabulary).take(words.codes)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()
