"""Language identification with a byte-level convolutional network.

Each text is split into windows of ``WINDOW_BYTES`` UTF-8 bytes, which overlap so that every filter
covers every position. The windows' log-probabilities are summed, weighted by the fraction of
letter bytes in each window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    isnotnull,
    length,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from streamlayers.llm.byte_network import ByteNetwork, log_softmax, train_network
from streamlayers.llm.expressions import expand_struct
from streamlayers.llm.tasks import text_udf_column, struct_of
from streamlayers.llm.words import offsets_of, spans

UNDETERMINED = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
EXAMPLES_PER_TEXT = 4

# True for ASCII letters and every byte of a multibyte character.
_IS_LETTER_BYTE = np.array(
    [value > 127 or chr(value).isalpha() for value in range(256)]
)


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-padded windows of all texts and the index of each text's first window."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    counts = np.array([max(-(-len(text) // STRIDE), 1) for text in encoded])
    buffer = b"".join(
        text.ljust((count + 1) * STRIDE) for text, count in zip(encoded, counts)
    )
    windows = sliding_window_view(np.frombuffer(buffer, np.uint8), WINDOW_BYTES)[
        ::STRIDE
    ]
    return windows[spans(offsets_of(counts + 1)[:-1], counts)], offsets_of(counts)[:-1]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        if self.network is None:
            return struct_of(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        windows, starts = split_into_windows(texts)
        weights = _IS_LETTER_BYTE[windows].mean(axis=1, keepdims=True)
        logits = np.add.reduceat(
            weights * self.network.log_probabilities(windows), starts
        )
        # A text's windows are correlated, so confidence grows with the square root of their count.
        log_probs = log_softmax(
            logits / np.sqrt(np.maximum(np.add.reduceat(weights, starts), 1))
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(
            has_letter, log_probs.argmax(axis=1), len(self.languages)
        )
        return struct_of(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            score=np.exp(log_probs.max(axis=1)) * has_letter,
        )


def _sample_windows(
    labelled: DataFrame, windows_per_language: int, max_windows: int, seed: int
) -> pa.Table:
    """Sample windows from anywhere in the texts, roughly balanced across languages.

    Windows are hashed into per-language buckets, and each bucket keeps the one with the lowest
    hash. This bounds the size of the aggregate and prevents duplicate texts from biasing it.
    """
    texts = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}")).select(
        col("lang").cast("string"),
        col("text").cast("binary").alias("bytes"),
        xxhash64("text", lit(seed)).alias("luck"),
    )
    n_windows = ceil(length("bytes") / STRIDE)
    indices = (
        pmod(xxhash64("luck", lit(i)), n_windows) for i in range(EXAMPLES_PER_TEXT)
    )
    slices = [
        substring("bytes", (idx * STRIDE + 1).cast("int"), WINDOW_BYTES)
        for idx in indices
    ]
    windows = texts.select("lang", explode(array(*slices)).alias("window"))
    window_hash = xxhash64("window", lit(seed))
    buckets = windows.groupBy(
        "lang", pmod(window_hash, windows_per_language).alias("slot")
    )
    sampled = buckets.agg(min_by("window", window_hash).alias("window"))
    return sampled.orderBy("slot", "lang").limit(max_windows).toArrow()


def train_language_model(
    labelled: DataFrame,
    windows_per_language: int = 8_000,
    max_windows: int = 200_000,
    filters_per_width: int = 16,
    embedding_size: int = 8,
    steps: int = 1_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on rows that have a ``lang`` label and at least one letter in ``text``.

    The network is fitted on a sample of at most ``windows_per_language`` windows per language and
    ``max_windows`` in total. The result is independent of row order and partitioning. With no
    usable rows, the model predicts ``und``. For dozens of languages, increase
    ``filters_per_width`` and ``steps``.
    """
    sample = _sample_windows(labelled, windows_per_language, max_windows, seed)
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    buffer = b"".join(
        window.ljust(WINDOW_BYTES) for window in sample["window"].to_pylist()
    )
    windows = np.frombuffer(buffer, np.uint8).reshape(-1, WINDOW_BYTES)
    widths = FILTER_WIDTHS * filters_per_width
    network = train_network(windows, labels, widths, embedding_size, steps, seed)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1 to every row, without a shuffle.

    Null texts and texts without letters get ``und`` and a score of 0. Ties go to the language
    that sorts first.
    """
    return expand_struct(
        docs, text_udf_column(docs, model.predict, "lang_pred STRING, score DOUBLE")
    )
