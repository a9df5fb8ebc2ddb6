"""Count the tokens produced by a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds vocabulary matches, and the Viterbi pass tracks only the best score
and piece count at each position, so no lattice or backtracking is needed. Counts match
SentencePiece's unigram encoder because ties are broken the same way:

* Scores accumulate in single precision and are rebased to zero once they pass ``RESCALE_AT``.
* A path replaces another only with a strictly higher score, so ties go to the longer last piece.
* An out-of-vocabulary character scores ``UNKNOWN_PENALTY`` below the lowest-scoring piece. With
  byte fallback it counts as one token per UTF-8 byte; otherwise consecutive unknowns count as one.
"""

import math
import re
from array import array
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from streamlayers.llm.tasks import text_udf_column, text_slices
from streamlayers.llm.words import WordCache, offsets_of

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
RESCALE_AT = 100_000.0
# Approximate cost of one vectorized step over many texts, relative to a scalar step over one text.
STEP_COST = 20
VECTORIZED_BATCH_BYTES = 24 << 20
FRAME_STEPS = 32

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


class UnigramCounter:
    """A token counter that treats a SentencePiece model's pieces and scores as a unigram model.

    All pieces matching at a position are prefixes of the longest match, so each position maps to
    one lookup table *row*: the index of that piece. The first four rows represent unmatched
    characters, by UTF-8 byte length. A *tally* is a packed count: twice the piece count, plus one
    if the path ends in a run of unknown characters.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        special_checks = processor.is_control, processor.is_unknown, processor.is_unused
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in piece_ids
            if not any(
                check(piece_id) for check in (*special_checks, processor.is_byte)
            )
        }
        self._has_bytes = any(map(processor.is_byte, piece_ids))
        self._by_word = " " not in processor.normalize("a b") and not any(
            re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in scores
        )

        unknown_step = (1, float(np.float32(min(scores.values()) - UNKNOWN_PENALTY)))
        self._steps = [[unknown_step] for _ in range(4)]
        self._unknown_bytes = [1, 2, 3, 4]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece in sorted(scores, key=len):
            self._automaton.add_word(piece, len(self._steps))
            prefixes = (piece[:length] for length in range(1, len(piece) + 1))
            steps = [
                (len(prefix), scores[prefix]) for prefix in prefixes if prefix in scores
            ]
            self._steps.append(steps if piece[0] in scores else [unknown_step, *steps])
            self._unknown_bytes.append(
                0 if piece[0] in scores else len(piece[0].encode())
            )
        self._automaton.make_automaton()

        self._lengths = np.array([steps[-1][0] for steps in self._steps], np.int32)
        self._scores = np.full(
            (self._lengths.max(), len(self._steps)), -np.inf, np.float32
        )
        for row, steps in enumerate(self._steps):
            for length, score in steps:
                self._scores[length - 1, row] = score
        self._row_type = np.min_scalar_type(len(self._steps))
        self._words = WordCache(self._rows_of_words)

    def count(self, texts: pa.Array) -> pa.Array:
        chunk_matches = (self._rows_of(texts[chunk]) for chunk in text_slices(texts))
        rows, lengths = map(np.concatenate, zip(*chunk_matches))
        starts = offsets_of(lengths)

        # Process the longest texts individually when that is cheaper than vectorizing them.
        order = np.argsort(-lengths)
        num_scalar = np.argmin(
            offsets_of(lengths[order]) + STEP_COST * np.append(lengths[order], 0)
        )
        tallies = np.zeros(len(lengths), np.int64)
        for index in order[:num_scalar]:
            tallies[index] = self._tally_one(rows[starts[index] : starts[index + 1]])
        vectorized = order[num_scalar:]
        tallies[vectorized] = self._tally_many(
            rows, starts[vectorized], lengths[vectorized]
        )
        return pa.array(tallies // 2)

    def _longest_matches(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        rows = np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, code_points, side="right"
        ).astype(np.int32)
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int32)
        end_positions, matched_rows = matches.reshape(-1, 2).T
        np.maximum.at(
            rows, end_positions + 1 - self._lengths[matched_rows], matched_rows
        )
        return rows.astype(self._row_type)

    def _rows_of_words(self, words: pa.Array) -> pa.Array:
        packed = self._longest_matches(
            " ".join(words.to_numpy(zero_copy_only=False))
        ).tobytes()
        itemsize = self._row_type.itemsize
        bounds = pairwise(
            (offsets_of(pc.utf8_length(words).to_numpy() + 1) * itemsize).tolist()
        )
        return pa.array(
            [packed[start : end - itemsize] for start, end in bounds], pa.binary()
        )

    def _rows_of(self, texts: pa.Array) -> tuple[np.ndarray, list[int]]:
        """Normalize the texts and return each character's lookup row and each text's length.

        If no piece crosses a word boundary, matches are cached per word.
        """
        normalized = [self._processor.normalize(text) for text in texts.to_pylist()]
        lengths = list(map(len, normalized))
        mark = SPACE_MARK
        if not self._by_word:
            return np.concatenate(list(map(self._longest_matches, normalized))), lengths
        spaced = [
            text.replace(mark, f" {mark}").replace(f"{mark} ", mark)
            for text in normalized
        ]
        words = pc.split_pattern(pa.array(spaced), " ").flatten().dictionary_encode()
        word_rows = self._words.of(words.dictionary).take(words.indices)
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], word_rows), b""
        )
        return np.frombuffer(joined[0].as_py(), self._row_type), lengths

    def _after_unknown(self, tally, num_bytes):
        return tally + 2 * num_bytes if self._has_bytes else tally + 3 * (1 - tally % 2)

    def _tally_one(self, rows: np.ndarray) -> int:
        max_piece_len = len(self._scores)
        # Scores are rounded to single precision by storing them in this array.
        best = array("f", [0]) + array("f", [-math.inf]) * (len(rows) + max_piece_len)
        tallies = array("q", [0]) * len(best)
        for start, row in enumerate(memoryview(rows)):
            path_score, tally = best[start], tallies[start]
            if abs(path_score) > RESCALE_AT:
                for position in range(start + 1, start + max_piece_len):
                    best[position] -= path_score
                path_score = 0.0
            unknown_bytes = self._unknown_bytes[row]
            for length, score in self._steps[row]:
                end = start + length
                if path_score + score > (previous_best := best[end]):
                    best[end] = path_score + score
                    if best[end] > previous_best:
                        if unknown_bytes and length == 1:
                            tallies[end] = self._after_unknown(tally, unknown_bytes)
                        else:
                            tallies[end] = (tally | 1) + 1
        return tallies[len(rows)]

    def _tally_many(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized Viterbi pass with one column per text, in descending ``lengths`` order.

        Only a sliding window of positions is kept in memory, advancing every ``FRAME_STEPS`` steps.
        """
        max_piece_len = len(self._scores)
        unknown_bytes = np.array(self._unknown_bytes)
        result = np.zeros(len(lengths), np.int64)
        # For each position, the number of texts that extend past it.
        active_counts = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0) + 1)
        ).tolist()
        best = np.full(
            (FRAME_STEPS + max_piece_len, active_counts[0]), -np.inf, np.float32
        )
        tallies = np.zeros(best.shape, np.int32)
        best[0], offset = 0, 0
        for position, (active, next_active) in enumerate(
            zip(active_counts, active_counts[1:])
        ):
            if offset == FRAME_STEPS:
                for window in (best, tallies):
                    window[:max_piece_len, :active] = window[offset:, :active]
                best[max_piece_len:, :active], offset = -np.inf, 0
            scores = best[offset : offset + max_piece_len + 1, :active]
            counts = tallies[offset : offset + max_piece_len + 1, :active]
            if len(to_rescale := np.flatnonzero(np.abs(scores[0]) > RESCALE_AT)):
                scores[:, to_rescale] -= scores[0, to_rescale]
            row = rows[starts[:active] + position].astype(np.intp)
            lookahead = slice(1, self._lengths[row].max() + 1)
            candidate_scores = (
                self._scores[: lookahead.stop - 1].take(row, axis=1) + scores[0]
            )
            improved = candidate_scores > scores[lookahead]
            np.maximum(scores[lookahead], candidate_scores, out=scores[lookahead])
            counts[lookahead] += improved * ((counts[0] | 1) + 1 - counts[lookahead])
            if len(unknown := np.flatnonzero(unknown_bytes[row] * improved[0])):
                byte_lengths = unknown_bytes[row[unknown]]
                counts[1, unknown] = self._after_unknown(
                    counts[0, unknown], byte_lengths
                )
            result[next_active:active] = counts[1, next_active:]
            offset += 1
        return result


_get_counter = lru_cache(maxsize=1)(UnigramCounter)


def _count(model: bytes, texts: pa.Array) -> pa.Array:
    return _get_counter(model).count(texts)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``n_tokens`` column for each full text (0 if null or empty), without a shuffle.

    ``model_file`` is a SentencePiece model that only needs to be readable on the driver. It is
    always applied as a unigram model, even if it was trained with BPE.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    counts = text_udf_column(
        docs, lambda texts: _count(model.value, texts), "BIGINT", VECTORIZED_BATCH_BYTES
    )
    return docs.withColumn("n_tokens", counts)
