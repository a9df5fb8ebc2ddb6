"""Dense features for toxicity classification, computed over a batch of complete texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamlayers.llm.words import Words, sorted_distinct

# Common English insults. Corpus-specific and non-English insults are learned from labels.
INSULTS = """
    asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak garbage
    idiot idiots imbecile jerk liar loser losers moron morons pathetic scum scumbag stupid trash
    ugly useless vermin worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch euer
    tu toi ton ta tes vous votre vos
    tú te ti tus usted ustedes vosotros
""".split()

# Maps leetspeak characters in obfuscated words to the letters they replace.
LOOKALIKES = dict(zip("013457@$!", "oieastasi"))

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
STEM_LETTERS = 5
STRONG_WEIGHT_THRESHOLD = 0.5
PASSAGE_WORDS = 100

# Toxicity is monotonically non-decreasing in these features. The trees break split ties by feature
# order, so the passage feature comes first: surrounding clean text cannot dilute it.
LEXICON_FEATURES = (
    "densest_passage",
    "insult_count",
    "insult_density",
    "learnt_density",
    "strong_count",
    "strong_density",
    "strongest_word",
    "stem_density",
    "strongest_stem",
    "second_person_proximity",
)
STYLE_FEATURES = (
    "log_words",
    "second_person_rate",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)
FEATURES = LEXICON_FEATURES + STYLE_FEATURES


@dataclass(frozen=True)
class Lexicon:
    """Toxicity weights (0 to 1) for words and stems. Stems end in a hyphen."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        indices = pc.index_in(terms, self.terms).fill_null(len(self.weights))
        return np.append(self.weights, 0.0)[indices.to_numpy()]


def _to_numpy_mask(condition: pa.Array) -> np.ndarray:
    return condition.to_numpy(zero_copy_only=False)


class NormalizedTexts:
    """A batch of texts with a lowercased, deobfuscated vocabulary."""

    def __init__(self, texts: pa.Array):
        self._words = Words.of(texts)
        self._owners = self._words.owners
        self._bare = pc.utf8_trim(self._words.vocabulary, PUNCTUATION)
        lowercased = pc.utf8_lower(self._bare)
        self._disguised = pc.match_substring_regex(
            lowercased, r"[a-z][\d@$!*#._]+[a-z]|^\d[a-z]{3}"
        )
        deobfuscated = lowercased.filter(self._disguised)
        for lookalike, letter in LOOKALIKES.items():
            deobfuscated = pc.replace_substring(deobfuscated, lookalike, letter)
        deobfuscated = pc.replace_substring_regex(deobfuscated, "[*#._]", "")
        self._plain = pc.replace_with_mask(lowercased, self._disguised, deobfuscated)
        self._stems = pc.utf8_replace_slice(self._plain, STEM_LETTERS, 2**31 - 1, "-")

    def term_counts(self, group_ids: np.ndarray) -> pa.RecordBatch:
        """Return the document frequency ``n`` per ``term`` and zero-based ``group``."""
        terms = pa.concat_arrays([self._plain, self._stems]).dictionary_encode()
        term_codes = (
            terms.indices.to_numpy()
            .astype(np.int64)
            .reshape(2, -1)[:, self._words.codes]
        )
        term_idx, text_idx = np.divmod(
            sorted_distinct((term_codes << 32 | self._owners).ravel()), 1 << 32
        )
        packed_keys, counts = np.unique(
            term_idx << 32 | group_ids[text_idx], return_counts=True
        )
        term_idx, group_idx = np.divmod(packed_keys, 1 << 32)
        return pa.record_batch(
            [terms.dictionary.take(term_idx), group_idx, counts], ["term", "group", "n"]
        )

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return a matrix with one row per text and one column per name in ``FEATURES``."""
        raw_vocab = self._words.vocabulary
        word_counts = np.maximum(self._words.counts, 1)
        word_weights = lexicon.weigh(self._plain)
        stem_weights = lexicon.weigh(self._stems)
        is_insult = _to_numpy_mask(pc.is_in(self._plain, pa.array(INSULTS)))
        is_second_person = _to_numpy_mask(
            pc.is_in(self._plain, pa.array(SECOND_PERSON))
        )
        word_lengths = pc.utf8_length(self._bare).to_numpy()
        insult_count = self._total(is_insult)
        strong_count = self._total(word_weights >= STRONG_WEIGHT_THRESHOLD)
        toxicity = np.maximum(word_weights, is_insult) ** 2
        columns = {
            "insult_count": insult_count,
            "insult_density": insult_count / word_counts,
            "learnt_density": self._total(word_weights**2) / word_counts,
            "strong_count": strong_count,
            "strong_density": strong_count / word_counts,
            "strongest_word": self._peak(*self._occurrences(word_weights)),
            "densest_passage": self._densest_passage(toxicity),
            "stem_density": self._total(stem_weights**2) / word_counts,
            "strongest_stem": self._peak(*self._occurrences(stem_weights)),
            "second_person_proximity": self._proximity(toxicity, is_second_person),
            "log_words": np.log1p(self._words.counts),
            "second_person_rate": self._total(is_second_person) / word_counts,
            "capitals_rate": self._total(
                _to_numpy_mask(pc.utf8_is_upper(raw_vocab)) & (word_lengths > 1)
            )
            / word_counts,
            "exclamation_rate": self._total(
                pc.count_substring(raw_vocab, "!").to_numpy()
            )
            / word_counts,
            "punctuation_rate": self._total(
                pc.utf8_length(raw_vocab).to_numpy() - word_lengths
            )
            / word_counts,
            "obfuscation_rate": self._total(_to_numpy_mask(self._disguised))
            / word_counts,
        }
        return np.column_stack([columns[name] for name in FEATURES])

    def _occurrences(self, vocab_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and values of tokens whose vocabulary value is nonzero."""
        positions = np.flatnonzero((vocab_values > 0)[self._words.codes])
        return positions, vocab_values[self._words.codes[positions]]

    def _total(self, vocab_values: np.ndarray) -> np.ndarray:
        positions, values = self._occurrences(vocab_values)
        return np.bincount(self._owners[positions], values, len(self._words.counts))

    def _peak(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(len(self._words.counts))
        np.maximum.at(max_values, self._owners[positions], values)
        return max_values

    def _densest_passage(self, toxicity: np.ndarray) -> np.ndarray:
        """Return each text's maximum toxicity sum over a window of ``PASSAGE_WORDS`` words."""
        positions, values = self._occurrences(toxicity)
        window_ends = np.minimum(
            positions + PASSAGE_WORDS, self._words.offsets[self._owners[positions] + 1]
        )
        # Sum in whole thousandths so results are exact and independent of other texts in the batch.
        prefix_sums = np.append(0, np.cumsum(np.rint(values * 1000)))
        return (
            self._peak(
                positions,
                prefix_sums[np.searchsorted(positions, window_ends)] - prefix_sums[:-1],
            )
            / 1000
        )

    def _proximity(
        self, toxicity: np.ndarray, is_second_person: np.ndarray
    ) -> np.ndarray:
        """Return each text's maximum ratio of word toxicity to second-person pronoun distance."""
        positions, values = self._occurrences(toxicity * ~is_second_person)
        pronoun_positions, _ = self._occurrences(is_second_person)
        inverse_distance = np.zeros(len(positions))
        for side in (-1, 0) if len(pronoun_positions) else ():
            nearest = pronoun_positions.take(
                np.searchsorted(pronoun_positions, positions) + side, mode="clip"
            )
            same_text = self._owners[nearest] == self._owners[positions]
            inverse_distance = np.maximum(
                inverse_distance, same_text / np.abs(nearest - positions)
            )
        return self._peak(positions, values * inverse_distance)
