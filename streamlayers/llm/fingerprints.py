"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

This is one-permutation MinHash (Li, Owen and Zhang, 2012): every shingle is hashed once, the
hash's top bits select a bin, and each bin keeps its minimum. Empty bins are filled by optimal
densification (Shrivastava, 2017), and only the low-order bits of a bin are stored (Li and König,
"b-Bit Minwise Hashing", 2010). The implementation uses only column expressions, with no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_min,
    bit_count,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    printf,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from streamlayers.llm.expressions import bind

WORD_BITS = 64


def _index_sequence(count: int) -> Column:
    return sequence(lit(0).cast("long"), lit(count - 1).cast("long"))


def _low_bits(value: Column, bits: int) -> Column:
    return value.bitwiseAND((1 << bits) - 1)


def _concat_bits(high: Column, low: Column, bits: int) -> Column:
    return shiftleft(high, bits).bitwiseOR(_low_bits(low, bits))


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme with ``bins`` values of ``bits`` bits over shingles of ``width`` words.

    Text is lowercased and split on whitespace. A text with fewer than ``width`` words forms a
    single shingle. This includes null and blank texts, which are therefore similar only to each
    other.
    """

    bins: int = 128
    bits: int = 8
    width: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be a power of two up to 32")
        if self.bins.bit_count() != 1 or self.bins * self.bits < WORD_BITS:
            raise ValueError(
                f"bins must be a power of two that fills at least {WORD_BITS} bits"
            )
        if self.width < 1:
            raise ValueError("A shingle needs at least one word")

    def fingerprint(self, text: Column) -> Column:
        """Return the text's bin values, packed into an array of 64-bit words."""
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        steps = self._sorted_hashes, self._minima, self._densified, self._packed
        return reduce(bind, steps, words)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, between 0 and 1, from two fingerprints.

        Corrects for bins with different minima colliding with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, WORD_BITS, self.bits))

        def count_mismatches(xor_word: Column) -> Column:
            if self.bits > 1:
                shifted = (
                    shiftrightunsigned(xor_word, shift) for shift in range(self.bits)
                )
                xor_word = reduce(Column.bitwiseOR, shifted).bitwiseAND(low_bit_mask)
            return bit_count(xor_word)

        xor_words = zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        mismatches = aggregate(
            xor_words, lit(0), lambda acc, x: acc + count_mismatches(x)
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return bind(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    @property
    def _bin_bits(self) -> int:
        return self.bins.bit_length() - 1

    def _bin(self, hash_: Column) -> Column:
        return shiftrightunsigned(hash_, WORD_BITS - self._bin_bits)

    def _sorted_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                *(get(words, start + offset) for offset in range(self.width))
            )

        starts = sequence(lit(0), greatest(size(words) - self.width, lit(0)))
        return sort_array(transform(starts, hash_shingle))

    def _minima(self, hashes: Column) -> Column:
        """Return each bin's minimum, which is its first hash because the input is sorted."""
        return F.filter(
            hashes,
            lambda hash_, i: ~self._bin(hash_).eqNullSafe(
                self._bin(get(hashes, i - 1))
            ),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins and return one entry per bin, in order, with its value in the low bits.

        Each empty bin has its own pseudorandom ordering of all bins, the same for every text, and
        uses the first non-empty one as its donor. The donor's value is rehashed so that bins with
        the same donor do not have correlated collisions.
        """

        def fill_empty_bin(bin_id: Column) -> Column:
            def donor_sort_key(min_hash: Column, i: Column) -> Column:
                return _concat_bits(
                    xxhash64(bin_id, self._bin(min_hash)), i, self._bin_bits
                )

            donor = _low_bits(
                array_min(transform(minima, donor_sort_key)), self._bin_bits
            ).cast("int")
            return _concat_bits(bin_id, xxhash64(bin_id, get(minima, donor)), self.bits)

        entries = transform(minima, lambda x: _concat_bits(self._bin(x), x, self.bits))
        empty_bins = array_except(
            _index_sequence(self.bins), transform(minima, self._bin)
        )
        return sort_array(concat(entries, transform(empty_bins, fill_empty_bin)))

    def _packed(self, entries: Column) -> Column:
        bins_per_word = WORD_BITS // self.bits

        def pack_word(word_index: Column) -> Column:
            return aggregate(
                F.slice(
                    entries, (word_index * bins_per_word + 1).cast("int"), bins_per_word
                ),
                lit(0).cast("long"),
                lambda acc, entry: _concat_bits(acc, entry, self.bits),
            )

        return transform(_index_sequence(self.bins // bins_per_word), pack_word)


def as_hex(fingerprint: Column) -> Column:
    return array_join(
        transform(fingerprint, lambda word: printf(lit("%016x"), word)), ""
    )


def add_fingerprints(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` of each row's full text. Identical texts get identical fingerprints."""
    return docs.withColumn("fingerprint", scheme.fingerprint(col("text")))
