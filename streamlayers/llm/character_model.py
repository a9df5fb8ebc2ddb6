"""Distinguish random strings from ordinary identifiers using two character-level Markov chains.

Training and scoring are DataFrame operations. The model stores one log-likelihood ratio per
character bigram, so its size depends only on the alphabet.
"""

import json
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    initcap,
    instr,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    repeat,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from streamlayers.llm.expressions import bind

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Symbol 0 represents both the start of a string and any character outside the alphabet.
SYMBOLS = len(ALPHABET) + 1
SMOOTHING = 0.02
EXCERPT_CHARACTERS = 120

# Words commonly used in identifiers in source code and configuration files.
CODE_WORDS = """
    abstract access account adapter address application array async authentication background
    backup buffer builder button cache callback channel check class client column command
    component configuration connection container content context controller convert count create
    current customer database debug default delete description directory document download element
    environment error event exception execute export factory field file filter format function get
    global group handler header helper http image implementation import index initialize input
    instance interface internal item java json key layout length level library list listener load
    local lock manager mapping max memory message method model module name network node number
    object option order output package page parameter parse path payment policy pool process
    product project property provider proxy public query queue read record request resource
    response result retry row schema search security server service session set settings size
    source start state status storage stream string support system table target task template test
    thread time timeout type update user utils validate value variable version view window worker
    write
""".split()


def _transition_indices(text: Column) -> Column:
    """Return the index of the bigram that each character forms with its predecessor."""
    symbols = transform(
        split(text, ""), lambda character: instr(lit(ALPHABET), character)
    )

    def encode_bigrams(symbols: Column) -> Column:
        def encode_bigram(symbol: Column, position: Column) -> Column:
            return coalesce(get(symbols, position - 1), lit(0)) * SYMBOLS + symbol

        return transform(symbols, encode_bigram)

    return bind(symbols, encode_bigrams)


@dataclass(frozen=True)
class CharacterModel:
    ratios: tuple[float, ...]

    def log_likelihood_ratio(self, text: Column) -> Column:
        """Return ``ln(P(text | random string) / P(text | identifier))``."""
        # Spark folds this into one constant, whereas a list would be thousands of literals.
        ratios = from_json(lit(json.dumps(self.ratios)), "ARRAY<DOUBLE>")
        return aggregate(
            _transition_indices(text),
            lit(0.0),
            lambda acc, bigram: acc + get(ratios, bigram),
        )


def _log_probabilities(counts: list[int]) -> list[float]:
    """Return one chain's log transition probabilities, smoothed with a uniform distribution."""
    result = []
    for start in range(0, len(counts), SYMBOLS):
        row = [count + 1 / SYMBOLS for count in counts[start : start + SYMBOLS]]
        scale = (1 - SMOOTHING) / sum(row)
        result += [math.log(count * scale + SMOOTHING / SYMBOLS) for count in row]
    return result


def train_character_model(samples: DataFrame) -> CharacterModel:
    """Fit the model from transition counts in ``sample``, labelled by boolean ``is_secret``.

    Rows with a null in either column or an empty sample are ignored. A class with no samples gets
    uniform transition probabilities.
    """
    valid = samples.filter(isnotnull("is_secret") & (col("sample") != ""))
    bigrams = valid.select(
        "is_secret", explode(_transition_indices(col("sample"))).alias("pair")
    )
    counts = {is_secret: [0] * SYMBOLS**2 for is_secret in (True, False)}
    for is_secret, bigram, count in (
        bigrams.groupBy("is_secret", "pair").count().collect()
    ):
        counts[is_secret][bigram] = count
    log_probs = zip(_log_probabilities(counts[True]), _log_probabilities(counts[False]))
    return CharacterModel(
        tuple(round(secret - non_secret, 2) for secret, non_secret in log_probs)
    )


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    """Generate pseudorandom strings in the encodings commonly used for keys and tokens."""
    hexadecimal = sha2(col("id").cast("string"), 256)
    base64 = substring(F.base64(unhex(hexadecimal)), 1, 40)
    base62 = translate(base64, "+/", "")
    variants = array(
        substring(hexadecimal, 1, 40),
        upper(substring(hexadecimal, 41, 24)),
        base64,
        translate(base64, "+/", "-_"),
        upper(base62),
        lower(base62),
    )
    return spark.range(count).select(explode(variants).alias("sample"))


def _generate_identifiers(phrases: DataFrame) -> DataFrame:
    """Generate identifiers in common naming conventions from arrays of lowercase ``words``."""
    pascal_case = array_join(transform("words", lambda word: initcap(word)), "")
    number = pmod(xxhash64("words"), 100_000_000).cast("string")
    variants = array(
        *(array_join("words", separator) for separator in ("", "_", "-", "/")),
        pascal_case,
        upper(array_join("words", "_")),
        concat_ws("_", get("words", 0), number, get("words", 1)),
    )
    return phrases.select(explode(variants).alias("sample"))


def _generate_placeholders(spark: SparkSession, count: int) -> DataFrame:
    """Generate strings of one repeated character, as in separator lines and masked keys."""
    character = substring(lit(ALPHABET), (col("id") % len(ALPHABET)).cast("int") + 1, 1)
    return spark.range(count).select(repeat(character, 24).alias("sample"))


def build_labelled_samples(docs: DataFrame, max_phrases: int = 3_000) -> DataFrame:
    """Build synthetic training samples for a corpus with no labelled secrets.

    Secrets mimic real key formats. Identifiers are built from ``max_phrases`` combinations of
    ``CODE_WORDS``, plus one phrase from each of up to ``max_phrases`` documents, so that long words
    in the corpus's own languages are not classified as secrets.
    """
    spark = docs.sparkSession
    all_excerpts = docs.filter(col("text") != "").select(
        substring("text", (length("text") / 2).cast("int"), EXCERPT_CHARACTERS).alias(
            "excerpt"
        )
    )
    excerpt_hash = xxhash64("excerpt")
    buckets = all_excerpts.groupBy(pmod(excerpt_hash, max_phrases))
    sampled_excerpts = buckets.agg(min_by("excerpt", excerpt_hash).alias("excerpt"))
    words = regexp_extract_all(
        lower("excerpt"), lit(r"(?<![a-z\d])[a-z]{3,}(?![a-z\d])"), 0
    )
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    word_indices = [
        pmod(F.hash("id", lit(position)), len(CODE_WORDS)) for position in range(5)
    ]
    phrases = sampled_excerpts.select(F.slice(words, 1, 8).alias("words")).union(
        spark.range(max_phrases).select(
            array(*(get(vocabulary, i) for i in word_indices))
        )
    )
    secrets = _generate_random_strings(spark, max_phrases).withColumn(
        "is_secret", lit(True)
    )
    non_secrets = _generate_identifiers(phrases).union(
        _generate_placeholders(spark, max_phrases // 4)
    )
    return secrets.union(non_secrets.withColumn("is_secret", lit(False)))
