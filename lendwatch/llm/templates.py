"""Convert texts to templates: token sequences with numbers, names and units replaced by typed placeholders.

A token's type does not depend on context, so a passage has the same template wherever it is quoted.
Tokens are only compared for equality, so each is stored as its 64-bit hash and each placeholder as a small integer.
"""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_digest

NUMBER, NAME, UNIT, PRONOUN = range(4)

# English words replaced by placeholders. Pronouns are included because they change with the names they refer to.
_COUNTABLE_UNITS = """
    cent dollar euro pound millimeter centimeter meter metre kilometer kilometre yard mile gram kilogram
    ounce ton liter litre cup pint gallon second minute hour day week month year degree
    """.split()
_PLURAL_TO_SINGULAR = {
    "feet": "foot",
    "inches": "inch",
    "lbs": "lb",
    **{f"{unit}s": unit for unit in _COUNTABLE_UNITS},
}
_SLOT_WORDS = {
    NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
        billion dozen
        """.split(),
    PRONOUN: "he she him her his hers himself herself".split(),
    UNIT: [
        *"$ € £ ¥ % ° mm cm km mg kg oz ml mph kph percent".split(),
        *_PLURAL_TO_SINGULAR,
        *_PLURAL_TO_SINGULAR.values(),
    ],
}
# Kana and Chinese characters are written without spaces, so each one is a separate token.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°{_CJK_RANGES}\p{{N}}]"


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: the hashed lowercase ``words`` and their ``template``.

    Punctuation is dropped. Mixed-case words are treated as names, even at the start of a sentence.
    """
    return (
        texts.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("tokens", lambda token: xxhash64(lower(token))))
        .withColumn("template", zip_with("tokens", "words", _placeholder))
        .drop("text", "tokens")
    )


def normalize_unit(unit: Column) -> Column:
    """Map the hash of a plural unit to the hash of its singular, leaving other values unchanged."""
    plurals, singulars = (
        lit(_hash_words(words))
        for words in (_PLURAL_TO_SINGULAR, _PLURAL_TO_SINGULAR.values())
    )
    return coalesce(try_element_at(map_from_arrays(plurals, singulars), unit), unit)


def _placeholder(token: Column, word: Column) -> Column:
    slot_type = coalesce(
        *(
            when(word.isin(_hash_words(words)), slot)
            for slot, words in _SLOT_WORDS.items()
        )
    )
    return (
        when(word.isin(_hash_words(chain(*_SLOT_WORDS.values()))), slot_type)
        .when((token < ":") & (token >= "0"), NUMBER)
        .when((xxhash64(token) != word) & (token != upper(token)), NAME)
        .otherwise(word)
    )


def _hash_words(words: Iterable[str]) -> list[int]:
    """Hash each word to the same value as Spark's ``xxhash64``."""
    return [
        int.from_bytes(xxh64_digest(word.encode(), seed=42), signed=True)
        for word in words
    ]
