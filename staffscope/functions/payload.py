"""Reading staged JSON payloads.

Payloads are parsed once per row into a map of key to value text.  A value
counts when it is a JSON number or a string holding a finite number; booleans,
objects, text, JSON null and absent keys are missing.  Anything that is not a
JSON object (invalid text included) parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload keys of each assessment type, in the order the instruments list them.
BIG_FIVE_TRAITS = ["openness", "conscientiousness", "extraversion", "agreeableness", "neuroticism"]
PSYCAP_DIMENSIONS = ["hope", "self_efficacy", "resilience", "optimism"]
DARK_TETRAD_TRAITS = ["machiavellianism", "narcissism", "psychopathy", "sadism"]
HOLLAND_TYPES = ["realistic", "investigative", "artistic", "social", "enterprising", "conventional"]
HOLLAND_LETTERS = ["R", "I", "A", "S", "E", "C"]

ASSESSMENT_KEYS = {
    "BigFive": BIG_FIVE_TRAITS,
    "PsyCap": PSYCAP_DIMENSIONS,
    "DarkTetrad": DARK_TETRAD_TRAITS,
    "Holland": HOLLAND_TYPES,
}


def parsed(raw: Column) -> Column:
    """The payload as a map of key to value text; NULL unless it is a JSON object.

    One parse per row.  The parser ignores what follows a complete value.  Nothing can
    follow an object whose first closing brace ends the text, as in most payloads.
    Any other text is read as the first of exactly two list elements: text after the object
    then breaks the list or changes its length.  A JSON array, a scalar and
    invalid text all give NULL.  Numbers and strings become their text, booleans
    ``true``/``false``, nested values their JSON text and JSON null a NULL value.
    """
    flat = F.try_variant_get(F.try_parse_json(raw), "$", "map<string,string>")
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), raw, F.lit(",{}]"))), "$", "array<map<string,string>>")
    return F.when(F.instr(raw, "}") == F.length(raw), flat).otherwise(F.when(F.size(both) == 2, F.get(both, 0)))


def is_object(values: Column) -> Column:
    """True for a JSON object payload, false for other JSON and for invalid text."""
    return values.isNotNull()



def number(values: Column, key: str) -> Column:
    """The key's value as a double, or NULL when it is not a finite number.

    JSON numbers and numeric strings both arrive as text and cast; booleans,
    objects, arrays and other text fail the cast.
    """
    return finite_number(values[key])


def finite_number(text: Column) -> Column:
    """Text as a double, or NULL when it is no decimal number."""
    value = text.try_cast("double")
    # The cast also takes "1.5d", "1.5f" and hexadecimal text.
    decimal = ~text.rlike(r"[dDfF] *\z|[xX]")
    return F.when((F.abs(value) < F.lit(float("inf"))) & decimal, value)  # NaN counts as larger than infinity
