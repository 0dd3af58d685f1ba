"""Strict, lossless parsing of JSON of any size, using built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlprep.sources.inference import NO_LENGTH_LIMITS, NO_PARSER_LIMITS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a string literal, a candidate number, or the text between them.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"|[\d-][\d.eE+-]*+|[^"\d-]++'
_NUMBER = r"\A(-?)(\d+)\.?(\d*)[eE]?([+-]?\d*)\z"
# A variant stores numbers of up to _DECIMAL_DIGITS digits as decimals, and others as doubles.
_DECIMAL_DIGITS = 38
_DOUBLE_DIGITS = 15
_DOUBLE_EXPONENT = 300


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value. The result is never null.

    Spark's parser ignores trailing content, so the text is embedded before a marker, once in an
    object and once in an array. Only a single value is valid in both positions.
    """
    marker = F.xxhash64(text).cast("string")
    template = '{"a":%s,"b":[%s],"marker":"%s"}'
    wrapped = F.format_string(template, text, text, marker)
    parsed = F.from_json(
        wrapped, "marker string", {**_STRICT_JSON_OPTIONS, **NO_PARSER_LIMITS}
    )
    return text.isNotNull() & parsed["marker"].eqNullSafe(marker)


def parse_json_strict(text: Column) -> Column:
    """Parse JSON text into a variant, normalizing equal numbers to the same representation.

    Returns null if the text is invalid JSON or cannot be stored losslessly: a duplicate key, a
    number with too many digits, a thousand levels of nesting, or a size over Spark's variant limit.
    """
    array_json = F.concat(F.lit("["), _normalize_numbers(text), F.lit("]"))
    values = F.from_json(array_json, "array<variant>", NO_LENGTH_LIMITS)
    with_json_nulls = F.transform(
        values, lambda value: F.coalesce(value, F.parse_json(F.lit("null")))
    )
    return F.when(is_json(text), F.get(with_json_nulls, 0))


def _normalize_numbers(text: Column) -> Column:
    """Rewrite the numbers in JSON text so that they parse without loss of precision."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    normalized_tokens = F.transform(F.transform(tokens, _parse_token), _format_token)
    # An unrepresentable number becomes "?", which makes the JSON invalid.
    joined = F.array_join(normalized_tokens, "", null_replacement="?")
    return F.when(text.rlike(rf"\d[eE]|[\d.]{{{_DECIMAL_DIGITS}}}"), joined).otherwise(
        text
    )


def _parse_token(token: Column) -> Column:
    """Return a struct of the token and, for numbers, the sign, significand and point position."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(token, _NUMBER, n) for n in range(1, 5)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    return F.struct(
        token.alias("token"),
        (integer_part != "").alias("is_number"),
        sign.alias("sign"),
        F.rtrim(digits, F.lit("0")).alias("digits"),
        (F.length(digits) - F.length(fraction) + shift).alias("point"),
    )


def _format_token(part: Column) -> Column:
    digits = part["digits"]
    point = part["point"]
    n_digits = F.length(part["digits"])
    precision = F.when(point > 0, F.greatest(point, n_digits)).otherwise(
        n_digits - point
    )
    left_pad, right_pad = (
        F.repeat(F.lit("0"), n.cast("int")) for n in (1 - point, point - n_digits)
    )
    insert_pos = F.greatest(point, F.lit(1)).cast("int") + 1
    fixed_point = F.overlay(
        F.concat(left_pad, digits, right_pad), F.lit("."), insert_pos, 0
    )
    return (
        F.when(~part["is_number"], part["token"])
        .when(digits == "", "0")
        .when(
            precision <= _DECIMAL_DIGITS,
            F.concat(part["sign"], F.rtrim(fixed_point, F.lit("."))),
        )
        .when(
            (n_digits <= _DOUBLE_DIGITS) & (F.abs(point) <= _DOUBLE_EXPONENT),
            part["token"],
        )
    )
