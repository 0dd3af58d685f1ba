"""Declarative data quality rules: an ordered list of error codes and their failure conditions."""

from collections.abc import Sequence
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlprep.functions.text import is_blank, yields_text
from crawlprep.functions.urls import is_missing_host

ID_RULE = "doc_id_missing"

# A column name followed by nested field names. None represents the elements of an array.
FieldPath = tuple[str | None, ...]


class Rule(NamedTuple):
    """A rule that flags a row with ``code`` if ``broken_if`` is true. A null condition passes."""

    code: str
    broken_if: Column


def _build_standard_rules(is_zero_length: Column, is_text_empty: Column) -> list[Rule]:
    # These error codes are stored in the quarantine, and each row lists them in this order.
    return [
        Rule(ID_RULE, is_blank("doc_id")),
        Rule("url_missing", is_blank("url")),
        Rule("raw_content_missing", is_blank("raw_html") & is_blank("raw_text")),
        Rule("content_length_non_positive", is_zero_length),
        Rule("text_empty", is_text_empty),
    ]


def standard_rules() -> list[Rule]:
    """Return the five rules every document must pass. Requires ``text`` and ``content_length``."""
    return _build_standard_rules(F.col("content_length") <= 0, is_blank("text"))


def standard_rules_on_raw() -> list[Rule]:
    """Return the five standard rules evaluated on raw columns, for queries that need no text.

    Catalyst inlines a filtered column's expression into the filter. These conditions are cheap
    to inline, whereas those of :func:`standard_rules` would strip each page's HTML several times.
    """
    has_text = yields_text()
    return _build_standard_rules(~has_text, ~has_text.eqNullSafe(True))


def passes_standard_rules() -> Column:
    """Return whether a raw row passes all five standard rules. The result is never null."""
    return ~is_blank("doc_id") & ~is_blank("url") & yields_text().eqNullSafe(True)


def url_malformed() -> Rule:
    """Return an optional rule that rejects non-blank URLs without a well-formed host."""
    return Rule("url_malformed", ~is_blank("url") & is_missing_host("url"))


def fetch_date_missing() -> Rule:
    """Return an optional rule that rejects rows with a missing or unparseable fetch time."""
    return Rule("fetch_date_missing", F.col("fetch_date").isNull())


def get_referenced_columns(
    spark: SparkSession, rules: Sequence[Rule]
) -> list[FieldPath]:
    """What the rules refer to. ``headers.vary[0]`` gives ``("headers", "vary", None)``."""
    paths = set()
    nodes = [spark._jsparkSession.expression(rule.broken_if._jc) for rule in rules]
    while nodes:
        if path := _extract_field_path(node := nodes.pop()):
            paths.add(path)
        else:
            children = node.children()
            nodes.extend(map(children.apply, range(children.size())))
    return sorted(paths, key=str)


def _extract_field_path(node: JavaObject) -> FieldPath:
    """Return the field path referenced by an unresolved expression node, or an empty tuple."""
    node_name = node.nodeName()
    if node_name == "UnresolvedAttribute":
        return tuple(node.nameParts().mkString("\0").split("\0"))
    if (
        node_name != "UnresolvedExtractValue"
        or (key := node.extraction()).nodeName() != "Literal"
    ):
        return ()
    parent_path = _extract_field_path(node.child())
    return parent_path and (
        *parent_path,
        key.toString() if key.dataType().typeName() == "string" else None,
    )


def error_codes(rules: Sequence[Rule]) -> Column:
    """Return the codes of all failed rules in rule order; empty, never null, for a valid row."""
    empty_array = F.array().cast("array<string>")
    code_arrays = [
        F.when(condition, F.array(F.lit(code))).otherwise(empty_array)
        for code, condition in rules
    ]
    return F.concat(empty_array, *code_arrays)


def validate(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``validation_errors`` and ``is_valid`` columns, using the standard rules by default."""
    errors = error_codes(standard_rules() if rules is None else rules)
    return df.withColumn("validation_errors", errors).withColumn(
        "is_valid", F.size("validation_errors") == 0
    )
