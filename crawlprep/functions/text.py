"""Text extraction, normalization and hashing for raw page content."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlprep.functions import ColumnOrName, as_text, built_once

# Matches an HTML tag. Stored hashes depend on this exact pattern.
_TAG = r"<[^>]+>"
# Matches any whitespace run except a single U+0020, which needs no replacement.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"
_ONLY_MARKUP = rf"\A(?:\s+|{_TAG})*+\z"
_MARKUP_RUN = (
    r"[<\t\n\x0B\f\r]"  # One cheap test per character finds a tag start or non-space whitespace,
    r"(?:(?<=<)[^>]+>|(?<!<))"  # then match the rest of the tag, if it is one,
    rf"(?:\s*{_TAG})*+\s*"  # and all tags and whitespace that follow.
)
# Java's regex engine matches two literal spaces faster than " {2,}".
_TWO_OR_MORE_SPACES = "   *"


@built_once
def is_blank(value: ColumnOrName) -> Column:
    """Check whether a value is null, empty or only U+0020 spaces.

    The result is never null. Tabs and line breaks do not count as blank.
    """
    return F.coalesce(F.ltrim(as_text(value)) == "", F.lit(True))


def _after_last_tag(html: ColumnOrName) -> Column:
    return F.substring_index(as_text(html), ">", -1)


def strip_tags(html: ColumnOrName) -> Column:
    """Replace every ``<...>`` with one space. Script bodies and entities are left unchanged.

    No tag can start after the last ``>``. If that suffix contains an unmatched ``<``, it bypasses
    the regex, which would otherwise scan to the end of the page once for each ``<``.
    """
    html = as_text(html)
    tail = _after_last_tag(html)
    head = F.left(html, F.length(html) - F.length(tail))
    head_stripped = F.concat(F.regexp_replace(head, _TAG, " "), tail)
    return F.when(tail.contains("<"), head_stripped).otherwise(
        F.regexp_replace(html, _TAG, " ")
    )


def normalize_whitespace(value: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace into one space and trim both ends."""
    return F.trim(F.regexp_replace(as_text(value), _IRREGULAR_WHITESPACE, " "))


def content_source(
    html: ColumnOrName = "raw_html", text: ColumnOrName = "raw_text"
) -> Column:
    """Return the source of the document's text: ``html``, ``text`` or ``none``."""
    return (
        F.when(~is_blank(html), "html").when(~is_blank(text), "text").otherwise("none")
    )


def select_content(
    html: ColumnOrName = "raw_html", text: ColumnOrName = "raw_text"
) -> Column:
    """Return the HTML with its tags stripped, falling back to the plain text and then to null.

    The source is chosen before stripping, so tag-only HTML takes precedence over valid plain text.
    """
    return F.when(~is_blank(html), strip_tags(html)).when(
        ~is_blank(text), as_text(text)
    )


@built_once
def extract_text(
    html: ColumnOrName = "raw_html", text: ColumnOrName = "raw_text"
) -> Column:
    """Return the document's text: the selected content with normalized whitespace.

    This accounts for most of the main job's work. Typical pages take a fast path that gives the
    same text about 20% faster by replacing whole runs of markup at once, after which only spaces
    are left to collapse.
    """
    use_fast_path = ~is_blank(html) & ~_after_last_tag(html).contains("<")
    stripped_html = F.regexp_replace(as_text(html), _MARKUP_RUN, " ")
    fast_path_text = F.trim(F.regexp_replace(stripped_html, _TWO_OR_MORE_SPACES, " "))
    return F.when(use_fast_path, fast_path_text).otherwise(
        normalize_whitespace(select_content(html, text))
    )


@built_once
def yields_text(
    html: ColumnOrName = "raw_html", text: ColumnOrName = "raw_text"
) -> Column:
    """Evaluate ``extract_text(html, text) != ''``, including nulls, without building the text."""
    return F.when(~is_blank(html), ~as_text(html).rlike(_ONLY_MARKUP)).when(
        ~is_blank(text), as_text(text).rlike(r"\S")
    )


def content_hash(text: ColumnOrName = "text") -> Column:
    """Return the SHA-256 of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(as_text(text), 256)


def media_type(content_type: ColumnOrName = "content_type") -> Column:
    """Return the lowercase Content-Type without its parameters, or null if that is empty."""
    return F.nullif(F.lower(F.trim(F.substring_index(content_type, ";", 1))), F.lit(""))


def fingerprint(*values: ColumnOrName) -> Column:
    """Hash wide values into a 32-byte digest for use as a join or grouping key.

    Each value is length-prefixed, so nulls, empty strings and shifted column boundaries all
    hash differently.
    """
    texts = [as_text(value) for value in values]
    length_prefixed = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.unhex(F.sha2(F.concat(*length_prefixed), 256))


def multiset_checksum(value: ColumnOrName) -> Column:
    """Aggregate values into an order-independent checksum that accounts for duplicates.

    It combines the row count with the sums of two 60-bit slices of each value's SHA-256. Unlike
    XOR, a sum does not let duplicates cancel out.
    """
    digest = content_hash(value)
    parts = (
        F.conv(F.substring(digest, pos, 15), 16, 10).cast("decimal(28,0)")
        for pos in (1, 16)
    )
    return F.concat_ws(":", F.count("*"), *map(F.sum, parts))
