"""Domain extraction for crawled URLs, which often lack a scheme and may be malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlprep.functions import ColumnOrName, as_text, built_once

# Fallback host for a malformed URL: everything before the first slash, ignoring an HTTP(S) scheme.
_LEADING_SEGMENT = r"^(?:https?://)?([^/]+)"

_HOST_START = r"^(?:[A-Za-z]+://)?[^/?#]*"
# Maps each URL defect to the regex that detects it. The first match is reported.
_DEFECT_PATTERNS = {
    "white_space": r"[\x00-\x20]",
    "no_scheme_before_slashes": r"^//",
    "forbidden_character": r"[\"<>\\^`{|}]",
    "bad_escape": r"%(?![0-9A-Fa-f]{2})",
    "underscore_in_host": _HOST_START + "_",
    "non_ascii_host": _HOST_START + r"[^\x00-\x7F]",
}


def with_default_scheme(url: ColumnOrName = "url") -> Column:
    """Prepend ``http://`` to a URL that does not contain ``://``."""
    url = as_text(url)
    return F.concat(F.when(url.contains("://"), "").otherwise("http://"), url)


def parse_host(url: ColumnOrName = "url") -> Column:
    """Return the host without user info or port, or null if the URL is malformed."""
    return F.try_parse_url(with_default_scheme(url), F.lit("HOST"))


@built_once
def domain(url: ColumnOrName = "url") -> Column:
    """Return the lowercase host, with a best-effort fallback for malformed URLs.

    The result is null only for a null URL.
    """
    fallback_host = F.regexp_extract(as_text(url), _LEADING_SEGMENT, 1)
    return F.lower(F.trim(F.coalesce(parse_host(url), fallback_host)))


def is_missing_host(url: ColumnOrName = "url") -> Column:
    """Check whether the host is unparseable, so :func:`domain` falls back; null for a null URL."""
    return F.when(as_text(url).isNotNull(), parse_host(url).isNull())


def classify_url_defect(url: ColumnOrName = "url") -> Column:
    """Classify why a URL has no parseable host; ``other`` if no known defect matches."""
    defects = [
        F.when(as_text(url).rlike(regex), name)
        for name, regex in _DEFECT_PATTERNS.items()
    ]
    return F.coalesce(*defects, F.lit("other"))


def first_path_segment(url: ColumnOrName = "url") -> Column:
    """Return the first path segment, such as ``news`` in ``a.example/news/1``; may be empty."""
    return F.regexp_extract(
        as_text(url), r"^\s*(?:[A-Za-z]*:?//)?[^/?#]*/([^/?#\s]*)", 1
    )
