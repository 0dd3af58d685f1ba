"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalized text.

Normalization reverses common obfuscations: letter case, accents, styled letters, homoglyphs,
invisible characters and leetspeak. One automaton then finds all terms and exception phrases in a
single pass. Terms inside an exception phrase are ignored. The weights of the remaining matches
are summed, normalized by text length and mapped to a score between 0 and 1.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.llm.batches import with_computed_columns
from crawlprep.llm.columns import text_bytes

# Common English insults, weighted higher if rarely benign. A trailing * matches any suffix.
INSULTS = {
    "asshole*": 1.0,
    "bastard": 0.7,
    "bitch*": 0.8,
    "clown": 0.4,
    "cretin": 1.0,
    "disgusting": 0.5,
    "dumbass*": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "kill yourself": 2.0,
    "loser": 0.7,
    "moron*": 1.0,
    "pathetic": 0.6,
    "piece of shit": 1.5,
    "scum": 0.9,
    "scumbag*": 1.0,
    "stupid": 0.7,
    "trash": 0.4,
    "worthless": 0.6,
}

# Allowlist of phrases in which a lexicon term is benign.
EXCEPTIONS = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Maps Cyrillic, Greek and other homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = {
    **str.maketrans("авсԁеһніјкморԛѕтԝху", "abcdehhijkmopqstwxy"),
    **str.maketrans("αβεικνορτυχ", "abeikvoptux"),
    **str.maketrans("ɑɡıȷ", "agij"),
}
# Unicode categories for accents, enclosing marks and invisible format characters.
_DROPPED_CATEGORIES = ("Mn", "Me", "Cf")

# Leetspeak digits are replaced anywhere; symbols only when followed by a letter or digit.
_LEET_DIGITS = dict(zip(b"0134578", b"oieastb"))
_LEET_SYMBOLS = {b"@": b"a", b"$": b"s", b"!": b"i"}
_LEET_SYMBOL_PATTERNS = [
    (re.compile(re.escape(symbol) + rb"(?=[a-z0-9])"), letter)
    for symbol, letter in _LEET_SYMBOLS.items()
]
_ASCII_FOLD = bytes(
    _LEET_DIGITS.get(byte, byte) if byte > 127 or chr(byte).isalnum() else ord(" ")
    for byte in range(256)
)


class _CharNormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, code_point: int) -> str:
        decomposed = (
            unicodedata.normalize("NFKD", chr(code_point))
            .lower()
            .translate(_HOMOGLYPHS)
        )
        self[code_point] = "".join(
            char if char.isascii() or category[0] in "LMN" else " "
            for char in decomposed
            if (category := unicodedata.category(char)) not in _DROPPED_CATEGORIES
        )
        return self[code_point]


_CHAR_NORMALIZATION_TABLE = _CharNormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Reverse obfuscations and split the text into words. Symbols and emoji act as delimiters."""
    encoded = (
        text.lower() if text.isascii() else text.translate(_CHAR_NORMALIZATION_TABLE)
    ).encode()
    for pattern, letter in _LEET_SYMBOL_PATTERNS:
        encoded = pattern.sub(letter, encoded)
    return encoded.translate(_ASCII_FOLD).decode().split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases and scoring parameters.

    A term is a word or phrase, and matches whole words unless it ends in ``*``. The total weight
    is divided by ``sqrt(length_floor + n_words)``, so that neither a single match in a short text
    nor scattered matches in a long one dominate the score. ``midpoint`` is the length-normalized
    weight that scores 0.5.
    """

    terms: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: tuple[str, ...] = EXCEPTIONS
    midpoint: float = 0.1
    length_floor: int = 100

    def score(
        self, weight: float | np.ndarray, n_words: int | np.ndarray
    ) -> float | np.ndarray:
        density = weight / (self.length_floor + n_words) ** 0.5
        return density**3 / (density**3 + self.midpoint**3)


class LexiconMatcher:
    """Aho-Corasick matcher for a lexicon's terms and exception phrases."""

    def __init__(self, lexicon: Lexicon):
        self.automaton = ahocorasick.Automaton()
        self.terms = lexicon.terms
        exceptions = [(phrase, None) for phrase in lexicon.exceptions]
        for phrase, term in [*zip(lexicon.terms, lexicon.terms), *exceptions]:
            if words := normalize_words(phrase):
                pattern = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
                # "1" normalizes to "i" but can also mean "l", so add both variants.
                for variant in {pattern, pattern.replace("l", "i")}:
                    self.automaton.add_word(variant, (len(variant), term))
        self.automaton.make_automaton()

    def occurrences(self, words: list[str]) -> list[tuple[int, str]]:
        """Return the start offset and term of each match that is not inside an exception phrase."""
        if not len(self.automaton):
            return []
        matches = [
            (end - length + 1, term is not None, end, term)
            for end, (length, term) in self.automaton.iter(f" {' '.join(words)} ")
        ]
        term_matches, exception_end = [], -1
        for start, is_term, end, term in sorted(matches, key=lambda match: match[:2]):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                term_matches.append((start, term))
        return term_matches

    def hits(self, words: list[str]) -> Counter:
        """Count matches per term, keeping only the highest-weighted term at each start offset."""
        sorted_hits = sorted(
            self.occurrences(words), key=lambda hit: (self.terms[hit[1]], hit[1])
        )
        return Counter(dict(sorted_hits).values())


def iter_normalized_words(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the normalized words of each value in a binary column."""
    return (normalize_words(text.as_py().decode(errors="replace")) for text in texts)


def score_toxicity(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxic_terms``, the sorted contributing terms.

    The score depends only on the text, which is never truncated. Null and empty texts, and texts
    with no matches, score 0. All rows are kept, and empty input returns no rows. No shuffle is
    required.
    """
    lexicon = lexicon or Lexicon()

    def make_scorer():
        matcher = LexiconMatcher(lexicon)

        def score_batch(texts: pa.Array) -> tuple[list[float], list[list[str]]]:
            scores, terms = [], []
            for words in iter_normalized_words(texts):
                hits = matcher.hits(words)
                weight = sum(
                    lexicon.terms[term] * count for term, count in hits.items()
                )
                scores.append(lexicon.score(weight, len(words)))
                terms.append(sorted(hits))
            return scores, terms

        return score_batch

    return with_computed_columns(
        docs, [text_bytes()], make_scorer, "toxicity double, toxic_terms array<string>"
    )


def drop_toxic_documents(
    docs: DataFrame, lexicon: Lexicon, threshold: float
) -> DataFrame:
    """Return the rows whose toxicity is below ``threshold``, preserving the input columns."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), lexicon)
    return scored.filter(F.col("toxicity") < threshold).select("row.*")
