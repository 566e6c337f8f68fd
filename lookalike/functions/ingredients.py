"""Free-text INCI ingredient lists to canonical, ranked tokens.

Every step is a native Spark expression, so the tokenizer runs inside the JVM
with no Python worker. The order of the steps defines the vocabulary:

1. Null or blank text gives no tokens.
2. Whitespace runs become one space; list labels are stripped; water
   parentheticals are removed; five separators become commas; upper-case.
3. Commas between two digits are protected (``1,2-HEXANEDIOL``), left to right
   without overlap, and the text is split at the other commas.
4. Each token is cut at a slash, loses parentheticals and whole percentages.
5. Footnotes are dropped, water spellings map to ``AQUA``, short tokens and
   colour-index codes are dropped, repeats keep their first position.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lookalike.functions.text import WS, col_, collapse_whitespace, strip_unicode

# Leading list labels, tried once each in this order, each followed by a strip.
LABEL_PATTERNS = [
    r"ingredients\s*[/:;,]?\s*inci\s*:\s*",
    r"ingredients\s*/[^:]+:\s*",
    r"ingredients\s*[/:;]\s*",
    r"ingredients\s*:\s*",
    r"ingredients\s+",
    r"inci\s*:\s*",
    r"inci\s+",
]

# Parentheticals naming water, removed from the whole list.
WATER_PARENTHETICALS = [r"\(Aqua[^)]*\)", r"\(Water[^)]*\)", r"\(Eau[^)]*\)"]

# Spellings of water mapped to AQUA by whole-token lookup.
WATER_SYNONYMS = [
    "WATER", "EAU", "AQUA/WATER", "WATER/AQUA", "AQUA/WATER/EAU", "WATER/AQUA/EAU",
    "DEIONIZED WATER", "PURIFIED WATER", "DISTILLED WATER", "WATERAQUAEAU", "WASSERAQUAEAU",
    "AQUA (WATER)", "WATER (AQUA)", "WATER (AQUA/EAU)", "AQUA (WATER/EAU)", "AQUA/[WATER]",
    "AQUA [WATER]", "WATER [AQUA]", "WATER/EAU (AQUA)",
]
CANONICAL_WATER = "AQUA"

# Footnote patterns: a token matching any of them, ignoring case, is dropped.
FOOTNOTE_PATTERNS = [
    r"^[\*\.\-\d\s]+$",
    r"HERGESTELLT",
    r"ATHERISCH",
    r"BIO-ZUTAT",
    r"NATURLICH",
    r"EXCLUSIVE.*COMPLEX",
    r"^[A-Z]+'S\s",
    r"PPM\)?$",
    r"PPB\)?$",
    r"^\d+\s*%$",
    r"^\d+PPM",
    r"^\d+\s",
]

MIN_TOKEN_LENGTH = 3


@dataclass(frozen=True)
class Vocabulary:
    """Which tokens are no ingredients and which are other spellings of one.

    ``noise`` are regular expressions: a token containing one, in any case, is dropped.
    ``synonyms`` map whole upper-case tokens to the name that replaces them.
    """

    synonyms: Mapping[str, str]
    noise: tuple[str, ...]

    def extended(self, synonyms: Mapping[str, str] | None = None, noise: Iterable[str] = ()) -> Vocabulary:
        """This vocabulary with further entries; a new synonym replaces an old one for the same token."""
        return Vocabulary({**self.synonyms, **(synonyms or {})}, (*self.noise, *noise))


VOCABULARY = Vocabulary({spelling: CANONICAL_WATER for spelling in WATER_SYNONYMS}, tuple(FOOTNOTE_PATTERNS))

# Stands in for a protected comma between the protect and restore steps.
_PROTECTED = "\u0001"


def _java(pattern: str) -> str:
    """Translate Python ``\\s`` into the Python-equivalent Java class.

    Only a ``\\s`` that closes a character class sits inside one here.
    """
    return pattern.replace(r"\s]", "\0]").replace(r"\s", WS).replace("\0]", r"\s\x1c-\x1f]")


_LABELS_REGEX = "(?iU)^" + "".join(f"(?:{_java(p)})?{WS}*" for p in LABEL_PATTERNS)
# These run after all whitespace has become plain spaces, which are much faster to look for.
_SEPARATORS_REGEX = " *[|*·•.] *"
_PARENTHETICAL_REGEX = r" *\([^),]*\)"
_PERCENTAGE_REGEX = r"(?U)(?<=[^, ]) +\d+\.?\d* *%"
_COLOUR_CODE_REGEX = rf"(?U)^CI{WS}+\d+$"


def strip_list_labels(c: Column | str) -> Column:
    """Remove leading 'Ingredients' and 'INCI' labels, each pattern tried once in order."""
    out = col_(c)
    for pattern in LABEL_PATTERNS:
        out = strip_unicode(F.regexp_replace(out, "(?iU)^" + _java(pattern), ""))
    return out


def normalize_list_text(c: Column | str) -> Column:
    """Canonical upper-case list text; null or blank text gives ''.

    The seven label patterns are tried in order, each anchored where the
    previous one (and the whitespace after it) ended, as one anchored regex.
    The separators are one character class: a run of whitespace next to any
    separator goes with it either way.
    """
    out = F.regexp_replace(collapse_whitespace(c), _LABELS_REGEX, "")
    for pattern in WATER_PARENTHETICALS:
        out = F.regexp_replace(out, "(?iU)" + pattern, "")
    out = F.regexp_replace(out, _SEPARATORS_REGEX, ",")
    return F.coalesce(F.trim(F.upper(out)), F.lit(""))


def split_ingredients(normalized: Column | str) -> Column:
    """Split at commas, except a comma with a digit directly on both sides.

    Protection runs left to right without overlap, so in ``1,2,3`` only the
    first comma is protected. Pieces are stripped; empty pieces are kept.
    """
    protected = F.regexp_replace(col_(normalized), r"(?U)(\d),(\d)", "$1" + _PROTECTED + "$2")
    pieces = F.split(protected, ",", -1)
    return F.transform(pieces, lambda t: strip_unicode(F.replace(t, F.lit(_PROTECTED), F.lit(","))))


def clean_token(token: Column) -> Column:
    """Cut at the first slash and backslash, drop parentheticals and whole percentages."""
    out = strip_unicode(F.substring_index(token, "/", 1))
    out = strip_unicode(F.substring_index(out, "\\", 1))
    out = strip_unicode(F.regexp_replace(out, rf"(?U){WS}*\([^)]*\)", ""))
    out = strip_unicode(F.regexp_replace(out, rf"(?U){WS}+\d+\.?\d*{WS}*%", ""))
    out = strip_unicode(F.regexp_replace(out, r"^\*+", ""))
    return strip_unicode(F.regexp_replace(out, r"\*+$", ""))


def is_footnote(cleaned: Column, vocabulary: Vocabulary = VOCABULARY) -> Column:
    """A footnote, a bare number or a ppm value rather than an ingredient."""
    if not vocabulary.noise:
        return F.lit(False)
    patterns = "(?iU)" + "|".join(f"(?:{_java(p)})" for p in vocabulary.noise)
    return F.coalesce(cleaned.rlike(patterns), F.lit(False))


def apply_synonym(cleaned: Column, vocabulary: Vocabulary = VOCABULARY) -> Column:
    """Whole-token lookup of other spellings; other tokens are kept as they are.

    ``cleaned`` is already stripped by :func:`clean_token`.
    """
    if not vocabulary.synonyms:
        return cleaned
    names = F.create_map(*[F.lit(x) for pair in vocabulary.synonyms.items() for x in pair])
    return F.coalesce(F.try_element_at(names, cleaned), cleaned)


def is_short(synonym: Column) -> Column:
    return F.length(synonym) < MIN_TOKEN_LENGTH


def is_colour_code(synonym: Column) -> Column:
    return F.coalesce(synonym.rlike(_COLOUR_CODE_REGEX), F.lit(False))


def ingredient_list_by_token(c: Column | str) -> Column:
    """Ordered, duplicate-free canonical tokens, cleaning each token on its own.

    The step-by-step form of :func:`ingredient_list`, used by the token reports.
    """
    pieces = split_ingredients(normalize_list_text(c))
    cleaned = F.transform(pieces, clean_token)
    kept = F.filter(cleaned, lambda t: ~is_footnote(t))
    synonyms = F.transform(kept, lambda t: apply_synonym(t))
    good = F.filter(synonyms, lambda t: ~is_short(t) & ~is_colour_code(t))
    return F.array_distinct(good)


def _clean_protected_text(protected: Column) -> Column:
    """The token cleaning of :func:`clean_token`, applied to the whole protected text.

    Once digit commas are protected, every comma ends a token, so each rule can
    be written so that it never crosses a comma: the slash cuts run to the end
    of their token, parentheticals may not contain a comma, and a percentage is
    only removed after a character of its own token.
    """
    out = F.regexp_replace(protected, r"/[^,]*", "")
    out = F.regexp_replace(out, r"\\[^,]*", "")
    out = F.regexp_replace(out, _PARENTHETICAL_REGEX, "")
    return F.regexp_replace(out, _PERCENTAGE_REGEX, "")


def cleaned_tokens(c: Column | str) -> Column:
    """All tokens of an ingredient text in order, cleaned but not yet checked against a vocabulary.

    The per-token cleaning runs as four passes over the whole text.
    """
    protected = F.regexp_replace(normalize_list_text(c), r"(?U)(\d),(\d)", "$1" + _PROTECTED + "$2")
    pieces = F.split(_clean_protected_text(protected), ",", -1)
    return F.transform(pieces, lambda t: F.trim(F.replace(t, F.lit(_PROTECTED), F.lit(","))))


def canonical_tokens(cleaned: Column | str, vocabulary: Vocabulary = VOCABULARY) -> Column:
    """The ingredients among cleaned tokens, by their canonical names; repeats keep their first place."""
    kept = F.filter(cleaned, lambda t: ~is_footnote(t, vocabulary))
    synonyms = F.transform(kept, lambda t: apply_synonym(t, vocabulary))
    return F.array_distinct(F.filter(synonyms, lambda t: ~is_short(t) & ~is_colour_code(t)))


def ingredient_list(c: Column | str, vocabulary: Vocabulary = VOCABULARY) -> Column:
    """Ordered, duplicate-free canonical tokens of an ingredient text.

    Null, blank and all-noise texts give an empty array. Positions follow the list order.
    """
    return canonical_tokens(cleaned_tokens(c), vocabulary)
