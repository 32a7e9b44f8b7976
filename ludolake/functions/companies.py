"""Normalize company names by removing legal forms, so that studio names match across sources."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.lists import split_list
from ludolake.functions.text import (
    NULL_MARKERS,
    SPACE,
    TRADEMARK_SYMBOLS,
    build_alternation_pattern,
    null_if_missing,
    rewrite_substrings,
)

# Legal forms, and the platform suffixes that identify porting studios.
LEGAL_FORMS = (
    "Ltd",
    "Ltd.",
    "LLC",
    "LLC.",
    "GmbH",
    "Co.",
    "Inc",
    "Inc.",
    "S.A.",
    "SA",
    "S.L.",
    "A/S",
    "S.r.l.",
    "SRL",
    "GbR",
)
PLATFORM_SUFFIXES = ("(Mac)", "(Linux)", "(Mac/Linux)")
COMPANY_STOP_WORDS = LEGAL_FORMS + PLATFORM_SUFFIXES

# Legal form variants removed by substring-based cleaning, in the order they are applied.
LEGAL_FORM_VARIANTS = (
    ",Ltd.",
    ", Ltd.",
    "Ltd.",
    "Ltd",
    ", LLC,",
    ", LLC",
    ",LLC",
    "LLC",
    "LLC.",
    "GmbH",
    ",Co.",
    "Co.",
    ",Inc",
    ",Inc.",
    ", Inc.",
    ", Inc",
    "Inc.,",
    "Inc.",
    "S.A.",
    "SA",
    "S.L.",
    "A/S",
    "S.r.l.",
    "SRL",
    "GbR",
)


def _strip_trademarks_and_quotes(cell: Column) -> Column:
    return F.regexp_replace(cell, f'[{TRADEMARK_SYMBOLS}"]', "")


def company_names(cell: Column, dropped: Sequence[str] = COMPANY_STOP_WORDS) -> Column:
    """Split comma-separated company names and remove the `dropped` stop words. Return null for a missing value.

    Only whole words are removed, ignoring ASCII case. Entries containing only stop words are omitted, while
    blank entries are kept as '': 'Oak Co., Ltd., Salt Inc' gives [Oak, Salt] and 'Oak,' gives [Oak, ''].
    """
    stop_word_pattern = rf"(?i:{build_alternation_pattern(dropped)})(?![^,{SPACE}])"
    comma_prefixed = F.concat(
        F.lit(","), _strip_trademarks_and_quotes(null_if_missing(cell))
    )
    filtered = F.regexp_replace(
        comma_prefixed, rf",(?:{SPACE}*+{stop_word_pattern})++{SPACE}*+(?![^,])", ""
    )
    normalized = F.regexp_replace(
        filtered, rf"(?:(,)|{SPACE})(?:{SPACE}|{stop_word_pattern})*+", "$1 "
    )
    return F.regexp_extract_all(normalized, F.lit(r", ([^,]*?) ?(?![^,])"))


def extract_company_names(cells: Column) -> Column:
    """Extract the company names from every element of an array, preserving order."""
    for null_marker in NULL_MARKERS:
        cells = F.array_remove(cells, null_marker)
    return company_names(F.array_join(cells, ","))


def company_names_by_substring(
    cell: Column, dropped: Sequence[str] = LEGAL_FORM_VARIANTS
) -> Column:
    """Split names like `company_names`, but remove each `dropped` substring in order, even inside words.

    This can corrupt names ('SA' turns 'Sample' into 'mple'). Use it to match data that was cleaned the same way.
    """
    stripped = rewrite_substrings(
        null_if_missing(cell), [(variant, "") for variant in dropped]
    )
    return split_list(_strip_trademarks_and_quotes(stripped))
