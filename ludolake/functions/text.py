"""Text cleaning functions for null markers, whitespace, ordered replacements, markup and URLs."""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim only removes ASCII spaces; this class also matches tabs, line breaks and non-breaking spaces.
SPACE = r"\p{IsWhite_Space}"

# Strings that represent a missing value in flat files.
NULL_MARKERS = ("", "NA", "NaN")

TRADEMARK_SYMBOLS = "™®"

# Replacements, applied in order, that convert a lowercase title to the URL slug of its statistics page.
SLUG_REWRITES = (
    ("™", "tm"),
    ("®", "r"),
    (" ", "-"),
    (":", ""),
    ("?", ""),
    ("---", "-"),
    ("!", ""),
    ("'", ""),
)

# Metacharacters that must be escaped in a regex pattern and in a replacement string, respectively.
REGEX_SYNTAX = r"[\\^$.|?*+()\[\]{}]"
REPLACEMENT_SYNTAX = r"[\\$]"

_RULES_PER_GROUP = 48

ReplacementRules = Sequence[tuple[str, str]]


def quoted(literal: str) -> str:
    """Escape regex metacharacters so the resulting pattern matches `literal` exactly."""
    return re.sub(REGEX_SYNTAX, r"\\\g<0>", literal)


def build_alternation_pattern(literals: Sequence[str]) -> str:
    """Build a regex that matches any of the given non-empty literals, tried in order.

    A lookahead checks the first character, because trying every alternative at every position is six times slower.
    """
    first_chars = "".join(
        sorted({re.sub(r"([\\^\[\]&-])", r"\\\1", literal[0]) for literal in literals})
    )
    return f"(?:(?=[{first_chars}])(?:{'|'.join(map(quoted, literals))}))"


def null_if_missing(text: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values that exactly match a null marker with null."""
    return F.when(~text.isin(*null_markers), text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, f"(?s)[^{SPACE}](?:.*[^{SPACE}])?", 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def replace_literals(text: Column, rules: ReplacementRules) -> Column:
    """Apply case-sensitive (old, new) replacements in order."""
    for old, new in rules:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _replace_group(
    text: Column, rules: ReplacementRules, prefilters: Sequence[str]
) -> Column:
    replaced, may_match = text, F.lit(False)
    for pattern, replacement in rules:
        replaced = F.regexp_replace(
            replaced, pattern, re.sub(REPLACEMENT_SYNTAX, r"\\\g<0>", replacement)
        )
    for substring in dict.fromkeys(prefilters):
        may_match |= text.contains(substring)
    return F.when(may_match, replaced).otherwise(text)


def _replace_in_order(
    text: Column, rules: ReplacementRules, prefilters: Sequence[str]
) -> Column:
    """Apply (regex, literal replacement) rules in order, each to the previous result.

    `prefilters` holds one substring per rule that every match must contain. Most values have none and skip the rules.
    Rules within a group are nested calls, so each pattern is compiled once per task. The groups are applied in a
    loop, which keeps the expression tree shallow regardless of the number of rules.
    """
    groups = [
        slice(start, start + _RULES_PER_GROUP)
        for start in range(0, len(rules), _RULES_PER_GROUP)
    ]
    if len(groups) <= 1:
        return _replace_group(text, rules, prefilters)

    def apply_group(acc: Column, index: Column, candidates: range) -> Column:
        if len(candidates) == 1:
            return _replace_group(
                acc, rules[groups[candidates[0]]], prefilters[groups[candidates[0]]]
            )
        left = candidates[: len(candidates) // 2]
        right = candidates[len(candidates) // 2 :]
        return F.when(index < right[0], apply_group(acc, index, left)).otherwise(
            apply_group(acc, index, right)
        )

    group_indices = F.sequence(F.lit(0), F.lit(len(groups) - 1))
    return F.aggregate(
        group_indices,
        text,
        lambda acc, index: apply_group(acc, index, range(len(groups))),
    )


def _longest_caseless_run(literal: str) -> str:
    runs = groupby(
        literal, key=lambda character: character.lower() == character.upper()
    )
    return max(
        ("".join(run) for is_caseless, run in runs if is_caseless), key=len, default=""
    )


def rewrite_substrings(text: Column, rules: ReplacementRules) -> Column:
    """Apply (literal, replacement) rules in order, ignoring case (Unicode-aware). Empty literals are skipped."""
    prefilters = [_longest_caseless_run(old) for old, _ in rules if old]
    return _replace_in_order(
        text, [("(?iu)" + quoted(old), new) for old, new in rules if old], prefilters
    )


def _wildcard_regex(pattern: str) -> str:
    first, *rest = (quoted(segment).replace("_", ".") for segment in pattern.split("%"))
    # Atomic groups match each inner segment at its first occurrence, preventing backtracking without losing matches.
    inner = "".join(f"(?>.*?{segment})" for segment in rest[:-1])
    last = f".*{rest[-1]}" if rest else ""
    return rf"(?s)\A{first}{inner}{last}\z"


def override_like(text: Column, rules: ReplacementRules) -> Column:
    """Replace the entire value when it matches a LIKE pattern (wildcards % and _), applying the rules in order."""
    prefilters = [max(re.split("[%_]", pattern), key=len) for pattern, _ in rules]
    return _replace_in_order(
        text, [(_wildcard_regex(pattern), new) for pattern, new in rules], prefilters
    )


def clean_title(title: Column) -> Column:
    """Strip trademark symbols and surrounding whitespace from a title; return null if the result is empty."""
    return null_if_empty(
        trim_space(F.regexp_replace(title, f"[{TRADEMARK_SYMBOLS}]", ""))
    )


def normalize_title(name: Column, rewrites: ReplacementRules = ()) -> Column:
    """Apply the rewrite rules, then `clean_title`. Null markers become null."""
    return clean_title(
        F.when(~name.isin(*NULL_MARKERS), rewrite_substrings(name, rewrites))
    )


def cut_annotations(text: Column) -> Column:
    """Truncate the text at the first '[' or '(' to remove footnotes and parenthetical notes."""
    return F.substring_index(F.substring_index(text, "[", 1), "(", 1)


def strip_markup(text: Column, tokens: Sequence[str] | None = None) -> Column:
    """Remove the given tokens in one pass, ignoring ASCII case. If `tokens` is None, remove all tags."""
    return F.regexp_replace(
        text,
        "<[^>]*>" if tokens is None else "(?i)" + build_alternation_pattern(tokens),
        "",
    )


def app_id_in_link(link: Column) -> Column:
    """Extract the app ID from the path segment after the first '/app/'; return null if missing or non-numeric."""
    return F.regexp_extract(
        link, r"(?s)\A(?>.*?/app/)([0-9]{1,18})(?:/|\z)", 1
    ).try_cast("bigint")


def build_slug_url(title: Column, base_url: str) -> Column:
    """Build the URL of a title's statistics page by appending its slug to `base_url`."""
    return F.concat(
        F.lit(base_url), replace_literals(F.lower(title), SLUG_REWRITES), F.lit("/")
    )
