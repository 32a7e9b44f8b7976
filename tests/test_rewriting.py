"""Compare join-based rewrites with the same rules inlined in one expression. All titles and rules are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from ludolake.functions.text import override_like, rewrite_substrings
from ludolake.operators.rewriting import (
    rewrite_column,
    rewrite_steps,
    substring_rules,
    wildcard_rules,
)
from ludolake.plans.corrections import load_corrections
from ludolake.plans.game_sources import with_clean_title, with_final_title

RULE_SCHEMA = "rule_no bigint, pattern string, replacement string"

SUBSTRING_RULES = [
    ("late", "never"),
    ("İSTANBUL nights", "la"),
    ("ΟΔΌΣ", "$1\\"),
    ("", "x"),
    ("(x+)", "te"),
    ("LATE", "\N{KELVIN SIGN}"),
    ("k", "ẞ"),
    ("ß😀", "a"),
    ("ıi", ""),
    ("a", "a"),
    ("aa", "a"),
]
WILDCARD_RULES = [
    ("%(x+)%a_", "a\\b"),
    ("a\\%", "_"),
    ("_", ""),
    ("", "$0"),
    ("%%όσ%", "k"),
    ("K", "never"),
    ("late%te", "a"),
]
TEXT_FRAGMENTS = [
    "istanbul Nights",
    "οδόσ",
    "(x+)",
    "late",
    "te",
    "K",
    "ß",
    "😀",
    "a",
    "A",
    "İ",
    "\n",
]


@pytest.mark.parametrize(
    "rules, prepared, inlined",
    [
        (SUBSTRING_RULES, substring_rules, rewrite_substrings),
        (WILDCARD_RULES, wildcard_rules, override_like),
    ],
)
def test_joined_rules_match_inlined_rules_on_unicode_text(
    table, rules, prepared, inlined
):
    rng = random.Random(1)
    titles = [
        None,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5)))
            for _ in range(3000)
        ),
    ]
    titles_df = table("title string", *zip(titles)).withColumn(
        "expected", inlined(F.col("title"), rules)
    )
    rules_df = table(
        RULE_SCHEMA, *((index - 3, *rule) for index, rule in enumerate(rules))
    )
    rows = rewrite_column(titles_df, "title", prepared(rules_df)).collect()
    assert (
        len(rows) == len(titles)
        and [row for row in rows if row.title != row.expected] == []
    )


def test_rule_applies_to_output_of_earlier_rule(table, like_a_cluster):
    rules = table(
        RULE_SCHEMA,
        (1, "third", "never"),
        (2, "first", "second"),
        (3, "second", "third"),
        (4, "absent", ""),
    )
    steps = rewrite_steps(
        table("title string", ("First",), ("First",), ("other",)),
        substring_rules(rules),
    )
    assert sorted(map(tuple, steps.collect())) == [
        ("First", 2, "First", "second"),
        ("First", 3, "second", "third"),
    ]


def test_title_corrections_scale_to_fifty_thousand_rules(spark):
    corrections = load_corrections(
        spark.range(50_000).selectExpr(
            "id AS rule_no",
            "if(id % 2 = 0, 'substring', 'like') AS kind",
            "if(id % 2 = 0, concat(' edition ', id, '!'), concat('Game ', id - 1, ':%')) AS pattern",
            "if(id % 2 = 0, '', concat('Final ', id - 1)) AS replacement",
        )
    )
    names = spark.range(20_000).selectExpr(
        "id", "concat('Game ', id, ' Edition ', id, '!: more™') AS name"
    )
    titles = with_final_title(with_clean_title(names, "name", corrections), corrections)
    assert (
        titles.filter(
            "title = if(id % 2 = 0, concat('Final ', id), replace(name, '™'))"
        ).count()
        == 20_000
    )
