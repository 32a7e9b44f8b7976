"""Apply an arbitrarily large table of ordered rewrite rules by joining each string to its candidate rules only.

Each rule is indexed by the rarest n-gram of the literal text that all its matches contain. Strings probe the index
with their own n-grams, and the first candidate that changes a string is applied. A changed string probes again for
later rules, which may only now match. The number of iterations therefore depends on the most rewrites any one string
needs, and rules are never collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.text import REGEX_SYNTAX, REPLACEMENT_SYNTAX
from ludolake.operators.dedupe import keep_best
from ludolake.operators.shape import with_pushdown_barrier, union_all
from ludolake.operators.skew import broadcast_if_small, lookup_join
from ludolake.runtime import checkpointed

# Each rule uses the largest size that fits its longest literal. A rule with no literals is a candidate for all strings.
_GRAM_SIZES = [0, 1, 2, 4, 8]


def _casefold(text: Column) -> Column:
    """Fold case for case-insensitive matching. Strips the combining dot added by lowercasing a dotted capital I."""
    return F.upper(
        F.replace(F.lower(text), F.lit("\N{COMBINING DOT ABOVE}"), F.lit(""))
    )


def _escaped(text: str, metachar_pattern: str) -> Column:
    return F.regexp_replace(text, metachar_pattern, r"\\$0")


def _compile_rules(rules: DataFrame, regex: Column, literals: Column) -> DataFrame:
    replacement = _escaped("replacement", REPLACEMENT_SYNTAX).alias("replacement")
    return rules.select(
        "rule_no",
        regex.alias("regex"),
        replacement,
        F.transform(literals, _casefold).alias("literals"),
    )


def substring_rules(rules: DataFrame) -> DataFrame:
    """Compile uniquely numbered `(rule_no, pattern, replacement)` rows with `rewrite_substrings` semantics."""
    regex = F.concat(F.lit("(?iu)"), _escaped("pattern", REGEX_SYNTAX))
    return _compile_rules(rules.filter("pattern != ''"), regex, F.array("pattern"))


def wildcard_rules(rules: DataFrame) -> DataFrame:
    """Compile uniquely numbered `(rule_no, pattern, replacement)` rows with `override_like` semantics."""
    partial_regex = F.translate(_escaped("pattern", REGEX_SYNTAX), "_", ".")
    regex = F.replace(
        F.regexp_replace(partial_regex, "%([^%]*+)(?=%)", "(?>.*?$1)"),
        F.lit("%"),
        F.lit(".*"),
    )
    return _compile_rules(
        rules,
        F.concat(F.lit(r"(?s)\A"), regex, F.lit(r"\z")),
        F.split("pattern", "[%_]"),
    )


def _explode_ngram_hashes(casefolded: Column, sizes: Sequence[Column]) -> Column:
    ngrams = (
        F.regexp_extract_all(casefolded, F.format_string("(?s)(?=(.{%d}))", size), 1)
        for size in sizes
    )
    hashes = F.transform(
        F.concat(F.array().cast("array<string>"), *ngrams),
        lambda ngram: F.xxhash64(ngram),
    )
    return F.explode(F.array_distinct(hashes)).alias("gram")


def _build_ngram_index(rules: DataFrame, texts: DataFrame) -> tuple[DataFrame, Column]:
    """Return the `(rule_no, gram)` index and an expression that explodes `result` into n-grams to probe it."""
    max_length = F.array_max(F.transform("literals", F.length))
    ngram_size = F.array_max(
        F.filter(F.lit(_GRAM_SIZES), lambda size: size <= max_length)
    ).alias("size")
    literals = rules.select(
        "rule_no", ngram_size, F.explode("literals").alias("literal")
    )
    sizes = [F.lit(size) for size, in rules.select(ngram_size).distinct().collect()]
    probe_expr = _explode_ngram_hashes(_casefold(F.col("result")), sizes)
    rule_ngrams = literals.select(
        "rule_no", _explode_ngram_hashes(F.col("literal"), [F.col("size")])
    )
    ngram_counts = lookup_join(
        rule_ngrams, texts.select(probe_expr).groupBy("gram").count(), "gram"
    )
    return (
        checkpointed(
            keep_best(ngram_counts, ["rule_no"], "count NULLS FIRST, gram").drop(
                "count"
            )
        ),
        probe_expr,
    )


def rewrite_steps(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each change compiled rules make to a column's distinct values: `text`, `rule_no`, `before`, `result`."""
    distinct_texts = texts.toDF("text").dropna().distinct()
    pending = checkpointed(
        distinct_texts.selectExpr(
            "monotonically_increasing_id() AS text_id",
            "text",
            "bigint(NULL) AS rule_no",
            "text AS result",
        )
    )
    index, probe_expr = _build_ngram_index(rules, pending)
    index = broadcast_if_small(index)
    rules = broadcast_if_small(checkpointed(rules.drop("literals")))
    steps = []
    while not steps or not pending.isEmpty():
        text_ngrams = pending.select(
            "text_id", F.col("rule_no").alias("applied"), probe_expr
        )
        candidates = text_ngrams.join(index, "gram").filter(
            "applied IS NULL OR applied < rule_no"
        )
        candidate_texts = candidates.join(
            pending.selectExpr("text_id", "text", "result AS before"), "text_id"
        )
        result = F.regexp_replace("before", F.col("regex"), F.col("replacement")).alias(
            "result"
        )
        rewritten = candidate_texts.join(rules, "rule_no").select(
            "text_id", "text", "rule_no", "before", result
        )
        changed = with_pushdown_barrier(rewritten, ["result"]).filter(
            "result != before"
        )
        pending = checkpointed(keep_best(changed, ["text_id"], "rule_no"))
        steps.append(pending)
    return union_all(*steps).drop("text_id")


def apply_final_rewrites(df: DataFrame, column: str, steps: DataFrame) -> DataFrame:
    """Replace each value in `column` with its final result from `rewrite_steps`. Only changed values are joined."""
    final_rewrites = checkpointed(
        keep_best(steps, ["text"], "rule_no DESC")
        .select("text", "result")
        .toDF(column, "_result")
    )
    joined = lookup_join(df, broadcast_if_small(final_rewrites), column)
    return joined.withColumn(column, F.coalesce("_result", column)).select(df.columns)


def rewrite_column(df: DataFrame, column: str, rules: DataFrame) -> DataFrame:
    """Apply compiled rules to a column in ascending rule_no order, each to the previous result. Preserves nulls."""
    return apply_final_rewrites(df, column, rewrite_steps(df.select(column), rules))
