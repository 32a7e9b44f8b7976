import random

import pytest
from pyspark.sql import functions as F

from ludolake.llm import queries
from ludolake.llm.edit_distance import (
    bigram_parity,
    bounded_edit_distance,
    may_be_within_distance,
)
from ludolake.llm.line_dedup import dedupe_lines
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    by_id,
    generate_text,
    python_steps,
    with_conflicting_columns,
)


def apply_random_edits(
    line: str, n_edits: int, rng: random.Random, alphabet: str = "abé😀"
) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    prefix_length = next(
        (pos for pos, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
    left, right = left[prefix_length:], right[prefix_length:]
    if not (left and right and max_edits):
        return len(left) + len(right) <= max_edits
    return any(
        is_within_edit_distance(a, b, max_edits - 1)
        for a, b in ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    )


def brute_force_deduplicate(
    texts: dict[int, str], max_edits: int = 2, full_length: int = 24
) -> dict:
    def get_allowed_edits(other_length: int) -> int:
        return min(max_edits, max(len(line), other_length) * max_edits // full_length)

    seen, results = {}, {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        n_lines = 0
        n_exact = 0
        n_near = 0
        for raw_line in (text or "").split("\n"):
            line = raw_line.strip(" \t\r")
            lengths = filter(
                get_allowed_edits,
                range(max(1, len(line) - max_edits), len(line) + max_edits + 1),
            )
            candidates = (
                seen_line for length in lengths for seen_line in seen.get(length, ())
            )
            if line and line in seen.get(len(line), ()):
                n_exact += 1
            elif line and any(
                is_within_edit_distance(
                    line, candidate, get_allowed_edits(len(candidate))
                )
                for candidate in candidates
            ):
                n_near += 1
            else:
                retained_lines.append(raw_line)
            n_lines += bool(line)
            seen.setdefault(len(line), set()).add(line)
        results[doc_id] = (text and "\n".join(retained_lines), n_lines, n_exact, n_near)
    return results


def collect_results(deduplicated_df) -> dict:
    flat_df = deduplicated_df.select(
        "doc.doc_id", "doc.text", "n_lines", "n_exact", "n_near"
    )
    return by_id(flat_df, *flat_df.columns[1:])


@pytest.mark.parametrize("bound", [0, 1, 2, 5, 30])
def test_bounded_edit_distance_matches_builtin_levenshtein(table, bound):
    rng = random.Random(bound)
    lines = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 10, 90])))
        for _ in range(600)
    ]
    pairs = [
        (line, apply_random_edits(line, rng.randint(0, 2 * bound + 2), rng))
        for line in lines
    ]
    a, b = F.col("a"), F.col("b")
    rows = (
        table("a string, b string", *pairs)
        .select(
            bounded_edit_distance(a, b, bound),
            F.levenshtein(a, b),
            may_be_within_distance(bigram_parity(a), bigram_parity(b), bound),
        )
        .collect()
    )
    assert [bounded for bounded, _, _ in rows] == [
        min(exact, bound + 1) for _, exact, _ in rows
    ]
    assert all(
        passes_prefilter for _, exact, passes_prefilter in rows if exact <= bound
    )


@pytest.mark.parametrize("max_edits, full_length", [(1, 8), (2, 24), (3, 13)])
def test_edited_lines_of_all_lengths_match_brute_force(table, max_edits, full_length):
    rng = random.Random(max_edits)
    originals = ["".join(rng.choices("abcé", k=length)) for length in range(5, 70)]
    boilerplate = [
        f"Copyright {rng.randrange(10**5)} by the same old site" for _ in range(300)
    ]
    lines = [
        apply_random_edits(line, rng.randint(0, max_edits + 2), rng)
        for line in originals * 10
    ] + boilerplate
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::100]) for doc_id in range(100)}
    result_df = dedupe_lines(
        table(DOCUMENT_SCHEMA, *texts.items()),
        max_edits,
        full_length,
        lines_per_slice=40,
    )
    assert collect_results(result_df) == brute_force_deduplicate(
        texts, max_edits, full_length
    )


def test_full_corpus_matches_brute_force(spark, corpus, corpus_texts):
    expected = {
        doc_id: (text, n_exact + n_near)
        for doc_id, (text, _, n_exact, n_near) in brute_force_deduplicate(
            corpus_texts
        ).items()
    }
    with python_steps(spark) as steps:
        assert (
            by_id(queries.deduplicated_lines(spark, corpus), "text", "n_removed")
            == expected
        )
    assert steps == []


def test_edited_lines_from_frequent_templates_match_brute_force(table):
    rng = random.Random(5)
    templates = (
        "Posted in the general forum by {0}{1}",
        "{0} wrote this on the board {1} today",
        "Item number {1}",
    )
    fields = [
        ["".join(rng.choices("abcdé😀", k=size)) for size in (9, rng.randint(1, 8))]
        for _ in range(90)
    ]
    originals = [
        template.format(*values) for template in templates for values in fields
    ]
    lines = [apply_random_edits(line, rng.randint(0, 3), rng) for line in originals * 3]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::50]) for doc_id in range(50)}
    texts |= {51: "A line of two dozen les", 52: "A line of two dozen less"}
    texts |= {53: "Eleven here\nEleven here!\nEleven hare"}
    actual = collect_results(
        dedupe_lines(table(DOCUMENT_SCHEMA, *texts.items()), lines_per_slice=10)
    )
    assert actual == brute_force_deduplicate(texts)
    assert [actual[doc_id][0] for doc_id in (52, 53)] == [
        "",
        "Eleven here\nEleven hare",
    ]


def test_avoids_all_pairs_comparison_for_lines_sharing_a_template(spark):
    posts_df = spark.range(200_000).selectExpr(
        "id AS doc_id",
        "concat('Posted in the general forum by member ', left(sha1(string(id)), 20)) AS text",
    )
    edited_posts_df = posts_df.filter("doc_id < 58").selectExpr(
        "doc_id + 200000", "overlay(text PLACING '##' FROM int(doc_id) + 1 FOR 1)"
    )
    with python_steps(spark) as steps:
        near_duplicates = (
            dedupe_lines(posts_df.union(edited_posts_df))
            .filter("n_near > 0")
            .select("doc.doc_id")
            .collect()
        )
    assert sorted(row.doc_id for row in near_duplicates) == list(
        range(200_000, 200_058)
    )
    assert steps == []


def test_handles_edge_case_documents(table):
    long_text = generate_text(1, 60_000)
    texts = {
        1: None,
        2: "",
        3: "\n \n\r",
        4: "a\n\nb\r\n a \n\n",
        5: "b",
        -6: long_text,
        2**62: "x" + long_text[:-1] + "\nend",
        8: "\n".join(f"{i % 20_000}" for i in range(40_000)),
    }
    result_df = dedupe_lines(
        with_conflicting_columns(
            table(DOCUMENT_SCHEMA, *texts.items(), (4, texts[4]), (None, "a"))
        )
    ).cache()
    assert result_df.select("doc.*").columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert result_df.count() == len(texts) + 1
    assert collect_results(result_df.distinct()) == brute_force_deduplicate(texts)


def test_empty_input_returns_no_rows(table):
    assert dedupe_lines(table(DOCUMENT_SCHEMA)).collect() == []
