"""Test column functions against hand-computed examples."""

import math
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ludolake.functions import (
    companies,
    dates,
    distributions,
    estimates,
    flags,
    html,
    lists,
    numbers,
    payloads,
    text,
)
from ludolake.functions.literals import decode_cell
from tests.brute_statistics import NORMAL, student_p_value
from tests.odd_market import NBSP


@pytest.fixture
def check(evaluate):
    def assert_examples(function, examples: dict, data_type: str = "string") -> None:
        assert (
            dict(zip(examples, evaluate(function, list(examples), data_type)))
            == examples
        )

    return assert_examples


def test_trim_space_handles_unicode_whitespace(check):
    check(
        text.trim_space,
        {f"\t{NBSP}a \n b　\r\n": "a \n b", "a ": "a", " \t ": "", None: None},
    )


def test_cut_annotations_truncates_at_first_bracket(check):
    check(
        text.cut_annotations,
        {"Oak (formerly Elm)[3]": "Oak ", "Oak[a](b)": "Oak", "Oak": "Oak"},
    )


def test_rewrites_are_literal_ordered_and_case_insensitive(check):
    rules = [("a.c", "$0\\"), ("ЯЯ", "x"), ("X", "y"), ("", "never")]
    check(
        lambda value: text.rewrite_substrings(value, rules),
        {"A.C abc": "$0\\ abc", "яяя": "yя", None: None},
    )


def test_rewrites_and_overrides_handle_long_rule_lists(check):
    rules = [(f"<{number}>", f"<{number + 1}>") for number in range(2000)]
    check(
        lambda value: text.rewrite_substrings(value, rules),
        {"<0> <1999>": "<2000> <2000>", None: None},
    )
    check(
        lambda value: text.override_like(value, rules),
        {"<5>": "<2000>", "<5> ": "<5> "},
    )


@settings(max_examples=20, deadline=None)
@given(
    pattern=st.text("ab%_\\.", max_size=6),
    titles=st.lists(st.text("ab\\.\n😀", max_size=5), min_size=30),
)
def test_overrides_match_sql_like_wildcards(evaluate, pattern, titles):
    regex = "".join(
        {"%": ".*", "_": "."}.get(character, re.escape(character))
        for character in pattern
    )
    expected = [
        "hit" if re.fullmatch(regex, title, re.DOTALL) else title for title in titles
    ]
    assert (
        evaluate(lambda value: text.override_like(value, [(pattern, "hit")]), titles)
        == expected
    )


def test_markup_is_stripped_in_one_pass(check):
    check(lambda value: text.strip_markup(value, ["<br>"]), {"<<BR>br><b>": "<br><b>"})
    check(text.strip_markup, {'<a href="x">link</a> &amp;': "link &amp;"})


def test_extracts_app_ids_and_builds_slug_urls(check):
    check(
        text.app_id_in_link,
        {"x/app/12/y": 12, "x/app/12": 12, "x/app/12\n": None, "/app/a/app/1/": None},
    )
    check(
        lambda title: text.build_slug_url(title, "/"),
        {"Moon™: It's Back - Again!?": "/moontm-its-back-again/"},
    )


def test_company_names_strips_whole_words_only(check):
    check(
        companies.company_names,
        {
            "Sample Works GmbH": ["Sample Works"],
            "Oak Co., Ltd., Salt Inc": ["Oak", "Salt"],
            "Oak,": ["Oak", ""],
            f"ltd Oak{NBSP} (mac) Incline": ["Oak Incline"],
            "Ltd. Inc": [],
            "NA": None,
        },
    )


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["Oak", "sa", "Ltd", ".", ",", " ", NBSP, "™"]), min_size=1
        ),
        min_size=50,
    )
)
def test_company_names_matches_python_reference(evaluate, token_lists):
    def get_expected_names(cell: str) -> list[str]:
        word_lists = [part.split() for part in cell.replace("™", "").split(",")]
        filtered_lists = [
            [word for word in words if word not in ("sa", "Ltd", "Ltd.")]
            for words in word_lists
        ]
        return [
            " ".join(filtered)
            for words, filtered in zip(word_lists, filtered_lists)
            if filtered or not words
        ]

    cells = ["".join(tokens) for tokens in token_lists]
    assert evaluate(companies.company_names, cells) == list(
        map(get_expected_names, cells)
    )


def test_company_names_by_substring_also_strips_inside_words(check):
    check(
        lambda cell: companies.company_names_by_substring(
            cell, ["Inc.,", "Ltd", "GmbH", "SA"]
        ),
        {"Sample Works GmbH": ["mple Works"], "Oak Inc., Elm Ltd": ["Oak  Elm"]},
    )


def test_long_cells_are_not_truncated(evaluate):
    size = 100_000
    assert evaluate(
        companies.company_names, ["Ltd " * size + "Oak" + " " * size + "Elm"]
    ) == [["Oak Elm"]]
    assert evaluate(text.trim_space, ["a" + " " * size + "b "]) == [
        "a" + " " * size + "b"
    ]
    assert evaluate(lists.split_list, ["a " * size + ",b"]) == [
        [("a " * size).strip(), "b"]
    ]
    assert evaluate(lists.decode_number_list, [str(list(range(size)))]) == [
        list(range(size))
    ]


def test_split_list_keeps_empty_elements(check):
    check(
        lists.split_list,
        {f" A B ,{NBSP}C,, ": ["A B", "C", "", ""], "": [""], None: None},
    )


def test_decodes_list_literals(check):
    check(
        lists.decode_number_list,
        {
            " [ 1,02 ] ": [1, 2],
            "[]": [],
            "[1,]": None,
            "[-1]": None,
            f"[{10**18}]": None,
        },
    )
    check(
        lists.decode_text_list,
        {
            """['a"', "b', 'c", '']""": ['a"', "b', 'c", ""],
            "[a]": None,
            "['a' 'b']": None,
        },
    )
    check(
        lambda value: decode_cell(
            value, DataType.fromDDL("array<struct<description: string>>")
        )["description"],
        {
            "[{'id': 2, 'description': 'Solo'}, {'description': 'a\\xa0b'}]": [
                "Solo",
                f"a{NBSP}b",
            ],
            "[]": [],
        },
    )


@pytest.mark.parametrize(
    "declared, examples",
    [
        (
            "int",
            {
                "-7": -7,
                "7.0": 7,
                "7.5": None,
                " 7": None,
                "18+": None,
                str(2**31): None,
            },
        ),
        ("double", {"1e2": 100.0, "-.5": -0.5, "1d": None, "1,000": None}),
        ("boolean", {"True": True, "False": False, "yes": None}),
        (
            "array<bigint>",
            {
                "[1, None, -2]": [1, None, -2],
                "[]": [],
                "['1']": None,
                f"[{2**63}]": None,
                "[1, 2": None,
            },
        ),
        (
            "array<string>",
            {
                "['None', None]": ["None", None],
                "[1]": None,
                r"['\xa']": None,
                "['a' 'b'": None,
            },
        ),
    ],
)
def test_decode_cell_returns_null_for_invalid_values(check, declared, examples):
    check(lambda cell: decode_cell(cell, DataType.fromDDL(declared)), examples)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.lists(st.none() | st.text() | st.text("'\"\\,[]{}:x0")), min_size=30)
)
def test_list_literals_round_trip(evaluate, string_lists):
    records = [
        [s and {"id": s[::-1], "description": s} or None for s in strings]
        for strings in string_lists
    ]
    for element_type, values in (
        ("string", string_lists),
        ("struct<id: string, description: string>", records),
    ):
        decode = partial(
            decode_cell, data_type=DataType.fromDDL(f"array<{element_type}>")
        )
        assert evaluate(decode, list(map(repr, values))) == values


def test_parses_numbers_from_strings(check):
    check(
        lambda value: numbers.parse_grouped_number(value, "bigint"),
        {"1,234": 1234, "2.9": 2, "many": None},
    )
    check(numbers.whole_number, {"007": 7, "7\n": None, "+7": None, "٧": None})
    check(
        numbers.money_amount,
        {
            ": ~$1.5 million": Decimal(1_500_000),
            "$12,000.005": Decimal("12000.01"),
            "$1 Million": None,
            ": < $500": None,
            "1e3": None,
            "9" * 19: None,
        },
    )


def test_money_is_exact_or_null_on_overflow(check):
    check(
        numbers.from_cents,
        {1999: Decimal("19.99"), 2**63 - 1: Decimal(2**63 - 1) / 100},
        "bigint",
    )
    price = F.lit(Decimal("19.99")).cast(numbers.MONEY_TYPE)
    check(
        lambda count: estimates.estimate_revenue_from_reviews(price, count),
        {100: 99950, 2**63 - 1: None, None: None},
        "bigint",
    )


def test_log_requires_positive_integer_part(check):
    check(numbers.log_of_whole_part, {0.99: None, -3.0: None, 1.9: 0.0}, "double")


def test_parses_release_months_in_four_languages(check):
    check(
        dates.release_month,
        {
            "21 Aug, 2012": date(2012, 8, 1),
            "3 АПР. 2019": date(2019, 4, 1),
            f"5 mai 2020{NBSP}": date(2020, 5, 1),
            " 2021 年 07 月 9 日": date(2021, 7, 1),
            "Dec or Feb 2000": date(2000, 2, 1),
            "2021年13月 May 2021": None,
            "May 0999": None,
            "2019": None,
            "May": None,
        },
    )


def test_iso_date_and_timestamp_parsing_is_strict(check):
    check(
        dates.month_of_iso_date,
        {"2020-02-29": date(2020, 2, 1), "2021-02-29": None, "2020-2-9": None},
    )
    check(
        dates.utc_instant,
        {
            "2022-12-05T13:24:49Z": datetime(2022, 12, 5, 13, 24, 49, tzinfo=UTC),
            "2022-12-05T13:24:49": None,
            "2022-12-05T24:00:00Z": None,
        },
    )


def test_utc_timestamps_ignore_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    pattern = "MMddyyyyHHmmss"
    dst_gap_time = datetime(2022, 3, 13, 2, 30, tzinfo=UTC)
    check(
        lambda timestamp: dates.format_utc_timestamp(timestamp, pattern),
        {dst_gap_time: "03132022023000"},
        "timestamp",
    )
    check(
        lambda value: dates.parse_utc_timestamp(value, pattern),
        {"03132022023000": dst_gap_time},
    )


def test_flags_are_never_null(check):
    votes = {(6.5 + 6.6) / 2: False, 6.55 + 1e-12: False, 6.56: True, None: False}
    check(lambda vote: flags.exceeds(vote, 6.55), votes, "double")
    check(
        lambda genre: ~flags.is_one_of(genre, ["RPG"]),
        {"RPG": False, "Indie": True, None: True},
    )
    check(
        lambda first: F.array(*flags.pair_flags([first, F.lit(None)], "A", "B")),
        {"A": [True, False, False], None: [False, False, False]},
    )


@pytest.mark.parametrize(
    "declared, examples",
    [
        ("string", {'" a "': " a ", '""': None, "1": None, "{}": None, "null": None}),
        ("boolean", {"false": False, '"true"': None, "1": None}),
        (
            "int",
            {
                "-7": -7,
                '"007"': 7,
                "7.0": 7,
                "7.5": None,
                '"-7"': None,
                '" 7"': None,
                "true": None,
                str(2**31): None,
            },
        ),
        (
            "double",
            {
                "-0.25": -0.25,
                "1e3": 1000.0,
                '"3"': 3.0,
                '"3.5"': None,
                '"NaN"': None,
                "1e999": None,
                "true": None,
            },
        ),
        ("array<bigint>", {'[2, "1", "x"]': [2, 1, None], "[]": [], "5": None}),
        (
            "array<string>",
            {
                '["", null]': ["", None],
                '"a"': None,
                '[{"a": 1}, true, [], 7]': [None, None, None, "7"],
            },
        ),
        (
            "array<struct<id: string>>",
            {'[{"id": 2}, {"id": true}, "x"]': [{"id": "2"}, {"id": None}, None]},
        ),
    ],
)
def test_extract_field_returns_null_for_invalid_values(check, declared, examples):
    check(
        lambda json: payloads.extract_field(
            F.parse_json(json), "$", DataType.fromDDL(declared)
        ),
        examples,
    )


@pytest.mark.parametrize("depth", [40, 65, 1000, 20_000])
def test_element_ends_at_matching_closing_tag(check, depth):
    nested = "<div>" * depth + "deep" + "</div>" * depth
    check(
        lambda page: html.find(page, element_id="x"),
        {
            f'<div><DIV id="x">{nested}<divide></div>after</div>': nested + "<divide>",
            '<b data-id="x">no</b><i title="id=" id="x">unclosed': "unclosed",
            '<b id="X">no</b>': "",
        },
    )


@pytest.mark.parametrize("depth", [1, 65, 1000])
def test_content_after_deeply_nested_elements_is_preserved(check, depth):
    nested = "<div>" * depth + "deep" + "</div>" * depth
    page = f'<div id="x"><a>1</a>{nested}<a>2</a></div><a>outside</a>'
    check(
        lambda value: html.find_outermost(html.find(value, element_id="x"), "a"),
        {page: ["<a>1</a>", "<a>2</a>"]},
    )
    check(
        lambda value: html.children(value, "div"),
        {f"</div>{nested}x<div>open": [nested, "<div>open"], None: None},
    )
    check(html.own_text, {f"a {nested} b": "a b", None: None})
    examples = {f"{nested}<div>b": ["deep"] * depth + ["b"]}
    check(lambda value: F.transform(html.find_all(value, "div"), html.text), examples)


def test_large_pages_are_fully_parsed(evaluate):
    page = '<div id="x">' + '<a href="y"><div>result</div></a>' * 50_000 + "</div>"
    assert evaluate(
        lambda value: F.size(
            html.find_outermost(html.find(value, element_id="x"), "a")
        ),
        [page],
    ) == [50_000]


def test_find_handles_unbalanced_quote_in_large_page(evaluate):
    page = '<b title=">' + '<i class="y"></i>' * 50_000 + '<div id="x">found</div>'
    assert evaluate(lambda value: html.find(value, element_id="x"), [page]) == ["found"]


def test_extracts_child_elements_and_text(check):
    check(
        lambda page: html.children(page, "div"),
        {"<p><b><div>a</div></b></p><br><div>b</div>": ["<div>b</div>"]},
    )
    check(
        html.text, {" 1 < 2 &amp;lt;&nbsp;<b>3</b>\n": "1 < 2 &lt; 3", "<b> </b>": None}
    )
    check(html.own_text, {"<b>a<b>b</b>c</b>: d<br>e": ": de"})


def test_normal_quantiles(evaluate):
    probabilities = [1e-300, 1e-12, 1e-6, 0.07, 0.08, 0.5, 0.9, 0.99, 1 - 1e-12]
    expected = list(map(NORMAL.inv_cdf, probabilities))
    assert evaluate(
        distributions.normal_quantile, probabilities, "double"
    ) == pytest.approx(expected, rel=1e-14)


def test_normal_upper_tail_preserves_relative_precision(evaluate):
    z_scores = [-3.0, -1e-7, 0.0, 0.5, 8.0, 30.0]
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores]
    assert evaluate(
        distributions.normal_upper_tail, z_scores, "double"
    ) == pytest.approx(expected, rel=1e-12, abs=0)


@pytest.mark.parametrize("freedom", [1, 2, 4, 7, 500])
def test_student_t_p_value_matches_reference(evaluate, freedom):
    t_values = [0.0, 1e-6, -1.5492, 4.0, 250.0]
    actual = evaluate(
        lambda t: distributions.student_t_p_value(t, F.lit(freedom)), t_values, "double"
    )
    assert actual == pytest.approx(
        [student_p_value(t, freedom) for t in t_values], rel=0, abs=1e-13
    )


def test_student_t_p_value_converges_to_normal(evaluate):
    [p_value] = evaluate(
        lambda t: distributions.student_t_p_value(t, F.lit(10**13)), [2.0], "double"
    )
    assert p_value == pytest.approx(math.erfc(math.sqrt(2)), rel=1e-11)


def test_decode_cell_validates_struct_fields_and_ignores_extra_fields(evaluate):
    expected = {
        "[{'id': 2, 'description': 'Solo'}, None, {}]": [
            ("2", "Solo"),
            None,
            (None, None),
        ],
        "[{'id': True}]": None,
        "[{'description': 2.5}]": None,
        "[{'id': ['1']}]": None,
        "[{'x': [1, {'id': ']'}, (2,)], 'id': '1', 3: {'y': {4}}, 'description': 'a: [b'}]": [
            ("1", "a: [b")
        ],
        "[{'id': '1', 'x': [1 2]}]": None,
        "[{'id': '1', 'x': [1}]": None,
        "[{'id': '\\101\\0\\1018\\8', 'description': 'a\\\nb'}]": [("A\0A8\\8", "ab")],
    }
    data_type = DataType.fromDDL("array<struct<id: string, description: string>>")
    decoded = evaluate(lambda cell: decode_cell(cell, data_type), list(expected))
    assert [
        records and [record and tuple(record.values()) for record in records]
        for records in decoded
    ] == list(expected.values())
