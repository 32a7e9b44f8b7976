"""A small market dataset of edge cases. All of the data, including the malformed text, is synthetic."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from ludolake.operators.shape import as_struct
from ludolake.sources.inputs import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
EARLY, LATE, LAST = (datetime(2022, 12, day, 4, tzinfo=UTC) for day in (5, 6, 7))


def write(folder: Path, inputs: dict[str, list[dict]]) -> str:
    """Write each input table to the folder as Parquet. Omitted tables are empty, and missing fields are null."""
    for name, schema in SCHEMAS.items():
        table = pyarrow.Table.from_pylist(
            inputs.get(name, []), to_arrow_schema(as_struct(schema))
        )
        pyarrow.parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def numbered(column: str, *rows: dict) -> list[dict]:
    """Add non-consecutive sequence numbers and reverse the rows so that nothing can rely on their physical order."""
    return [
        {column: 3 * position, **row} for position, row in enumerate(rows, start=1)
    ][::-1]


def _rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


RULES = numbered(
    "rule_no",
    *_rows(
        "kind pattern replacement",
        ("cell", "ca. 1991", "1991"),
        ("cell", "ca. 1991", "1990"),
        ("cell", "1991", "1066"),
        ("cell", "NorthSouth", "North"),
        ("cell", "nowhere", ""),
        ("substring", "", "never"),
        ("substring", " (ПОЛНОЕ)", " [v1.0+]"),
        ("substring", " [V1.0+]", ""),
        ("substring", "usd", "$1\\"),
        ("like", "%Tw_n%", "Twin"),
        ("like", "Twin", "Twins"),
        ("like", "a\\b%", "Slashed"),
        ("blank_date", "3", ""),
        ("blank_date", "04", ""),
    ),
)

STUDIOS = numbered(
    "seq",
    *_rows(
        "developer_name developer_type city country established_since notes",
        (
            "Oak Co., Ltd. (formerly Elm)[3]",
            "indie",
            "Tolby",
            "NorthSouth",
            "ca. 1991",
            " padded ",
        ),
        ("Oak", "commercial", "Later", "South", "2000"),
        ("oak", "indie", "nowhere", "North", "1990s", "n" * 501),
        (f'"Salt{NBSP}Works"™ GmbH', "indie", "NA", "North", "２００１"),
        (
            "Ash, Fir Inc,",
            "commercial",
            "Vell",
            "South",
            "0999",
            'two\r\nlines, "quoted"\\',
        ),
        ("Ash", "commercial", "Vell", "South", "2004\n"),
        ("NaN Ltd", "indie", "Harn", "West", "NaN"),
        ("[1]", "indie"),
        ("NA[1]", "indie"),
        ("LLC", "indie"),
        (None, "commercial"),
    ),
)

PLAYER_COUNTS = numbered(
    "seq",
    *_rows(
        "title players_estimate steam_app_id",
        ('Moon, Again,"1,234",1',),
        ("Star", f" 2,000{NBSP}", "2"),
        ("Star again", "5", "2"),
        ("Star", "7", "3"),
        ("Huge", "999,999,999,999,999,999", "4"),
        ("Too huge", "1" * 19, "5"),
        ("Zero", "0", "006"),
        ("Store only", "9", "20"),
        ('The "Real" One,"12",7',),
        ('Half,"12',),
        ("Wordy", "many", "8"),
        ("Minus", "-1", "8"),
        (",", "1", "9"),
        ("NA", "1", "9"),
    ),
)

USAGE = numbered(
    "seq",
    *_rows(
        "appid name genre developer publisher initialprice price average_forever ccu score_rank",
        (
            1,
            " Moon™ (полное) ",
            "Action, Adventure, Indie, RPG",
            "Oak Inc., Salt Works, Oak",
            "Ltd",
            1999,
            999,
            10,
            5,
            1.5,
        ),
        (1, "Moon two", "Action"),
        (9, "Moon", "Action"),
        (
            2,
            "Star",
            f"Adventure ,{NBSP}Action",
            "Ash (Mac),",
            "",
            1000,
            0,
            0,
            7,
            math.nan,
        ),
        (3, "usd", "Action", "Oak, NaN", "NA", 499, 499, None, 0, math.inf),
        (4, "Huge", "Indie,,Action", "Unlisted, oak", "™", 10**15, -5, 3, 1),
        (5, "NA™", "NULL", "Sample SA, ſa", " , ", 0, 0, 8, 2),
        (6, "moon", "Adventure", None, None, 250, 250, 40, 9),
        (7, "Twins", "action", "Salt Works, Ash, Oak, Fourth", "Ash", 3000, 100, 12, 3),
        (8, "Undated", "Action,Adventure", "NaN", "Ash", 1500, 1500, 77, 4),
        (10, "Penny", "Action", "Ash", "Ash", 1, 1, 1, 1),
        (2**40, "Long " + "x" * 200, "RPG, Adventure", "Oak", "Oak", 5999, 5999, 2, 6),
        (13, "Comet", "Strategy", "Ash", None, 700, 700, 31, 90),
        (14, "Dust", "Adventure", "Oak, Ash", "Oak", 1200, 600, 5, 11),
        (None, "No id"),
        (11, f"®{NBSP}"),
        (12, "NaN"),
    ),
)

STORE = numbered(
    "seq",
    *_rows(
        "link title tot_ratings pos_ratings_perc revenue genres developer publisher franchise",
        (
            "https://s.example/app/1/Moon/",
            "Moon®",
            100.9,
            80.0,
            2.675,
            "Action",
            "Oak,",
            "Inc",
            "A, B ,C,D",
        ),
        ("https://s.example/app/30/", "Moon", 1.0),
        ("https://s.example/app/1", "Moon renamed", 2.0),
        ("https://s.example/app/2", "Star", math.nan, math.inf, 1e18),
        ("https://s.example/app/3/", "a\\b\tc", 12.0, 50.5, 0.005),
        ("https://s.example/app/4/", "Huge", 1e18, 99.0, math.nan),
        ("https://s.example/app/6/", "Sixth", 7.0, 12.0, 10.0),
        ("https://s.example/app/7/", "Seventh", 1e30),
        ("https://s.example/app/8/", "Eighth", 900.0, 70.0),
        ("https://s.example/app/10/", "Tenth", 1.0, 100.0),
        (
            "https://s.example/app/20/",
            "Store only",
            5.0,
            60.0,
            1.0,
            "Adventure",
            "Fresh LLC",
            "Fresh",
        ),
        ("https://s.example/app/22/", "The Twin", 5.0),
        ("https://s.example/app/24/", "a\\b two", 5.0),
        ("https://s.example/app/23/", "a\\b\nthree", 5.0),
        ("https://s.example/app/x/app/25/", "Second segment"),
        ("https://s.example/app/26?from=top", "With query"),
        ("https://s.example/sub/27/", "Bundle"),
        ("https://s.example/app/28/", "NA"),
    ),
)


def _make_description_entries(*descriptions: str | None) -> list[dict]:
    return [{"id": "1", "description": description} for description in descriptions]


def _make_details_record(
    app_id: int | None, name: str | None, date: str | None, **fields
) -> dict:
    return {
        "steam_appid": app_id,
        "name": name,
        "release_date": {"date": date},
        **fields,
    }


DETAILS = numbered(
    "seq",
    _make_details_record(
        1,
        "Moon",
        "21 Aug, 2012",
        type="NA",
        is_free=False,
        dlc=[],
        required_age=18,
        metacritic={"score": 70},
        developers=["Oak, Ltd.", None, "NA", "Ash, Fir", "Elm"],
        publishers=[""],
        categories=_make_description_entries(f" Solo{NBSP}", None, "A, B", "Fourth"),
        genres=[None, *_make_description_entries("Action")],
        detailed_description="<<br>br><P>Fine</P> &amp; <b>bold</b>",
        supported_languages="English<strong>*</strong>",
        pc_requirements={"minimum": "<li>\r\n\t</li>"},
        price_overview={"initial": 1999, "final": None},
    ),
    _make_details_record(
        2,
        "Star",
        "3 АПР. 2019",
        recommendations={"total": 40},
        publishers=[],
        categories=_make_description_entries("NULL"),
    ),
    _make_details_record(
        3, "Blanked", "2020 年 7 月 9 日", recommendations={"total": None}
    ),
    _make_details_record(
        4, "Huge", "Dec or Jan 2000", detailed_description="d" * 100_001
    ),
    _make_details_record(5, "Fifth", "2020年13月 May 2020", dlc=[7, None]),
    _make_details_record(
        6,
        "Sixth",
        f" 5 mai 2019{NBSP}",
        metacritic={"score": 90},
        categories=_make_description_entries("Solo"),
    ),
    _make_details_record(7, "Seventh", "May 0999", recommendations={"total": 3}),
    _make_details_record(10, "Tenth", "2012年8月"),
    _make_details_record(
        2**40,
        "Long",
        "May 2019",
        recommendations={"total": 11},
        detailed_description="NaN",
    ),
    _make_details_record(
        13, "Comet", "Oct 7, 2020", recommendations={"total": 250}, required_age=12
    ),
    _make_details_record(
        14,
        "Dust",
        "9 ноя. 2015",
        recommendations={"total": 19},
        metacritic={"score": 55},
    ),
    _make_details_record(20, "Store only", "1 May, 2019"),
    _make_details_record(21, "Moon", "Coming soon"),
    _make_details_record(None, "No id", "2019"),
    {"steam_appid": 8, "name": "Stub"},
    {"steam_appid": 40},
)

GENRES = _rows(
    "id medium name",
    (1, "movie", "Action"),
    (2, "movie", "Adventure"),
    (3, "movie", "Drama"),
    (1, "series", "Action & Adventure"),
    (3, "series", "Factual"),
)

MOVIES = numbered(
    "seq",
    *_rows(
        "id genre_ids release_date vote_average vote_count popularity title overview",
        (1, "[1, 2]", "2012-08-31", 6.5, 10, 1.5, "NA", "o" * 1001),
        (1, " [ 2 ,1, 3 ] ", "2012-08-01", 6.6, None, math.nan),
        (2, "[1]", "2012-08-15", 9.0, 3, 2.5),
        (3, "[2,2]", "2019-05-01", 7.0, 1, 0.5),
        (4, "[2, 1]", "2019-04-02", 5.0, 5, 5.0),
        (5, "[9, 1]", "2019-02-30", 8.0, 1000, 900.0),
        (6, "[9]", "2019-4-2", None, 2, 1.0),
        (7, "[]", "2019-04-02"),
        (8, "[1, ", "2019-04-02"),
        (9, "[1]\n", "2019-04-02"),
        (10, None),
    ),
)

SERIES = numbered(
    "seq",
    *_rows(
        "id genre_ids first_air_date vote_average vote_count popularity origin_country",
        (1, "[1]", "2012-08-09", 8.0, 4, 4.0, """['XA', "it's, here", '']"""),
        (2, "[3, 1]", "2019-04-30", 5.0, 5, 5.0, "[]"),
        (3, "[1, 1]", "2012-08-09", 1.0, 4, 4.0, "[XA]"),
        (4, "[2]", "2012-08-09", 2.0, 4, 4.0, "NA"),
        (5, "[1]", "", 3.0, 4, 4.0, "['a\\b']"),
        (6, "[1,]", "2012-08-09"),
    ),
)

_STREAM_COLUMNS = "id snapshot_ts game_id game_name viewer_count user_name language title started_at is_mature"
STREAMS = _rows(
    _STREAM_COLUMNS,
    *[(1, EARLY, 50, "Moon", 5, "ann", "en", "Moon", "2022-12-05T03:24:49Z", True)] * 2,
    (1, LATE, 50, "Moon", 5, "ann", "en", "Moon", "2022-12-05T03:24:49Z", True),
    (1, LATE, 50, "Moon", 6, "ann", "en", "Star", "2022-12-05T24:00:00Z", False),
    (2, EARLY, 50, "Moon", None, None, "", ' say "hi"\\\nbye ', "2022-02-30T00:00:00Z"),
    (
        2,
        EARLY,
        50,
        "Moon",
        None,
        None,
        None,
        ' say "hi"\\\nbye ',
        "2022-02-30T00:00:00Z",
    ),
    (
        3,
        LAST,
        50,
        "Moon ",
        9,
        "NA",
        "a long language",
        "t" * 501,
        "2022-12-05 03:24:49",
    ),
    (4, LATE, 60, "moon", 0, "bob", "NaN", "NA", "2022-12-05T03:24:60Z"),
    (5, LATE, None, None, 3, "bob", "de", "Moon"),
    (6, LATE, 70, "NA", 3, "bob", "de"),
    (7, LATE, 70, "Star", 1000, "NaN", None),
    *[(100 + i, LATE, 70, "Star", i**3 // 9, f"fan{i % 4}", "en") for i in range(30)],
)


def _make_response(
    source: str,
    payload,
    key: str | None = None,
    run: datetime = LATE,
    page: int | None = None,
) -> dict:
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {
        "source": source,
        "payload": text,
        "request_key": key,
        "snapshot_ts": run,
        "page": page,
    }


def _make_store_response(key: str, entry, run: datetime = LATE) -> dict:
    return _make_response("store_details", {key: entry}, key, run)


RESPONSES = numbered(
    "response_id",
    _make_response(
        "usage_index",
        {
            "1": {"appid": 1, "name": "Moon"},
            "2": {"appid": "2", "name": "star"},
            "3": 7,
        },
        page=1,
    ),
    _make_response(
        "usage_index",
        {"2": {"appid": 2, "name": "Star"}, "4": {"appid": 4, "name": ""}},
        page=2,
    ),
    _make_response("usage_index", {}, run=EARLY),
    _make_response("app_list", {"applist": {"apps": [{"appid": 1, "name": "NA"}] * 2}}),
    _make_response("app_list", {"applist": {}}, run=EARLY),
    _make_response("usage_details", {"appid": 1, "name": "Retried"}, "1"),
    _make_response(
        "usage_details",
        {
            "appid": 1,
            "name": ' Moon, "again"\r\n',
            "developer": "NA",
            "publisher": "",
            "genre": "Action",
            "initialprice": "1999",
            "price": "-5",
            "positive": -5,
            "negative": 1.5,
            "ccu": 2**31,
            "discount": True,
            "score_rank": "1.5",
            "owners": 20,
            "tags": [],
        },
        "1",
    ),
    _make_response("usage_details", {"appid": 2, "name": "Lost to a retry"}, "2"),
    _make_response("usage_details", '{"appid": 2, "na', "2"),
    _make_response("usage_details", {"appid": 3, "name": ""}, "3"),
    _make_response("usage_details", {"appid": 4, "name": 4}, "4"),
    _make_response("usage_details", '{"appid": 5, "name": "Trailed"} <html>', "5"),
    _make_response("usage_details", '{"name": "One"}, {"name": "Two"}', "6"),
    _make_response("usage_details", "{'name': 'Python'}", "7"),
    _make_response("usage_details", [{"name": "Listed"}], "8"),
    _make_response("usage_details", "null", "9"),
    _make_response("usage_details", None, "10", run=LAST),
    _make_response(
        "usage_details",
        {"appid": 11, "name": "Late arrival", "score_rank": 99.5},
        None,
        run=EARLY,
    ),
    _make_store_response(
        "1",
        {
            "success": True,
            "data": {
                "steam_appid": 1,
                "name": "Moon",
                "required_age": "18+",
                "pc_requirements": [],
                "publishers": [""],
                "dlc": [],
                "developers": "Oak",
                "is_free": "false",
                "release_date": {"coming_soon": False, "date": "Aug 2012"},
                "categories": _make_description_entries("Solo"),
            },
        },
    ),
    _make_store_response(
        "1", {"success": True, "data": {"steam_appid": 1, "required_age": "18"}}, EARLY
    ),
    _make_store_response("2", {"success": False}),
    _make_store_response("2", {"success": "true", "data": {"name": "Quoted success"}}),
    _make_store_response("2", {"success": False}, EARLY),
    _make_store_response("4", {"success": True, "data": []}),
    _make_store_response("5", {"success": True, "data": {}}),
    _make_store_response("x", None),
    _make_response(
        "store_details", {"1": {"success": True, "data": {"name": "Another's"}}}, "6"
    ),
    _make_response(
        "store_details", {"1": {"success": True, "data": {"name": "Nobody's"}}}, None
    ),
    _make_response(
        "movies", {"results": [{"id": 1, "title": "Old run"}]}, run=EARLY, page=1
    ),
    _make_response(
        "movies",
        {
            "results": [
                {
                    "id": 2,
                    "genre_ids": [2, 1],
                    "overview": 'A\n"B"',
                    "popularity": 3,
                    "release_date": "2012-08-02",
                },
                {"id": 2, "genre_ids": [], "title": "", "vote_average": "7"},
            ]
        },
        page=1,
    ),
    _make_response("movies", {"page": 2}, page=2),
    _make_response("movies", "<html>busy</html>", run=LAST, page=1),
    _make_response(
        "series",
        {"results": [{"id": 3, "name": "Show", "first_air_date": "2012-08-09"}]},
        run=EARLY,
    ),
    _make_response("movie_genres", {"genres": [{"id": 1, "name": "Action"}]}),
    _make_response(
        "streams",
        {"data": [{"id": "7", "game_id": "", "title": ' a\\"b"\n', "tag_ids": []}] * 2},
        "50",
    ),
    _make_response(
        "streams",
        {"data": [{"id": "8", "tag_ids": ["b", "a"], "is_mature": True}]},
        "50",
        EARLY,
    ),
    _make_response("top_games", {"data": [{"id": "70"}]}, page=1),
    _make_response(
        "top_games",
        {"data": [{"id": "50"}, {"id": "x"}, {"id": 70}, {"id": "50"}]},
        page=2,
    ),
    _make_response("top_games", "", run=EARLY),
)


def _result(link: str, title: str) -> str:
    return f'<a data-href="no" href="{link}"><div class="col"><span class="big title">{title}</span></div></a>'


def _make_reviews_html(*summaries: str) -> str:
    rows = map(
        "<div><div>Label</div><div><span>a</span><span>b</span><span>{}</span></div></div>".format,
        summaries,
    )
    return f'<div id="userReviews"><br>{"".join(rows)}</div>'


def _make_revenue_html(amount: str) -> str:
    return f"<p>outside</p><section><div>{'<p>count</p>' * 13}<p><b>Net <i>5</i></b>{amount}</p></div></section>"


_DECOY_HTML = """<script>"<div id="search_resultsRows"><!--"</script><!-- <section><table class="wikitable"> -->
    <nav><a href="/"><span class="title">Home</span></a></nav>"""
_MOON_LINK = "https://s.example/app/1/?a=1&amp;b=2"

PAGES = numbered(
    "page_id",
    *(
        {**page, "fetched_at": LATE}
        for page in _rows(
            "kind url html",
            (
                "listing",
                "list/1",
                '<div id="search_resultsRows">' + _result("old", "Replaced") + "</div>",
            ),
            (
                "listing",
                "list/1",
                _DECOY_HTML
                + '<div title="a > b" id="search_resultsRows"><div><div></div></div>'
                + "".join(
                    [
                        _result(_MOON_LINK, "ÉMOON™: It&#39;s Back - Again?!") * 2,
                        _result(
                            "https://s.example/app/2/", "&amp;lt;&nbsp; <b>two</b>\n"
                        ),
                        '<a href="https://s.example/app/3/"><div class="subtitle">x</div><div class="search_released">Soon</div></a>',
                        _result("https://s.example/app/4/", "Gated"),
                        "<a><abbr>no link</abbr></a>",
                    ]
                )
                + "</div>"
                + _result("outside", "Outside"),
            ),
            ("listing", "list/2", None),
            (
                "listing",
                "changed kind",
                '<div id="search_resultsRows">' + _result("gone", "Gone") + "</div>",
            ),
            ("game", "changed kind", "<p>Nothing here</p>"),
            (
                "game",
                "https://s.example/app/1/?a=1&b=2",
                _DECOY_HTML
                + _make_reviews_html(
                    "1% of the 2 user", "- 80.5% of the 1,500 user votes"
                )
                + """<div id="genresAndManufacturer"><b>Publisher:</b><div><b>Title:</b> Moon &amp; title: Sun</div>
        Release Date: soon <div><div>Genre: <a>Action</a>, <a>RPG</a></div></div> Title: Again</div>Developer: No""",
            ),
            (
                "game",
                "https://s.example/app/2/",
                _make_reviews_html("55% of the 10 user votes", "Too few votes.")
                + '<section id="genresAndManufacturer">Title: Two Franchise: Twos</section>',
            ),
            (
                "game",
                "https://s.example/app/3/",
                _make_reviews_html("7 of 9% of the many user votes")
                + '<div id="genresAndManufacturer">Title: Three',
            ),
            (
                "game",
                "https://s.example/app/4/",
                '<div id="gate">Title: Age gate</div>',
            ),
            ("game", "https://s.example/app/5/", None),
            (
                "revenue",
                "https://stats.example/game/émoontm-its-back-again/",
                _DECOY_HTML + _make_revenue_html(": ~$1.234567895 million"),
            ),
            ("revenue", "stats/2", _make_revenue_html(": &lt; $500")),
            ("revenue", "stats/3", _make_revenue_html(": $12,<br>000.005")),
            ("revenue", "stats/4", _make_revenue_html(": $1000000000000 million")),
            (
                "revenue",
                "stats/5",
                "<section><p>: $1</p></section>" + _make_revenue_html(": $2"),
            ),
            (
                "commercial",
                "studios/1",
                _DECOY_HTML
                + """<table class="wikitable"><tr><th>Legend</th></tr></table>
        <table class="sortable wikitable"><tbody><tr><th>Developer\n</th><th>Founded</th><th>City</th></tr>
        <tr><td><a>Oak</a><sup>[1]</sup></td><td>1999</td><td>NA</td></tr>
        <tr><td>Short</td><td>2000</td></tr>
        <tr><td rowspan="2">Spanning</td><td>2001</td><td>x</td></tr>
        <tr><td>Nested</td><td><table><tr><td>a</td><td>b</td><td>c</td></tr></table></td><td>x</td></tr>
        <tr><th>Ash, "the" Elder</th><td>\n</td><td>Vell</td></tr></tbody></table>
        <table class="wikitable"><tr><th>Developer</th></tr><tr><td>Second table</td></tr></table>""",
            ),
            (
                "indie",
                "studios/2",
                '<table class="wikitable"><tr><th>Developer</th></tr>'
                + "<tr><td>Oak</td></tr>" * 2,
            ),
            (
                "indie",
                "studios/3",
                '<table class="navbox"><tr><th>Developer</th></tr><tr><td>Menu</td></tr></table>',
            ),
        )
    ),
)

_STUDIO_ROW_HTML = (
    "<tr><td>Oak</td><td>Later</td><td>South</td><td>2000</td><td>NA</td></tr>"
)

STUDIO_PAGES = [
    *PAGES,
    {
        "page_id": 1,
        "kind": "commercial",
        "url": "again/1",
        "fetched_at": LAST,
        "html": """<table class="wikitable">
        <tr><th>Developer</th><th>City</th><th>Country</th><th>Founded</th><th>Notes</th></tr>"""
        + _STUDIO_ROW_HTML * 2,
    },
    {
        "page_id": 2,
        "kind": "commercial",
        "url": "again/2",
        "fetched_at": LAST,
        "html": '<table class="wikitable"><tr><th>Developer</th></tr><tr><td>NaN</td></tr></table>',
    },
]

_DETAILS_EXPORT = "\n".join(
    [
        "",
        ",name,steam_appid,developers,dlc,genres,price_overview.initial,is_free,required_age,platforms.windows",
        r"""0,Moon,1.0,"['Oak, Ltd.', ""Elm's\xa0Shed"", None, 'a\\b\'\U0001f600']","[11, None]",[],999.0,True,18+,True""",
        """1,"Two\r\n""lines""\\",2,"['cut",[1.5],"""
        """"[{'id': 2, 'x': 'id', 'description': ""'id': 'no'}""}, {}]",9.5,true,3000000000""",
        "",
        "2,\"NA\",3,[1],['1'],['a'],NaN,False,0,True,surplus",
        "3, Short ,4",
    ]
)

GAME_FILES = numbered(
    "file_id",
    *_rows(
        "source exported_at file_name content",
        (
            "usage_stats",
            LATE,
            "b.csv",
            "appid,name,developer\n" + "1,Second,Ash\n" * 50 + "2,Star,\n",
        ),
        (
            "usage_stats",
            LATE,
            "a.csv",
            'name,appid,developer,initialprice\r\nMoon,1.0,"Oak, Ash",1999\r\n',
        ),
        ("usage_stats", LATE, "a.csv", "appid,name\n1,Third"),
        ("usage_stats", EARLY, "0.csv", "appid,name\n1,Old\n9,Gone"),
        ("store_details", LATE, "a.csv", _DETAILS_EXPORT),
        ("store_details", LATE, "b.csv", "name,steam_appid\n"),
        ("store_details", LATE, "c.csv", ""),
        (
            "store_scrape",
            EARLY,
            "a.tsv",
            '"link"\t"title"\t"tot_ratings"\n"x/app/1/"\t"Moon,\tagain"\t1e2\nNA\tNA\tNA\n',
        ),
        (
            "studio_rows",
            LATE,
            "a.csv",
            '"developer_name","city","developer_type"\n"Ash Ltd",NA,"indie"\n',
        ),
        (
            "player_counts",
            EARLY,
            "a.csv",
            'title,players_estimate,steam_app_id\r\n"Moon,""1,234"",1",,\r\n',
        ),
        ("player_counts", LATE, "a.csv", None),
        ("other", LAST, "a.csv", "appid,name\n7,Stray"),
    ),
)

POLL_FILES = numbered(
    "file_id",
    *_rows(
        "file_name content",
        (
            "streams12062022040000-0.csv",
            ',id,game_name,viewer_count,is_mature,title\n0,1,Moon,12.0,True," a\\""\nb"\n',
        ),
        (
            "streams12062022040000-0.csv",
            "title,game_name,id,language\r\n"
            + "NA,Moon,2,en\r\n\r\n" * 2
            + '"",moon,3',
        ),
        ("streams120520220400009", "id,game_name\n4,"),
        ("streams12072022040000.csv", None),
        ("streams12072022040000.csv", "id\n"),
        ("streams13322022000000.csv", "id\n9"),
        ("streams_12062022040000.csv", "id\n9"),
        ("topgames12062022040000.csv", "id\n9"),
    ),
)

INPUTS = {
    "studio_pages": STUDIO_PAGES,
    "game_files": GAME_FILES,
    "poll_files": POLL_FILES,
    "api_responses": RESPONSES,
    "scraped_pages": PAGES,
    "studio_rows": STUDIOS,
    "player_counts": PLAYER_COUNTS,
    "store_scrape": STORE,
    "store_details": DETAILS,
    "usage_stats": USAGE,
    "movie_rows": MOVIES,
    "series_rows": SERIES,
    "stream_polls": STREAMS,
    "media_genres": GENRES,
    "fix_rules": RULES,
}
