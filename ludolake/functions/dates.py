"""Date and timestamp parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.text import SPACE, build_alternation_pattern

# Month abbreviations used in release dates, in calendar order: English, Russian and, for May, French.
MONTH_MARKERS = (
    ("jan", "янв"),
    ("feb", "фев"),
    ("mar", "мар"),
    ("apr", "апр"),
    ("may", "мая", "mai"),
    ("jun", "июн"),
    ("jul", "июл"),
    ("aug", "авг"),
    ("sep", "сен"),
    ("oct", "окт"),
    ("nov", "ноя"),
    ("dec", "дек"),
)

_CHINESE_DATE = rf"\A{SPACE}*+([0-9]{{4}}) *+年 *+([0-9]{{1,2}}) *+月"
_TRAILING_YEAR = rf"([0-9]{{4}}){SPACE}*+\z"
_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _first_of_month(year: Column, month: Column) -> Column:
    date_str = F.concat(year, F.lit("-"), month, F.lit("-1"))
    return F.regexp_extract(date_str, r"\A[1-9].*", 0).try_cast("date")


def release_month(text: Column) -> Column:
    """Parse a release date and return the first day of its month.

    Accepts formats such as '21 Aug, 2012', '3 апр. 2019' or '2020 年 7 月 9 日'.
    If several months match, the earliest in the calendar is used. The result is null unless the string
    contains a month and a year of 1000 or later.
    """
    month_number = F.coalesce(
        *(
            F.when(
                text.rlike("(?iu)" + build_alternation_pattern(markers)), str(number)
            )
            for number, markers in enumerate(MONTH_MARKERS, start=1)
        )
    )
    chinese_date = _first_of_month(
        F.regexp_extract(text, _CHINESE_DATE, 1),
        F.regexp_extract(text, _CHINESE_DATE, 2),
    )
    named_month_date = _first_of_month(
        F.regexp_extract(text, _TRAILING_YEAR, 1), month_number
    )
    return F.when(text.rlike(_CHINESE_DATE), chinese_date).otherwise(named_month_date)


def month_of_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date and return the first day of its month, or null if invalid."""
    return F.trunc(
        F.regexp_extract(text, rf"\A{_ISO_DATE}\z", 0).try_cast("date"), "month"
    )


def utc_instant(text: Column) -> Column:
    """The instant if the text is a valid time written exactly like 2022-12-05T13:24:49Z."""
    return F.regexp_extract(
        text, rf"\A{_ISO_DATE}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z\z", 0
    ).try_cast("timestamp")


def date_parts(date: Column, prefix: str) -> dict[str, Column]:
    """Return the `<prefix>_year` and `<prefix>_month` columns for a date."""
    return {f"{prefix}_year": F.year(date), f"{prefix}_month": F.month(date)}


def format_utc_timestamp(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC, for use in file names."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    # date_format would interpret the value in the session time zone and shift times that fall in a DST gap.
    return F.to_csv(F.struct(timestamp_ntz), {"timestampNTZFormat": pattern})


def parse_utc_timestamp(text: Column, pattern: str) -> Column:
    """Parse a string produced by `format_utc_timestamp`, or return null if invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))
