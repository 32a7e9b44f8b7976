"""Extract elements from stored HTML pages with regexes that never backtrack across a page.

Pages are rarely well-formed XML, so Spark's XPath functions fail on them. These functions only require
double-quoted attributes. Apply `strip_scripts_and_comments` first; the other functions operate on HTML fragments.
An element ends at its matching closing tag, at any nesting depth, or at the end of the fragment if it is unclosed.

Most elements are closed and not deeply nested, so a single regex matches them. Other fragments fall back to
tokenizing and pairing tags, which gives the same result at several times the cost.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.nesting import chain, count_below, let, add_nesting_levels
from ludolake.functions.text import (
    REPLACEMENT_SYNTAX,
    null_if_empty,
    quoted,
    replace_literals,
    normalize_whitespace,
)

# HTML entities to decode. The ampersand comes last to prevent double decoding.
ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
)

CELL = "td|th"

# These elements cannot nest within themselves: the next one implicitly closes the previous one.
_SELF_ENDING = ("a", "p", "tr", "th", CELL)
_VOID = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"

_NAME_END = r"(?=[\s/>])"
_ANY_NAME = rf"(?!(?:{_VOID}){_NAME_END})[a-z][a-z0-9-]*+"
_REST_OF_TAG = r'(?:[^>"]++|"[^"]*+")*+>'

# Maximum nesting depth of same-name elements supported by the regex fast path.
_SHALLOW = 6


def _through_attribute_pattern(attribute_prefix: str) -> str:
    """Build a regex for the inside of a tag, up to and including the first match of `attribute_prefix`."""
    return rf'(?:[^>"\s]++|"[^"]*+"|\s(?!{attribute_prefix}))*+\s{attribute_prefix}'


def _opening_tag_pattern(
    tag: str, element_id: str | None = None, css_class: str | None = None
) -> str:
    """Build a regex for an opening tag, capturing the tag name in group 1."""
    attributes = []
    if element_id:
        attributes.append(f'id="(?-i:{quoted(element_id)})"')
    if css_class:
        attributes.append(rf'class="(?:[^"]*\s)?(?-i:{quoted(css_class)})[\s"]')
    lookaheads = "".join(
        f"(?={_through_attribute_pattern(attribute)})" for attribute in attributes
    )
    return f"(?i)<({tag}){_NAME_END}{lookaheads}{_REST_OF_TAG}"


def _until_tag_pattern(tag: str) -> str:
    """Build a regex for everything before the next opening or closing `tag`."""
    return f"(?:[^<]++|<(?!/?(?:{tag}){_NAME_END}))*+"


def _optional_close_element_pattern(tag: str) -> str:
    return rf"{_opening_tag_pattern(tag)}{_until_tag_pattern(tag)}(?:</\1\s*>)?"


def _shallow_element_patterns(
    tag: str, sees_other_names: bool = True
) -> tuple[str, str, str]:
    """Build regexes for the opening tag, content and closing tag of a closed, shallow element.

    The tag name is the only capture group. If `sees_other_names` is set, tags with other names that match `tag`
    are skipped whole, including their attributes. Otherwise they are treated as text.
    """
    same_name = rf"\k<name>{_NAME_END}"
    closing_pattern = f"</{same_name}{_REST_OF_TAG}"
    other_content = f"[^<]++|<(?!/?{same_name})" + (
        f"(?:/?(?:{tag}){_NAME_END}{_REST_OF_TAG})?+" if sees_other_names else ""
    )
    content_pattern = f"(?:{other_content})*+"
    for _ in range(_SHALLOW):
        content_pattern = f"(?:{other_content}|<{same_name}{_REST_OF_TAG}{content_pattern}{closing_pattern})*+"
    return f"<(?<name>{tag}){_NAME_END}{_REST_OF_TAG}", content_pattern, closing_pattern


def _until_opening_tag_pattern(tag: str) -> str:
    """Build a regex for everything before the next opening `tag`."""
    return f"(?:[^<]++|<(?!(?:{tag}){_NAME_END})(?:/(?:{tag}){_NAME_END}{_REST_OF_TAG})?+)*+"


def _dispatch_by_depth(
    html: Column,
    tag: str,
    regex_fn: Callable[[Column], Column],
    token_fn: Callable[[Column], Column],
) -> Column:
    """Apply `regex_fn` if all outermost elements are closed and shallow; otherwise tokenize and apply `token_fn`."""
    shallow_pattern = rf"(?i)\A{_until_opening_tag_pattern(tag)}(?:{''.join(_shallow_element_patterns(tag))}{_until_opening_tag_pattern(tag)})*+\z"

    def dispatch(fragment: Column) -> Column:
        return F.when(fragment.rlike(shallow_pattern), regex_fn(fragment)).otherwise(
            let(_pieces(fragment, tag), token_fn)
        )

    return let(html, dispatch)


def _pieces(html: Column, tag: str | Column) -> Column:
    """Tokenize a fragment into tags matching `tag` and the content between them."""
    pattern = rf"(?i)</?(?:NAME){_NAME_END}(?:{_REST_OF_TAG})?+|(?!\z){_until_tag_pattern('NAME')}"
    return F.regexp_extract_all(
        html, F.replace(F.lit(pattern), F.lit("NAME"), F.lit(tag)), 0
    )


def _concat_tokens(tokens: Column, start: Column, end: Column) -> Column:
    return F.array_join(
        F.slice(tokens, start + 1, F.greatest(end - start, F.lit(0))), ""
    )


def _first_element_content(tokens: Column, tag: Column) -> Column:
    """Return the content of the element opened by the first token, tracking nesting depth to find its end."""

    def track_depth(acc: Column, token: Column) -> Column:
        tag_name = F.lower(F.regexp_extract(token, rf"\A<(/?[^\s/>]++){_NAME_END}", 1))
        depth_delta = let(
            tag_name,
            lambda name: F.when(name == tag, 1)
            .when(name == F.concat(F.lit("/"), tag), -1)
            .otherwise(0),
        )
        return F.when(acc[0] == 0, acc).otherwise(
            F.array(acc[0] + depth_delta, acc[1] + 1)
        )

    def extract_content(acc: Column) -> Column:
        return _concat_tokens(
            tokens, F.lit(1), F.when(acc[0] == 0, acc[1] - 1).otherwise(acc[1])
        )

    return F.aggregate(
        F.slice(tokens, 2, F.array_size(tokens)),
        F.array(F.lit(1), F.lit(1)),
        track_depth,
        extract_content,
    )


def _find_element_spans(tokens: Column, tag: str) -> Column:
    """Return the `open` and `close` token indexes of each element, in document order.

    After sorting by name, level and position, each opening tag is followed by its matching closing tag, if any.
    """

    def parse_tag(token: Column, position: Column) -> Column:
        name = F.lower(F.regexp_extract(token, rf"(?i)\A</?({tag}){_NAME_END}", 1))
        return F.struct(
            name.alias("tag"),
            position.alias("at"),
            (~token.startswith("</")).alias("opens"),
        )

    def to_sort_key(marker: Column) -> Column:
        return F.struct(
            F.struct(marker.tag, marker.level).alias("pair"),
            marker.at.alias("at"),
            marker.opens.alias("opens"),
        )

    def pair_tags(sorted_markers: Column) -> Column:
        def to_span(marker: Column, index: Column) -> Column:
            next_marker = F.get(sorted_markers, index + 1)
            close_index = F.when(
                next_marker.pair == marker.pair, next_marker.at
            ).otherwise(F.array_size(tokens))
            return F.when(
                marker.opens,
                F.struct(marker.at.alias("open"), close_index.alias("close")),
            )

        return F.sort_array(
            F.filter(
                F.transform(sorted_markers, to_span), lambda span: span.isNotNull()
            )
        )

    markers = F.sort_array(
        F.filter(F.transform(tokens, parse_tag), lambda marker: marker.tag != "")
    )
    return let(
        F.sort_array(F.transform(add_nesting_levels(markers), to_sort_key)), pair_tags
    )


def _find_outermost_spans(tokens: Column, tag: str) -> Column:
    """Return non-overlapping spans: the first span, then the first that opens after it closes, and so on.

    Unlike a running maximum of end positions, this handles unclosed inner elements correctly.
    """

    def select_outermost(spans: Column, open_indexes: Column) -> Column:
        successors = F.transform(
            spans, lambda span: count_below(open_indexes, span.close)
        )
        return F.transform(chain(successors), lambda index: spans[index])

    return let(
        _find_element_spans(tokens, tag),
        lambda spans: let(
            spans["open"], lambda open_indexes: select_outermost(spans, open_indexes)
        ),
    )


def strip_scripts_and_comments(html: Column) -> Column:
    """Remove scripts and comments, which often contain text that looks like markup."""
    return F.regexp_replace(
        html, rf"(?is)<(?:!--.*?(?:-->|\z)|script{_NAME_END}.*?(?:</script\s*>|\z))", ""
    )


def find(
    html: Column,
    tag: str = _ANY_NAME,
    element_id: str | None = None,
    css_class: str | None = None,
) -> Column:
    """Return the inner HTML of the first element matching the tag, id and class, or an empty string if none does."""
    opening_pattern = _opening_tag_pattern(tag, element_id, css_class)
    if tag in _SELF_ENDING:
        return F.regexp_extract(
            html, f"{opening_pattern}({_until_tag_pattern(tag)})", 2
        )

    start, content_pattern, end = _shallow_element_patterns(tag, sees_other_names=False)

    def extract_content(fragment: Column) -> Column:
        name = F.lower(F.regexp_extract(fragment, r"\A<([^\s/>]++)", 1))
        fallback = let(
            name,
            lambda tag_name: let(
                _pieces(fragment, tag_name),
                lambda tokens: _first_element_content(tokens, tag_name),
            ),
        )
        return F.coalesce(
            F.get(
                F.regexp_extract_all(
                    fragment, F.lit(rf"(?i)\A{start}({content_pattern}){end}"), 2
                ),
                0,
            ),
            fallback,
        )

    return let(F.regexp_extract(html, f"{opening_pattern}(?s).*+", 0), extract_content)


def find_all(html: Column, tag: str, css_class: str | None = None) -> Column:
    """Return the inner HTML of all elements matching the tag and class in document order, including nested ones."""
    opening_pattern = _opening_tag_pattern(tag, None, css_class)
    if tag in _SELF_ENDING:
        return F.regexp_extract_all(
            html, F.lit(f"{opening_pattern}(?=({_until_tag_pattern(tag)}))"), 2
        )

    def extract_with_tokens(tokens: Column) -> Column:
        matching_spans = F.filter(
            _find_element_spans(tokens, tag),
            lambda span: tokens[span.open].rlike(rf"\A{opening_pattern}"),
        )
        return F.transform(
            matching_spans,
            lambda span: _concat_tokens(tokens, span.open + 1, span.close),
        )

    def extract_with_regex(fragment: Column) -> Column:
        start, content_pattern, _ = _shallow_element_patterns(tag)
        return F.regexp_extract_all(
            fragment,
            F.lit(
                rf"(?i)\G{_until_opening_tag_pattern(tag)}{start}(?=({content_pattern}))"
            ),
            2,
        )

    # Inside a closed element, only descendants with the same tag name are guaranteed to be closed.
    if css_class or not tag.isalnum():
        return let(_pieces(html, tag), extract_with_tokens)
    return _dispatch_by_depth(html, tag, extract_with_regex, extract_with_tokens)


def find_outermost(html: Column, tag: str = _ANY_NAME) -> Column:
    """Return the outer HTML of the elements matching `tag` that are not nested inside another match."""
    if tag in _SELF_ENDING:
        return F.regexp_extract_all(
            html, F.lit(_optional_close_element_pattern(tag)), 0
        )

    def extract_with_tokens(tokens: Column) -> Column:
        return F.transform(
            _find_outermost_spans(tokens, tag),
            lambda span: _concat_tokens(tokens, span.open, span.close + 1),
        )

    def extract_with_regex(fragment: Column) -> Column:
        return F.regexp_extract_all(
            fragment,
            F.lit(
                rf"(?i)\G{_until_opening_tag_pattern(tag)}({''.join(_shallow_element_patterns(tag))})"
            ),
            1,
        )

    return _dispatch_by_depth(html, tag, extract_with_regex, extract_with_tokens)


def children(html: Column, tag: str) -> Column:
    """Return the fragment's top-level elements that match `tag`."""
    return F.filter(
        find_outermost(html),
        lambda element: element.rlike(rf"(?i)\A<(?:{tag}){_NAME_END}"),
    )


def replace_elements(html: Column, replacement: str, tag: str = _ANY_NAME) -> Column:
    """Replace every element matching `tag`, including its content, with `replacement`."""

    def replace_spans(tokens: Column, spans: Column) -> Column:
        close_indexes = F.concat(F.array(F.lit(-1)), spans["close"])
        open_indexes = F.concat(spans["open"], F.array(F.array_size(tokens)))
        return F.array_join(
            F.zip_with(
                close_indexes,
                open_indexes,
                lambda end, start: _concat_tokens(tokens, end + 1, start),
            ),
            replacement,
        )

    def replace_with_regex(fragment: Column) -> Column:
        escaped_replacement = re.sub(REPLACEMENT_SYNTAX, r"\\\g<0>", replacement)
        element_pattern = "".join(_shallow_element_patterns(tag))
        return F.regexp_replace(
            fragment,
            rf"(?i)\G(?<gap>{_until_opening_tag_pattern(tag)}){element_pattern}",
            "${gap}" + escaped_replacement,
        )

    return _dispatch_by_depth(
        html,
        tag,
        replace_with_regex,
        lambda tokens: let(
            _find_outermost_spans(tokens, tag),
            lambda spans: replace_spans(tokens, spans),
        ),
    )


def find_table(html: Column, css_class: str, header_text: str) -> Column:
    """Return the inner HTML of the first table with `css_class` whose first header cell is `header_text`, or null.

    Each header cell is parsed once and only the selected table is reassembled, regardless of nesting depth.
    """

    def parse_header(token: Column, position: Column, tokens: Column) -> Column:
        text_matches = text(F.get(tokens, position + 1)) == header_text
        return F.when(
            token.rlike(rf"\A{_opening_tag_pattern('th')}"),
            F.struct(position.alias("at"), text_matches.alias("fits")),
        )

    def extract_content(tokens: Column, headers: Column, positions: Column) -> Column:
        def is_matching_table(span: Column) -> Column:
            first_header = F.get(headers, count_below(positions, span.open))
            has_class = tokens[span.open].rlike(
                rf"\A{_opening_tag_pattern('table', None, css_class)}"
            )
            return has_class & let(
                first_header, lambda cell: (cell.at < span.close) & cell.fits
            )

        first_match = F.slice(
            F.filter(_find_element_spans(tokens, "table"), is_matching_table), 1, 1
        )
        return F.get(
            F.transform(
                first_match,
                lambda span: _concat_tokens(tokens, span.open + 1, span.close),
            ),
            0,
        )

    def search_tokens(tokens: Column) -> Column:
        header_cells = F.filter(
            F.transform(
                tokens, lambda token, position: parse_header(token, position, tokens)
            ),
            F.isnotnull,
        )
        return let(
            header_cells,
            lambda headers: let(
                headers["at"],
                lambda positions: extract_content(tokens, headers, positions),
            ),
        )

    return let(_pieces(html, "table|th"), search_tokens)


def has_spanning_cell(row: Column) -> Column:
    """Check whether any cell in the table row spans multiple columns or rows."""
    return row.rlike(
        f"(?i)<(?:{CELL}){_NAME_END}"
        + _through_attribute_pattern('(?:col|row)span="(?!1")')
    )


def get_attribute(element: Column, name: str) -> Column:
    """Return the decoded value of an attribute in the element's opening tag, or null if missing or empty."""
    value = F.regexp_extract(
        element,
        r"(?i)\A" + _through_attribute_pattern(f'{quoted(name)}="') + '([^"]*+)"',
        1,
    )
    return null_if_empty(replace_literals(value, ENTITIES))


def text(html: Column) -> Column:
    """Strip tags, decode entities once and normalize whitespace. Return null if no text remains."""
    stripped = F.regexp_replace(html, f"</?[A-Za-z!]{_REST_OF_TAG}", "")
    return null_if_empty(normalize_whitespace(replace_literals(stripped, ENTITIES)))


def own_text(html: Column) -> Column:
    """Return the text of a fragment, excluding its child elements."""
    return text(replace_elements(html, ""))
