import math
import random
import re
from collections import Counter, defaultdict

import pytest

from ludolake.llm import queries
from ludolake.llm.url_filter import Rule, filter_urls
from tests.llm.samples import (
    by_id,
    generate_text,
    python_steps,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, is_bad boolean"


@pytest.fixture(scope="module")
def judged(table) -> dict:
    """Map each URL to its verdict and template. The hosts are synthetic."""
    names = generate_text(1, 400, vocabulary=10**6).split()
    labelled = [
        *((f"https://a.test/news/{i}.html", i % 10 == 0) for i in range(60)),
        *((f"https://a.test/sport/{i}.html", i % 9 == 0) for i in range(40)),
        *(
            (f"https://a.test/tag/{name}", i % 10 > 0)
            for i, name in enumerate(names[:50])
        ),
        *((f"https://b.test/tag/{name}", False) for name in names[50:100]),
        *((f"https://b.test/user/{name}/feed", True) for name in names[100:130]),
        *((f"https://b.test/user/{name}/essay", False) for name in names[130:160]),
        ("https://b.test/once", True),
    ]
    unlabelled = [
        "https://a.test/tag/fresh?x=1",
        "https://b.test/user/zed/feed",
        "https://c.test/tag/any",
    ]
    rows = [
        (page_id, *page)
        for page_id, page in enumerate(
            [*labelled, *((url, None) for url in unlabelled)]
        )
    ]
    verdicts = by_id(filter_urls(table(PAGE_SCHEMA, *rows)), "verdict", "template")
    return {url: verdicts[page_id] for page_id, url, _ in rows}


def test_blocks_bad_template_only_on_its_own_host(judged):
    assert judged["https://a.test/tag/fresh?x=1"] == ("block", "/tag/*")
    assert {
        verdict
        for url, (verdict, _) in judged.items()
        if "/tag/" in url and "a.test" not in url
    } == {"allow"}


def test_replaces_variable_middle_segment_with_wildcard(judged):
    assert judged["https://b.test/user/zed/feed"] == ("block", "/user/*/feed")
    assert {outcome for url, outcome in judged.items() if url.endswith("essay")} == {
        ("allow", "/user/*/essay")
    }


def test_merges_similar_branches(judged):
    for section in ("news", "sport"):
        assert judged[f"https://a.test/{section}/0.html"] == (
            "allow",
            "/{news|…}/*.html",
        )


def test_single_bad_label_does_not_block_template(judged):
    assert judged["https://b.test/once"][0] == "allow"


def test_parses_edge_case_urls_and_matches_rules(table):
    deep_path = "/a" * 3000
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/x?q=/de/#f": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "a://example.com/de/\nb://org/fr/": (
            "example.com",
            "/de/\nb://org/fr/",
            "example.com/de/",
            "block",
        ),
        f"http://x.org/fr{deep_path}": ("x.org", f"/fr{deep_path}", "org/fr/", "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)]
    result = filter_urls(
        with_conflicting_columns(
            table(PAGE_SCHEMA, *rows, *rows, (None, "a://b", None))
        ),
        queries.URL_RULES,
    )
    assert [row[1:5] for row in sorted(result.collect())] == [
        outcome for outcome in expected.values() for _ in range(2)
    ]


def test_rule_overrides_template_verdict(table):
    rows = [
        (page_id, f"http://x.org/{'fr' if page_id % 2 else 'en'}/{page_id}", True)
        for page_id in range(40)
    ]
    result = filter_urls(table(PAGE_SCHEMA, *rows), queries.URL_RULES)
    assert set(result.select("rule", "verdict").collect()) == {
        ("org/fr/", "allow"),
        (None, "block"),
    }


def test_equal_length_rules_prefer_longer_host_then_block(table):
    rules = [Rule("block", "org", "/abc"), Rule("allow", "x.org", "/a")]
    rules += [Rule("allow", "y", "/"), Rule("block", "y", "/")]
    result = filter_urls(
        table(PAGE_SCHEMA, (1, "a://x.org/abc", None), (2, "a://y/", None)), rules
    )
    assert by_id(result, "rule", "verdict") == {
        1: ("x.org/a", "allow"),
        2: ("y/", "block"),
    }


def brute_force_url_templates(pages: list[tuple]) -> dict[int, tuple[str, float]]:
    """Compute each page's expected template and purity by recursively merging a path trie."""

    def count_labels(page_ids) -> tuple[int, int]:
        return sum(labels[pid] is not None for pid in page_ids), sum(
            bool(labels[pid]) for pid in page_ids
        )

    def have_similar_bad_rates(left: tuple[int, int], right: tuple[int, int]) -> bool:
        pooled_rate = (left[1] + right[1]) / (left[0] + right[0])
        standard_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / left[0] + 1 / right[0])
        )
        return abs(left[1] / left[0] - right[1] / right[0]) <= 1.96 * standard_error

    def smooth_bad_rate(page_ids, prior: float) -> float:
        return (count_labels(page_ids)[1] + 5 * prior) / (count_labels(page_ids)[0] + 5)

    def assign_templates(
        page_ids: list[int], template: list[str], prior: float
    ) -> None:
        depth = len(template)
        children = defaultdict(list)
        groups = {}
        terminal_ids = [pid for pid in page_ids if len(paths[pid]) == depth]
        results.update(
            dict.fromkeys(
                terminal_ids,
                (
                    "/".join(template),
                    pytest.approx(smooth_bad_rate(terminal_ids, prior)),
                ),
            )
        )
        for pid in set(page_ids) - set(terminal_ids):
            segment = paths[pid][depth]
            children[
                (
                    segment
                    if support[hosts[pid], depth, segment] >= 5 or not segment
                    else "*"
                )
            ].append(pid)
        for counts, name in sorted(
            ((count_labels(child_ids), name) for name, child_ids in children.items()),
            reverse=True,
        ):
            group_key = next(
                (
                    key
                    for key in groups
                    if counts[0] >= 3 and have_similar_bad_rates(counts, key[0])
                ),
                (counts, name),
            )
            groups.setdefault(group_key, []).append(name)
        for (_, name), names in groups.items():
            merged_ids = [pid for child_name in names for pid in children[child_name]]
            assign_templates(
                merged_ids,
                [*template, f"{{{name}|…}}" if len(names) > 1 else name],
                prior,
            )

    labels, hosts, paths, results = {}, {}, {}, {}
    for page_id, url, labels[page_id] in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        hosts[page_id], paths[page_id] = host.lower(), re.sub(
            "[0-9]+", "*", path
        ).split("/")
    support = Counter(
        (hosts[pid], *indexed_segment)
        for pid in paths
        for indexed_segment in enumerate(paths[pid])
    )
    for host in set(hosts.values()):
        page_ids = [pid for pid in hosts if hosts[pid] == host]
        assign_templates(
            page_ids, [], smooth_bad_rate(page_ids, smooth_bad_rate(labels, 0))
        )
    return results


def test_level_by_level_merge_matches_brute_force_and_pools_rare_bad_child(table):
    rng, labelled = random.Random(4), []
    for _ in range(1500):
        segments = rng.choices("abcdefg", [9, 6, 4, 3, 2, 1, 0.1], k=rng.randrange(5))
        is_bad = rng.random() < random.Random("".join(segments[:2])).choice(
            [0.05, 0.24, 0.26, 0.9]
        )
        labelled.append(
            (
                f"https://{rng.choice('pq')}.test/{'/'.join(segments)}",
                rng.choice([is_bad, None]),
            )
        )
    for section in "rstuvw":
        labelled += [(f"https://c.test/{section}/story", False)] * 20 + [
            (f"https://c.test/{section}/ads", True)
        ] * 2
    rows = [(page_id, *page) for page_id, page in enumerate(labelled)]
    actual = by_id(
        filter_urls(table(PAGE_SCHEMA, *rows)), "template", "purity", "verdict"
    )
    assert {
        page_id: outcome[:2] for page_id, outcome in actual.items()
    } == brute_force_url_templates(rows)
    assert actual[len(rows) - 1][::2] == ("/{w|…}/ads", "block")


def test_classifies_every_page_by_rule_or_trie_without_python_udfs(spark, corpus):
    with python_steps(spark) as steps:
        actual = by_id(
            queries.url_verdicts(spark, corpus),
            "template",
            "purity",
            "verdict",
            "host",
            "path",
        )
    assert steps == []
    labels, pages = (
        queries.read_table(spark, corpus, name).collect()
        for name in ("labels", "pages")
    )
    is_bad = {str(row.doc_id): row.toxic == 1 or row.quality == 0 for row in labels}
    doc_ids = {
        page.page_id: re.findall("[0-9]+", actual[page.page_id][4])[-1]
        for page in pages
    }
    expected = brute_force_url_templates(
        [(page.page_id, page.url, is_bad.get(doc_ids[page.page_id])) for page in pages]
    )
    assert {page_id: outcome[:2] for page_id, outcome in actual.items()} == expected
    for _, purity, verdict, host, path in actual.values():
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        assert verdict == (
            longest_match.verdict
            if longest_match
            else "block" if purity >= 0.6 else "allow"
        )


def test_empty_input_returns_no_rows(table):
    assert filter_urls(table(PAGE_SCHEMA)).collect() == []
