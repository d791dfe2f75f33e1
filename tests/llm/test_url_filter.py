"""URL filter tests. All URLs and pages are synthetic."""

import random
from urllib.parse import urlsplit

from loanloom.frames import create_small_dataframe
from loanloom.llm.components import connected_components
from loanloom.llm.queries import URL_RULES, page_verdicts
from loanloom.llm.url_filter import apply_url_rules
from loanloom.sources.storage import materialize
from tests.llm.corpora import (
    collect_by_id,
    reference_connected_components,
    read_rows,
    with_conflicting_columns,
)


def run_url_filter(spark, pages, rules=URL_RULES, redirects=()):
    return apply_url_rules(
        with_conflicting_columns(
            create_small_dataframe(spark, pages, "url string, html string"),
            "host",
            "verdict",
            "target",
            "node",
        ),
        create_small_dataframe(
            spark, rules, "host string, path string, verdict string"
        ),
        create_small_dataframe(spark, redirects, "url string, target string"),
    ).collect()


def make_canonical_html(canonical_url: str) -> str:
    return f"<head><LINK href='{canonical_url}' rel=canonical></head>"


def test_report_applies_longest_matching_rule(spark, medium_dir):
    actual = collect_by_id(page_verdicts(spark, medium_dir), "page_id")
    for page in read_rows(medium_dir, "pages"):
        url = urlsplit(page["url"])
        matching_rules = [
            (host + path, verdict)
            for host, path, verdict in URL_RULES
            if f".{url.netloc.lower()}".endswith(f".{host}")
            and url.path.startswith(path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        assert actual[page["page_id"]][1:5] == (
            url.netloc.lower(),
            url.path,
            *longest_match,
        )


def test_handles_edge_case_urls_and_rules(spark):
    expected = {
        None: ("", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "HTTP://É.Example.NET/en/A?u=http://b.com/#c": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://planet/x": ("planet", "/x", None, "allow"),
        "http://b.net?x": ("b.net", "", None, "allow"),
        "http://tie.test/x": ("tie.test", "/x", "tie.test/", "allow"),
        "http://any.test": ("any.test", "", "any.test", "block"),
        f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
    }
    extra_rules = [
        ("tie.test", "/", "block"),
        ("tie.test", "/", "allow"),
        ("any.test", None, "block"),
        (None, "/", "block"),
    ]
    actual = run_url_filter(
        spark,
        [(url, None) for url in expected] * 2,
        [*URL_RULES, *URL_RULES, *extra_rules, ("planet", "/", None)],
    )
    assert len(actual) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected


def test_block_propagates_to_aliases_unless_one_is_allowlisted(spark):
    pages = {
        "http://a.test/mirror": (
            make_canonical_html("https://spam.net/1"),
            "block",
            "net/",
        ),
        "https://www.a.test:443/mirror/?utm_source=x#top": ("", "block", "net/"),
        "http://a.test/deep/er/page": (
            make_canonical_html("./../../mirror"),
            "block",
            "net/",
        ),
        "http://a.test/root": (make_canonical_html("/mirror"), "block", "net/"),
        "http://b.test/": (
            '<meta content="0; URL=//a.test/root" http-equiv="Refresh">',
            "block",
            "net/",
        ),
        "http://short.test/0": ("x" * 1_000_000, "block", "net/"),
        "http://a.test/mirror?page=2": ("", "allow", None),
        "http://c.test/": (
            f"<!-- {make_canonical_html('http://spam.net/1')} -->{make_canonical_html('mailto:x')}",
            "allow",
            None,
        ),
        "http://d.test/": (
            make_canonical_html("http://spam.net/2"),
            "allow",
            "org/fr/",
        ),
        "http://spam.net/2": (
            make_canonical_html("http://good.org/fr/"),
            "block",
            None,
        ),
    }
    redirect_chain = [
        (f"http://short.test/{hop}", f"http://short.test/{hop + 1}") for hop in range(6)
    ]
    incomplete_redirects = [(None, "http://spam.net/1"), ("http://c.test/", None)]
    redirects = [
        *redirect_chain,
        ("http://short.test/6", "http://b.test"),
        *incomplete_redirects,
    ]
    actual = run_url_filter(
        spark, [(url, html) for url, (html, *_) in pages.items()], redirects=redirects
    )
    assert {row.url: (row.verdict, row.alias_rule) for row in actual} == {
        url: page[1:] for url, page in pages.items()
    }


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, []) == []
    assert (
        run_url_filter(spark, [("http://a.net/", "")], rules=[])[0].verdict == "allow"
    )


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((300, spoke) for spoke in range(200, 400)),
        *((rng.randrange(400, 800), rng.randrange(400, 800)) for _ in range(250)),
    ]
    edges_df = create_small_dataframe(
        spark, [*edges, *edges[:9], (1, None)], "a int, b int"
    )
    actual = connected_components(edges_df, materialize).collect()
    expected = reference_connected_components(range(800), edges).items()
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in expected if node != root
    ]
