import pytest
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.page_labels import is_low_quality_page
from martwright.llm.url_filter import TreeOptions, classify_urls
from tests.support import assert_rows, executed_plan

PAGES_SCHEMA = "page_id long, url string, spam boolean"


def test_url_parsing_and_longest_rule_match_on_edge_cases(frame, with_clashing_columns):
    cases = [
        (
            "https://WWW.Example.NET/en/A?x=/1#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None),
        ("x://É.org/fr/://b/\n", "É.org", "/fr/://b/\n", "org/fr/"),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
        ("http://deep" + "/a" * 5000, "deep", "/a" * 5000, None),
    ]
    pages = with_clashing_columns(
        frame(PAGES_SCHEMA, *((None, url, None) for url, *_ in cases))
    )
    classified = classify_urls(
        pages, F.col("spam"), queries.URL_RULES, TreeOptions(max_depth=1)
    )
    verdicts = {"net/": "block", "example.com/de/": "block"}
    expected = [
        (*parts, rule, verdicts.get(rule, "allow")) for _, *parts, rule in cases
    ]
    assert_rows(classified.select("host", "path", "rule", "verdict"), expected)


def test_templates_are_generalised_merged_and_rejected(frame):
    rows = []
    for i in range(60):
        slug = "".join(chr(ord("g") + int(digit)) for digit in str(i))
        rows += [
            (f"https://a.test/{section}/{slug}", False) for section in ("news", "sport")
        ]
        rows += [(f"https://a.test/tag/{i}/feed", True)]
        rows += [
            (f"https://b.test/{prefix}/{i:032x}", i % 5 == 0) for prefix in ("up", "on")
        ]
    expected = {
        "https://a.test/tag/777/feed": ("/tag/<n>/feed", "block"),
        "https://a.test/sport/unseen": ("/news|…/*", "allow"),
        f"https://b.test/up/{'ab' * 16}": ("/*/<id>", "allow"),
        "https://c.test/tag/1/feed": ("/*/*/*", "allow"),
    }
    rows += [("https://c.test/tag/2/feed", True)]
    unlabelled = [(-1, url, None) for url in expected]
    pages = frame(
        PAGES_SCHEMA,
        *unlabelled,
        *((page_id, *row) for page_id, row in enumerate(rows)),
    )
    classified = classify_urls(pages, F.col("spam")).filter("page_id < 0").collect()
    by_url = {f"https://{row.host}{row.path}": row for row in classified}
    assert {url: (row.template, row.verdict) for url, row in by_url.items()} == expected
    host_prior = (60 + 5 * 85 / 301) / 185
    assert by_url["https://a.test/tag/777/feed"].purity == pytest.approx(
        (60 + 5 * host_prior) / 65
    )


def test_low_quality_pages_are_detected_from_visible_text(frame):
    cases = [
        (
            '<script>a="</p> 1 2 3 4 5"</script><!-- 6 7 8 -->Ça va, <b>très</b> bien.',
            False,
        ),
        ("<p>BUY!! NOW!! today</p>", True),
        ("<p>home | news | shop | help</p>", True),
        ("<p>spam spam spam spam</p>", True),
        ("<br>", None),
        (None, None),
    ]
    pages = frame("html string, expected boolean", *cases)
    assert_rows(pages.select("html", is_low_quality_page(F.col("html"))), cases)


def test_all_pages_are_classified_without_python_udfs(spark, small_dir):
    classified = queries.url_verdicts(spark, small_dir)
    assert "Python" not in executed_plan(classified)
    pages = queries.read_table(spark, small_dir, "pages").select("page_id")
    assert_rows(
        classified.filter("verdict IN ('allow', 'block')").select("page_id"),
        pages.collect(),
    )


def test_empty_input_returns_no_rows(frame):
    assert classify_urls(frame(PAGES_SCHEMA), F.col("spam")).isEmpty()
