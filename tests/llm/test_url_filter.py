"""URL templates generalise from labelled pages, and rules take precedence. All URLs here are synthetic."""

import pytest

from tests.building import LOW_LIMITS_CONF, create_df, collect_sorted_rows
from tests.llm.texts import VOCABULARY, assert_no_python_udfs, with_conflicting_columns
from wattlake.llm.queries import URL_RULES
from wattlake.llm.url_filter import learn_templates


def create_labelled_urls_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "url string, bad boolean", rows))


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string", list(rows))
    )


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF])
def test_unseen_urls_are_classified_by_template(spark, settings, limits):
    rows = [
        (None, True),
        ("https://site.test/rare/once", True),
        ("https://site.test/unlabelled", None),
    ]
    for i, word in enumerate(VOCABULARY[:40]):
        rows += [
            (f"https://site.test/{section}/{word}", True)
            for section in ("tag", "search")
        ]
        rows += [
            (f"https://site.test/{section}/{i}/{word}", False)
            for section in ("news", "blog", "docs")
        ]
        rows += [
            (f"https://site.test/news/{i}/print", i > 0),
            (f"https://farm.test/{word}", True),
        ]
        rows += [(f"https://other.test/tag/{word}", False)]
    # Half of the "news" URLs are bad, as are half of its siblings, so it is only distinguishable at the third level.
    expected = {
        "https://site.test/tag/unheard-of": ("/search|+1/*", "block"),
        "https://site.test/news/999/print?x=1": ("/*/*/print", "block"),
        "https://site.test/news/999/unheard-of": ("/*/*/*", "allow"),
        "https://site.test/docs/7/a/b/c": ("/blog|+1/*/*/**", "allow"),
        "https://site.test/rare/once": ("/*/*", "allow"),
        "https://other.test/tag/unheard-of": ("/*/*", "allow"),
        "https://farm.test/new/shape": ("/*/*", "block"),
        "https://unseen.test": ("/", "allow"),
    }
    with settings(limits):
        result_df = learn_templates(create_labelled_urls_df(spark, rows)).judge(
            create_pages_df(spark, enumerate(expected))
        )
        assert [
            row[1:]
            for row in collect_sorted_rows(result_df, "page_id", "template", "verdict")
        ] == list(expected.values())
    assert_no_python_udfs(result_df)


@pytest.mark.parametrize("shared", [5, 2000])
def test_bad_branch_is_detected_at_any_depth(spark, shared):
    url_prefix = "https://site.test/files" + "/a" * shared
    template_prefix = "/files" + "/*" * shared
    rows = [
        (f"{url_prefix}/{leaf}/{word}", leaf == "ads")
        for leaf in ("ads", "news")
        for word in VOCABULARY[:30]
    ]
    rows += [(f"https://site.test/help/{word}", False) for word in VOCABULARY[:30]]
    expected = {
        f"{url_prefix}/ads/unheard-of": (f"{template_prefix}/ads/*", "block"),
        f"{url_prefix}/news/unheard-of": (f"{template_prefix}/news/*", "allow"),
        "https://site.test/help/unheard-of": ("/help/*", "allow"),
    }
    result_df = learn_templates(create_labelled_urls_df(spark, rows)).judge(
        create_pages_df(spark, enumerate(expected))
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df, "page_id", "template", "verdict")
    ] == list(expected.values())


def test_url_parsing_and_longest_rule_match(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?q=/x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/\nhttp://b/": ("É.com", "/de/\nhttp://b/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://com/fr/"
        + "a/" * 20_000: ("com", "/fr/" + "a/" * 20_000, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    tree = learn_templates(create_labelled_urls_df(spark, []))
    result_df = tree.judge(create_pages_df(spark, enumerate(expected)), URL_RULES)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(expected.values())
    assert (
        collect_sorted_rows(
            tree.judge(create_pages_df(spark, [(None, "a://b")] * 2)),
            "page_id",
            "verdict",
        )
        == [(None, "allow")] * 2
    )
    assert tree.judge(create_pages_df(spark, [])).isEmpty()
