"""Test URL filter rules and vocabulary matching on synthetic URLs."""

import pytest

from levyline.llm.queries import URL_RULES, url_verdicts
from levyline.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlVocabulary, classify_urls
from tests.support import values


def run_url_filter(spark, urls, *filter_args):
    pages_df = spark.createDataFrame(
        [(page_id, url, "clash", "clash", "clash") for page_id, url in enumerate(urls)],
        "page_id long, url string, host string, rule string, terms string",
    )
    return classify_urls(pages_df, *filter_args).orderBy("page_id")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://casino.example.com/fr/": (
            "casino.example.com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        "x://com/de/": ("com", "/de/", "com/de/", BLOCK),
        "http://casino.org": ("casino.org", "", None, BLOCK),
        "http://É.example.org:80/a\nb": ("É.example.org:80", "/a\nb", None, ALLOW),
        "http://a.net?to=http://example.org/es/": ("a.net", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert values(
        run_url_filter(spark, cases, URL_RULES), "host", "path", "rule", "verdict"
    ) == list(cases.values())


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.test/CASINO777": (["casino"], [], BLOCK),
        "http://a.test/%63asino": (["casino"], [], BLOCK),
        "http://a.test/" + "page/" * 50_000 + "casino": (["casino"], [], BLOCK),
        "http://essex.test/specialist/alphabet": ([], [], ALLOW),
        "http://poker.test/poker?poker": ([], ["poker"], ALLOW),
        "http://poker.test/slots": ([], ["poker", "slots"], BLOCK),
        "http://a.test/free-bonus/win": ([], ["bonus", "free", "win"], ALLOW),
        "http://freepokerbonus.test": ([], ["bonus", "free", "poker"], BLOCK),
        "http://freepokerbonuses.test": ([], [], ALLOW),
        "http://a.test/betting": ([], ["betting"], ALLOW),
    }
    assert values(
        run_url_filter(spark, cases), "strict_hits", "soft_hits", "verdict"
    ) == list(cases.values())


def test_high_weight_soft_term_blocks_only_with_another_soft_term(spark):
    cases = {
        "http://cheap-pills.test": BLOCK,
        "http://freebets.test": BLOCK,
        "http://a.test/poker/jackpots": BLOCK,
        "http://a.test/sleeping-pills": ALLOW,
        "http://a.test/hedge-your-bets": ALLOW,
        "http://a.test/free-alphabets": ALLOW,
        "http://a.test/cheap-flights/free-luggage": ALLOW,
    }
    assert values(run_url_filter(spark, cases), "verdict") == list(cases.values())


def test_soft_terms_block_spam_hosts_in_sample_pages(spark, sample_dir):
    unmatched_pages = (
        url_verdicts(spark, sample_dir("sf0.1")).where("rule IS NULL").collect()
    )
    for spam_host in ("cheap-pills", "free-bets"):
        pages = [
            page
            for page in unmatched_pages
            if spam_host in page.host and not page.strict_hits
        ]
        assert {page.verdict for page in pages} == {BLOCK}


def test_handles_conflicting_rules_duplicate_urls_and_empty_vocabulary(spark):
    rules = [UrlRule(BLOCK, "test", "/"), UrlRule(ALLOW, "test", "/")]
    urls = ["http://a.test/", "http://a.test/", "http://casino.example/"]
    assert values(
        run_url_filter(spark, urls, rules, UrlVocabulary([], {})), "verdict"
    ) == [
        BLOCK,
        BLOCK,
        ALLOW,
    ]
    assert run_url_filter(spark, []).collect() == []
    with pytest.raises(ValueError):
        UrlRule("deny", "test", "/")
