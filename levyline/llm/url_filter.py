"""Allow or block URLs using host and path rules, falling back to a weighted vocabulary.

Rules are column expressions. The vocabulary is compiled into one Aho-Corasick automaton per task,
so each URL is scanned once regardless of the number of terms. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import fsum
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching on the prefix `path`."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocklist terms that indicate an unwanted page.

    Any `strict` term blocks a URL. `soft` terms also have legitimate uses, so they block only when
    the total weight of the distinct matches reaches `soft_limit`.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_limit: float = 2.0


# Terms used by adult, gambling and pharma spam sites. The most ambiguous soft terms have weight
# 0.5. The least ambiguous have weight 1.5, so they block when combined with any other term.
DEFAULT_VOCABULARY = UrlVocabulary(
    strict=(
        "camgirl",
        "casino",
        "cialis",
        "hentai",
        "porn",
        "porno",
        "sportsbook",
        "viagra",
        "xxx",
    ),
    soft={
        "adult": 1.0,
        "bet": 1.0,
        "bets": 1.5,
        "betting": 1.0,
        "bonus": 0.5,
        "cheap": 0.5,
        "escort": 1.0,
        "escorts": 1.0,
        "free": 0.5,
        "jackpot": 1.0,
        "jackpots": 1.0,
        "nude": 1.0,
        "nudes": 1.0,
        "payday": 1.0,
        "pills": 1.5,
        "poker": 1.0,
        "roulette": 1.0,
        "sex": 1.0,
        "slots": 1.0,
        "webcam": 1.0,
        "win": 0.5,
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`), including rows with duplicate or null ids.

    `host` runs from the first "://" to the next "/", "?" or "#", with ASCII letters lowercased,
    and `path` from there to "?" or "#". Both are empty if the URL is null or has no "://". `rule`
    is the longest matching rule, with ties going to the first listed, and sets the `verdict`.
    If no rule matches, the verdict is based on the vocabulary.

    `strict_hits`, `soft_hits` and `soft_weight` report the distinct terms found anywhere in the
    percent-decoded URL, ignoring case. A term matches only if it has no adjacent letters ("sex"
    does not match "essex") or the whole run of letters consists of terms, as in "freepokerbonus".
    Long URLs are not truncated, other columns are ignored, and empty input returns no rows.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        ASCII_UPPERCASE,
        ASCII_UPPERCASE.lower(),
    )
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
        _make_term_finder(vocabulary)(url).alias("terms"),
    ).withColumn("rule", _longest_matching_rule(rules, F.col("host"), F.col("path")))
    blocked_by_terms = (F.size("terms.strict_hits") > 0) | (
        F.col("terms.soft_weight") >= vocabulary.soft_limit
    )
    return parsed.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce(
            "rule.verdict", F.when(blocked_by_terms, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        "terms.*",
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    rule_exprs = [
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _make_term_finder(vocabulary: UrlVocabulary):
    strict_terms = {term.lower() for term in vocabulary.strict}
    soft_weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}
    hits_type = pa.list_(pa.string())
    result_type = pa.struct(
        {"strict_hits": hits_type, "soft_hits": hits_type, "soft_weight": pa.float64()}
    )

    def score_hits(hits: set[str]) -> tuple[list[str], list[str], float]:
        soft_hits = sorted(hits - strict_terms)
        return (
            sorted(hits & strict_terms),
            soft_hits,
            fsum(soft_weights[term] for term in soft_hits),
        )

    @F.arrow_udf(
        "strict_hits array<string>, soft_hits array<string>, soft_weight double"
    )
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict_terms | soft_weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            hits_per_url = (
                _find_bounded_terms(automaton, unquote(url).lower())
                for url in urls.to_pylist()
            )
            yield pa.array(map(score_hits, hits_per_url), result_type, size=len(urls))

    return find_terms


def _find_bounded_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    """Return the terms in contiguous runs of matches that have no letter on either side."""
    if not len(automaton):
        return set()
    hits = [
        (last_idx + 1 - len(term), last_idx + 1, term)
        for last_idx, term in automaton.iter(url)
    ]
    valid_starts, valid_ends = set(), set()
    candidates = []
    for start, end, term in hits:
        if start in valid_starts or not url[start - 1 : start].isalpha():
            valid_starts.add(end)
            candidates.append((start, end, term))
    matched_terms = set()
    for start, end, term in reversed(candidates):
        if end in valid_ends or not url[end : end + 1].isalpha():
            valid_ends.add(start)
            matched_terms.add(term)
    return matched_terms
