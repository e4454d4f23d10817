"""Filtering web pages by their address.

Host rules decide first: the longest rule that fits a url allows or blocks it. Any other url is searched
for the terms of a weighted vocabulary with one Aho-Corasick automaton. A strict term blocks the url by
itself. So does a site term in the host, as it names what the whole site is about; elsewhere it is a soft
term. Soft terms block a url once several different ones occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateplane.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The host of a url, as ``url_host`` has it.
HOST = re.compile("://([^/?#]*)")

#: By class: adult, gambling, medicines and credit, software and fraud.
STRICT_TERMS = (
    "porn", "porno", "pornos", "pornhub", "xxx", "hentai", "camgirl", "camgirls", "milf", "milfs",
    "casino", "casinos", "sportsbook", "sportsbooks",
    "viagra", "cialis", "cheap-pill", "cheap-pills", "online-pharmacy", "online-pharmacies", "payday-loan", "payday-loans",
    "warez", "malware", "phishing",
)
#: By class: adult, gambling, software, spam, advertising.
SITE_TERMS = (
    "adult", "adults", "dating", "erotic", "erotica", "escort", "escorts", "fetish", "fetishes", "nude", "nudes", "sex", "sexy", "webcams",
    "bet", "bets", "betting", "bookmaker", "bookmakers", "gamble", "gambling", "jackpot", "jackpots", "lotteries", "lottery", "lotto", "poker", "roulette", "slots",
    "crack", "cracks", "keygen", "keygens", "torrent", "torrents",
    "clickbait", "link-farm", "link-farms", "scam", "scams", "spam", "spammer", "spammers", "spams",
    "ads", "adserver", "adservers", "advert", "adverts", "banner", "banners", "doubleclick", "popunder", "popunders", "popup", "popups",
)
#: Words of such sites that others use as well.
SOFT_TERMS = (
    "bonus", "bonuses", "cheap", "coupon", "coupons", "download", "downloads", "free", "loan", "loans", "pharmacies", "pharmacy", "pill", "pills",
    "replica", "replicas", "sponsored", "win", "wins",
)


@dataclass(frozen=True)
class HostRule:
    """Allows or blocks the urls of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


#: The rules of the crawl: which sites and language sections are taken whatever their words.
CRAWL_RULES = (
    HostRule("com", "/", allow=True),
    HostRule("example.com", "/en/", allow=False),
    HostRule("www.example.com", "/en/", allow=True),
    HostRule("net", "/es/", allow=False),
    HostRule("net", "/fr/", allow=False),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Iterable[HostRule]) -> Column:
    """Name of the longest rule that fits, else null."""
    found = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), r.name)
        for r in sorted(rules, key=lambda r: len(r.name), reverse=True)
    ]
    return F.coalesce(*found, F.lit(None).cast("string"))


def singular(term: str, terms: set[str]) -> str:
    """The form of a term that is counted: its singular, if that is a term as well."""
    forms = [term[: -len(ending)] + rest for ending, rest in (("ies", "y"), ("es", ""), ("s", "")) if term.endswith(ending)]
    return next((form for form in forms if form in terms), term)


def term_counter(strict: tuple[str, ...], site: tuple[str, ...], soft: tuple[str, ...]):
    """A function that counts the distinct (strict, soft) terms of a url; site terms are strict in the host.

    A plural is the same term as its singular.
    A term counts only where no letter or digit touches it, so ``bet`` is not found in ``alphabet``.
    """
    automaton = ahocorasick.Automaton()
    every = {term.lower() for term in (*strict, *site, *soft)}
    for kind, terms in (("soft", soft), ("site", site), ("strict", strict)):
        for term in terms:
            automaton.add_word(term.lower(), (kind, len(term), singular(term.lower(), every)))
    automaton.make_automaton()

    def count(url: str) -> tuple[int, int]:
        host = HOST.search(url)
        first, end = host.span(1) if host else (0, 0)
        found: tuple[set[str], set[str]] = (set(), set())
        for last, (kind, length, term) in automaton.iter(url):
            before, after = last - length, last + 1
            if (before < 0 or not url[before].isalnum()) and (after == len(url) or not url[after].isalnum()):
                blocks = kind == "strict" or kind == "site" and first <= before + 1 and after <= end
                found[0 if blocks else 1].add(term)
        return len(found[0]), len(found[1])

    return count


def filter_urls(
    pages: DataFrame,
    rules: Iterable[HostRule] = CRAWL_RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    site: tuple[str, ...] = SITE_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = 2,
    url: str = "url",
) -> DataFrame:
    """Adds host, path, rule, strict_terms, soft_terms and verdict (``allow`` or ``block``) to each row.

    ``soft_limit`` different soft terms block a url. Site terms count as strict in the host and as soft elsewhere. Columns of those names that the input has are
    replaced. A null url has an empty host and path, no terms, and is allowed. Repeated rows stay.
    At least one term is needed.
    """
    rules = list(rules)

    @F.pandas_udf("strict int, soft int")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = term_counter(strict, site, soft)
        for urls in batches:
            yield pd.DataFrame([count(u.lower()) for u in urls.fillna("")], columns=["strict", "soft"], dtype="int32")

    allowed = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.allow)]) if rules else None
    by_terms = (F.col("strict_terms") == 0) & (F.col("soft_terms") < soft_limit)
    by_rule = F.element_at(allowed, F.col("rule")) if rules else F.lit(None).cast("boolean")
    return (
        pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "terms": terms(F.col(url))})
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
        .withColumns({"strict_terms": F.col("terms.strict"), "soft_terms": F.col("terms.soft")})
        .drop("terms")
        .withColumn("verdict", F.when(F.coalesce(by_rule, by_terms), "allow").otherwise("block"))
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages of the crawl to keep, judged by their urls alone."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")
