"""Allow and block web addresses by pattern rules, found through their rarest literal token.

A rule can only match an address that holds all its literal tokens.  Each rule is
indexed under the one that is rarest in the table, so an address fetches the few
rules its tokens name, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"


class UrlRule(NamedTuple):
    """``pattern`` is searched in host + path; ``tokens`` are whole lower-case tokens of every address it matches.

    ``name`` is set for host rules only; those outrank patterns, the longest first, then the last by name.
    """

    action: str
    pattern: str
    tokens: tuple[str, ...]
    name: str | None = None


def host_rule(action: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host and its subdomains where the path starts with ``path``."""
    whole = path[:path.rfind("/") + 1]
    tokens = tuple(re.findall(TOKEN, f"{host}{whole}".lower()))
    return UrlRule(action, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tokens, host + path)


def pattern_rule(action: str, pattern: str) -> UrlRule:
    """A rule for addresses (host and path) that contain ``pattern``, where ``*`` stands for any characters."""
    pieces = pattern.split("*")
    # A token is whole only where the pattern itself shows the characters on both sides.
    tokens = tuple(token for piece in pieces for token in re.findall(f"(?<=[^a-z0-9]){TOKEN}(?=[^a-z0-9])", piece.lower()))
    if not tokens:
        raise ValueError(f"no whole word in pattern {pattern!r}: put the characters around one into it, as in /ads/")
    return UrlRule(action, ".*".join(map(re.escape, pieces)), tokens)


def read_rules(lines: Iterable[str]) -> tuple[UrlRule, ...]:
    """Rules from the lines of a block list.

    ``block example.org/es/`` is a host rule (host, then the start of the path);
    ``block /cgi-bin/`` and ``allow /docs/*.html``, with a leading slash or a ``*``, are patterns.  Empty lines and
    those starting with ``#`` are skipped.  Of several lines for the same rule the last one holds.
    """
    rules: dict[str, UrlRule] = {}
    for number, line in enumerate(lines, 1):
        if not line.strip() or line.lstrip().startswith("#"):
            continue
        action, _, rule = line.strip().partition(" ")
        rule = rule.strip()
        if action not in ("allow", "block") or not rule:
            raise ValueError(f"line {number} is no rule: {line!r}")
        if rule.startswith("/") or "*" in rule:
            rules[rule] = pattern_rule(action, rule)
        else:
            host, _, path = rule.partition("/")
            made = host_rule(action, host.lower(), f"/{path}")
            rules[made.name] = made
    return tuple(rules.values())


#: Host rules of the crawl, then patterns for addresses of advertising, tracking, login and shopping-cart pages.
CRAWL_RULES = (
    host_rule("allow", "org"),
    host_rule("block", "example.org", "/es/"),
    host_rule("block", "example.org", "/en/1"),
    host_rule("allow", "com", "/fr/"),
    host_rule("block", "com", "/de/"),
    UrlRule("block", r"^(?:[^/]*[.-])?ads-", ("ads",)),
    UrlRule("block", r"^(?:[^/]*[.-])?adserver[.-]", ("adserver",)),
    UrlRule("block", r"^(?:[^/]*\.)?doubleclick\.", ("doubleclick",)),
    UrlRule("block", r"/cgi-bin/", ("cgi", "bin")),
    UrlRule("block", r"/wp-login\.php", ("wp", "login")),
    UrlRule("block", r"/cart/checkout", ("cart",)),
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url, re.DOTALL) if isinstance(url, str) else None
    if not found:
        return "", ""
    return found[1].encode("utf-8").lower().decode("utf-8"), found[2]


def token_index(rules: list[UrlRule] | tuple[UrlRule, ...], counts: dict[str, int]) -> dict[str, list[int]]:
    """Rule numbers by the literal token that ``counts`` shows as rarest."""
    index: defaultdict[str, list[int]] = defaultdict(list)
    for number, rule in enumerate(rules):
        index[min(rule.tokens, key=lambda token: (counts.get(token, 0), token))].append(number)
    return dict(index)


def judge_urls(pages: DataFrame, rules: list[UrlRule] | tuple[UrlRule, ...] = CRAWL_RULES) -> DataFrame:
    """``host``, ``path``, the host ``rule`` that decided (else NULL) and the ``verdict`` for every row of ``pages``.

    Without a host rule, any matching block pattern blocks and all else is
    allowed, NULL and malformed addresses too.  Repeated rows are judged alike;
    columns besides ``page_id`` and ``url`` are ignored.  Only the counts of the
    rules' own tokens reach the Spark driver.
    """
    wanted = sorted({token for rule in rules for token in rule.tokens})
    tokens = pages.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit(f"({TOKEN})"), F.lit(1)))).alias("token"))
    counts = {row["token"]: row["count"] for row in tokens.where(F.col("token").isin(wanted)).groupBy("token").count().collect()}
    index = token_index(rules, counts)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = [re.compile(rule.pattern, re.DOTALL).search for rule in rules]
        find = re.compile(TOKEN).findall

        def one(url: str | None) -> tuple[str, str, str | None, str]:
            host, path = split_url(url)
            address = host + path
            matched = [rules[i] for token in set(find(address.lower())) if token in index for i in index[token] if search[i](address)]
            named = max((rule for rule in matched if rule.name), key=lambda rule: (len(rule.name), rule.name), default=None)
            if named:
                return host, path, named.name, named.action
            return host, path, None, "block" if any(rule.action == "block" for rule in matched) else "allow"

        for batch in batches:
            yield pd.DataFrame([one(url) for url in batch], columns=["host", "path", "rule", "verdict"])

    return pages.select("page_id", judge(F.col("url").cast("string")).alias("result")).select("page_id", "result.*")
