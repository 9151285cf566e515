"""URL filters that follow redirects and canonical links.

A blocked page usually reappears under other URLs: short links, mirrors, moved domains. URLs
connected by redirects or canonical links, over any number of hops and in either direction, form an
*alias class* (a connected component), and a block on any member propagates to the whole class. Only
a URL's own allow rule overrides it, so nobody can get an allowed page blocked by linking to it.
"""

from __future__ import annotations

import html
import string
from collections.abc import Mapping
from functools import partial
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registerkit.llm import tasks
from registerkit.llm.aliases import propagate_blocklist
from registerkit.operators.relational import skew_join, union_all
from registerkit.session import create_literal_df

ALLOW, BLOCK = "allow", "block"
# Rule tables up to this size are broadcast; larger ones use a sort-merge join.
BROADCAST_RULE_BYTES = 16 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TRACKING_PARAMETER = r"(?<=[?&])(utm_\w+|fbclid|gclid)=[^&]*&?"
_INERT_MARKUP = r"(?is)<!--.*?(-->|\z)|<script\b.*?(</script|\z)"
_CANONICAL_TAG = r"""(?i)<link\s(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*"""
_CANONICAL_TARGET = r"""(?i)\bhref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TAG = r"""(?i)<meta\s(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*"""
_REFRESH_TARGET = r"""(?i)\burl\s*=\s*["']?([^"'\s]+)"""


def build_rule_table(spark: SparkSession, actions: Mapping[str, str]) -> DataFrame:
    """Build a ``(host, path, action)`` table from rules like ``{"example.org/ads/": BLOCK}``."""
    parts = {rule: rule.partition("/") for rule in actions}
    rows = [
        {"host": host, "path": slash + path, "action": actions[rule]}
        for rule, (host, slash, path) in parts.items()
    ]
    return create_literal_df(
        spark, rows, StructType.fromDDL("host string, path string, action string")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page ``(page_id, url, html)`` by its own rule or those of its aliases.

    Aliases come from the pages' canonical links and meta refresh tags and from ``redirects``, a
    table of ``(source, target)`` URLs, which need not have been crawled. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (see :func:`match_rules`), ``verdict``, ``alias_class`` (the
    smallest normalised URL in the class) and ``blocked_by`` (the smallest URL in the class that a
    rule blocks). A null URL has an empty host and path and is allowed, and null HTML contributes no
    aliases. Each input row produces one output row, even if its id is null or duplicated. Other
    columns are ignored.
    """
    redirect_dfs = [] if redirects is None else [redirects.select("source", "target")]
    links = union_all([extract_aliases(pages), *redirect_dfs])
    links = tasks.settle(
        links.filter("contains(source, '://') AND contains(target, '://')")
    )
    crawled = pages.select("page_id", tasks.raw_text("url").alias("url"))
    linked_urls = links.selectExpr("explode(array(source, target)) AS url")
    matches = match_rules(crawled.select("url").union(linked_urls), rules)
    matches = matches.withColumns(
        {"address": address("url"), "is_blocked": F.col("action") == BLOCK}
    )
    propagated = propagate_blocklist(
        matches, links.withColumns({name: address(name) for name in links.columns})
    )
    verdict = F.coalesce("action", F.nvl2("blocked_by", F.lit(BLOCK), F.lit(ALLOW)))
    return skew_join(crawled, propagated, ["url"]).select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        verdict.alias("verdict"),
        "alias_class",
        "blocked_by",
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, action)`` for each distinct ``url``, with nulls if no rule matches.

    A rule ``(host, path, action)`` matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest match takes precedence, with ties going to allow rules. A null path
    matches every path. Rules without a host or a known action are ignored.
    """
    rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        _ascii_lower(F.col("host")).alias("domain"),
        tasks.raw_text("path").alias("prefix"),
        "action",
    )
    rule_bytes, max_depth = rules.selectExpr(
        "coalesce(sum(octet_length(domain || prefix) + 64), 0)",
        "coalesce(max(size(split(domain, '[.]'))), 1)",
    ).first()
    depths = F.sequence(F.lit(1), F.lit(max_depth))
    host_suffix = partial(F.call_function, "substring_index", "host", F.lit("."))
    domains = F.transform(depths, lambda depth: host_suffix(-depth))
    url_domains = urls.select("url", extract_host("url").alias("host")).select(
        "url",
        extract_path("url").alias("path"),
        F.explode(F.array_distinct(domains)).alias("domain"),
    )
    rules = (
        F.broadcast(rules)
        if rule_bytes <= BROADCAST_RULE_BYTES
        else rules.hint("merge")
    )
    join_condition = F.expr("asked.domain = rules.domain AND startswith(path, prefix)")
    matches = url_domains.alias("asked").join(
        rules.alias("rules"), join_condition, "left"
    )
    return (
        matches.selectExpr("url", "rules.domain || prefix AS rule", "action")
        .groupBy("url")
        .agg(
            F.expr(
                f"max(struct(length(rule), action = '{ALLOW}', rule, action)) AS best"
            )
        )
        .select("url", "best.rule", "best.action")
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Extract absolute ``(source, target)`` URLs from each page's canonical and refresh tags."""
    markup = F.regexp_replace(tasks.sanitize_utf8("html"), _INERT_MARKUP, "").alias(
        "markup"
    )
    targets = [
        F.regexp_extract(F.regexp_extract("markup", tag, 0), target, 1)
        for tag, target in (
            (_CANONICAL_TAG, _CANONICAL_TARGET),
            (_REFRESH_TAG, _REFRESH_TARGET),
        )
    ]
    raw_links = pages.select(tasks.sanitize_utf8("url").alias("source"), markup).select(
        "source", F.explode(F.array_remove(F.array(*targets), "")).alias("target")
    )
    schema = pa.schema({"source": pa.string(), "target": pa.string()})
    return tasks.map_slices(raw_links, _absolute, schema, by="target")


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, after the first ``://`` up to a ``/``, ``?`` or ``#``."""
    return _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, after the host up to a ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def address(url: Column | str) -> Column:
    """Normalise a URL by stripping its scheme, default port, tracking parameters and fragment."""
    host = F.regexp_replace(extract_host(url), r":(80|443)\z", "")
    path = F.regexp_replace(extract_path(url), r"\A\z", "/")
    parameters = F.regexp_extract(url, r"\A[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(parameters, _TRACKING_PARAMETER, "")
    return F.concat(host, path, F.regexp_replace(query, r"[?&]\z", ""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _absolute(links: pa.RecordBatch) -> list:
    return [links["source"], list(map(_resolve_url, *links.to_pydict().values()))]


def _resolve_url(source: str, target: str) -> str | None:
    try:
        return urljoin(source, html.unescape(target))
    except ValueError:
        return None
