"""Allow or block URLs with hierarchical host and path rules, using only built-in Spark functions.

With its labels reversed, a domain is a prefix of all its subdomains: ``net.example.`` of ``net.example.www.``. One
sort-based prefix join matches each URL to rule domains, and a second matches it to rule paths within those domains.
Rules are sorted together with the URLs and never broadcast, so the rule list can be as large as the crawl.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.frames import pack_row, unpack_row
from trisketch.llm.sweep import join_prefixes
from trisketch.operators.skew import SkewAwareLookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule``, and the ``verdict``.

    ``rules`` has columns ``host, path, verdict``. A rule matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule takes precedence; ties go to the longer host, then to block. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, including the port, with A-Z lowercased.
    A URL that is null or lacks ``://`` has an empty host and path. A rule with a null path matches every path. Rules
    without a host, or with a verdict other than allow or block, are ignored. Duplicate pages are preserved, either
    input may be empty, and existing columns with the same names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}, got {default}")
    host, path = (
        F.coalesce(
            F.regexp_extract(url_column, _HOST_AND_PATH_PATTERN, group), F.lit("")
        )
        for group in (1, 2)
    )
    url_hash = F.expr("unhex(sha2(host || path, 256))")
    parsed_pages = pack_row(pages, host=_lower_ascii(host), path=path).withColumn(
        "url", url_hash
    )
    url_counts = parsed_pages.groupBy("url", "host", "path").count()
    rule_lookup = SkewAwareLookup(
        _select_best_rules(url_counts, _deduplicate_rules(rules)), ["url"], "count"
    )
    classified_pages = rule_lookup.attach(
        parsed_pages, ["url"], rule="rule", verdict="verdict"
    )
    return unpack_row(
        classified_pages,
        "host",
        "path",
        "rule",
        verdict=F.coalesce("verdict", F.lit(default)),
    )


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_domain(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _lower_ascii("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("domain", _reverse_domain("host"))
    )


def _select_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    domain_matches = join_prefixes(
        urls.select(
            _reverse_domain("host").alias("key"),
            F.struct("url", "count", "path").alias("point"),
        ),
        rules.selectExpr("domain AS key", "domain AS prefix").distinct(),
    )
    precedence = (
        "struct(length(host || path), length(host), host || path AS rule, verdict)"
    )
    rule_matches = join_prefixes(
        domain_matches.selectExpr(
            "prefix || '/' || point.path AS key",
            "struct(point.url, point.count) AS point",
        ),
        rules.selectExpr("domain || '/' || path AS key", f"{precedence} AS prefix"),
    )
    best_matches = rule_matches.groupBy("point.url", "point.count").agg(
        F.max("prefix").alias("winner")
    )
    return best_matches.select("url", "count", "winner.rule", "winner.verdict")
