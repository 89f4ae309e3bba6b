import random
import re

from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import assert_columns_preserved, add_conflicting_columns
from trisketch.llm.url_filter import classify_urls

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


def pages(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url STRING")


def reference_url_verdict(url, rules, default):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|$", url or "").groups("")
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    longest_match = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        url,
        host,
        path,
        longest_match and longest_match[0] + longest_match[1],
        longest_match[2] if longest_match else default,
    )


def test_nested_rules_match_reference_across_many_blocks(
    spark, large_data_paths, uncoalesced
):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            rng.choices(["/", "/x", "/x😀", "/y"], k=rng.randint(0, 3))
        )

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = ["https://" + "".join(random_host_and_path()) for _ in range(600)] + [
        "http://a.a/x/y",
        "http://aa/",
    ] * 300
    expected = [reference_url_verdict(url, rules, "block") for url in urls]
    assert 50 < len({row[3] for row in expected}) and any(
        row[3] is None for row in expected
    )
    assert_rows_equal(
        classify_urls(
            pages(spark, urls), create_df(spark, rules, RULES_SCHEMA), default="block"
        ),
        expected,
    )


def test_handles_edge_case_urls_rules_and_conflicting_columns(spark):
    normalized_rules = [
        ("net", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("org", "", "allow"),
        ("org", "", "block"),
    ]
    raw_rules = [
        ("NET", "/", "block"),
        *normalized_rules[1:3],
        ("org", None, "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "HTTP://WWW.Example.NET/en/?q=/de/#x",
        "http://example.net/EN/",
    ]
    urls += [
        "http://a.net",
        "http://magnet/",
        "http://a.net:80/",
        "x://a.com/?to=http://a.net/",
        "http://É.org#/",
    ]
    urls += [
        "http://notexample.net/en/\nmore",
        "http://" + "a." * 50_000 + "net/" + "b" * 100_000,
    ]
    classified_df = classify_urls(
        add_conflicting_columns(pages(spark, urls), "key", "point", "rule"),
        create_df(spark, raw_rules, RULES_SCHEMA),
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"),
        [reference_url_verdict(url, normalized_rules, "allow") for url in urls],
    )
    assert_columns_preserved(classified_df, "key", "point")


def test_handles_empty_tables(spark):
    assert (
        classify_urls(
            pages(spark, []), create_df(spark, [("net", "/", "block")], RULES_SCHEMA)
        ).collect()
        == []
    )
    classified_df = classify_urls(
        pages(spark, ["http://a.net/"]), create_df(spark, [], RULES_SCHEMA)
    )
    assert classified_df.collect() == [("http://a.net/", "a.net", "/", None, "allow")]
