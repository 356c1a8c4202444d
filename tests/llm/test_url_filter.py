import pytest
from pyspark.sql.functions import col, format_string

from shelfmargin.llm.bloom_cascade import BloomCascade
from shelfmargin.llm.url_filter import classify_urls, create_rules_df
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, bag, table

SCHEMA = "page_id long, url string, verdict string"
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "a.example.org", "/es/é"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/fr/"),
    ("block", "spam.test", ""),
    ("allow", "test", "/fr/x"),
]
HOSTS = (
    "example.org",
    "A.Example.ORG",
    "badexample.org",
    "org",
    "example.org:80",
    "x.com",
    "m.spam.test",
    "É.org",
    "",
)
PATHS = (
    "",
    "/",
    "/es",
    "/es/é1",
    "/ES/",
    "/en/1",
    "/en/21",
    "/fr/x?q=/es/",
    "?/es/",
    "#/",
    "/\n/es/",
    "/://com/fr/",
)
URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    *(f"https://{host}{path}" for host in HOSTS for path in PATHS),
]


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe = spark.range(60_000).select(
        "id", format_string("key%d", "id").alias("key")
    )
    cascade = BloomCascade.build(universe.filter("id % 9 = 0"), universe)
    assert universe.filter(
        cascade.contains(col("key")) != (col("id") % 9 == 0)
    ).isEmpty()
    assert (
        len(cascade.levels) > 3
        and sum(len(level.bits) for level in cascade.levels) < 2 * 60_000 / 9
    )


@pytest.mark.parametrize("rules_per_pass", [100, 3])
def test_classification_matches_brute_force(spark, rules_per_pass):
    urls = [*URLS, URLS[-1], "http://example.org/es/" + "x" * 100_000]
    pages = table(spark, [(None, url, "stale") for url in urls], SCHEMA)
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "com", "/"),
        ("block", "co", "m"),
    ]
    actual = classify_urls(
        pages,
        create_rules_df(spark, RULES + RULES[:2] + invalid_rules),
        rules_per_pass=rules_per_pass,
    )
    assert bag(actual) == bag(
        [
            (
                None,
                url,
                *CONFLICTING_COLUMN_NAMES,
                *brute_force.classify_url(url, RULES),
            )
            for url in urls
        ]
    )


def test_classification_plan_has_no_join_shuffle_or_python_udf(spark):
    pages = spark.range(9).select(
        format_string("http://example.org/en/%d", "id").alias("url")
    )
    plan = (
        classify_urls(pages, create_rules_df(spark, RULES))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        operator in plan for operator in ("Join", "Exchange", "Python", "Arrow")
    )


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        table(spark, [], SCHEMA), create_rules_df(spark, RULES)
    ).isEmpty()
    actual = classify_urls(
        table(spark, [(1, "http://a.org/", None)], SCHEMA),
        create_rules_df(spark, []),
        default="block",
    )
    assert bag(actual.select("rule", "verdict")) == bag([(None, "block")])
