import random
import re

from orderloom.llm import queries
from orderloom.llm.url_filters import (
    ALLOW,
    BLOCK,
    Rule,
    drop_blocked,
    index_rules,
    classify_urls,
    create_rules_df,
)
from tests.llm.corpus import (
    get_physical_plan,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    create_df,
    collect_sorted_rows,
)

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def match_rule_brute_force(host: str, path: str, rules: list[Rule]) -> tuple:
    def wildcard_to_regex(pattern: str) -> str:
        return ".*".join(map(re.escape, pattern.split("*")))

    matching_rules = [
        r
        for r in rules
        if re.fullmatch(rf"(.*\.)?{wildcard_to_regex(r.host)}", host)
        and re.match(wildcard_to_regex(r.path), path)
    ]
    best = min(
        matching_rules,
        key=lambda r: (-len(r.host + r.path), r.verdict == ALLOW, r.host + r.path),
        default=None,
    )
    return (best.host + best.path, best.verdict) if best else (None, ALLOW)


def test_url_verdicts_query_matches_sql_without_python_udf(spark):
    data_dir = get_data_dir("sf0.01")
    result = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(result, queries.URL_VERDICTS_SQL, data_dir)
    assert not uses_python_udf(result)


def test_indexed_rule_lookup_matches_brute_force_without_broadcast(large_tables):
    rng = random.Random(0)

    def generate_host_and_path(*wildcards: str) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "b-a", "ü", "org", *wildcards], k=rng.randint(1, 3))
        )
        return host, "".join(
            f"/{segment}"
            for segment in rng.choices(
                ["a", "A1", "x.y", "", *wildcards], k=rng.randint(0, 2)
            )
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path("a*", "*b"))
        for _ in range(60)
    ]
    urls = [generate_host_and_path() for _ in range(500)]
    pages = create_df(
        large_tables,
        PAGES_SCHEMA,
        [(n, f"https://{host}{path}?a=org") for n, (host, path) in enumerate(urls)],
    )
    classified_df = classify_urls(pages, create_df(large_tables, RULES_SCHEMA, rules))
    assert collect_sorted_rows(classified_df) == [
        (n, *url, *match_rule_brute_force(*url, rules)) for n, url in enumerate(urls)
    ]
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast", get_physical_plan(classified_df)
    )


def test_indexes_rule_by_least_frequent_whole_token(spark):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (1, "x://shop.example/en/x"),
            (2, "x://news.example/en"),
            (3, "x://shop.example"),
        ],
    )
    rules = [
        Rule(BLOCK, "shop.example"),
        Rule(BLOCK, "example", "/en/unseen"),
        Rule(BLOCK, "*shop*"),
    ]
    assert collect_sorted_rows(
        index_rules(create_rules_df(spark, rules), pages), "rule", "token"
    ) == [
        ("*shop*", ""),
        ("example/en/unseen", "en"),
        ("shop.example", "shop"),
    ]


def test_handles_edge_case_rows(spark):
    long_path = "/es/" + "x/" * 100_000
    cases = [
        (1, None, "", "", None),
        (2, "", "", "", None),
        (3, "example.org/es/", "", "", None),
        (
            4,
            "HTTP://WWW.Ä.Example.ORG/es/A\nb#top",
            "www.Ä.example.org",
            "/es/A\nb",
            "example.org/es/",
        ),
        (5, "http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        (6, "http://example.org?to=http://example.org/es/", "example.org", "", None),
        (7, "http://example.org/ES/", "example.org", "/ES/", "org/"),
        (7, "http://example.org/ES/", "example.org", "/ES/", "org/"),
        (8, "http://a.net/example.org/es/", "a.net", "/example.org/es/", None),
        (
            None,
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
        ),
    ]
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [case[:2] for case in cases])
    )
    rules = create_df(
        spark,
        RULES_SCHEMA,
        [
            *queries.URL_RULES,
            *queries.URL_RULES,
            (BLOCK, None, "/"),
            (None, "net", None),
        ],
    )
    classified_df = classify_urls(
        pages.withColumn("host", pages.url),
        with_conflicting_columns(rules),
        default=BLOCK,
    )
    assert collect_sorted_rows(classified_df) == [
        (n, *expected, ALLOW if expected[-1] == "org/" else BLOCK)
        for n, _, *expected in cases
    ]
    assert {
        verdict
        for (verdict,) in collect_sorted_rows(
            classify_urls(pages, create_rules_df(spark, [])), "verdict"
        )
    } == {ALLOW}
    assert classify_urls(create_df(spark, PAGES_SCHEMA, []), rules).isEmpty()


def test_wildcards_avoid_catastrophic_backtracking_on_long_urls(spark):
    host, path = "a." * 50_000, "/a" * 50_000
    urls = [
        f"x://{host}org{path}",
        f"x://{host}org{path}z",
        f"x://{host}z.org/",
        f"x://z.{host}org/z{path}",
    ]
    rules = [Rule(BLOCK, "org", "/*a*a*a*a*z"), Rule(BLOCK, "*a*a*a*z.org")]
    classified_df = classify_urls(
        create_df(spark, PAGES_SCHEMA, list(enumerate(urls))),
        create_rules_df(spark, rules),
    )
    assert collect_sorted_rows(classified_df, "page_id", "rule") == [
        (0, None),
        (1, "org/*a*a*a*a*z"),
        (2, "*a*a*a*z.org"),
        (3, None),
    ]


def test_drops_blocked_pages_and_preserves_columns(spark):
    allowed = [(1, "x://a.org/"), (1, "x://a.org/"), (None, "x://a.com/fr/")]
    unmatched = [(2, None), (3, "x://a.net/")]
    blocked = [(1, "x://example.org/es/"), (None, "x://a.com/de/")]

    def create_pages_df(rows: list[tuple]):
        return with_conflicting_columns(
            create_df(spark, PAGES_SCHEMA, rows)
        ).selectExpr("*", "'own' AS verdict", "'own' AS target")

    for default, expected in ((ALLOW, allowed + unmatched), (BLOCK, allowed)):
        result = drop_blocked(
            create_pages_df(allowed + blocked + unmatched),
            create_rules_df(spark, queries.URL_RULES),
            default,
        )
        assert sorted(map(str, result.collect())) == sorted(
            map(str, create_pages_df(expected).collect())
        )


def test_url_verdicts_query_prunes_html_column(large_tables):
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        get_physical_plan(queries.url_verdicts(large_tables, get_data_dir("sf0.01"))),
    )
    assert read_schemas and not any("html" in schema for schema in read_schemas)
