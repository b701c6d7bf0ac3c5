import random

from tests.llm.support import get_physical_plan, random_text
from tillflow.llm.urls import ALLOW, BLOCK, Rule, UrlModel, fit_url_model, classify_urls

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(ALLOW, "a.test"),
    Rule(BLOCK, "test", "/x"),
]


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate synthetic labelled URLs. Blocked URLs contain an indicative keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host = (
            rng.choice(["jackpot", "pillshop"]) if i % 6 == 0 else random_text(rng, 1)
        )
        path = "warez" if i % 6 == 1 else random_text(rng, 1)
        rows.append(
            (
                f"https://{random_text(rng, 1)}{host}.example/{path}/{rng.randrange(999)}",
                i % 6 < 2,
            )
        )
    return rows


def test_held_out_accuracy_without_python_udfs_or_shuffles(spark):
    train_rows = make_labelled_urls(1, 400) + [
        (None, True),
        ("https://unlabelled.example/", None),
    ]
    classified_df = classify_urls(
        spark.createDataFrame(make_labelled_urls(2, 300), LABELLED_SCHEMA),
        fit_url_model(spark.createDataFrame(train_rows, LABELLED_SCHEMA)),
    )
    assert (
        sum(row.blocked == (row.verdict == BLOCK) for row in classified_df.collect())
        >= 297
    )
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_url_parsing_and_rule_matching(spark):
    expected = {
        "http://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://internet/": ("internet", "/", None, ALLOW),
        "http://a.test/x": ("a.test", "/x", "test/x", BLOCK),
        "x://É:80/a\nb://c#d": ("É:80", "/a\nb://c", None, ALLOW),
        "http://h/" + "é" * 100_000: ("h", "/" + "é" * 100_000, None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "://": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = spark.createDataFrame(
        [(url, 1, 2) for url in expected] * 2, "url string, host int, rule int"
    )
    rows = classify_urls(pages, UrlModel([0.0] * 8, bias=-1.0), RULES).collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_rule_overrides_model(spark):
    pages = spark.createDataFrame(
        [("http://example.net/en/",), ("http://example.org/",)], "url string"
    )
    assert [
        row.verdict for row in classify_urls(pages, UrlModel([1.0]), RULES).collect()
    ] == [ALLOW, BLOCK]


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    model = fit_url_model(empty_df)
    assert classify_urls(empty_df, model).collect() == []
    assert classify_urls(
        spark.createDataFrame([("http://a/",)], "url string"), model
    ).first()[-2:] == (0.5, ALLOW)
