import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import url_filter
from creditloom.llm.url_filter import (
    UrlRule,
    shannon_entropy,
    classify_urls,
    train_url_model,
)
from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "tie.test", "/"),
    UrlRule("block", "tie.test", "/"),
]
# Synthetic URLs mapped to their expected host, path and matching rule.
CASES = {
    "https://WWW.Example.ORG/es/Page?q=1#top": (
        "www.example.org",
        "/es/Page",
        "example.org/es/",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
    "http://org/": ("org", "/", "org/"),
    "http://example.org": ("example.org", "", None),
    "http://example.org?next=http://a.org/": ("example.org", "", None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None),
    "http://borg/a\nb": ("borg", "/a\nb", None),
    "x://ÄB.tie.test/#/": ("Äb.tie.test", "/", "tie.test/"),
    "example.org/es/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
    "http://long.test/" + "a." * 100_000: ("long.test", "/" + "a." * 100_000, None),
}


def reference_url_parts(url: str | None) -> tuple[str, str, str]:
    """Parse a URL into its host, path and query string."""
    remainder = (url or "").partition("://")[2].partition("#")[0]
    host_and_path, separator, query = remainder.partition("?")
    host, slash, path = host_and_path.partition("/")
    return corpora.lower_ascii(host), slash + path, separator + query


def generate_url(rng: random.Random, spam: bool) -> str:
    """Generate a URL. Spam gets one of three signals: a random host, a long query or a spam-only suffix."""
    host = rng.choice(["news", "library", "recipes", "townhall"])
    suffix, query = rng.choice(["one", "ten"]), ""
    spam_signal = rng.randrange(3) if spam else None
    if spam_signal == 0:
        host = "".join(rng.choices("abcxyz0123456789-", k=18))
    elif spam_signal == 1:
        query = "?" + "&".join(f"p{n}=x" for n in range(rng.randint(4, 8)))
    elif spam_signal == 2:
        suffix = rng.choice(["neo", "net"])
    return f"https://{host}.{suffix}.test/page/{rng.randrange(10**6)}{query}"


def create_pages_df(spark, urls, labels=None) -> DataFrame:
    rows = [
        (page_id, url, labels and labels[page_id]) for page_id, url in enumerate(urls)
    ]
    return spark.createDataFrame(
        rows, "page_id bigint, url string, blocked boolean"
    ).coalesce(2)


def create_labelled_pages_df(spark, seed: int) -> DataFrame:
    rng = random.Random(seed)
    labels = [rng.random() < 0.3 for _ in range(600)]
    return create_pages_df(spark, [generate_url(rng, spam) for spam in labels], labels)


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_pages_df(spark, [None, "https://news.one.test/"], [True, None])
    return train_url_model(
        create_labelled_pages_df(spark, 1).union(invalid_df), max_examples=500, trees=4
    )


def test_classifies_held_out_urls_by_lexical_features_and_suffix(spark, model):
    predictions = classify_urls(create_labelled_pages_df(spark, 2), model).collect()
    assert sum(
        row.blocked == (row.verdict == "block") for row in predictions
    ) >= 0.98 * len(predictions)
    assert model.suffix_counts.agg(F.sum("seen")).first()[0] == 4 * 500


def test_longest_matching_rule_overrides_model(spark, model):
    edge_cases_df = corpora.with_conflicting_columns(
        create_pages_df(spark, 2 * list(CASES)).withColumn("Verdict", F.lit(1))
    )
    actual = collect_sorted_by_id(classify_urls(edge_cases_df, model, RULES), "page_id")
    assert [(row["host"], row["path"], row["rule"]) for row in actual] == 2 * list(
        CASES.values()
    )
    for row in actual:
        model_verdict = "block" if row["block_score"] > 0.5 else "allow"
        assert row["verdict"] == {None: model_verdict, "org/": "allow"}.get(
            row["rule"], "block"
        )
    corpora.assert_other_columns_untouched(actual)
    assert classify_urls(create_pages_df(spark, []), model, RULES).collect() == []


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([True, True], "block")]
)
def test_empty_or_single_class_training_data_yields_constant_model(
    spark, labels, verdict
):
    constant_model = train_url_model(
        create_pages_df(spark, ["http://a.test/"] * len(labels), labels)
    )
    assert (
        classify_urls(create_pages_df(spark, ["http://b.test/"]), constant_model)
        .first()
        .verdict
        == verdict
    )


def test_joins_large_rules_table(spark, model):
    rules_df = spark.range(100_000).selectExpr(
        "IF(id % 3 = 0, 'block', 'allow') AS verdict",
        "IF(id % 2 = 0, 'hot.test', 'site' || id || '.test') AS host",
        "IF(id % 2 = 0, '/' || id, NULL) AS path",
    )
    expected = {
        "http://www.hot.test/12345": ("hot.test/1234", "allow"),
        "http://hot.test/99996/a": ("hot.test/99996", "block"),
        "http://a.b.site99999.test": ("site99999.test", "block"),
        "http://site7.test/12": ("site7.test", "allow"),
    }
    actual = collect_sorted_by_id(
        classify_urls(
            create_pages_df(spark, [*expected, "http://hot.test/1"]), model, rules_df
        ),
        "page_id",
    )
    assert [(row["rule"], row["verdict"]) for row in actual[:-1]] == list(
        expected.values()
    )
    assert actual[-1]["rule"] is None


def test_features_match_python_reference(spark):
    def reference_entropy(text: str) -> float:
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    def reference_features(url: str) -> list[float]:
        host, path, query = reference_url_parts(url)
        symbol_patterns = [(query, "[?&]"), (host, "-"), (host, "[@:]"), (url, "%")]
        return [
            *map(len, (url, host, path, query)),
            *(host.count("."), path.count("/")),
            *(
                len(re.findall("[0-9]", part)) / max(len(part), 1)
                for part in (url, host)
            ),
            *(reference_entropy(url), reference_entropy(host)),
            *(len(re.findall(pattern, part)) for part, pattern in symbol_patterns),
        ]

    urls = [*filter(None, CASES), "ftp://me@a-1.test:21/%20?a&b#c?d"]
    urls += [generate_url(random.Random(seed), spam=True) for seed in range(30)]
    feature_vector = url_filter._build_feature_vector(
        url_filter._parse_url_parts(F.col("url")), []
    )
    for url, actual in (
        create_pages_df(spark, urls).select("url", feature_vector).collect()
    ):
        assert list(actual) == pytest.approx(reference_features(url))


def test_shannon_entropy(spark):
    actual = (
        spark.range(1)
        .select(
            *(shannon_entropy(F.lit(text)) for text in ("", "aaaa", "abab", "a🙂c"))
        )
        .first()
    )
    assert list(actual) == pytest.approx([0, 0, 1, math.log2(3)])
