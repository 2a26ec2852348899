"""Tests for URL filtering and site boilerplate removal. All URLs are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    preserves_conflicting_columns,
    sort_rows,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.line_dedup import drop_boilerplate
from tillwatch.llm.segmentation import segment_names, compute_unigram_costs
from tillwatch.llm.url_filter import filter_urls

URLS_SCHEMA = "page_id bigint, url string"
SITE_PAGES_SCHEMA = "page_id bigint, host string, text string"
ENGLISH_CORPUS = (
    "Free bonus, free news: the roads of the garden. Experts exchange the news; experts exchange tools. "
    "An expert on sex and change. Example net www club, see freecasinobonus.example.net for garden tools."
)


@pytest.fixture(scope="module")
def corpus(spark):
    return table(spark, [(ENGLISH_CORPUS,), (None,), ("",)], "text string")


def test_segments_names_into_most_likely_words(spark, corpus):
    expected = {
        "freecasinobonus": ["free", "casino", "bonus"],
        "expertsexchange": ["experts", "exchange"],
        "theroads": ["the", "roads"],
        "gardenqzxwktools": ["garden", "qzxwk", "tools"],
        "q": ["q"],
        "news" * 500: ["news"] * 500,
    }
    names_df = table(
        spark, [(name,) for name in [*expected, "q", "", None]], "name string"
    )
    assert (
        dict(
            segment_names(
                names_df, compute_unigram_costs(corpus, ["casino", "ads"])
            ).collect()
        )
        == expected
    )


def test_url_filter_applies_longest_matching_rule_and_falls_back_to_model(
    spark, corpus, no_broadcasts
):
    cases = [
        (
            "https://WWW.Example.ORG/es/x?y#z",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (
            "http://casino.example.com/fr/",
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("x://com/de/\n://b", "com", "/de/\n://b", "com/de/", "block"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.example.org:80/es/", "É.example.org:80", "/es/", None, "allow"),
        (
            "http://freecasinobonus.example.net/1",
            "freecasinobonus.example.net",
            "/1",
            None,
            "block",
        ),
        (
            "http://theroads.example.net/%zz",
            "theroads.example.net",
            "/%zz",
            None,
            "allow",
        ),
        (
            "http://example.net/" + "a" * 5000,
            "example.net",
            "/" + "a" * 5000,
            None,
            "allow",
        ),
        *[
            (
                "http://gardennews.example.net/",
                "gardennews.example.net",
                "/",
                None,
                "allow",
            )
        ]
        * 200,
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(None, case[0]) for case in cases], URLS_SCHEMA)
    ).withColumn("host", lit(1))
    results = filter_urls(pages_df, corpus, queries.URL_RULES).collect()
    assert sort_rows(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in results
    ) == sort_rows(cases)
    assert ["free", "casino", "bonus", "example", "net"] in [
        row.host_words for row in results
    ]
    assert preserves_conflicting_columns(results)


def test_block_scores_match_multinomial_naive_bayes(spark, corpus):
    labelled_urls = [
        ("x://freebonus/bonus", True),
        ("x://gardennews", False),
        ("x://freetools", False),
        ("x://club", None),
    ]
    examples_df = table(spark, labelled_urls, "url string, blocked boolean")
    pages_df = table(
        spark, [(1, "x://bonusclub/free"), (2, "x://freegarden")], URLS_SCHEMA
    )
    results_by_id = {
        row.page_id: row
        for row in filter_urls(pages_df, corpus, examples=examples_df).collect()
    }
    bonus_ratio = 2.01 / 0.01
    host_bonus_ratio = 1.01 / 0.01
    free_ratio = 1.01 / 1.01
    odds = 1 / 2 * bonus_ratio * host_bonus_ratio * free_ratio * (8.1 / 5.1) ** 3
    assert results_by_id[1].block_score == pytest.approx(odds / (1 + odds))
    assert (results_by_id[1].verdict, results_by_id[2].verdict) == ("block", "allow")


def test_classifies_unseen_hosts_by_segmented_words(spark):
    rng = random.Random(0)
    neutral_words = ["best", "daily", "online", "world", "my", "top"]
    topic_words = {
        True: [
            "casino",
            "jackpot",
            "poker",
            "bonus",
            "pills",
            "spins",
            "wager",
            "lucky",
        ],
        False: [
            "garden",
            "recipe",
            "museum",
            "library",
            "physics",
            "railway",
            "school",
            "weather",
        ],
    }

    def generate_site(blocked: bool) -> tuple[str, tuple[str, bool]]:
        name = "".join(
            rng.sample(
                [*rng.sample(topic_words[blocked], 2), rng.choice(neutral_words)], 3
            )
        )
        return name, (
            f"http://{name}.example/{rng.choice([*neutral_words, *topic_words[True], *topic_words[False]])}",
            blocked,
        )

    sites = list(dict(generate_site(i % 4 == 0) for i in range(500)).values())
    train_df, test_df = (
        table(spark, split, "url string, blocked boolean")
        for split in (sites[:250], sites[250:])
    )
    vocabulary_df = table(
        spark,
        [(" ".join([*neutral_words, *topic_words[True], *topic_words[False]]),)],
        "text string",
    )
    results = filter_urls(test_df, vocabulary_df, examples=train_df).collect()
    for blocked, expected_verdict in ((True, "block"), (False, "allow")):
        verdicts = [row.verdict for row in results if row.blocked == blocked]
        assert verdicts.count(expected_verdict) > 0.95 * len(verdicts) > 0


def test_drops_boilerplate_lines_by_per_host_document_frequency(spark, no_broadcasts):
    rng = random.Random(0)
    rows = [
        (page_id, "big" if page_id % 2 else f"site{page_id % 14}", "\n".join(lines))
        for page_id in range(400)
        for lines in [
            [
                f"{rng.choice(['', ' '])}line {int(rng.expovariate(0.1))}"
                for _ in range(12)
            ]
            + ["", "\t"]
        ]
    ]
    rows += [
        (
            500 + n,
            "edge",
            f"{'at' * (n < 3)}\n{'over' * (n < 4)}\r\nown {n}\nown {n}\nown {n}",
        )
        for n in range(15)
    ]
    rows += [(None, host, "a\nb") for host in [None, "", "copies"] * 3] + [
        (600, "big", None),
        (601, "big", ""),
    ]
    rows += [
        (700 + n, "huge", "\n".join(f"row {line}" for line in range(n, 20_000)))
        for n in range(4)
    ]

    page_counts = Counter(host for _, host, _ in rows)
    doc_freqs = Counter(
        (host, line)
        for _, host, text in rows
        for line in set(map(str.strip, (text or "").split("\n")))
    )
    boilerplate = {
        (host, line)
        for (host, line), n in doc_freqs.items()
        if host and line and n >= 3 and 5 * n > page_counts[host]
    }
    assert ("edge", "over") in boilerplate and ("edge", "at") not in boilerplate
    expected = []
    for page_id, host, text in rows:
        lines = text.split("\n") if text else []
        content_lines = [
            line for line in lines if (host, line.strip()) not in boilerplate
        ]
        expected.append(
            (
                page_id,
                host,
                text and "\n".join(content_lines),
                len(lines),
                len(lines) - len(content_lines),
            )
        )
    cleaned_rows = drop_boilerplate(
        with_conflicting_columns(table(spark, rows, SITE_PAGES_SCHEMA)).withColumn(
            "n_lines", lit("")
        )
    ).collect()
    assert sort_rows(
        (*row[:3], row.n_lines, row.n_removed) for row in cleaned_rows
    ) == sort_rows(expected)
    assert preserves_conflicting_columns(cleaned_rows)


def test_strips_html_and_boilerplate_without_python_udfs(spark, tmp_path):
    html = (
        '<html><head><style>p{{}}</style><script>t="</p>"</script></head><nav><li><a href="/">Home</a></li></nav>'
        "<!-- <p>note --><P>Story <b>{0}</b> &amp;lt; 1 < 2<br>End {0}</P><footer>&copy; Site</footer>"
    )
    rows = [
        (page_id, f"http://Site.example/{page_id}", html.format(page_id))
        for page_id in range(5)
    ] + [(9, None, None)]
    table(spark, rows, f"{URLS_SCHEMA}, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    cleaned_df = queries.site_line_dedup(spark, str(tmp_path))
    expected = [
        (page_id, "site.example", f"Story {page_id} &lt; 1 < 2\nEnd {page_id}", 4, 2)
        for page_id in range(5)
    ]
    assert sorted(cleaned_df.collect()) == [*expected, (9, "", "", 0, 0)]
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            table(spark, [], URLS_SCHEMA),
            table(spark, [], "text string"),
            queries.URL_RULES,
        ).collect()
        == []
    )
    assert drop_boilerplate(table(spark, [], SITE_PAGES_SCHEMA)).collect() == []
