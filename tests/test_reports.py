"""Tests for reports that cannot be expressed in SQL, using small synthetic inputs."""

import pytest

from tests.support import at, create_dataframe, collect_sorted_rows
from tillwatch.plans.shop import forecast
from tillwatch.plans.traffic.intent import aggregate_search_terms


def test_search_terms_are_decoded_once_normalised_and_attributed_clicks(spark):
    url_events = [
        (0, "/search?page=2&q=+%EF%BC%A1%2B+&q=other"),
        (1, "/static/a.js"),
        (2, "/item/7"),
        (3, "/search?q=a%2b"),
        (1803, "/item/7"),
        (1804, "/search?q=%41%zz"),
        (1805, "/search?q=%41%FF"),
        (1806, "/search?q=%2541"),
        (1807, "/search?aq=1"),
        (1808, "/search?q="),
    ]
    requests_df = create_dataframe(
        spark,
        [(second, "a", "-", at(second), "GET", url) for second, url in url_events],
        "web_requests",
    )
    assert collect_sorted_rows(
        aggregate_search_terms(requests_df),
        "term",
        "searches",
        "searchers",
        "click_rate",
    ) == [
        *[(term, 1, 1, 0.0) for term in ("", "%41", "%41%ff", "%41%zz")],
        ("a+", 2, 1, 0.5),
    ]


def test_forecast_trains_on_views_regardless_of_age(spark, tmp_path):
    rows = [
        (0, 1, 1, 1, "pv", at(-days_ago * 86_400 + 3600 * hour))
        for days_ago in range(30, 44)
        for hour in range(24)
    ]
    views_df = create_dataframe(spark, rows, "behaviors")
    model_path = str(tmp_path / "model")
    forecast.train(views_df, at(0), model_path)
    assert [
        row.forecast for row in spark.read.parquet(model_path).collect()
    ] == pytest.approx([1.0] * 24)
