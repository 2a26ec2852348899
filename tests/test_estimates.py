"""Tests that approximate queries stay within their documented error bounds."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import at, get_data_dir, run_sql, to_pandas, write_tables
from tillwatch.plans.orders import queries as orders
from tillwatch.plans.orders.sql import PAYMENT_WAITS
from tillwatch.plans.shop import queries as shop
from tillwatch.plans.shop.sql import CATEGORY_REACH, ITEM_WINDOW_COUNTS
from tillwatch.plans.traffic import queries as traffic
from tillwatch.plans.traffic.sql import PAGE_TRANSITIONS, WINDOW_VISITORS


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return (
        get_data_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue("awkward")
    )


@pytest.fixture(scope="module")
def overflowing(tmp_path_factory):
    """Write tables whose item and URL cardinality exceeds sketch capacity.

    One hour has a uniform distribution and the other has three heavy hitters.
    """
    views = [(item, 0) for item in range(20_000)] + [
        (item, 7200) for item in [*range(20_000), *[1, 2, 2, 3] * 300]
    ]
    return write_tables(
        tmp_path_factory.mktemp("overflowing"),
        behaviors=[
            (seq, 1, item, 1, "pv", at(second))
            for seq, (item, second) in enumerate(views)
        ],
        web_requests=[
            (seq, f"ip{n}", "-", at(second), "GET", f"/{n}")
            for seq, (n, second) in enumerate(views)
        ],
    )


def assert_close_counts(estimate: pd.Series, exact: pd.Series) -> None:
    error = (estimate - exact).abs()
    assert (error <= np.maximum(0.05 * exact, 2)).mean() >= 0.99
    assert (error <= np.maximum(0.15 * exact, 4)).all()


def check_hot_items(spark, tables):
    estimated = to_pandas(shop.hot_items_approx(spark, tables))
    exact = run_sql(ITEM_WINDOW_COUNTS, tables)
    merged = exact.merge(
        estimated, how="outer", on=["window_end", "item_id"], validate="one_to_one"
    )
    windows = merged.groupby("window_end")
    ranked = merged[merged.rank_no.notna()]
    assert (windows.rank_no.count() == windows.cnt.count().clip(upper=3)).all()
    assert (windows.window_views.max() == windows.cnt.sum()).all()
    assert ((ranked.est_cnt - ranked.cnt).abs() <= 0.01 * ranked.window_views).all()
    unranked_margin = (
        merged[merged.rank_no.isna()].groupby("window_end").cnt.max()
        - ranked.groupby("window_end").cnt.min()
    )
    assert (unranked_margin.fillna(0) <= 0.02 * windows.cnt.sum()).all()
    assert estimated.sort_values(
        ["window_end", "est_cnt", "item_id"], ascending=[True, False, True]
    ).equals(estimated)


def check_heavy_urls(spark, tables):
    exact = run_sql(
        """SELECT ts::DATE AS event_date, url, count(*) AS cnt, sum(cnt) OVER (PARTITION BY event_date)::BIGINT AS n
           FROM web_requests WHERE url IS NOT NULL AND ts IS NOT NULL GROUP BY event_date, url""",
        tables,
    )
    merged = exact.merge(
        to_pandas(traffic.heavy_urls_approx(spark, tables)),
        how="outer",
        validate="one_to_one",
    )
    reported = merged[merged.est_cnt.notna()]
    unreported = merged[merged.est_cnt.isna()]
    assert len(reported) > 0
    assert (100 * unreported.cnt < unreported.n).all()
    assert (reported.cnt >= 0.008 * reported.n).all()
    assert (reported.day_requests == reported.n).all()
    assert ((reported.est_cnt - reported.cnt).abs() <= 0.001 * reported.n).all()


def check_window_visitors(spark, tables):
    estimated = to_pandas(traffic.window_visitors_approx(spark, tables))
    exact = run_sql(WINDOW_VISITORS, tables)
    assert estimated[["window_end", "requests"]].equals(
        exact[["window_end", "requests"]]
    )
    assert (estimated.est_ips >= 1).all()
    assert_close_counts(estimated.est_ips, exact.ips)


@pytest.mark.parametrize(
    "check", [check_hot_items, check_heavy_urls, check_window_visitors]
)
def test_sketches_meet_error_bounds(spark, tables, check):
    check(spark, tables)


@pytest.mark.parametrize(
    "check", [check_hot_items, check_heavy_urls, check_window_visitors]
)
def test_sketches_meet_error_bounds_when_over_capacity(spark, overflowing, check):
    check(spark, overflowing)


def test_category_reach_meets_error_bounds(spark, tables):
    estimated = to_pandas(shop.category_reach_approx(spark, tables))
    exact = run_sql(CATEGORY_REACH, tables)
    assert estimated.iloc[:, :3].equals(exact.iloc[:, :3])
    assert_close_counts(estimated.est_day_users, exact.day_users)
    assert_close_counts(estimated.est_week_users, exact.week_users)


def test_payment_wait_quantiles_meet_error_bounds(spark, tables):
    estimated = to_pandas(orders.pay_wait_quantiles_approx(spark, tables))
    waits = run_sql(PAYMENT_WAITS, tables).dropna()
    waits_by_date = dict(list(waits.wait_s.groupby(waits.create_ts.dt.date)))
    assert list(zip(estimated.create_date, estimated.percentile)) == list(
        product(waits_by_date, (50, 90, 95, 99))
    )
    for row in estimated.itertuples():
        exact = waits_by_date[row.create_date]
        assert row.wait_count == len(exact)
        assert row.wait_s in set(exact)
        assert 100 * (exact < row.wait_s).mean() <= row.percentile + 0.5
        assert 100 * (exact <= row.wait_s).mean() >= row.percentile - 0.5


def test_page_importance_matches_converged_page_rank_within_tolerance(spark, tables):
    scores = to_pandas(traffic.page_importance(spark, tables))
    transitions = run_sql(PAGE_TRANSITIONS, tables)
    pages = pd.Index(transitions.page.unique())
    edges = transitions[
        transitions.next_page.notna() & (transitions.page != transitions.next_page)
    ]
    sources = pages.get_indexer(edges.page)
    targets = pages.get_indexer(edges.next_page)
    transition_probs = (
        edges.steps / edges.groupby("page").steps.transform("sum")
    ).to_numpy()
    expected = np.full(len(pages), 1 / len(pages))
    for _ in range(300):
        contributions = np.bincount(
            targets, 0.85 * transition_probs * expected[sources], len(pages)
        )
        expected = contributions + (1 - contributions.sum()) / len(pages)
    assert list(scores.page) == list(pages)
    assert scores.score.sum() == pytest.approx(1)
    np.testing.assert_allclose(scores.score, expected, rtol=0.001)
