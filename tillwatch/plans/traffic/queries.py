"""Run the traffic jobs on a directory of input tables. Outputs last only for the lifetime of the Spark application."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.shop.behavior import IS_BUY
from tillwatch.plans.traffic import bots, intent, rankings, visits, volume
from tillwatch.sources.lines import ACCESS_LOG_LINE_FORMAT
from tillwatch.sources.tables import load
from tillwatch.streaming.replay import ReplaySource, replay


def _load_log_files(spark: SparkSession, tables: str) -> ReplaySource:
    return ReplaySource.of_lines(
        load(spark, tables, "access_log_files"), ACCESS_LOG_LINE_FORMAT, as_text=True
    )


def top_urls_job(spark: SparkSession, tables: str, batches: int = 1) -> DataFrame:
    """Replay the access logs through the streaming job and return the top five URLs per window."""
    job = replay(
        rankings.top_traffic_job,
        _load_log_files(spark, tables),
        batches=batches,
        windows=rankings.LAST_MINUTE,
    )
    return job.table("rankings")


def top_ips_job(spark: SparkSession, tables: str, batches: int = 1) -> DataFrame:
    """Replay archived requests through the streaming job and return the top five IPs per window."""
    requests = ReplaySource.of(load(spark, tables, "web_requests"))
    job = replay(
        rankings.top_traffic_job,
        requests,
        batches=batches,
        windows=rankings.LAST_MINUTE,
        by="ip",
    )
    return job.table("rankings")


def web_visits_stream(spark: SparkSession, tables: str, batches: int = 1) -> DataFrame:
    """Replay the access logs through the streaming sessionization job and return the completed visits."""
    return replay(
        visits.start_visits_job, _load_log_files(spark, tables), batches=batches
    ).table("visits")


def url_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests per URL over a one-minute sliding window."""
    return rankings.LAST_MINUTE.counts(load(spark, tables, "web_requests"), ["url"])


def top_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five most requested URLs per window from archived requests."""
    return rankings.top_traffic(load(spark, tables, "web_requests"))


def top_ips(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five most active IPs per window from archived requests."""
    return rankings.top_traffic(load(spark, tables, "web_requests"), by="ip")


def top_urls_report(spark: SparkSession, tables: str) -> DataFrame:
    """Render each window's most requested URLs as a text leaderboard."""
    return rankings.LEADERBOARDS["url"].render(top_urls(spark, tables), "url")


def url_counts_lost_to_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Return the windowed URL counts that are too low because a one-minute watermark delay drops late requests."""
    return volume.count_late_drops(load(spark, tables, "web_requests"))


def site_section_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate hourly traffic per site section."""
    return volume.compute_section_traffic(load(spark, tables, "web_requests"))


def url_traffic_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect minutes in which a URL's request count spikes above its trailing baseline."""
    return volume.detect_url_spikes(load(spark, tables, "web_requests"))


def ip_flood_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect periods in which an IP exceeds 30 requests per one-minute sliding window."""
    return volume.detect_flood_episodes(load(spark, tables, "web_requests"))


def window_visitors_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct IP count over a one-minute window that slides every five seconds."""
    return volume.estimate_distinct_visitors(load(spark, tables, "web_requests"))


def heavy_urls_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each day's heavy hitters: URLs with at least 1% of the traffic."""
    return volume.estimate_heavy_hitter_urls(load(spark, tables, "web_requests"))


def landing_page_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Count visits, bounces and checkouts per landing page."""
    return visits.compute_landing_page_stats(load(spark, tables, "web_requests"))


def top_navigation_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 100 most common three-page navigation paths."""
    return visits.find_top_navigation_paths(load(spark, tables, "web_requests"))


def page_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Score pages with PageRank over the page transition graph."""
    return visits.compute_page_ranks(load(spark, tables, "web_requests"))


def checkout_chance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the probability of reaching checkout from each page within ten transitions."""
    return visits.compute_checkout_probabilities(load(spark, tables, "web_requests"))


def bot_traffic_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a bot score for each user and each IP."""
    return bots.score_users_and_ips(
        load(spark, tables, "behaviors"), load(spark, tables, "web_requests")
    )


def purchase_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Attribute purchases to the landing pages of their buyers' visits."""
    purchases = load(spark, tables, "behaviors").where(IS_BUY)
    return intent.attribute_purchases(load(spark, tables, "web_requests"), purchases)


def search_term_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily search counts and item page click-through rates per search term."""
    return intent.aggregate_search_terms(load(spark, tables, "web_requests"))
