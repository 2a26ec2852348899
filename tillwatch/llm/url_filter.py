"""Allow or block pages by URL, applying explicit rules first and falling back to a naive Bayes classifier.

The classifier's input is the *URL text* (the ``wording`` column): the runs of letters in the host and path.
These are segmented into words, so ``freecasinobonus.example`` becomes ``free``, ``casino``, ``bonus`` and
``example``. Each host word also contributes a host-specific token, because the host name is a stronger signal
than the path and could otherwise be outweighed by a single unrelated path word.

URL texts are deduplicated before training and scoring, so a site's weight and processing cost depend on its
number of distinct URL texts, even if it accounts for a third of all pages.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exp,
    expr,
    lit,
    log,
    lower,
    md5,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    try_url_decode,
    unhex,
    when,
)

from tillwatch.llm.columns import url_host, url_path
from tillwatch.llm.segmentation import segment_names, compute_unigram_costs
from tillwatch.operators.skew import skew_aware_join
from tillwatch.sources.scratch import materialize, materialize_with_metrics

# Host name keywords that indicate adult, gambling, drug, advertising and abusive sites.
BLOCKLIST_KEYWORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "slots"),
    *("pills", "viagra"),
    *("ads", "adserver", "popunder"),
    *("keygen", "malware", "phishing", "spam", "warez"),
)
_SMOOTHING = 0.01


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase ``host`` and its subdomains, limited to the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, as in ``example.org/es/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    corpus: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    keywords: Sequence[str] = BLOCKLIST_KEYWORDS,
) -> DataFrame:
    """Classify pages by URL, adding ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and ``block_score``.

    The longest matching rule takes precedence; ties prefer the longer host, then ``block``. If no rule
    matches, ``rule`` is null and the page is blocked when its score, a probability, exceeds 0.5.

    Word frequencies come from the ``text`` column of ``corpus``. The model is trained on the ``url`` and
    ``blocked`` columns of ``examples``, ignoring null labels. If ``examples`` is None, it is trained on the
    pages themselves, labelling those whose host words include any of the ``keywords`` as blocked, and so learns
    co-occurring words. If the training data has only one class, the model always predicts that class.

    A null URL or one without ``://`` has an empty host and path. A URL without letters has no features and
    scores 0. Duplicate rows get the same verdict, and empty input produces empty output.
    """
    rows = pages.select(
        struct("*").alias("row"),
        url_host().alias("host"),
        url_path().alias("path"),
        _url_text(),
    )
    url_texts = rows.select("wording")
    if examples is not None:
        url_texts = url_texts.union(examples.select(_url_text()))
    tokens = _tokenize_urls(url_texts, compute_unigram_costs(corpus, keywords))
    if examples is None:
        is_host_keyword = col("in_host") & col("word").isin(list(keywords))
        labels = tokens.groupBy("wording").agg(
            bool_or(is_host_keyword).alias("blocked")
        )
    else:
        labels = examples.select(_url_text(), col("blocked").cast("boolean")).dropna()
        labels = labels.withColumn("wording", _digest("wording")).distinct()
    scores = materialize(
        _score_urls(tokens, *_train_naive_bayes(tokens, materialize(labels)))
    )

    scored = skew_aware_join(
        rows.withColumn("wording", _digest("wording")),
        scores,
        ["wording"],
        "left",
        spread_by="row.url",
    )
    rule = _best_matching_rule(rules)
    score = coalesce("block_score", lit(0.0))
    enriched_row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", rule["name"])
        .withField(
            "verdict",
            coalesce(rule["verdict"], when(score > 0.5, "block").otherwise("allow")),
        )
        .withField("host_words", coalesce("host_words", array()))
        .withField("block_score", score)
    )
    return scored.select(enriched_row.alias("row")).select("row.*")


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )
    match_exprs = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in rules_by_priority
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def _url_text() -> Column:
    """Return the lowercased host and decoded path joined by a slash, each with non-letter runs replaced by a space."""
    parts = [url_host(), coalesce(try_url_decode(url_path()), url_path())]
    return concat_ws(
        "/", *[regexp_replace(lower(part), r"\P{L}+", " ") for part in parts]
    ).alias("wording")


def _digest(column_name: str) -> Column:
    return unhex(md5(column_name))


def _tokenize_urls(url_texts: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return one row per ``word`` of each distinct URL text, with its digest, position (``place``) and ``in_host``."""
    parts = url_texts.distinct().select(
        _digest("wording").alias("wording"),
        posexplode(split("wording", "/")).alias("part", "names"),
    )
    exploded = parts.selectExpr(
        "wording",
        "part = 0 AS in_host",
        "posexplode(split(names, ' ')) AS (number, name)",
    )
    names = materialize(exploded.where("name != ''"))
    segmented = skew_aware_join(
        names,
        materialize(segment_names(names, unigrams)),
        ["name"],
        spread_by="wording",
    )
    words = segmented.select(
        "wording", "in_host", "number", posexplode("words").alias("within", "word")
    )
    return materialize(
        words.select(
            "wording", "in_host", struct("number", "within").alias("place"), "word"
        )
    )


def _train_naive_bayes(tokens: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """Train a multinomial naive Bayes classifier.

    Returns each ``word``'s ``weight`` and ``host_weight``, and the prior, all as log odds of the blocked class.
    """
    class_filters = {"blocked": col("blocked"), "allowed": ~col("blocked")}
    class_aggs = [
        count_if(in_class).alias(label) for label, in_class in class_filters.items()
    ]
    host_aggs = [
        count_if(in_class & col("in_host")).alias(f"host_{label}")
        for label, in_class in class_filters.items()
    ]
    is_host_word = expr("host_blocked + host_allowed > 0")
    word_counts, totals = materialize_with_metrics(
        tokens.join(labels, "wording").groupBy("word").agg(*class_aggs, *host_aggs),
        **{label: expr(f"sum({label} + host_{label})") for label in class_filters},
        kinds=count("*") + count_if(is_host_word),
    )

    def compute_log_odds(prefix: str) -> Column:
        blocked_likelihood, allowed_likelihood = (
            (col(prefix + label) + _SMOOTHING)
            / ((totals[label] or 0) + _SMOOTHING * max(totals["kinds"], 1))
            for label in class_filters
        )
        return log(blocked_likelihood / allowed_likelihood)

    host_weight = when(is_host_word, compute_log_odds("host_")).otherwise(0.0)
    weights = word_counts.select(
        "word", compute_log_odds("").alias("weight"), host_weight.alias("host_weight")
    )
    n_blocked, n_allowed = labels.agg(*class_aggs).first()
    if not (n_blocked and n_allowed):
        return weights, math.inf if n_blocked else -math.inf
    return weights, math.log(n_blocked / n_allowed)


def _score_urls(tokens: DataFrame, weights: DataFrame, prior: float) -> DataFrame:
    """Return ``host_words`` and ``block_score`` for each URL text. Out-of-vocabulary words do not affect the score."""
    weighted = skew_aware_join(tokens, weights, ["word"], "left", spread_by="wording")
    host_tokens = sort_array(
        collect_list(when(col("in_host"), struct("place", "word")))
    )
    log_odds = expr("coalesce(sum(weight + if(in_host, host_weight, 0)), 0)") + prior
    return weighted.groupBy("wording").agg(
        host_tokens["word"].alias("host_words"),
        (1 / (1 + exp(-log_odds))).alias("block_score"),
    )
