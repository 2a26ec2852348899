"""Word segmentation of concatenated names, such as ``freecasinobonus``, using a unigram model.

The model is a DataFrame of any size. Each name's substrings are joined against it to build a word lattice,
and the Viterbi algorithm finds the most likely path through it.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    log,
    lower,
    md5,
    regexp_extract,
    struct,
)

from tillwatch.llm.batches import Words, split_batches
from tillwatch.llm.columns import sanitize_utf8
from tillwatch.operators.skew import skew_aware_join
from tillwatch.sources.scratch import materialize, materialize_with_metrics

_MAX_WORD_LENGTH = 24
_KEYWORD_PROBABILITY = 1e-4
_UNKNOWN_LETTER_COST = math.log(10)


def compute_unigram_costs(corpus: DataFrame, keywords: Sequence[str] = ()) -> DataFrame:
    """Return each lowercased ``word`` in the corpus ``text`` with its ``cost`` (negative log probability).

    A word is a whitespace-delimited token of up to 24 letters, optionally surrounded by punctuation. This
    excludes URLs, so a site cannot add its name to the vocabulary by printing its address. ``keywords`` are
    included even if they do not occur in the corpus.
    """
    token_counts = corpus.select(sanitize_utf8().alias("text")).mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    word = regexp_extract(
        lower("token"), rf"^\p{{P}}*+(\p{{L}}{{1,{_MAX_WORD_LENGTH}}}+)\p{{P}}*+$", 1
    )
    aggregated = (
        token_counts.groupBy(word.alias("word"))
        .agg(F.sum("count").alias("count"))
        .where("word != ''")
    )
    word_counts, metrics = materialize_with_metrics(aggregated, total=F.sum("count"))
    corpus_probs = word_counts.select(
        "word", (col("count") / (metrics["total"] or 1)).alias("probability")
    )
    keyword_probs = corpus.sparkSession.range(1).select(
        explode(lit(list(keywords)).cast("array<string>")), lit(_KEYWORD_PROBABILITY)
    )
    return materialize(
        corpus_probs.union(keyword_probs)
        .groupBy("word")
        .agg((-log(F.max("probability"))).alias("cost"))
    )


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into its most likely ``words``.

    ``unigrams`` is the output of ``compute_unigram_costs``. An out-of-vocabulary span is kept as one segment,
    with the cost of the rarest word plus a per-character penalty.
    """
    distinct_names = materialize(
        names.select("name")
        .where("name != ''")
        .distinct()
        .withColumn("key", md5("name"))
    )
    char_windows = distinct_names.selectExpr(
        "key", "split(name, '') AS letters"
    ).selectExpr(
        "key",
        f"posexplode(transform(letters, (_, at) -> array_join(slice(letters, at + 1, {_MAX_WORD_LENGTH}), '')))"
        " AS (start, ahead)",
    )
    substrings = char_windows.selectExpr(
        "key",
        "start",
        "explode(transform(sequence(1, length(ahead)), n -> left(ahead, n))) AS word",
    )
    matches = skew_aware_join(substrings, unigrams, ["word"], spread_by="key")
    lattices = matches.groupBy("key").agg(
        collect_list(struct("start", "word", "cost")).alias("known")
    )
    decode = partial(
        _segment, unknown_cost=unigrams.agg(F.max("cost")).first()[0] or 0.0
    )
    return distinct_names.join(lattices, "key", "left").mapInArrow(
        decode, "name string, words array<string>"
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        yield pa.record_batch({"token": words.vocabulary, "count": counts})


def _segment(
    batches: Iterable[pa.RecordBatch], unknown_cost: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["name"].to_pylist(), batch["known"])
        words = [
            _viterbi(name, lattice.as_py() or [], unknown_cost)
            for name, lattice in rows
        ]
        yield pa.record_batch(
            {"name": batch["name"], "words": pa.array(words, pa.list_(pa.string()))}
        )


def _viterbi(name: str, lattice: list[dict], unknown_cost: float) -> list[str]:
    edges_by_end = defaultdict(list)
    for edge in lattice:
        edges_by_end[edge["start"] + len(edge["word"])].append(
            (edge["start"], edge["cost"])
        )
    # Track (minimum cost, start of last word) per prefix, both overall and for paths ending in an unknown word.
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + unknown_cost, end - 1))
        best_unknown = (cost + _UNKNOWN_LETTER_COST, start)
        best.append(
            min(
                [
                    best_unknown,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in edges_by_end[end]
                    ),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
