"""Mine collocations: phrases whose parts strongly co-occur, such as names, idioms and boilerplate wording."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.llm.lookups import skew_aware_join
from hostmetrics.llm.phrases.counting import count_frequent_phrases
from hostmetrics.session import configured
from hostmetrics.sources.scratch import materialize_and_clean_shuffles

MAX_SCORE = 1_000_000

_PHRASE_KEY_COLUMNS = ["lang", "phrase"]
# Phrases are first ranked within this many hash buckets per language to bound the size of the final window partition.
_RANKING_BUCKETS = 64


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    covered_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` collocations for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Candidates have two to ``max_words`` words and occur at least ``min_count`` times. ``a`` is the phrase count and
    ``n`` is the total word count for its language. For each two-way split, ``l`` and ``r`` are the counts of the left
    and right parts. The score is the minimum of ``a * a / (l * r)`` over all splits, computed exactly in integer
    millionths, with ties resolved to the first split. A candidate is dropped if a longer candidate containing it
    accounts for at least ``covered_percent`` percent of its occurrences. Phrases are ranked by descending score, then
    by descending ``a``, then by phrase in byte order.

    A null ``lang`` is treated as ``und``. Null and empty texts are skipped, long texts are not truncated, and rows are
    not deduplicated. Other columns are ignored, and empty input produces empty output.
    """
    counts = count_frequent_phrases(docs, min_count, max_words)
    candidates = counts.where("n_words > 1").withColumnRenamed("count", "a")
    scored = _score_candidates(
        materialize_and_clean_shuffles(
            _drop_subsumed_phrases(candidates, covered_percent)
        ),
        counts.drop("n_words"),
    )
    totals = counts.where("n_words = 0").selectExpr("lang", "count AS n")
    top_phrases = _rank_top_phrases(
        _rank_top_phrases(scored, top, _RANKING_BUCKETS), top, heats=1
    ).join(totals.hint("shuffle_hash"), "lang")
    # For rank limits up to this threshold, Spark applies the limit within each task before the shuffle.
    with configured(
        docs.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": top}
    ):
        return materialize_and_clean_shuffles(
            top_phrases.select(
                "lang",
                F.col("rank").cast("long"),
                "phrase",
                "a",
                "l",
                "r",
                "n",
                "score",
            )
        )


def _drop_subsumed_phrases(candidates: DataFrame, covered_percent: int) -> DataFrame:
    """Drop candidates with at least ``covered_percent`` percent of their occurrences inside one longer candidate.

    A phrase is never more frequent than its parts, so only candidates one word longer need to be checked.
    """
    subphrases_expr = "array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))"
    subphrases = candidates.where("n_words > 2").selectExpr(
        "lang", f"explode({subphrases_expr}) AS phrase", "a"
    )
    superphrase_counts = subphrases.groupBy(_PHRASE_KEY_COLUMNS).agg(
        F.max("a").alias("longer")
    )
    joined = candidates.join(
        superphrase_counts.hint("shuffle_hash"), _PHRASE_KEY_COLUMNS, "left"
    )
    return joined.where(
        f"longer IS NULL OR longer * 100BD < a * {covered_percent}BD"
    ).drop("longer")


def _score_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split.

    ``taken`` identifies each part by its word count: positive for a prefix, negative for a suffix.
    """
    parts = candidates.selectExpr(
        "*", "explode(array_remove(sequence(1 - n_words, n_words - 1), 0)) AS taken"
    )
    parts = parts.withColumn("part", F.expr("substring_index(phrase, ' ', taken)"))
    parts_with_counts = skew_aware_join(
        parts,
        counts.withColumnRenamed("phrase", "part"),
        ["lang", "part"],
        spread_by="phrase",
    )
    part_count_map = F.map_from_entries(
        F.collect_list(F.struct("taken", "count"))
    ).alias("f")
    cast_to_decimal = "CAST({} AS decimal(38))".format
    score_expr = f"({cast_to_decimal('a')} * a * {MAX_SCORE}) div ({cast_to_decimal('f[k]')} * f[k - n_words])"
    splits_expr = f"transform(sequence(1, n_words - 1), k -> struct({score_expr} AS score, k, f[k] AS l, f[k - n_words] AS r))"
    min_score_splits = (
        parts_with_counts.groupBy(candidates.columns)
        .agg(part_count_map)
        .withColumn("cut", F.expr(f"array_min({splits_expr})"))
    )
    return min_score_splits.select(
        *_PHRASE_KEY_COLUMNS, "a", "cut.l", "cut.r", "cut.score"
    )


def _rank_top_phrases(scored: DataFrame, top: int, heats: int) -> DataFrame:
    partition_keys = (
        ["lang", F.pmod(F.hash("phrase"), F.lit(heats))] if heats > 1 else ["lang"]
    )
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("score"), F.desc("a"), "phrase"
    )
    return scored.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= top
    )
