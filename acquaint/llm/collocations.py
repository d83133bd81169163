"""Mine the top-scoring bigrams and trigrams of each language using branch and bound.

A phrase that occurs ``a`` times, split into parts that occur ``l`` and ``r`` times, scores
``a * a / (l * r)`` in millionths, taking the minimum over all splits. A phrase cannot be more
frequent than its parts, so ``f(x y) / f(x)`` is an upper bound on the score of the bigram ``x y``
and of any phrase that starts with it.

The frequent bigrams form the initial frontier. Each pass over the corpus extends the most promising
ones to trigrams. The lowest score in a language's current top-k then becomes its threshold
(``floor``), and bigrams whose upper bound is below it are pruned without being extended.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.llm.expressions import ascii_lower, sanitize_text
from acquaint.llm.sieves import BloomFilter
from acquaint.plans.joins import fan_out
from acquaint.plans.lineage import spool, tidy
from acquaint.plans.ordering import top_per_group
from acquaint.plans.sizes import MeasuredTable, measure

UNKNOWN_LANGUAGE = "und"
SEGMENT_DELIMITER = r"[.,;:!?\x0A-\x0D]"
SCORE_SCALE = 1_000_000

# Bigrams extended per requested phrase in the first pass, and the multiplier for each later pass.
INITIAL_BATCH_SIZE = 4
BATCH_GROWTH_FACTOR = 256

# Size of the Bloom filter that drops irrelevant trigrams before the shuffle: 16 million bits.
BLOOM_FILTER_SLOTS = 1 << 18

BIGRAM_KEY = ("lang", "x", "y")
SCORED_COLUMNS = ("lang", "phrase", "a", "l", "r", "score")


@tidy
def mine_phrases(
    docs: DataFrame,
    top: int = 2_000,
    least_count: int = 10,
    containment_percent: int = 50,
) -> DataFrame:
    """Return ``(lang, rank, phrase, a, l, r, n, score)`` for the ``top`` phrases of each ``lang``.

    A-Z is lower-cased. The full ``text`` is split into segments on punctuation and line breaks,
    then into words on spaces and tabs; ``n`` is the language's total word count. A phrase must lie
    within one segment and occur at least ``least_count`` times, including overlaps. A bigram is
    dropped if a single trigram phrase accounts for at least ``containment_percent`` percent of its
    occurrences.

    Scores are exact for any counts. If splits tie for the minimum score, the first is reported.
    Ranking ties are broken by ``a`` descending, then by the phrase's UTF-8 bytes. A null ``lang``
    becomes ``und``, and null or empty text has no words. Duplicate rows are each counted, and other
    columns are ignored. A language or table with no qualifying phrases produces no rows.
    """
    require_positive(
        top=top, least_count=least_count, containment_percent=containment_percent
    )
    segments_df = _split_segments(docs)
    counts_df = spool(_count_unigrams_and_bigrams(segments_df, least_count))
    frontier = bigrams = measure(_score_bigrams_with_bounds(counts_df), spool)
    results_df = bigrams.frame.limit(0).select(*SCORED_COLUMNS)
    batch_size = INITIAL_BATCH_SIZE * top
    while frontier.rows:
        marked_df = _mark_next_batch(frontier.frame, batch_size)
        batch_df = marked_df.where("is_next")
        candidates_df = batch_df.where("score >= floor")
        trigrams_df = spool(
            _triple_counts(segments_df, batch_df, candidates_df, least_count)
        )
        standalone_df = _filter_standalone_bigrams(
            candidates_df, trigrams_df, containment_percent
        ).select(*SCORED_COLUMNS)
        results_df = spool(
            results_df.union(standalone_df).union(
                _extend_to_trigrams(batch_df, trigrams_df, bigrams.frame)
            )
        )

        thresholds = _get_nth_highest(results_df, top, floor="score")
        results_df = (
            fan_out(results_df, thresholds, ["lang"])
            .where("score >= floor")
            .drop("floor")
        )
        pending_df = marked_df.where("NOT is_next").drop("is_next", "floor")
        pending_df = fan_out(pending_df, thresholds, ["lang"], how="left").fillna(
            0, "floor"
        )
        frontier = measure(pending_df.where("bound >= floor"), spool)
        batch_size *= BATCH_GROWTH_FACTOR

    ranked_df = top_per_group(
        results_df, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top
    )
    totals_df = counts_df.where("x IS NULL").selectExpr("lang", "f AS n")
    return ranked_df.join(totals_df, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def scaled_ratio_sql(numerator: tuple[str, str], denominator: tuple[str, str]) -> str:
    """Build SQL for the ratio of two count products in whole millionths, avoiding 64-bit overflow."""
    numerator_sql, denominator_sql = (
        " * ".join(f"CAST({count} AS DECIMAL(19))" for count in factors)
        for factors in (numerator, denominator)
    )
    return f"(({numerator_sql} * {SCORE_SCALE}) DIV ({denominator_sql}))"


def _split_segments(docs: DataFrame) -> DataFrame:
    """Split each text into segments and return one ``(lang, words)`` row per segment."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    text = F.replace(sanitize_text(), F.lit("\t"), F.lit(" "))
    segments_df = docs.select(
        lang, F.explode(F.split(text, SEGMENT_DELIMITER)).alias("piece")
    )
    words = F.array_remove(F.split(ascii_lower(F.col("piece")), " "), "")
    return segments_df.select("lang", F.explode(F.array(words)).alias("words"))


def _build_word_windows(pieces: DataFrame, *column_names: str) -> DataFrame:
    """Return one row per word with the words that follow it, null-padded at the segment's end."""
    shifted_exprs = [
        f"slice(words, {pos}, size(words))" for pos in range(2, len(column_names) + 1)
    ]
    zip_expr = f"inline(arrays_zip(words, {', '.join(shifted_exprs)})) AS ({', '.join(column_names)})"
    return pieces.selectExpr("lang", zip_expr)


def _count_unigrams_and_bigrams(pieces: DataFrame, least_count: int) -> DataFrame:
    """Count as ``f`` frequent bigrams, frequent unigrams (null ``y``) and all words (null ``x``)."""
    bigrams_df = _build_word_windows(pieces, "x", "y").groupBy(*BIGRAM_KEY).count()
    is_frequent = f"y IS NOT NULL AND count >= {least_count}"
    stack_expr = f"stack(3, {is_frequent}, x, y, true, x, NULL, true, NULL, NULL) AS (is_wanted, x, y)"
    stacked_df = bigrams_df.selectExpr("lang", "count", stack_expr)
    totals_df = (
        stacked_df.where("is_wanted")
        .groupBy(*BIGRAM_KEY)
        .agg(F.expr("sum(count) AS f"))
    )
    return totals_df.where(f"f >= {least_count}")


def _score_bigrams_with_bounds(counts_df: DataFrame) -> DataFrame:
    """Return frequent bigrams with their ``score`` and an upper ``bound`` for their extensions."""
    unigrams = measure(counts_df.where("x IS NOT NULL AND y IS NULL").drop("y"), spool)
    bigrams_df = counts_df.where("y IS NOT NULL").withColumnRenamed("f", "a")
    bigrams_df = fan_out(
        bigrams_df, unigrams.view("lang", "x", "f AS l"), ["lang", "x"]
    )
    bigrams_df = fan_out(
        bigrams_df, unigrams.view("lang", "x AS y", "f AS r"), ["lang", "y"]
    )
    return bigrams_df.selectExpr(
        "*",
        "concat_ws(' ', x, y) AS phrase",
        f"{scaled_ratio_sql(('a', 'a'), ('l', 'r'))} AS score",
        f"{scaled_ratio_sql(('a', '1'), ('l', '1'))} AS bound",
        "0L AS floor",
    )


def _get_nth_highest(rows: DataFrame, n: int, **columns: str) -> MeasuredTable:
    """Return each column's ``n``-th highest value per language, or 0 if there are fewer rows.

    The window size is bounded: it has one row per distinct value, from 0 to ``SCORE_SCALE``.
    """
    stack_args = ", ".join(f"'{name}', {column}" for name, column in columns.items())
    values_df = rows.selectExpr(
        "lang", f"stack({len(columns)}, {stack_args}) AS (name, value)"
    )
    running_count = (
        "sum(count) OVER (PARTITION BY lang, name ORDER BY value DESC) AS reached"
    )
    histogram_df = (
        values_df.groupBy("lang", "name", "value").count().repartition("lang")
    )
    nth_exprs = [
        f"max(if(name = '{name}' AND reached >= {n}, value, 0)) AS {name}"
        for name in columns
    ]
    return measure(
        histogram_df.selectExpr("*", running_count)
        .groupBy("lang")
        .agg(*map(F.expr, nth_exprs)),
        spool,
    )


def _mark_next_batch(frontier_df: DataFrame, size: int) -> DataFrame:
    """Set ``is_next`` on each language's top ``size`` bigrams by upper bound, including ties.

    The top bigrams by score are also marked, since evaluating them raises the threshold the most.
    """
    cutoffs = _get_nth_highest(
        frontier_df, size, least_bound="bound", least_score="score"
    )
    return fan_out(frontier_df, cutoffs, ["lang"]).selectExpr(
        *frontier_df.columns, "bound >= least_bound OR score > least_score AS is_next"
    )


def _triple_counts(
    pieces: DataFrame, prefixes: DataFrame, suffixes: DataFrame, least_count: int
) -> DataFrame:
    """Count frequent trigrams with a given prefix or suffix, plus Bloom filter false positives."""
    prefix_hashes_df = prefixes.selectExpr("xxhash64(lang, x, y) AS hash")
    bloom_filter = BloomFilter(
        prefix_hashes_df.union(suffixes.selectExpr("~xxhash64(lang, x, y)")),
        BLOOM_FILTER_SLOTS,
    )
    trigrams_df = _build_word_windows(pieces, "x", "y", "z").where("z IS NOT NULL")
    trigrams_df = bloom_filter.mark(trigrams_df, "xxhash64(lang, x, y)", "begins")
    trigrams_df = bloom_filter.mark(trigrams_df, "~xxhash64(lang, y, z)", "ends").where(
        "begins OR ends"
    )
    return (
        trigrams_df.groupBy(*BIGRAM_KEY, "z")
        .agg(F.expr("count(*) AS f"))
        .where(f"f >= {least_count}")
    )


def _filter_standalone_bigrams(
    bigrams_df: DataFrame, trigrams_df: DataFrame, percent: int
) -> DataFrame:
    """Drop bigrams if a single trigram accounts for at least ``percent`` of their occurrences."""
    contained_df = trigrams_df.selectExpr("lang", "f", "stack(2, x, y, y, z) AS (x, y)")
    max_counts_df = contained_df.groupBy(*BIGRAM_KEY).agg(F.expr("max(f) AS held"))
    joined_df = bigrams_df.join(max_counts_df.hint("merge"), list(BIGRAM_KEY), "left")
    return joined_df.where(f"100 * nvl(held, 0) < {percent} * a")


def _extend_to_trigrams(
    prefixes: DataFrame, trigrams_df: DataFrame, bigrams_df: DataFrame
) -> DataFrame:
    """Return trigrams that start with one of ``prefixes``, scored by the lower of their two splits."""
    prefixed_df = _join_bigram_counts(
        trigrams_df, prefixes.selectExpr(*BIGRAM_KEY, "l AS f_x", "a AS f_xy")
    )
    counts_df = _join_bigram_counts(
        prefixed_df,
        bigrams_df.selectExpr("lang", "x y", "y z", "a AS f_yz", "r AS f_z"),
    )
    split_exprs = [
        f"struct({scaled_ratio_sql(('f', 'f'), (left, right))} score, {k} k, {left} l, {right} r)"
        for k, (left, right) in enumerate([("f_x", "f_yz"), ("f_xy", "f_z")], 1)
    ]
    return counts_df.selectExpr(
        "*", f"least({', '.join(split_exprs)}) AS cut"
    ).selectExpr(
        "lang",
        "concat_ws(' ', x, y, z) AS phrase",
        "f AS a",
        "cut.l",
        "cut.r",
        "cut.score",
    )


def _join_bigram_counts(trigrams_df: DataFrame, bigrams_df: DataFrame) -> DataFrame:
    """Join trigrams to their bigram counts, semi-joining first because most bigrams have no match."""
    join_keys = [name for name in bigrams_df.columns if name in trigrams_df.columns]
    keys_df = trigrams_df.select(*join_keys).distinct().hint("merge")
    return fan_out(
        trigrams_df,
        measure(bigrams_df.join(keys_df, join_keys, "left_semi"), spool),
        join_keys,
    )
