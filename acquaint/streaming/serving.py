"""Streaming jobs that serve recommendation requests and track conversions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acquaint.functions.times import (
    micros_literal,
    period_number_sql,
    period_offset_sql,
)
from acquaint.operators.events import ARC_COLUMNS, filter_add_events
from acquaint.operators.graph import HAS_BOTH_IDS, arcs, confirmed_friendships
from acquaint.operators.ranking import DEFAULT_K, collect_in_rank_order
from acquaint.operators.recommenders import most_mutual_friends
from acquaint.plans.joins import lookup_join
from acquaint.plans.sizes import measure
from acquaint.sources.versioned import AppendTable, EventLog, UpsertTable
from acquaint.streaming.base import StreamJob

CONVERSION_WINDOW = timedelta(hours=24)

# Running totals are computed per slice of a period, to spread a skewed user pair across tasks.
SLICES_PER_PERIOD = 1024

LENGTH_STEP = 8
LIST_SCHEMA = "user_id bigint, best array<bigint>"


class RecommendationResponses(StreamJob):
    """Stores one response per request: the user's top non-friends by mutual confirmed friends.

    The graph is static, so each user's top ``precomputed_k`` candidates are computed once and
    looked up per batch. Longer lists are computed on demand from the stored friendships, in tiers
    that keep the computed length below ``LENGTH_STEP`` times the requested length.
    """

    def __init__(self, edges: DataFrame, output: str, precomputed_k: int = 64):
        super().__init__(edges.sparkSession, output)
        self._prepared = precomputed_k
        self.friends = AppendTable(
            self.spark, f"{output}/friends", "src bigint, dst bigint"
        )
        self.friends.write(0, confirmed_friendships(edges))
        self._friends = measure(self.friends.read())
        self.lists = UpsertTable(
            self.spark, f"{output}/lists", LIST_SCHEMA, keys=["user_id"], bucketed=True
        )
        self.answers = AppendTable(
            self.spark,
            f"{output}/answers",
            "request_id bigint, user_id bigint, k int, status string, recommended array<bigint>",
        )
        if not self.lists.has(0):
            self.lists.write(0, self._best(None, precomputed_k))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.dropDuplicates(["request_id"])
            .selectExpr("request_id", "user_id", f"coalesce(k, {DEFAULT_K}) AS k")
            .selectExpr(
                "*", "if(user_id IS NULL OR k < 1, 'rejected', 'served') AS status"
            )
        )

    def apply(self, version: int, batch: DataFrame) -> None:
        rec_lists = self.lists.read(matching=batch.select("user_id").distinct())
        rec_lists = rec_lists.selectExpr("*", "0L AS tier")
        exceeds_precomputed = f"status = 'served' AND k > {self._prepared}"
        requests = batch.selectExpr(
            "*", f"if({exceeds_precomputed}, ceil(log({LENGTH_STEP}, k)), 0) AS tier"
        )
        for tier, max_k in (
            requests.where(exceeds_precomputed)
            .groupBy("tier")
            .agg(F.max("k"))
            .collect()
        ):
            on_demand_lists = self._best(requests.where(f"tier = {tier}"), max_k)
            rec_lists = rec_lists.union(on_demand_lists.withColumn("tier", F.lit(tier)))
        response_expr = "if(status = 'served', coalesce(slice(best, 1, k), array()), NULL) AS recommended"
        responses = lookup_join(
            requests, rec_lists, ["user_id", "tier"], "left"
        ).selectExpr("*", response_expr)
        self.answers.write(version, responses)

    def result(self) -> DataFrame:
        return self.answers.read()

    def _best(self, users: DataFrame | None, k: int) -> DataFrame:
        recs = most_mutual_friends(self._friends, users, k)
        return recs.groupBy("user_id").agg(
            F.expr(f"{collect_in_rank_order('candidate_id')} AS best")
        )


class SuggestionConversions(StreamJob):
    """Counts, for each suggestion, the adds of that link within ``window`` after it was shown.

    Consumes two streams, suggestions and link events. Either side may arrive first: both are
    logged, and the user pairs in each batch are rematched around the batch's time range.
    """

    def __init__(
        self, spark: SparkSession, output: str, window: timedelta = CONVERSION_WINDOW
    ):
        super().__init__(spark, output)
        self._window = window
        event_schema = "suggestion_id bigint, src bigint, dst bigint, at timestamp"
        self.moments = EventLog(spark, f"{output}/moments", event_schema, time="at")
        self.outcomes = UpsertTable(
            spark,
            f"{output}/outcomes",
            "suggestion_id bigint, n_adds bigint, converted_at timestamp",
            keys=["suggestion_id"],
        )

    def prepare(self, suggestions: DataFrame, events: DataFrame) -> DataFrame:
        impressions = suggestions.select(
            "suggestion_id", "user_id", "candidate_id", "shown_at"
        )
        adds = filter_add_events(events).dropDuplicates(["event_id"])
        return impressions.union(
            adds.selectExpr("NULL", *ARC_COLUMNS, "event_time")
        ).toDF(*self.moments.columns)

    def apply(self, version: int, batch: DataFrame) -> None:
        self.moments.write(version, batch.where(HAS_BOTH_IDS))
        min_micros, max_micros = batch.selectExpr(
            "unix_micros(min(at))", "unix_micros(max(at))"
        ).first()
        if min_micros is None:
            return
        lookahead_expr = f"if(suggestion_id IS NULL, {micros_literal(self._window)}, 0)"
        recent_events = self.moments.since(
            min_micros - self._window // timedelta(microseconds=1), version
        )
        recent_events = recent_events.where(
            f"at <= timestamp_micros({max_micros} + {lookahead_expr})"
        )
        timeline = lookup_join(
            recent_events, measure(arcs(batch).distinct()), ARC_COLUMNS, "left_semi"
        )
        null_key_outcomes = batch.where(f"NOT ({HAS_BOTH_IDS})").selectExpr(
            "suggestion_id", "0", "NULL"
        )
        self.outcomes.write(
            version, match_conversions(timeline, self._window).union(null_key_outcomes)
        )

    def result(self) -> DataFrame:
        return self.outcomes.read()


def match_conversions(
    timeline: DataFrame, window: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Return the add count and first conversion time for each suggestion.

    ``timeline`` holds ``(suggestion_id, src, dst, at)`` rows, where adds have a null
    ``suggestion_id``. Time is bucketed into periods of length ``window``, so a conversion window
    covers the rest of one period and the start of the next. Running totals, backward in the first
    and forward in the second, count both parts without a range join of suggestions to adds.
    """
    period = period_number_sql("at", window)
    offset = period_offset_sql("at", window)
    window_parts = timeline.selectExpr(
        "*",
        "if(suggestion_id IS NULL, at, NULL) AS added_at",
        f"""stack(2,
            'rest', {period}, -{offset},
            'start', {period} + if(suggestion_id IS NULL, 0, 1), {offset}
        ) AS (part, period, place)""",
    )
    window_parts = window_parts.selectExpr(
        "*", f"place * {SLICES_PER_PERIOD} DIV {micros_literal(window)} AS slice"
    )
    partition_cols = ["src", "dst", "part", "period"]
    over_slice = (
        f"OVER (PARTITION BY {', '.join(partition_cols)}, slice ORDER BY place)"
    )
    prior_slices = (
        Window.partitionBy(*partition_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        window_parts.groupBy(*partition_cols, "slice")
        .agg(F.expr("count(added_at) AS n"), F.expr("min(added_at) AS t"))
        .withColumns(
            {
                "n_before": F.sum("n").over(prior_slices),
                "t_before": F.min("t").over(prior_slices),
            }
        )
        .drop("n", "t")
    )
    return (
        window_parts.selectExpr(
            "*",
            f"count(added_at) {over_slice} AS n",
            f"min(added_at) {over_slice} AS t",
        )
        .where("suggestion_id IS NOT NULL")
        .join(prior_totals, [*partition_cols, "slice"])
        .groupBy("suggestion_id")
        .agg(
            F.expr("sum(n + coalesce(n_before, 0)) AS n_adds"),
            F.expr("min(least(t, t_before)) AS converted_at"),
        )
    )
