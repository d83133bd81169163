"""Streaming jobs that monitor the link feed. Each job deduplicates redelivered events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.functions.times import micros_literal, period_number_sql
from acquaint.operators.events import filter_add_events, filter_valid_events
from acquaint.operators.ranking import DEFAULT_K
from acquaint.plans.joins import lookup_join
from acquaint.plans.lineage import checkpoint
from acquaint.plans.ordering import top_per_group
from acquaint.plans.sizes import measure
from acquaint.sources.versioned import EventLog, UpsertTable
from acquaint.streaming.base import StreamJob

HOUR = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)


class LinkActivity(StreamJob):
    """Counts adds, removes, active users and events over an hour late, per UTC hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.hours = UpsertTable(
            spark,
            f"{output}/hours",
            "hour_start timestamp, n_adds bigint, n_removes bigint, n_users bigint, n_late bigint",
            keys=["hour_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_valid_events(stream).selectExpr(
            "*",
            f"timestamp_micros({period_number_sql('event_time', HOUR)} * {micros_literal(HOUR)}) AS hour_start",
            f"unix_micros(arrived_at) - unix_micros(event_time) > {micros_literal(HOUR)} AS is_late",
        )
        distinct_events = events.dropDuplicates(["event_id"])
        hourly_events = distinct_events.select("hour_start", "kind", "is_late")
        hourly_users = events.select("hour_start", "src").distinct()
        return (
            hourly_events.unionByName(hourly_users, allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                F.expr("count_if(kind = 'add') AS n_adds"),
                F.expr("count_if(kind = 'remove') AS n_removes"),
                F.expr("count(src) AS n_users"),
                F.expr("count_if(is_late) AS n_late"),
            )
        )

    def apply(self, version: int, batch: DataFrame) -> None:
        self.hours.write(version, batch)

    def result(self) -> DataFrame:
        return self.hours.read()


class TrendingUsers(StreamJob):
    """Tracks the top ``k`` accounts in each sliding window, by distinct users who added them."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        k: int = DEFAULT_K,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, output)
        self._k = k
        self._window = F.window("event_time", length, slide)
        self.leaders = UpsertTable(
            spark,
            f"{output}/leaders",
            "window_start timestamp, rank bigint, user_id bigint, n_listers bigint",
            keys=["window_start", "rank"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        adds = (
            filter_add_events(stream)
            .where("src != dst")
            .select(self._window, "src", "dst")
        )
        windowed_adds = adds.select("window.start", "dst", "src").toDF(
            "window_start", "user_id", "src"
        )
        grouped_adds = windowed_adds.distinct().groupBy("window_start", "user_id")
        return grouped_adds.agg(F.expr("count(*) AS n_listers"))

    def apply(self, version: int, batch: DataFrame) -> None:
        """Update the top ``k`` of each window in the batch.

        Counts never decrease, so only the previous top ``k`` and the updated accounts can qualify.
        """
        previous_top_k = self.leaders.read(
            version - 1, matching=batch.select("window_start").distinct()
        )
        candidates = (
            batch.unionByName(previous_top_k.drop("rank"))
            .groupBy("window_start", "user_id")
            .agg(F.expr("max(n_listers) AS n_listers"))
        )
        order = [F.desc("n_listers"), "user_id"]
        self.leaders.write(
            version, top_per_group(candidates, ["window_start"], order, self._k)
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


class LinkAddBursts(StreamJob):
    """Sessionizes add events and flags sessions that add at least ``burst_size`` distinct users."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap: timedelta = SESSION_GAP,
        burst_size: int = 10,
    ):
        super().__init__(spark, output)
        self._gap, self._burst_size = gap, burst_size
        add_schema = "user_id bigint, dst bigint, event_time timestamp"
        self.adds = EventLog(spark, f"{output}/adds", add_schema, time="event_time")
        self.sessions = UpsertTable(
            spark,
            f"{output}/sessions",
            "user_id bigint, first_at timestamp, last_at timestamp, "
            "n_adds bigint, n_listed bigint, is_burst boolean",
            keys=["user_id", "first_at"],
            bucketed=True,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        adds = filter_add_events(stream).dropDuplicates(["event_id"])
        return adds.selectExpr("src AS user_id", "dst", "event_time")

    def apply(self, version: int, batch: DataFrame) -> None:
        """Recompute each active user's sessions from their earliest new add onward.

        Sessions that ended at least ``gap`` before that add are left unchanged.
        """
        self.adds.write(version, batch)
        active_users = measure(
            batch.groupBy("user_id").agg(F.expr("min(event_time) AS since"))
        )
        stored_sessions = self.sessions.read(
            version - 1, matching=active_users.view("user_id")
        )
        is_affected = (
            f"unix_micros(since) - unix_micros(last_at) < {micros_literal(self._gap)}"
        )
        affected_sessions = checkpoint(
            lookup_join(stored_sessions, active_users, ["user_id"]).where(is_affected)
        )

        start_times = active_users.frame.union(
            affected_sessions.select("user_id", "first_at")
        )
        start_times = measure(
            start_times.groupBy("user_id").agg(F.expr("min(since) AS since"))
        )
        min_start_micros = start_times.frame.selectExpr(
            "unix_micros(coalesce(min(since), now()))"
        ).first()[0]
        recent_adds = lookup_join(
            self.adds.since(min_start_micros, version), start_times, ["user_id"]
        )
        new_sessions = sessionize_adds(
            recent_adds.where("event_time >= since").drop("since"), self._gap
        )
        flagged_sessions = new_sessions.selectExpr(
            "*", f"n_listed >= {self._burst_size} AS is_burst"
        )
        self.sessions.write(
            version,
            self.sessions.differences(old=affected_sessions, new=flagged_sessions),
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def sessionize_adds(adds: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group ``(user_id, dst, event_time)`` rows into sessions split by ``gap`` of inactivity.

    Events are pre-aggregated into time buckets of length ``gap``, since a user's events in one
    bucket always share a session. The window function therefore processes one row per user and
    bucket, which limits skew from high-volume users.
    """
    bucketed_adds = checkpoint(
        adds.selectExpr("*", f"{period_number_sql('event_time', gap)} AS slot")
    )
    over_clause = "OVER (PARTITION BY user_id ORDER BY slot)"
    session_starts = (
        bucketed_adds.groupBy("user_id", "slot")
        .agg(F.expr("min(event_time) AS earliest"), F.expr("max(event_time) AS latest"))
        .selectExpr(
            "*",
            f"unix_micros(earliest) - unix_micros(lag(latest) {over_clause}) AS pause",
        )
        .selectExpr(
            "user_id",
            "slot",
            f"max(if(pause < {micros_literal(gap)}, NULL, earliest)) {over_clause} AS first_at",
        )
    )
    return (
        lookup_join(bucketed_adds, session_starts, ["user_id", "slot"])
        .groupBy("user_id", "first_at")
        .agg(
            F.expr("max(event_time) AS last_at"),
            F.expr("count(*) AS n_adds"),
            F.expr("count(DISTINCT dst) AS n_listed"),
        )
    )
