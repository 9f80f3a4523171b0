"""Detection of account attacks from failed login attempts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.parsing import null_if_empty
from storepulse.functions.times import floor_div, to_micros, micros_between
from storepulse.operators.graphs import connected_components
from storepulse.operators.lateness import with_watermark
from storepulse.operators.patterns import (
    ARRIVAL_ORDER_COLUMNS,
    EVENT_TIME_ORDER_COLUMNS,
    find_consecutive_matches,
)
from storepulse.operators.sequences import KeyedSequences
from storepulse.operators.skew import lookup_join
from storepulse.operators.windows import (
    WINDOW_RANGE_COLUMNS,
    Windows,
    roll_up_spans,
    sum_into_spans,
)
from storepulse.plans.traffic import TRAILING_HOUR_WINDOWS
from storepulse.sources.storage import checkpoint_to_shared_dir

FAIL = "fail"
SUCCESS = "success"

# Two failures at most 2 s apart are suspicious, and so are three in under 3 s. Attempts may be 3 s out of order.
MAX_FAILURE_GAP = timedelta(seconds=2)
FAILURE_RUN_LENGTH = 3
FAILURE_RUN_TIME_LIMIT = timedelta(seconds=3)
LOGIN_WATERMARK_DELAY = timedelta(seconds=3)

MIN_SPRAYED_USERS = 10
WARNING_OUTPUT = "login-fail"


def is_failure() -> Column:
    """Return a null-safe check that ``login_state`` is exactly ``fail``."""
    return F.col("login_state").eqNullSafe(FAIL)


def filter_valid_attempts(raw_attempts: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_id`` and ``ts``. The other functions here expect this as ``attempts``."""
    return raw_attempts.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def detect_failure_pairs(
    attempts: DataFrame, max_gap: timedelta = MAX_FAILURE_GAP
) -> DataFrame:
    """Warn on two consecutive failures of a user, in arrival order, at most ``max_gap`` apart in either direction."""
    message = F.lit(f"login fail 2 times in {max_gap.total_seconds():g}s")
    return _to_warnings(_find_failure_pairs(attempts, max_gap), message)


def detect_failure_runs(
    attempts: DataFrame,
    length: int = FAILURE_RUN_LENGTH,
    limit: timedelta = FAILURE_RUN_TIME_LIMIT,
) -> DataFrame:
    """Warn on every ``length`` consecutive failures of a user, in event-time order, spanning less than ``limit``."""
    seconds = (
        floor_div(
            micros_between("first_ts", "last_ts"), to_micros(timedelta(seconds=1))
        )
        + 1
    )
    message = F.concat(
        F.lit(f"login fail for {length} times in "), seconds.cast("string"), F.lit("s")
    )
    return _to_warnings(
        _find_failure_runs(attempts, ["user_id"], length, limit), message
    )


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return each user's latest attempt by arrival as ``last``, the only state :func:`detect_failure_pairs` needs."""
    return attempts.groupBy("user_id").agg(
        F.max(F.struct("seq", "ts", "login_state")).alias("last")
    )


def compare_runs_with_watermark(
    attempts: DataFrame,
    delay: timedelta = LOGIN_WATERMARK_DELAY,
    limit: timedelta = FAILURE_RUN_TIME_LIMIT,
) -> DataFrame:
    """Find three-failure runs with and without late attempts; ``found_by`` records which variant detects each."""
    is_late = F.col("ts") <= F.col("watermark_ts")
    live_flags = F.when(is_late, F.lit([False])).otherwise(F.lit([False, True]))
    watermarked = with_watermark(
        attempts.select("seq", "user_id", "login_state", "ts"), delay
    )
    flagged_attempts = checkpoint_to_shared_dir(watermarked).withColumn(
        "live", F.explode(live_flags)
    )
    found_by = (
        F.when(F.bool_and("live"), "live_only")
        .when(F.bool_or("live"), "both")
        .otherwise("full_only")
    )
    return (
        _find_failure_runs(flagged_attempts, ["user_id", "live"], 3, limit)
        .groupBy(
            *(
                F.col("run")[index]["seq"].alias(f"{ordinal}_seq")
                for index, ordinal in enumerate(["first", "second", "third"])
            ),
            "user_id",
            F.col("first_ts").alias("first_fail_ts"),
            F.col("last_ts").alias("last_fail_ts"),
        )
        .agg(found_by.alias("found_by"))
    )


def detect_attack_incidents(
    attempts: DataFrame,
    max_gap: timedelta = MAX_FAILURE_GAP,
    min_failures: int = FAILURE_RUN_LENGTH,
) -> DataFrame:
    """Sessionize a user's consecutive failures, each at most ``max_gap`` after the last, into one row per incident.

    ``broke_in`` is true if the next attempt is a success within ``max_gap``.
    """

    def neighbour_matches(neighbour: str, state: str) -> Column:
        within_gap = F.abs(micros_between("ts", f"{neighbour}.ts")) <= to_micros(
            max_gap
        )
        return F.col(f"{neighbour}.login_state").eqNullSafe(state) & within_gap

    incident_start = F.when(
        ~neighbour_matches("previous", FAIL), F.struct(*EVENT_TIME_ORDER_COLUMNS)
    )
    return (
        KeyedSequences.of(attempts, ["user_id"], EVENT_TIME_ORDER_COLUMNS)
        .neighbours(["ts", "login_state"], previous=-1, next=1)
        .preceding("earlier_start", F.max, incident_start)
        .rows()
        .where(is_failure())
        .groupBy(
            F.coalesce(incident_start, "earlier_start")["seq"].alias("first_seq"),
            "user_id",
        )
        .agg(
            F.min("ts").alias("first_fail_ts"),
            F.max("ts").alias("last_fail_ts"),
            F.count("*").alias("failures"),
            F.count_distinct(null_if_empty("ip")).alias("n_ips"),
            F.bool_or(neighbour_matches("next", SUCCESS)).alias("broke_in"),
        )
        .where(F.col("failures") >= min_failures)
    )


def detect_password_spraying(
    attempts: DataFrame,
    windows: Windows = TRAILING_HOUR_WINDOWS,
    min_users: int = MIN_SPRAYED_USERS,
) -> DataFrame:
    """Return the IP addresses and windows with failed logins against at least ``min_users`` accounts."""
    group_keys = ["ip", "user_id"]
    panes = (
        windows.assign(attempts.where(F.col("ip") != ""))
        .groupBy(*group_keys, *WINDOW_RANGE_COLUMNS)
        .agg(F.count_if(is_failure()).alias("failures"), F.count("*").alias("attempts"))
    )
    ip_totals = roll_up_spans(
        sum_into_spans(panes, windows, group_keys, ["failures", "attempts"]),
        windows,
        ["ip"],
        failed_users=(F.col("failures") > 0).cast("int"),
        failures=F.col("failures"),
        attempts=F.col("attempts"),
    )
    return ip_totals.where(F.col("failed_users") >= min_users)


def detect_attack_rings(
    attempts: DataFrame, max_gap: timedelta = MAX_FAILURE_GAP
) -> DataFrame:
    """Group users flagged by :func:`detect_failure_pairs` into rings: components connected by those failures' IPs."""
    user_ips = checkpoint_to_shared_dir(
        _find_failure_pairs(attempts, max_gap, "ip")
        .select("user_id", F.explode("run.ip").alias("ip"))
        .where(F.col("ip") != "")
        .distinct()
    )
    # Linking each user to one anchor user per IP connects them all without generating every pairwise edge.
    ip_anchors = user_ips.groupBy("ip").agg(F.min("user_id").alias("anchor"))
    edges = lookup_join(user_ips, ip_anchors, ["ip"]).select(
        F.col("user_id").alias("a"), F.col("anchor").alias("b")
    )
    members = connected_components(edges).toDF("user_id", "ring_id")
    anchor_ip_counts = ip_anchors.groupBy(F.col("anchor").alias("user_id")).agg(
        F.count("*").alias("ips")
    )
    ring_sizes = (
        members.join(anchor_ip_counts, "user_id", "left")
        .groupBy("ring_id")
        .agg(F.count("*").alias("ring_users"), F.sum("ips").alias("ring_ips"))
    )
    return lookup_join(members, ring_sizes, ["ring_id"]).select(
        "user_id", "ring_id", "ring_users", "ring_ips"
    )


def _find_failure_pairs(
    attempts: DataFrame, max_gap: timedelta, *extra_columns: str
) -> DataFrame:
    pairs = find_consecutive_matches(
        attempts, ["user_id"], ARRIVAL_ORDER_COLUMNS, is_failure(), 2, extra_columns
    )
    return pairs.where(
        F.abs(micros_between("first_ts", "last_ts")) <= to_micros(max_gap)
    )


def _find_failure_runs(
    attempts: DataFrame, keys: list[str], length: int, limit: timedelta
) -> DataFrame:
    runs = find_consecutive_matches(
        attempts, keys, EVENT_TIME_ORDER_COLUMNS, is_failure(), length
    )
    return runs.where(micros_between("first_ts", "last_ts") < to_micros(limit))


def _to_warnings(runs: DataFrame, message: Column) -> DataFrame:
    return runs.select(
        "seq",
        "user_id",
        F.col("first_ts").alias("first_fail_ts"),
        F.col("last_ts").alias("last_fail_ts"),
        message.alias("message"),
    )
