"""Cheat and forged purchase detection.

Most operators take the output of `compute_user_facts`. The ``*_FACTS`` constant next to each
operator lists the facts it requires.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from appgauge.execution import broadcast_if_small
from appgauge.functions.clock import SECOND, to_local_date
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import (
    clamp_to_bigint,
    floor_divide,
    zero_if_null,
    percent,
    ratio,
    truncating_divide,
)
from appgauge.functions.text import NONE_LABEL, label_if_null
from appgauge.operators.profiles import MS_PER_MINUTE
from appgauge.operators.shaping import unpivot_row, top_k
from appgauge.operators.shards import filter_by_event_names, filter_events_with_user
from appgauge.operators.user_facts import (
    BAD_CERTIFICATE,
    FACTS,
    USER_KEY,
    is_anomaly,
    compute_user_facts,
    users_where,
)
from appgauge.settings import Settings


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging users and for app-level alerts on recently joined flagged users."""

    drift_secs: int = 3600
    drift_min_events: int = 5
    burst_events: int = 10
    recent_days: int = 7
    warn_users: int = 5
    warn_rate: float = 0.001
    alert_users: int = 20
    alert_rate: float = 0.005


THRESHOLDS = Thresholds()
SIGNALS = ("clock_drift", "pct_burst", "fake_purchase")

CLOCK_FACTS = (
    "timed_events",
    "timed_first_ts",
    "timed_last_ts",
    "least_device_secs",
    "greatest_device_secs",
)


def _with_clock_drift(users: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add clock drift columns comparing elapsed device time with elapsed server time."""
    # Cast to decimal: cheaters control these values, so the difference can overflow a bigint.
    device_secs = col("greatest_device_secs").cast("decimal(20,0)") - col(
        "least_device_secs"
    )
    server_secs = truncating_divide(
        col("timed_last_ts") - col("timed_first_ts") + SECOND // 2, SECOND
    )
    drift = zero_if_null(clamp_to_bigint(device_secs - server_secs))
    is_drifting = (col("timed_events") >= thresholds.drift_min_events) & (
        drift > thresholds.drift_secs
    )
    return users.select(
        "*",
        *alias_columns(
            device_secs=clamp_to_bigint(device_secs), server_secs=server_secs
        ),
        *alias_columns(drift_secs=drift, clock_drift=is_drifting),
    )


def clock_drift_scan(
    users: DataFrame, top_n: int = 60, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return each app's top users by forward clock drift, a sign of idle reward cheating."""
    drifting_users = _with_clock_drift(users, thresholds).filter("clock_drift")
    return top_k(
        drifting_users, ["app"], [desc("drift_secs"), "user_pseudo_id"], top_n
    ).select(
        "app",
        "user_pseudo_id",
        *alias_columns(
            events="timed_events", first_ts="timed_first_ts", last_ts="timed_last_ts"
        ),
        "device_secs",
        "server_secs",
        "drift_secs",
    )


def compute_peak_bursts(
    events: DataFrame, event_name: str = "progress_pct"
) -> DataFrame:
    """Compute each user's peak count of the given event in a one-second tumbling window.

    An edited save file reports many progress percentages at once, which even fast legitimate
    players never do.
    """
    return (
        filter_events_with_user(filter_by_event_names(events, event_name))
        .groupBy(*USER_KEY, floor_divide("event_timestamp", SECOND).alias("second"))
        .agg(count("*").alias("burst"))
        .groupBy(*USER_KEY)
        .agg(F.max("burst").alias("burst"))
    )


FLAG_FACTS = (*CLOCK_FACTS, "first_ts", "forged", "forged_granted", "best_pct")


def with_fraud_flags(
    users: DataFrame,
    bursts: DataFrame,
    timezone: str,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Add each user's first day, the three fraud flags and ``is_flagged`` (true if any is set)."""
    burst = zero_if_null("burst")
    pct_burst = burst >= thresholds.burst_events
    fake_purchase = col("forged") > 0
    return (
        _with_clock_drift(users, thresholds)
        .join(bursts, list(USER_KEY), "left")
        .withColumns(
            {
                "first_day": to_local_date("first_ts", timezone),
                "burst": burst,
                "pct_burst": pct_burst,
                "fake_purchase": fake_purchase,
                "is_flagged": col("clock_drift") | pct_burst | fake_purchase,
            }
        )
    )


def flagged_users(flags: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the users flagged by `with_fraud_flags`, with evidence columns and ``extra_cols``."""
    return flags.filter("is_flagged").select(
        "app",
        "user_pseudo_id",
        "first_day",
        "clock_drift",
        "pct_burst",
        "fake_purchase",
        "drift_secs",
        "burst",
        "forged",
        *alias_columns(granted="forged_granted", max_pct=greatest("best_pct", lit(0))),
        *extra_cols,
    )


def _flag_count_aggs() -> list[Column]:
    return alias_columns(
        flagged=count_if("is_flagged"),
        drift_users=count_if("clock_drift"),
        burst_users=count_if("pct_burst"),
        forging_users=count_if("fake_purchase"),
        granted=F.sum("forged_granted"),
    )


def anomaly_trend(flags: DataFrame) -> DataFrame:
    """Count flagged users by the day they joined, to show whether a cheat is spreading."""
    return (
        flags.groupBy("app", "first_day")
        .agg(*_flag_count_aggs(), count("*").alias("joined"))
        .filter("flagged > 0")
        .withColumn("rate", ratio("flagged", "joined"))
    )


def _joined_recently(settings: Settings, thresholds: Thresholds) -> Column:
    return col("first_day") >= settings.days_ago(thresholds.recent_days)


def signal_totals(
    flags: DataFrame, settings: Settings, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Count all-time and recently joined flagged users per fraud signal."""
    signals = unpivot_row({"signal": lit(name), "is_hit": name} for name in SIGNALS)
    is_recent_hit = col("is_hit") & _joined_recently(settings, thresholds)
    return (
        flags.select("app", "first_day", signals)
        .groupBy("app", "signal")
        .agg(*alias_columns(users=count_if("is_hit"), recent=count_if(is_recent_hit)))
    )


VERDICT_FACTS = ("cert_events", "forgery_events", "purchases")


def certificate_verdict() -> Column:
    """Classify a user who was blocked for an invalid signing certificate.

    Other forgery signals confirm the block. Without them, a valid purchase suggests a false
    positive that locked out a paying customer.
    """
    return (
        when(col("forgery_events") > 0, "known_bad")
        .when(col("purchases") > 0, "false_pos")
        .otherwise("unknown")
    )


def alert_levels(
    flags: DataFrame, settings: Settings, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Compute each app's flagged user counts and ``alert_level``.

    ``flags`` must also include the `VERDICT_FACTS`. A single wrongly blocked payer triggers an
    alert, because it means lost revenue.
    """
    is_recent = _joined_recently(settings, thresholds)
    recent_flagged = count_if(is_recent & col("is_flagged"))
    recent_total = count_if(is_recent)
    is_blocked_payer = (col("cert_events") > 0) & (certificate_verdict() == "false_pos")
    app_totals = flags.groupBy("app").agg(
        *_flag_count_aggs(),
        *alias_columns(
            recent=recent_flagged,
            recent_base=recent_total,
            recent_rate=zero_if_null(ratio(recent_flagged, recent_total)),
            false_positives=count_if(is_blocked_payer),
        ),
    )

    def meets_threshold(min_users: int, min_rate: float) -> Column:
        return (col("recent") >= min_users) | (col("recent_rate") >= min_rate)

    should_alert = (col("false_positives") > 0) | meets_threshold(
        thresholds.alert_users, thresholds.alert_rate
    )
    level = when(should_alert, "alert").when(
        meets_threshold(thresholds.warn_users, thresholds.warn_rate), "warn"
    )
    return app_totals.withColumn("alert_level", level.otherwise("ok"))


TRIAGE_FACTS = (*VERDICT_FACTS, "last_cert", "last_version")


def filter_blocked_user_events(events: DataFrame) -> DataFrame:
    """Return all events for the few users ever blocked for an invalid signing certificate."""
    blocked_users = (
        filter_events_with_user(events)
        .filter(is_anomaly(BAD_CERTIFICATE))
        .select(*USER_KEY)
        .distinct()
    )
    return events.join(broadcast_if_small(blocked_users), list(USER_KEY), "semi")


def certificate_triage(users: DataFrame) -> DataFrame:
    """Return each user blocked for an invalid signing certificate, with a `certificate_verdict`."""
    return users.filter("cert_events > 0").select(
        "app",
        "user_pseudo_id",
        *VERDICT_FACTS,
        *alias_columns(
            verdict=certificate_verdict(), cert="last_cert", version="last_version"
        ),
    )


def verdict_totals(triage: DataFrame) -> DataFrame:
    """Count blocked users and block events per verdict in the output of `certificate_triage`."""
    return triage.groupBy("app", "verdict").agg(
        *alias_columns(users=count("*"), cert_events=F.sum("cert_events"))
    )


CERTIFICATE_FACTS = ("last_cert",)


def certificate_share(
    users: DataFrame, trusted_certs: Collection[str], top_n: int = 12
) -> DataFrame:
    """Count users by their last reported signing certificate. Old builds do not report one."""
    counts = users.groupBy("app", label_if_null("last_cert").alias("cert")).agg(
        count("*").alias("users")
    )
    top_certs = top_k(counts, ["app"], [desc("users"), "cert"], top_n).drop("place")
    return top_certs.withColumn("is_ok", col("cert").isin(NONE_LABEL, *trusted_certs))


SEGMENT_FACTS = ("forged", "best_pct", "in_late_game")


def segment_lift(
    users: DataFrame, progress_thresholds: Sequence[int] = (50, 90, 100)
) -> DataFrame:
    """Compute the forger rate and its lift over the overall rate for advanced player segments.

    Segments overlap, so a user can be counted in more than one.
    """
    segments = {
        "all": lit(True),
        **{f"progress_{pct}": col("best_pct") >= pct for pct in progress_thresholds},
        "late_game": col("in_late_game"),
    }
    memberships = (
        {"segment": lit(name), "member": condition}
        for name, condition in segments.items()
    )
    user_count = count_if("member")
    forger_count = count_if(col("member") & (col("forged") > 0))
    overall_rate = F.max(when(col("segment") == "all", col("rate")))
    return (
        users.select("app", "forged", unpivot_row(memberships))
        .groupBy("app", "segment")
        .agg(
            *alias_columns(
                users=user_count,
                forgers=forger_count,
                rate=ratio(forger_count, user_count),
            )
        )
        .withColumn("lift", ratio("rate", overall_rate.over(Window.partitionBy("app"))))
    )


COMPARISON_FACTS = ("forged", "purchases", "ads", "active_days", "engaged_ms")


def forger_comparison(users: DataFrame) -> DataFrame:
    """Compare forgers with other users on payer rate, ad views, active days and playtime."""
    segment = when(col("forged") > 0, "forger").otherwise("normal")
    payer_count = count_if(col("purchases") > 0)
    return users.groupBy("app", segment.alias("segment")).agg(
        *alias_columns(
            users=count("*"),
            payers=payer_count,
            pay_pct=percent(payer_count, count("*")),
            mean_ads=avg("ads"),
            mean_days=avg("active_days"),
            mean_minutes=avg("engaged_ms") / MS_PER_MINUTE,
        )
    )


VERSION_FACTS = ("first_version", "forged", "purchases")


def forgery_by_version(users: DataFrame, min_users: int = 30) -> DataFrame:
    """Count forgers and payers by their first app version."""
    return (
        users.filter("first_version IS NOT NULL")
        .groupBy("app", col("first_version").alias("version"))
        .agg(
            *alias_columns(
                users=count("*"),
                forgers=count_if(col("forged") > 0),
                forged_events=F.sum("forged"),
                payers=count_if(col("purchases") > 0),
                purchase_events=F.sum("purchases"),
            )
        )
        .filter(col("users") >= min_users)
        .withColumn("forger_pct", percent("forgers", "users"))
    )


OVERLAP_FACTS = ("forged", "purchases", "bad_order_id", "no_price", "ads")


def audience_overlap(users: DataFrame, **pairs: tuple[Column, Column]) -> DataFrame:
    """Compute overlap counts and mean ads per user for each named pair of audiences (A, B)."""

    def build_overlap_struct(name: str, a: Column, b: Column) -> Column:
        subsets = {
            "only_a": a & ~b,
            "only_b": b & ~a,
            "in_both": a & b,
            "in_neither": ~a & ~b,
        }
        ad_segments = {
            "a": a,
            "only_b": subsets["only_b"],
            "neither": subsets["in_neither"],
        }
        return struct(
            lit(name).alias("pair"),
            *(
                count_if(is_member).alias(subset)
                for subset, is_member in subsets.items()
            ),
            *(
                avg(when(cond, col("ads"))).alias(f"mean_ads_{label}")
                for label, cond in ad_segments.items()
            ),
        )

    overlaps = array(
        *(build_overlap_struct(name, *pair) for name, pair in pairs.items())
    )
    return (
        users.groupBy("app").agg(overlaps.alias("pairs")).select("app", inline("pairs"))
    )


def forgery_overlap(users: DataFrame) -> DataFrame:
    """Compute the user overlap between forgers and payers, and between two forgery reasons."""
    return audience_overlap(
        users,
        forger_payer=(col("forged") > 0, col("purchases") > 0),
        orderid_price=(col("bad_order_id"), col("no_price")),
    )


def forgery_bands(
    events: DataFrame, lower_bounds: Sequence[int] = (1, 2, 4, 11, 51)
) -> DataFrame:
    """Bucket users by forged purchase count, with buckets starting at ``lower_bounds``."""
    users = compute_user_facts(
        filter_by_event_names(events, "purchase_anomaly"), "events"
    )
    bounded_bands = (
        when(
            col("events") < upper,
            str(lower) if upper == lower + 1 else f"{lower}-{upper - 1}",
        )
        for lower, upper in pairwise(lower_bounds)
    )
    band = coalesce(*bounded_bands, lit(f"{lower_bounds[-1]}+"))
    return users.groupBy("app", band.alias("band")).agg(
        *alias_columns(users=count("*"), events=F.sum("events"))
    )


def purchase_validity(events: DataFrame) -> DataFrame:
    """Count valid and forged purchases per app and compute the forged share of the total."""
    attempts = filter_by_event_names(events, "purchase", "purchase_anomaly")
    count_aggs = (FACTS[name]().partial.alias(name) for name in ("purchases", "forged"))
    valid_count = F.sum("purchases")
    forged_count = F.sum("forged")
    return (
        attempts.groupBy(*USER_KEY)
        .agg(*count_aggs)
        .groupBy("app")
        .agg(
            *alias_columns(
                purchases=valid_count,
                payers=users_where(col("purchases") > 0),
                forged=forged_count,
                forgers=users_where(col("forged") > 0),
                forged_share=ratio(forged_count, valid_count + forged_count),
            )
        )
    )


def anomaly_reasons(events: DataFrame) -> DataFrame:
    """Count rejected purchases and distinct users by the rejection reason the app reported."""
    return (
        filter_by_event_names(events, "purchase_anomaly")
        .groupBy("app", label_if_null("reason").alias("reason"))
        .agg(*alias_columns(events=count("*"), users=count_distinct("user_pseudo_id")))
    )
