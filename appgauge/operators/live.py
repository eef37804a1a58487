"""The unfinished day: its summary, and how far the last hours' sign-ups got."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    when,
)

from appgauge.execution import broadcast_if_small
from appgauge.functions.columns import alias_columns
from appgauge.functions.ladder import DEFAULT_FUNNEL, StageFunnel
from appgauge.functions.numbers import zero_if_null, percent, truncating_divide
from appgauge.functions.text import (
    newest_first,
    null_if_empty,
    label_if_null,
    short_user_hash,
)
from appgauge.operators.profiles import (
    MS_PER_MINUTE,
    PLAY_FACTS,
    minutes_played,
    best_progress_pct,
)
from appgauge.operators.registry import with_country_codes
from appgauge.operators.shaping import unpivot_row, upper_median
from appgauge.operators.shards import is_human, get_live_and_previous_shards
from appgauge.operators.user_facts import (
    USER_KEY,
    is_event,
    is_late_game,
    compute_user_facts,
    users_where,
)
from appgauge.settings import Settings

DEFAULT_TIER = "T3"

SIGNUP_LIST_FACTS = (
    *PLAY_FACTS,
    "first_ts",
    "last_ts",
    "events",
    "sessions",
    "claims",
    "boosted",
)
SIGNUP_FUNNEL_FACTS = ("stage_mask", "stayed")
MARKET_FACTS = ("stage_mask", "engaged_ms")


def live_summary(shard: DataFrame, today: date) -> DataFrame:
    """Each app's figures for its live shard. Robots count only in ``shard_events``."""
    human = is_human()
    time = when(human, col("event_timestamp"))
    flags = {
        "users": human,
        "new_users": human & is_event("first_open"),
        "first_touch_today": human & (col("first_touch_day") == today),
        "late_game_users": human & is_late_game(),
        "late_game_done": human & is_event("city_complete"),
    }
    counted = {
        "shard_events": lit(True),
        "purchases": human & is_event("purchase"),
        "exceptions": human & is_event("app_exception"),
        "late_game_entries": human & is_event("city_enter"),
    }
    users = shard.groupBy(*USER_KEY, "table_date").agg(
        *(F.max(flag).alias(name) for name, flag in flags.items()),
        *(count_if(matches).alias(name) for name, matches in counted.items()),
        *alias_columns(first_ts=F.min(time), last_ts=F.max(time)),
    )
    return users.groupBy("app", col("table_date").alias("shard_date")).agg(
        *alias_columns(
            shard_events=F.sum("shard_events"),
            users=users_where("users"),
            new_users=users_where("new_users"),
            first_touch_today=users_where("first_touch_today"),
            purchases=F.sum("purchases"),
            exceptions=F.sum("exceptions"),
            late_game_users=users_where("late_game_users"),
            late_game_entries=F.sum("late_game_entries"),
            late_game_done=users_where("late_game_done"),
            first_ts=F.min("first_ts"),
            last_ts=F.max("last_ts"),
        )
    )


def filter_recent_events(
    events: DataFrame, settings: Settings, hours: int = 24
) -> DataFrame:
    """The events of the last ``hours``, from each app's live shard and the one before it."""
    since = settings.micros(hours_ago=hours)
    return get_live_and_previous_shards(events).filter(col("event_timestamp") >= since)


def get_recent_signups(
    events: DataFrame, settings: Settings, *facts: str, hours: int = 24
) -> DataFrame:
    """Everyone who installed in the last ``hours``, robots and test builds included.

    Each has their first ``country`` and ``version``, and the named facts over those hours.
    """
    names = ("installed", "first_country", "first_version", *facts)
    return (
        compute_user_facts(
            filter_recent_events(events, settings, hours),
            *names,
            ladder=settings.ladder,
        )
        .filter("installed")
        .select(
            *USER_KEY,
            *alias_columns(
                country="first_country",
                version=label_if_null(null_if_empty("first_version"), "?"),
            ),
            *dict.fromkeys(facts),
        )
    )


def live_builds(
    signups: DataFrame, min_percent: int = 15, min_users: int = 2
) -> DataFrame:
    """Tell released builds from test builds by their share of the sign-ups.

    The threshold scales with the day's volume and the most installed build is always live, so a
    quiet day does not turn every build into a test build.
    """
    app = Window.partitionBy("app")
    is_robot = col("version").isNull()
    counts = (
        signups.groupBy("app", when(is_human(), col("version")).alias("version"))
        .agg(count("*").alias("signups"))
        .withColumn(
            "robots", zero_if_null(F.sum(when(is_robot, col("signups"))).over(app))
        )
        .filter(~is_robot)
    )
    share = truncating_divide(F.sum("signups").over(app) * min_percent, 100)
    threshold = greatest(lit(min_users), share)
    is_live = col("signups") >= least(threshold, F.max("signups").over(app))
    rank = row_number().over(app.orderBy(desc("is_live"), *newest_first()))
    return counts.select(
        "*", *alias_columns(threshold=threshold, is_live=is_live)
    ).select(
        "app",
        "version",
        "signups",
        "threshold",
        "is_live",
        (rank == 1).alias("is_newest"),
        "robots",
    )


def filter_live_build_signups(signups: DataFrame) -> DataFrame:
    """The sign-ups who are people on a released build. Reads ``signups`` twice."""
    builds = live_builds(signups).filter("is_live").select("app", "version")
    return signups.filter(is_human()).join(
        broadcast_if_small(builds), ["app", "version"], "semi"
    )


def signup_list(signups: DataFrame, ladder: StageFunnel = DEFAULT_FUNNEL) -> DataFrame:
    """Each sign-up with how long they stayed and how far they got, from `SIGNUP_LIST_FACTS`."""
    return signups.select(
        "app",
        "user_pseudo_id",
        short_user_hash("user_pseudo_id").alias("tag"),
        "country",
        "version",
        col("first_ts").alias("joined_ts"),
        "last_ts",
        "events",
        "sessions",
        "claims",
        "boosted",
        *alias_columns(minutes=minutes_played(), progress=best_progress_pct()),
        "stage_mask",
        ladder.furthest("stage_mask").alias("far"),
    )


def signup_funnel(
    signups: DataFrame, ladder: StageFunnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Sign-ups per ladder stage, from `SIGNUP_FUNNEL_FACTS`.

    Steps go unlogged, mostly after a restored save. A later spine stage proves the earlier ones,
    so ``reached`` fills them in, while ``recorded`` shows what was really logged.
    """
    totals = (
        signups.withColumn("far", ladder.furthest("stage_mask"))
        .groupBy("app")
        .agg(
            *alias_columns(
                cohort=count("*"),
                stayed=count_if("stayed"),
                logged=ladder.logged_counts("stage_mask"),
                passed=ladder.passed_counts("far"),
            )
        )
    )
    reached = coalesce(get("passed", "stage_no"), "recorded")
    return totals.select(
        "*", posexplode("logged").alias("stage_no", "recorded")
    ).select(
        "app",
        "stage_no",
        ladder.name_of("stage_no").alias("stage"),
        "cohort",
        "recorded",
        *alias_columns(reached=reached, pct=percent(reached, "cohort")),
        "stayed",
    )


def market_funnel(
    signups: DataFrame, countries: DataFrame, ladder: StageFunnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Sign-ups by country and by market tier: milestones passed and median minutes played."""
    scopes = {"country": col("country"), "tier": label_if_null("tier", DEFAULT_TIER)}
    members = with_country_codes(signups, countries).select(
        "app",
        *alias_columns(
            far=ladder.furthest("stage_mask"), engaged_ms=zero_if_null("engaged_ms")
        ),
        unpivot_row(
            {"scope": lit(s), "market": market} for s, market in scopes.items()
        ),
    )
    market = ["app", "scope", "market"]
    milestones = ladder.milestone_numbers().items()
    passed = (count_if(col("far") >= number).alias(name) for name, number in milestones)
    return (
        members.groupBy(*market)
        .agg(count("*").alias("users"), *passed)
        .join(upper_median(members, market, "engaged_ms"), market)
        .withColumn("median_minutes", col("median") / MS_PER_MINUTE)
        .drop("median")
    )
