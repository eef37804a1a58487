"""Small, adversarial random tables that satisfy only the key and nullability constraints.

All data is synthetic, and much of it is deliberately malformed. Values come from short lists and
timestamps from a coarse grid, so ties, duplicates and exact boundary values are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from appgauge.functions.ladder import DEFAULT_FUNNEL
from appgauge.operators.funnels import LATE_GAME_ACTIONS
from appgauge.settings import DEMO_SETTINGS
from tests.builders import (
    ad_report_row,
    event,
    business_noon,
    key_values,
    march_date,
    order_number,
    registered,
    store_order,
    spend_line,
    voided_purchase,
)

NAN, INF = float("nan"), float("inf")
SPECIAL_CHARS_APP = "tile fall+100%é"

CURRENCIES = ["KRW", "KRW", "krw", "USD", "usd", "EUR", "JPY", "THB", "XXX", "", " USD"]
COUNTRIES = [
    "Japan",
    "Japan",
    "South Korea",
    "South Korea",
    "Korea",
    "Atlantis",
    "Türkiye",
    "",
    None,
]
VERSIONS = ["1.0 (v121)", "1.0 (v99)", "dev v7 v300", "", None]
ORDERS = [
    *map(order_number, range(12)),
    order_number(1) + "..3",
    order_number(2) + "\n",
    "x",
    "",
]
PACKAGES = [
    "example.harbor",
    "example.shared",
    "example.hidden",
    " example.harbor ",
    "?",
    "",
    None,
]
NUMBERS = [
    0,
    1,
    2,
    3,
    3,
    4,
    5,
    7,
    -1,
    3.0,
    2.5,
    -2.5,
    0.25,
    1e19,
    NAN,
    INF,
    "3",
    "+4",
    "5\n",
    " 6",
    "",
]
PERCENTS = [-3, 0, 1, 4, 5, 49, 50, 89, 90, 99, 100, 100, 101, 130, "100", 100.0]
PRICES = [
    0,
    0.0,
    1200,
    0.99,
    1.005,
    -2.0,
    NAN,
    "9",
    {"float_value": 4.5},
    {"double_value": INF},
]
REASONS = [
    "bad_apk_cert",
    "bad_apk_cert",
    "bad_orderid",
    "no_price",
    "a:b|c",
    "A:",
    "😀",
    "Ｚ",
    "",
]
BAD_DATES = [
    "2025-02-30",
    "2025-3-05",
    "20250305",
    "2025-03-05\n",
    " 2025-03-05",
    "0000-01-01",
    "",
]

_PURCHASE = {
    "value": PRICES,
    "currency": CURRENCIES,
    "product_id": ["gems", "pass", ""],
    "transaction_id": ORDERS,
}
_CUSTOM_PURCHASE = {
    **_PURCHASE,
    "micros": [0, 0, 0, 1_995_000, 2_500_000.5, "7"],
    "won": [0, 0, 0, 1400, 99.5],
    "sku": ["gems", "free", "unlisted", ""],
    "order_id": ORDERS,
    "order": ORDERS,
    "result": ["ok", "ok", "OK"],
    "web": ["yes", "no", "no", 0],
    "debug_event": ["1", "1", "1", "1", 1],
}
PARAMETERS = {
    "first_open": {},
    "session_start": {},
    "app_exception": {},
    "app_remove": {},
    "city_enter": {"days_since_enter": [0, 3]},
    "city_complete": {},
    "onb_step": {
        "step": [
            *DEFAULT_FUNNEL.names,
            *["new_game"] * 12,
            "first_settle",
            "New_Game",
            3,
            3.0,
        ]
    },
    "city_onb_step": {"step": [*LATE_GAME_ACTIONS, "city_enter"]},
    "class_up": {"level": NUMBERS},
    "prog_rebirth": {"rebirth": NUMBERS, "world": NUMBERS},
    "mon_offline_claim": {"method": ["ad", "gem", "base"]},
    "progress_pct": {"pct": PERCENTS},
    "codex_open": {"pct": PERCENTS},
    "progress_deci": {"deci": PERCENTS},
    "city_progress_deci": {"deci": PERCENTS, "days_since_enter": NUMBERS},
    "city_progress_pct": {"pct": PERCENTS, "days_since_enter": NUMBERS},
    "level_start": {"level": NUMBERS, "stage": NUMBERS},
    "level_clear": {"level": NUMBERS},
    "level_fail": {"level": NUMBERS},
    "ad_impression": {
        "placement": ["gem_ad", "gem_ad", "Gem_Ad", "(all)", ""],
        "result": ["earned", "earned", "dismissed", "no_ad", "failed", "Earned"],
    },
    "spend_virtual_currency": {"reason": REASONS, "value": NUMBERS, "balance": NUMBERS},
    "purchase": _PURCHASE,
    "iap_purchase": _CUSTOM_PURCHASE,
    "paywall_buy": _CUSTOM_PURCHASE,
    "purchase_done": {"plan": ["week", "year", "open", "unknown"]},
    "purchase_failed": {"reason": REASONS, "product_id": ["gems", ""]},
    "purchase_anomaly": {
        "reason": REASONS,
        "granted": ["true", "TRUE", "false", 1, 0, 1.0],
    },
}
EVENT_NAMES = [
    *PARAMETERS,
    *["onb_step"] * 8,
    *["level_start", "ad_impression", "progress_pct"] * 2,
]


def generate_adversarial_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = Random(seed)
    events = _events(rng)
    return {
        "app_events": events,
        "voided_orders": _voided_purchases(rng, events),
        "store_orders": _store_orders(rng),
        "manual_orders": _manual_orders(rng),
        "ad_network_report": _ad_report(rng),
        "ad_spend": _spend(rng),
        "feedback_docs": _feedback(rng),
        "ledger_entries": _ledger_entries(rng),
        "fx_quotes": _quotes(rng),
        "currency_rules": CURRENCY_RULES,
        "countries": COUNTRY_LIST,
        "app_registry": REGISTRY,
    }


def _random_day(rng: Random) -> date:
    """Return a random date, biased toward the boundaries of the reporting windows."""
    boundary_offsets = [
        0,
        0,
        1,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        13,
        14,
        15,
        19,
        20,
        21,
        28,
        30,
        31,
        45,
        46,
        47,
        49,
        60,
    ]
    return DEMO_SETTINGS.days_ago(
        rng.choice([*boundary_offsets, rng.randrange(-1, 85)])
    )


def _random_timestamp(rng: Random, day: date) -> datetime:
    hours = rng.choice([-12, -12, 0, 6, 6])
    return business_noon(
        day, hours=hours, microseconds=rng.choice([0, 0, 0, -1, 1, 500_000])
    )


def _random_parameters(rng: Random, event_name: str) -> list[dict | None] | None:
    common_params = {
        "ga_session_id": [1, 2, 3, "4"],
        "engagement_time_msec": [0, 1, 65_535, 65_536, 200_000, -5, 7.0],
        "secs_since_install": [0, 3600, 3601, 21_600, 21_601, 86_400, 90_001, 400_000],
    }
    entries = [None, {"key": None}] if rng.random() < 0.1 else []
    for key, choices in (common_params | PARAMETERS[event_name]).items():
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
            omit_value = rng.random() < 0.03
            entries += (
                [{"key": key}]
                if omit_value
                else key_values(**{key: rng.choice(choices)})
            )
    rng.shuffle(entries)
    return entries if rng.random() > 0.02 else None


def _user_events(rng: Random, app: str, user_id: str | None) -> list[dict]:
    install_date = _random_day(rng)
    home_country = rng.choice(COUNTRIES)
    app_version = rng.choice([*VERSIONS, *VERSIONS[:2] * 3])
    rows = []
    for index in range(rng.choice([1, 3, 8, 15, 40])):
        event_name = (
            "first_open"
            if index == 0 and rng.random() < 0.9
            else rng.choice(EVENT_NAMES)
        )
        day_offset = (
            0 if index == 0 else rng.choice([-1, 0, 0, 0, 0, 1, 1, 2, 3, 7, 14, 30])
        )
        row = event(
            event_name,
            user_id,
            _random_timestamp(
                rng, min(install_date + timedelta(day_offset), DEMO_SETTINGS.today)
            ),
            app=app,
            country=(
                rng.choice([home_country] * 20 + COUNTRIES) if app != "robots" else ""
            ),
            version=rng.choice([app_version] * 20 + VERSIONS),
            model=rng.choice(["TD-100", "td-100", "P", "P", None]),
            touch=rng.choice(
                [install_date] * 8 + [None, date(1969, 12, 31), _random_day(rng)]
            ),
            cert=rng.choice(
                [None, None, "0a1b2c3d4e5f6a7b", f"cert{rng.randrange(15)}"]
            ),
        )
        row["event_params"] = _random_parameters(rng, event_name)
        row["table_date"] = min(
            row["table_date"] + timedelta(rng.choice([0] * 8 + [-2, -1, 1, 3])),
            DEMO_SETTINGS.days_ago(1 if app == SPECIAL_CHARS_APP else 0),
        )
        for struct_column in ("geo", "app_info", "device"):
            if rng.random() < 0.02:
                row[struct_column] = None
        rows += [row] * rng.choice([1] * 20 + [2, 2, 9, 10])
    return rows


def _events(rng: Random) -> list[dict]:
    users_per_app = {
        "harbor": 330,
        SPECIAL_CHARS_APP: 70,
        "shared": 25,
        "hidden": 6,
        "silent": 6,
        "unregistered": 6,
    }
    users_per_app |= {
        "robots": 4,
        "anonymous": 4,
        "only_intraday": 12,
        "only_final": 12,
    }
    rows = []
    for app, num_users in users_per_app.items():
        for index in range(num_users):
            is_anonymous = app == "anonymous" or index % 40 == 1
            for row in _user_events(
                rng, app, None if is_anonymous else f"u{index}" * bool(index)
            ):
                rows += [
                    {**row, "is_intraday": is_intraday}
                    for is_intraday in _shard_kinds(rng, row)
                ]
    rng.shuffle(rows)
    return rows


def _shard_kinds(rng: Random, row: dict) -> list[bool]:
    if row["app"] in ("only_intraday", "only_final"):
        return [row["app"] == "only_intraday"]
    age_days = (DEMO_SETTINGS.today - row["table_date"]).days
    if age_days in (2, 7) or (age_days < 2 and row["app"] == "shared"):
        return rng.choice([[False], [False, True], [False, True], [True]])
    return [age_days in (0, 1, 15)]


def _voided_purchases(rng: Random, events: list[dict]) -> list[dict]:
    purchase_event_names = ("purchase", "iap_purchase", "paywall_buy")
    purchases = [row for row in events if row["event_name"] in purchase_event_names]
    minute_ms, day_ms = 60_000, 86_400_000
    offsets_ms = [
        0,
        0,
        1,
        -1,
        3 * minute_ms,
        10 * minute_ms - 1,
        10 * minute_ms,
        -10 * minute_ms,
        day_ms - 1,
        day_ms,
    ]
    rows = []
    for index, purchase in enumerate(rng.choices(purchases, k=150)):
        row = voided_purchase(
            rng.choice([*ORDERS, *[None] * 15]),
            DEMO_SETTINGS.now,
            purchase_token=f"{index % 90:024d}{index}",
            package_id=rng.choice([f"example.{purchase['app']}"] * 9 + ["?"]),
            purchase_time_millis=purchase["event_timestamp"] // 1000
            + rng.choice(offsets_ms),
            voided_reason=rng.choice([None, -1, 0, 5, 8, 9]),
            voided_source=rng.choice([None, 0, 2, 3]),
            pulled_at=business_noon(_random_day(rng)),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _store_orders(rng: Random) -> list[dict]:
    prices = [
        "1,234.50",
        "-7",
        "+3",
        "1.005",
        "2.675",
        "0.015",
        " 9 ",
        "5.",
        "",
        None,
        "n/a",
        "1e3",
    ]
    statuses = ["Charged"] * 6 + [
        " CHARGED ",
        "Refund",
        "partial REFUND",
        "Chargeback",
        "No",
        None,
    ]
    report_snapshots = [
        ("salesreport_202501.csv", date(2025, 1, 31), march_date(1)),
        ("v2_salesreport_202501.zip", date(2025, 1, 31), march_date(2)),
        ("salesreport_202503.zip", march_date(12), march_date(12)),
        ("salesreport_202503.csv", march_date(rng.choice([5, 7, 13])), march_date(14)),
    ]
    rows = [
        store_order(
            march_date(1), status="Cancelled", report_file="salesreport_202412.csv"
        )
    ]
    for file_name, last_day, fetch_date in report_snapshots:
        for _ in range(60):
            row = store_order(
                last_day - timedelta(rng.choice([0, 0, 1, 2, 33])),
                status=rng.choice(statuses),
                order_number=rng.choice([*ORDERS, f" {order_number(3)} "]),
                package_id=rng.choice(PACKAGES),
                currency_of_sale=rng.choice([*CURRENCIES, "CHF", None]),
                product_title=rng.choice(
                    ['Gems, "big"', "two\nlines", "back\\slash", None]
                ),
                item_price=rng.choice(prices),
                charged_amount=rng.choice(prices),
                report_file=file_name,
                fetched_at=business_noon(fetch_date, microseconds=7),
            )
            timestamp = str(int(row["order_charged_timestamp"]) + 30)
            timestamps = [timestamp] * 12 + [
                f" {timestamp} ",
                f"{timestamp}0",
                f"+{timestamp}",
                "",
                None,
            ]
            rows += [
                {**row, "order_charged_timestamp": rng.choice(timestamps)}
            ] * rng.randint(1, 2)
    return rows


def _manual_orders(rng: Random) -> list[dict]:
    rows = []
    for _ in range(90):
        day = rng.choice(
            [
                march_date(5),
                march_date(7),
                march_date(13),
                _random_day(rng),
                _random_day(rng),
            ]
        )
        row = {
            "order_id": rng.choice([*ORDERS[:3], "typed", "typed", None]),
            "package_id": rng.choice(PACKAGES),
            "ordered_at": rng.choice(
                [business_noon(day), business_noon(day, seconds=1), None]
            ),
            "order_date": rng.choice(
                [day] * 8 + [None, date(2024, 1, 1), date(2026, 1, 1)]
            ),
            "currency": rng.choice([*CURRENCIES, None]),
            "earn": rng.choice(
                [Decimal("12.34"), Decimal("-1.00"), Decimal("900.00"), None]
            ),
            "kind": rng.choice(["subscription", "paid_app", None]),
            "plan_name": rng.choice(["week", "year", "open", "unknown", None]),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _ad_report(rng: Random) -> list[dict]:
    earnings = [
        4_999,
        5_000,
        5_001,
        15_000,
        25_000,
        1_234_567,
        -90_000,
        "+70000",
        "1.5",
        "9" * 19,
        None,
    ]
    labels = [
        "Harbor Baron",
        "HARBOR 2",
        "Twice claimed",
        "Hidden",
        " Harbor Baron",
        "",
        None,
    ]
    rows = []
    for _ in range(500):
        day = rng.choice(
            [_random_day(rng)] * 12 + ["20250230", "2025-03-05", "2025031", None]
        )
        row = ad_report_row(
            rng.randrange(4),
            day,
            rng.choice(labels),
            rng.choice(earnings),
            account_id=rng.randrange(3),
            country=rng.choice(["JP", "KR", "jp", "", None]),
            impressions=rng.choice(["10", "0", "-3", "x", None]),
            app_id=rng.choice(["app~1", "", None]),
            kind=rng.choice(["daily", "daily", "country", "other"]),
        )
        row["pulled_at"] = DEMO_SETTINGS.now - timedelta(
            hours=3, microseconds=row["account_id"]
        )
        rows += (
            [{**row, "report_row": None}]
            if rng.random() < 0.05
            else [row] * rng.randint(1, 2)
        )
    return rows


def _spend(rng: Random) -> list[dict]:
    return [
        spend_line(
            line_id,
            rng.choice([_random_day(rng)] * 30 + BAD_DATES),
            rng.choice(
                [
                    0.0,
                    0.5,
                    1.5,
                    2.5,
                    -0.5,
                    -0.6,
                    -40.0,
                    700.0,
                    700.4,
                    9e3,
                    NAN,
                    INF,
                    None,
                ]
            ),
            payload_id=rng.randrange(3),
            account_id=rng.randrange(2),
            received_at=business_noon(_random_day(rng)),
            grain=rng.choice(["account", "campaign", "country", "Account"]),
            geo_id=rng.choice(["1", "2", "3", "10", "99", " 1", None]),
            campaign=rng.choice(["b", "B", "😀", "Ｚ", " ", "", None]),
            package_id=rng.choice(PACKAGES),
            conversions=rng.choice([0.25, 3.0, NAN, None]),
            click_count=rng.choice([0, 4, None]),
            impressions=rng.choice([0, 50, None]),
        )
        for line_id in rng.sample(range(400_000), 700)
    ]


def _feedback(rng: Random) -> list[dict]:
    def random_created_unix() -> dict | None:
        epoch_seconds = int(_random_timestamp(rng, _random_day(rng)).timestamp())
        valid = [
            {"integer_value": epoch_seconds, "double_value": 5.0},
            {"double_value": epoch_seconds + 0.9},
        ]
        invalid = [{"integer_value": 0, "double_value": 5.0}, {}, None]
        invalid += [{"double_value": value} for value in (0.5, -9.0, NAN, INF)]
        return rng.choice(valid * 10 + invalid)

    apps = ["harbor", SPECIAL_CHARS_APP, "unregistered"]
    return [
        {
            "doc_name": f"doc{n}",
            "app": rng.choice(apps),
            "created_unix": random_created_unix(),
        }
        for n in range(150)
    ]


def _ledger_entries(rng: Random) -> list[dict]:
    valid_amounts = [
        "12,400원",
        " 5 ",
        "0",
        "-3.125",
        "USD:8.105  jpy:450",
        "usd:1 USD:2,000",
        "XXX:+4",
    ]
    malformed_amounts = [
        "4 5",
        "USD:1 2",
        "US:1",
        "USD:",
        "USD:1:2",
        "USD:KRW:2",
        "원",
        "1\t",
        "٣",
        "",
        None,
    ]
    return [
        {
            "entry_id": entry_id,
            "entered_at": business_noon(_random_day(rng)),
            "entry_date": rng.choice([str(_random_day(rng))] * 30 + BAD_DATES + [None]),
            "series": rng.choice(
                ["ad_revenue", "purchases", "spend"] * 4 + ["Spend", None]
            ),
            "amount_text": rng.choice(valid_amounts * 2 + malformed_amounts),
        }
        for entry_id in rng.sample(range(1000), 80)
    ]


def _quotes(rng: Random) -> list[dict]:
    base_rates = {"KRW": 1500.0, "USD": 1.1, "JPY": 160.0, "EUR": 2.0, "GBP": 0.8}
    rows = []
    for days_ago in rng.sample(range(2, 70), 40):
        for currency in rng.sample(sorted(base_rates), 4):
            per_eur = rng.choice(
                [base_rates[currency] + days_ago / 100] * 12 + [0.0, -1.0, NAN, INF]
            )
            row = {
                "rate_date": DEMO_SETTINGS.days_ago(days_ago),
                "currency": currency,
                "per_eur": per_eur,
            }
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


CURRENCY_RULES = [
    {"currency": "KRW", "fallback_rate": 5.0, "tax_rate": 0.1},
    {"currency": "USD", "fallback_rate": 1380.0, "tax_rate": None},
    {"currency": "JPY", "fallback_rate": None, "tax_rate": 0.09},
    {"currency": "THB", "fallback_rate": 40.0, "tax_rate": NAN},
    {"currency": "EUR", "fallback_rate": INF, "tax_rate": 0.2},
]

COUNTRY_LIST = [
    {
        "geo_id": "1",
        "iso_code": "JP",
        "country_name": "Japan",
        "aliases": None,
        "tier": "T1",
    },
    {
        "geo_id": "2",
        "iso_code": "KR",
        "country_name": "Korea",
        "aliases": ["South Korea", None],
    },
    {
        "geo_id": "3",
        "iso_code": "KP",
        "country_name": "North",
        "aliases": ["Korea"],
        "tier": "T2",
    },
    {
        "geo_id": "10",
        "iso_code": "JP",
        "country_name": "Japan",
        "aliases": ["Korea"],
        "tier": "T2",
    },
]

_SPECS = {
    "funnel_steps": [
        {"label": "Any start", "event": "level_start", "filters": None},
        {
            "label": None,
            "event": "level_start",
            "filters": [None, {"param": "level", "accept": ["3"]}],
        },
        None,
        {"label": "Never", "event": "no_such_event", "filters": []},
        {
            "label": "Odd",
            "event": "class_up",
            "filters": [{"param": "level", "accept": ["2.5", None]}],
        },
        {
            "label": "No values",
            "event": "class_up",
            "filters": [{"param": "level", "accept": None}],
        },
        {"label": "No event", "event": None},
        {"label": "Seventh", "event": "onb_step"},
    ],
    "widgets": [
        None,
        {"kind": "breakdown", "event": "class_up", "param": "level"},
        {"kind": "breakdown", "event": "class_up", "param": "level", "as_number": True},
        {"kind": "breakdown", "event": "app_remove", "param": None},
        {"kind": "maxval", "event": "level_start", "param": "stage"},
        {
            "kind": "crosstab",
            "event": "purchase_failed",
            "param": "reason",
            "dim": "cert",
            "split": "|",
        },
        {
            "kind": "crosstab",
            "event": "purchase_failed",
            "param": "reason",
            "dim": "x",
            "split": "",
        },
        {"kind": "crosstab", "event": "app_exception", "dim": "country", "split": ":"},
        {"kind": "unknown", "event": "session_start"},
    ],
    "sku_prices": [
        None,
        {"sku": "gems", "krw": 1400.0, "usd": 0.995},
        {"sku": "gems", "krw": 1.0, "usd": 1.0},
        {"sku": "free", "krw": 0.0, "usd": None},
    ],
    "subs": {
        "event": "purchase_done",
        "param": "plan",
        "plans": [
            None,
            {"plan_name": "week", "plan_days": 7},
            {"plan_name": "week", "plan_days": 99},
            {"plan_name": "year", "plan_days": 366},
            {"plan_name": "open", "plan_days": None},
        ],
    },
}
_LEVELS = {"start_event": "level_start", "clear_event": "level_clear", "param": "level"}

REGISTRY = [
    registered(
        "harbor",
        biz="paid",
        ad_names=["Harbor Baron", "Harbor Baron", None],
        level_spec={**_LEVELS, "fail_event": "level_fail"},
        **_SPECS,
    ),
    registered(
        SPECIAL_CHARS_APP,
        ad_names=["Twice claimed"],
        paywall_sku="gems",
        level_spec={**_LEVELS, "fail_event": "level_start", "max_level": 4},
        **_SPECS,
    ),
    registered(
        "shared", biz="paid", ad_names=["Twice claimed"], in_review=False, subs={}
    ),
    registered(
        "zshared",
        biz="paid",
        package_id="example.shared",
        funnel_steps=[],
        level_spec={},
    ),
    registered("hidden", biz="paid", ad_names=["Hidden"], in_review=True, **_SPECS),
    registered("silent", has_export=False, package_id=None),
    registered("no_events", **_SPECS),
    *map(registered, ["robots", "anonymous", "only_intraday", "only_final"]),
]
