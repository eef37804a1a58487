"""DDL schemas for the raw inputs."""

_KEY_VALUES = """array<struct<key: string, value: struct<
    string_value: string, int_value: bigint, float_value: double, double_value: double>>>"""

# Schema of an exported shard's files. The app, date and intraday flag come from the folder names.
SHARD_FILE = f"""
    user_pseudo_id string, event_name string, event_timestamp bigint, event_date string,
    user_first_touch_timestamp bigint,
    geo struct<country: string>,
    app_info struct<version: string, install_source: string>,
    device struct<mobile_model_name: string, operating_system_version: string>,
    event_params {_KEY_VALUES},
    user_properties {_KEY_VALUES}"""

APP_EVENTS = f"app string, table_date date, is_intraday boolean, {SHARD_FILE}"

FLAT_EVENTS = f"""
    app string, table_date date, is_intraday boolean,
    user_pseudo_id string, event_name string, event_timestamp bigint, event_date string,
    event_day date, first_touch_day date,
    country string, version string, install_source string, device_model string, os_version string,
    event_params {_KEY_VALUES},
    user_properties {_KEY_VALUES}"""

# Sales report columns, all read as strings.
SALES_FIELDS = (
    "order_number",
    "order_charged_timestamp",
    "financial_status",
    "package_id",
    "sku_id",
    "product_title",
    "currency_of_sale",
    "item_price",
    "charged_amount",
    "buyer_country",
)

STORE_ORDERS = (
    ", ".join(f"{field} string" for field in SALES_FIELDS)
    + ", report_file string, fetched_at timestamp"
)

VOIDED_ORDERS = """
    purchase_token string, order_id string, package_id string,
    purchase_time_millis bigint, voided_time_millis bigint,
    voided_reason int, voided_source int, pulled_at timestamp"""

MANUAL_ORDERS = """
    order_id string, package_id string, ordered_at timestamp, order_date date,
    buyer_country string, currency string, price decimal(18,2), earn decimal(18,2),
    kind string, plan_name string"""

AD_NETWORK_REPORT = """
    pull_id bigint, account_id bigint, pulled_at timestamp, report_kind string,
    report_row struct<
        dimension_values: struct<
            report_date: struct<value: string>,
            app: struct<value: string, display_label: string>,
            country: struct<value: string>>,
        metric_values: struct<
            estimated_earnings: struct<micros_value: string>,
            impressions: struct<integer_value: string>>>"""

AD_SPEND = """
    line_id bigint, payload_id bigint, account_id bigint, received_at timestamp, grain string,
    spend_date string, geo_id string, campaign string, package_id string,
    cost_krw double, conversions double, click_count bigint, impressions bigint"""

# The message body is private. It is left out of the schema so that no job can read it.
FEEDBACK_DOCS = """
    doc_name string, app string,
    created_unix struct<integer_value: bigint, double_value: double>"""

LEDGER_ENTRIES = """
    entry_id bigint, entered_at timestamp, entry_date string, series string,
    amount_text string, note string"""

FX_QUOTES = "rate_date date, currency string, per_eur double"

# FX provider response: units per euro, keyed by date and then by currency.
FX_DOCUMENT = "rates map<string, map<string, double>>"

CURRENCY_RULES = "currency string, fallback_rate double, tax_rate double"

COUNTRIES = """
    geo_id string, iso_code string, country_name string, aliases array<string>, tier string"""

APP_REGISTRY = """
    app string, app_name string, biz string, released date, package_id string,
    ad_names array<string>, in_review boolean, has_export boolean,
    subs struct<
        event: string, param: string, plans: array<struct<plan_name: string, plan_days: int>>>,
    paywall_sku string,
    sku_prices array<struct<sku: string, krw: double, usd: double>>,
    funnel_steps array<struct<
        label: string, event: string,
        filters: array<struct<param: string, accept: array<string>>>>>,
    level_spec struct<
        start_event: string, clear_event: string, fail_event: string,
        param: string, max_level: int>,
    widgets array<struct<
        kind: string, event: string, param: string,
        as_number: boolean, dim: string, split: string>>"""

BY_TABLE = {
    "app_events": APP_EVENTS,
    "store_orders": STORE_ORDERS,
    "voided_orders": VOIDED_ORDERS,
    "manual_orders": MANUAL_ORDERS,
    "ad_network_report": AD_NETWORK_REPORT,
    "ad_spend": AD_SPEND,
    "feedback_docs": FEEDBACK_DOCS,
    "ledger_entries": LEDGER_ENTRIES,
    "fx_quotes": FX_QUOTES,
    "currency_rules": CURRENCY_RULES,
    "countries": COUNTRIES,
    "app_registry": APP_REGISTRY,
}
