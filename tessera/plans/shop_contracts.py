"""Row contracts of the five shop sources.

Each contract binds typed fields to the rules an analyst signed off on. The
clock (``as_of``) is a parameter because two rules bound timestamps relative to
the load time.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tessera.operators.validation import (
    Check,
    Contract,
    Field,
    allowed,
    below,
    matches,
    min_length,
    outside,
    pattern,
)

# Allow-lists, case-sensitive.
EVENT_TYPES = ("view", "login", "purchase", "click", "add_to_cart", "logout", "search")
ORDER_STATUSES = ("pending", "processing", "completed", "cancelled", "refunded", "shipped")
ORDER_CURRENCIES = ("USD", "EUR", "RUB", "GBP", "CNY")
PAYMENT_METHODS = ("card", "paypal", "bank_transfer", "crypto", "apple_pay", "google_pay")
PAYMENT_CURRENCIES = ("USD", "EUR", "RUB", "GBP", "CNY", "KZT")
PRODUCT_CATEGORIES = ("Electronics", "Clothing", "Home", "Books", "Sports", "Toys", "Food", "Beauty", "Other")
PRODUCT_CURRENCIES = ("USD", "EUR", "RUB", "GBP", "CNY")

EMAIL_RULE = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"
RU_PHONE_RULE = r"^\+7\d{10}\z"
ALL_CAPITALS_RULE = r"(?U)^[A-ZА-ЯЁ\s]{4,}\z"

_FMT = "%Y-%m-%d %H:%M:%S"


def clock(as_of: str | None = None) -> str:
    """The given load time, or the current time in UTC."""
    return as_of or datetime.now(timezone.utc).strftime(_FMT)


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def not_before(floor: str) -> Check:
    return Check("too_old", lambda c: c < _ts(floor))


def not_after(as_of: str | None, days: int) -> Check:
    bound = (datetime.strptime(clock(as_of), _FMT) + timedelta(days=days)).strftime(_FMT)
    return Check("future", lambda c: c > _ts(bound))


def customers_contract() -> Contract:
    """Standardised customers: the id is typed from the raw text, the rest is standard form."""
    return Contract("customers", (
        Field("customer_id", "bigint", required=True, unique=True, source="record_id"),
        Field("full_name", required=True, checks=(min_length(3),), missing="null"),
        Field("email", checks=(pattern(EMAIL_RULE),), missing="null"),
        Field("phone", checks=(pattern(RU_PHONE_RULE),), missing="null"),
        Field("city", checks=(min_length(2),), missing="null"),
        Field("created_at", "timestamp_ntz", missing="null", typed_input=True),
    ), missing_tokens=True, key="customer_id")


def products_contract() -> Contract:
    return Contract("products", (
        Field("product_id", "bigint", required=True, unique=True, checks=(below(1),)),
        Field("product_name", required=True,
              checks=(min_length(2, strip=True), matches(ALL_CAPITALS_RULE, "capitals"))),
        Field("category", required=True, checks=(allowed(*PRODUCT_CATEGORIES),)),
        Field("price", "double", required=True, checks=(outside(low_exclusive=0, high_inclusive=10_000_000),)),
        Field("currency", required=True, checks=(allowed(*PRODUCT_CURRENCIES),)),
        Field("is_active", "boolean", required=True),
    ), missing_tokens=True, key="product_id")


def orders_contract(as_of: str | None = None) -> Contract:
    return Contract("orders", (
        Field("order_id", "bigint", required=True, unique=True, checks=(below(1),)),
        Field("customer_id", "bigint", required=True, checks=(below(1),)),
        Field("product_id", "bigint", required=True, checks=(below(1),)),
        Field("quantity", "bigint", required=True, checks=(outside(low_exclusive=0),)),
        Field("unit_price", "double", required=True, checks=(outside(low_inclusive=0, high_inclusive=1_000_000),)),
        Field("currency", required=True, checks=(allowed(*ORDER_CURRENCIES),)),
        Field("order_timestamp", "timestamp_ntz", required=True,
              checks=(not_before("2020-01-01 00:00:00"), not_after(as_of, 1))),
        Field("status", required=True, checks=(allowed(*ORDER_STATUSES),)),
    ), missing_tokens=False, key="order_id")


def payments_contract(as_of: str | None = None) -> Contract:
    return Contract("payments", (
        Field("payment_id", "bigint", required=True, unique=True, checks=(below(1),)),
        Field("order_id", "bigint", required=True, checks=(below(1),)),
        Field("payment_method", required=True, checks=(allowed(*PAYMENT_METHODS),)),
        Field("amount", "double", required=True, checks=(outside(low_exclusive=0, high_inclusive=50_000_000),)),
        Field("currency", required=True, checks=(allowed(*PAYMENT_CURRENCIES),)),
        Field("payment_timestamp", "timestamp_ntz", required=True,
              checks=(not_before("2010-01-01 00:00:00"), not_after(as_of, 365))),
    ), missing_tokens=True, key="payment_id")


def events_contract(as_of: str | None = None) -> Contract:
    return Contract("events", (
        Field("event_id", "bigint", required=True, unique=True, checks=(below(1),)),
        Field("customer_id", "bigint", required=True, checks=(below(1),)),
        Field("event_type", required=True, checks=(allowed(*EVENT_TYPES),)),
        Field("event_timestamp", "timestamp_ntz", required=True, checks=(not_after(as_of, 1),)),
        Field("product_id", "bigint", checks=(below(1),)),
    ), missing_tokens=False, key="event_id")


def contract_for(source: str, as_of: str | None = None) -> Contract:
    return {
        "customers": customers_contract,
        "products": products_contract,
        "orders": lambda: orders_contract(as_of),
        "payments": lambda: payments_contract(as_of),
        "events": lambda: events_contract(as_of),
    }[source]()
