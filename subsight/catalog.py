"""Business constants of the subscription domain, kept in one overridable object.

Every operator takes a ``Catalog`` (default ``DEFAULT_CATALOG``) instead of
hard-coding names, so another deployment can swap labels, plan lists and prices
without touching query code.  ``dataclasses.replace(DEFAULT_CATALOG, ...)`` gives a
variant.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Catalog:
    # Lifecycle event kinds in the card processor's event log, matched exactly.
    created_events: tuple[str, ...] = ("new_subscription", "subscription_already_created")
    cancelled_events: tuple[str, ...] = ("subscription_cancelled",)
    incomplete_events: tuple[str, ...] = ("subscription_incomplete_expired",)

    # Status groups of consumer subscription documents.
    active_statuses: tuple[str, ...] = ("active", "authorized")
    trouble_statuses: tuple[str, ...] = ("paused", "incomplete", "past_due", "unpaid")
    consumer_cancelled_status: str = "cancelled"
    business_cancelled_status: str = "canceled"
    business_incomplete_status: str = "incomplete_expired"
    wallet_cancelled_status: str = "cancelled"

    # Wallet plans counted as subscriptions (the ``reason`` of a wallet document).
    wallet_plans: tuple[str, ...] = (
        "Plus Mensual",
        "Plus Anual",
        "Basico Mensual",
        "Basico Anual",
        "Ilimitado Mensual",
        "Ilimitado Anual",
    )

    # Business plan labels shown to users and the plan nickname each one selects.
    business_plans: tuple[tuple[str, str], ...] = (
        ("Plan Basic", "Basic"),
        ("Plan Plus", "Plus"),
        ("Plan Business", "Business"),
        ("Basic-monthly", "basic-month"),
        ("Plus-monthly", "plus-month"),
        ("Unlimited-monthly", "unlimited-month"),
        ("Basic-yearly", "basic-year"),
        ("Plus-yearly", "plus-year"),
        ("Unlimited-yearly", "unlimited-year"),
    )
    all_plans_label: str = "Total"

    # Plan label implied by an exact card charge amount: business plans, then
    # consumer plans.  Any other amount is a top-up.
    plan_prices: tuple[tuple[str, Decimal], ...] = (
        ("Plan Basic", Decimal("1.50")),
        ("Plan Plus", Decimal("30")),
        ("Plan Business", Decimal("100")),
        ("Basic-monthly", Decimal("2.99")),
        ("Plus-monthly", Decimal("15")),
        ("Unlimited-monthly", Decimal("19.99")),
        ("Basic-yearly", Decimal("26.99")),
        ("Plus-yearly", Decimal("135")),
        ("Unlimited-yearly", Decimal("179.99")),
        ("Plus RoW", Decimal("3.38")),
        ("Telegram", Decimal("2.42")),
        ("Plus US / ESP", Decimal("5.32")),
        ("Plus RoW Anual", Decimal("27.55")),
        ("Plus US / ESP Anual", Decimal("42.56")),
    )
    topup_label: str = "Recarga"
    # Words in a plan label that mark a payment for a whole year.
    yearly_plan_marks: tuple[str, ...] = ("yearly", "Anual")

    # Card statement descriptor of the business product.
    business_descriptor: str = "BIZAPP"

    # Wallet payment categories: a description prefix for plan payments, and the
    # one-off products by exact description.
    wallet_subscription_prefix: str = "Consumer "
    wallet_subscription_category: str = "Suscripciones"
    wallet_one_off_products: tuple[tuple[str, str], ...] = (
        ("single_payment_discount", "Plan de 3 meses"),
        ("single_payment_C", "Recargas de tokens"),
        ("single_payment_T", "Recargas de minutos"),
    )
    wallet_recurring_operation: str = "recurring_payment"
    wallet_one_off_operation: str = "regular_payment"

    # Country labels for subscribers and checkout sessions.
    messenger_source: str = "t"
    messenger_country: str = "Telegram"
    invalid_country: str = "Invalid_number"
    business_country: str = "Business"
    default_provider: str = "mp"
    card_provider: str = "stripe"

    # Official local-currency rate in the rate table.
    local_rate_currency: str = "USD/ARS"

    # Revenue-recovery funnel: stage label and the subscription status it counts.
    recovery_stages: tuple[tuple[str, str], ...] = (
        ("Unpaid", "unpaid"),
        ("Past Due", "past_due"),
        ("Active", "active"),
        ("Canceled", "canceled"),
        ("Incomplete", "incomplete"),
    )
    recovery_entry_stage: str = "Entered Recovery"

    # Onboarding survey questions (column names) and the remainder label.
    onboarding_questions: tuple[str, ...] = ("role", "useCase", "firstProject", "howDidYouHear")
    remainder_label: str = "Otros"
    others_label: str = "Others"

    # Checkout funnel stage names, in funnel order.
    funnel_stages: tuple[str, ...] = ("Expired Sessions", "Emailed", "Subscribed")

    extra: dict = field(default_factory=dict)

    def business_nickname(self, label: str | None) -> str | None:
        """Nickname selected by a business plan label; None keeps every plan."""
        return dict(self.business_plans).get(label) if label is not None else None


DEFAULT_CATALOG = Catalog()
