"""Business rules of the CRM, each in one expression.

Status and type values are compared exactly as written: ``'Completed'`` is not
``'completed'`` and ``'Mailing'`` is a valid action source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Subscription states that cannot be mailed.
UNMAILABLE_STATUSES = ("never", "bounced")
# Payment types that move money to the organisation.
GIFT_PAYMENT_TYPES = ("sale", "credit")
# Expected send counts below this are test sends.
ACTUAL_DEPLOYMENT_THRESHOLD = 44000


def qualifying_action(source: str = "source", status: str = "status") -> Column:
    """An action that shows engagement: not imported, and complete."""
    return (F.col(source).isNotNull() & (F.col(source) != "import")
            & (F.col(status) == "complete"))


def settled_payment(status: str = "status", ptype: str = "type",
                    amount: str = "amount", success: str = "success") -> Column:
    """A completed, successful sale or credit of a positive amount."""
    return ((F.col(status) == "completed") & F.col(ptype).isin(*GIFT_PAYMENT_TYPES)
            & (F.col(amount) > 0) & (F.col(success) == 1))


def settled_payments(donations: DataFrame, payments: DataFrame,
                     donation_filter: Column | None = None) -> DataFrame:
    """Settled payments joined to their completed donation.

    Returns one row per settled payment with ``payment_id``, ``donation_id``,
    ``user_id``, ``action_id``, ``amount`` and ``donation_created_at``.
    ``donation_filter`` restricts the donations side before the join, so its
    predicates reach the donations scan.
    """
    d = donations.where(F.col("status") == "completed")
    if donation_filter is not None:
        d = d.where(donation_filter)
    d = d.select(F.col("id").alias("donation_id"), "user_id", "action_id",
                 F.col("created_at").alias("donation_created_at"))
    p = payments.where(settled_payment()).select(
        F.col("id").alias("payment_id"), F.col("order_id").alias("donation_id"), "amount")
    return p.join(d, "donation_id", "inner")


def settled_donations(donations: DataFrame, payments: DataFrame,
                      donation_filter: Column | None = None) -> DataFrame:
    """Completed donations with at least one settled payment.

    One row per donation: ``donation_id``, ``user_id``, ``action_id``,
    ``donation_created_at``, ``settled_amount`` and ``settled_payments``.
    Payments are summed per order before the join, so each donation meets one
    pre-aggregated row.
    """
    d = donations.where(F.col("status") == "completed")
    if donation_filter is not None:
        d = d.where(donation_filter)
    d = d.select(F.col("id").alias("donation_id"), "user_id", "action_id",
                 F.col("created_at").alias("donation_created_at"))
    per_order = (payments.where(settled_payment())
                 .groupBy(F.col("order_id").alias("donation_id"))
                 .agg(F.sum("amount").alias("settled_amount"),
                      F.count("*").alias("settled_payments")))
    return per_order.join(d, "donation_id", "inner")


def contactable(status: str = "subscription_status") -> Column:
    return F.col(status).isNotNull() & ~F.col(status).isin(*UNMAILABLE_STATUSES)


def plausible_email(email: str = "email") -> Column:
    """Starts with an ASCII letter, does not end in '.con' (any case) and
    holds none of ``& = + < > , -``. No '@' is required."""
    c = F.col(email)
    return (c.isNotNull() & c.rlike("^[A-Za-z]")
            & ~F.lower(c).endswith(".con") & ~c.rlike("[&=+<>,-]"))


def plausible_name(first: str = "first_name", last: str = "last_name") -> Column:
    """Both names present and different ignoring case, and one of them under
    10 UTF-8 bytes while the other is not empty."""
    f, l = F.col(first), F.col(last)
    return (f.isNotNull() & l.isNotNull() & (F.lower(f) != F.lower(l))
            & (((F.octet_length(f) < 10) & (l != ""))
               | ((F.octet_length(l) < 10) & (f != ""))))


def deployment_type(send_count: str = "expected_send_count",
                    threshold: int = ACTUAL_DEPLOYMENT_THRESHOLD) -> Column:
    """'test deployment' below the threshold, otherwise (NULL included)
    'actual deployment'."""
    return (F.when(F.col(send_count) < threshold, F.lit("test deployment"))
            .otherwise(F.lit("actual deployment")))


def email_key(email: str = "email") -> Column:
    """Trimmed, lower-cased address; NULL when missing or empty."""
    key = F.lower(F.trim(F.col(email)))
    return F.when(key != "", key)


def email_domain(email: str = "email") -> Column:
    """Text after the last '@', trimmed and lower-cased; NULL without '@'."""
    c = F.col(email)
    return F.when(c.contains("@"), F.lower(F.trim(F.substring_index(c, "@", -1))))
