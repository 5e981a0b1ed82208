"""Row-level business rules for transactions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, when

SENDER = "account_number_from"
RECEIVER = "account_number_to"

QUEUED = "queued"
PROCESSING = "processing"
DONE = "done"
BLOCKED = "blocked"
CANCELLED = "cancelled"
OUTCOMES = (DONE, BLOCKED, CANCELLED)

# The first alternative is only a fast path for the common format.
_POSITIVE_NUMBER_PATTERN = (
    r"\A(?:[1-9]\d*| *\+?0*(?:[1-9]\d*(?:\.\d*)?|\.0*[1-9]\d*) *)\z"
)


def is_customer_account(account_col: str) -> Column:
    """Check whether an account string is a positive decimal number; null for a null account.

    Zero and negative numbers are technical accounts. Uses a regex rather than a cast because
    account numbers exceed 64 bits and a cast to double would accept ``NaN``.
    """
    return col(account_col).rlike(_POSITIVE_NUMBER_PATTERN)


def normalize_account_number(account_col: str) -> Column:
    """Normalize a customer account string: ``007``, ``+7`` and ``7.0`` all become ``7``."""
    digits = regexp_replace(account_col, r"\A *\+?0*| ", "")
    return when(digits.contains("."), regexp_replace(digits, r"\.?0*\z", "")).otherwise(
        digits
    )


def is_between_customers() -> Column:
    """Check whether both the sender and the receiver are customer accounts."""
    return is_customer_account(SENDER) & is_customer_account(RECEIVER)


def is_done() -> Column:
    """Check whether the status is exactly ``done`` (case- and whitespace-sensitive)."""
    return col("status") == DONE


def is_valid() -> Column:
    """Check whether a transaction counts towards turnover: completed and between customers."""
    return is_done() & is_between_customers()


def status_rank() -> Column:
    """Rank statuses to break timestamp ties: queued, processing, null, then all others."""
    status = col("status")
    return (
        when(status == QUEUED, 0)
        .when(status == PROCESSING, 1)
        .when(status.isNull(), 2)
        .otherwise(3)
    )
