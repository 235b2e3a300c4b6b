"""Invoice and claim expressions shared by the financial reports and the warehouse."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from carelake.functions.numeric import zero_if_null, total
from carelake.functions.temporal import days_since

# Invoice payment statuses excluded from aging, and claim statuses grouped by outcome.
SETTLED_INVOICE_STATUSES = ("Paid", "Written Off")
APPROVED_CLAIM_STATUSES = ("Approved", "Paid")
DENIED_OR_PARTIAL_CLAIM_STATUSES = ("Denied", "Partially Approved")


def sum_amounts(*amount_cols: str, where: Column | None = None) -> Column:
    """Return an aggregate summing the given amount columns, treating nulls and an empty sum as 0."""
    row_total = total(zero_if_null(name) for name in amount_cols)
    return zero_if_null(F.sum(row_total if where is None else when(where, row_total)))


def collected() -> Column:
    """Return an aggregate summing insurer and patient payments."""
    return sum_amounts("insurance_paid", "patient_paid")


def adjustments() -> Column:
    """Return an aggregate summing insurance and contractual adjustments to gross charges."""
    return sum_amounts("insurance_adjustment", "contractual_adjustment")


def bad_debt() -> Column:
    """Return an aggregate summing the amount due on invoices flagged as bad debt."""
    return sum_amounts("amount_due", where=col("bad_debt_flag"))


def days_outstanding(as_of: date) -> Column:
    """Return the invoice age in days, or null if the invoice is settled."""
    return when(
        ~col("payment_status").isin(*SETTLED_INVOICE_STATUSES),
        days_since("billing_date", as_of),
    )


def processing_days(as_of: date) -> Column:
    """Return the days from submission to ``as_of`` for adjudicated claims, or null for all others."""
    return when(
        col("claim_status").isin(
            *APPROVED_CLAIM_STATUSES, *DENIED_OR_PARTIAL_CLAIM_STATUSES
        ),
        days_since("submission_date", as_of),
    )


def is_claim_denied() -> Column:
    return col("claim_status") == "Denied"
