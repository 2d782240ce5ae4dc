"""Invoice line expressions: transaction type, line amount, fact key and aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE = "SALE"
RETURN = "RETURN"
CREDIT_NOTE_PREFIX = "C"


def classify_transaction(invoice_no: Column, quantity: Column) -> Column:
    """Classify a line as ``RETURN`` if it is on a credit note or has a negative quantity, otherwise as ``SALE``."""
    return F.when(
        invoice_no.startswith(CREDIT_NOTE_PREFIX) | (quantity < 0), RETURN
    ).otherwise(SALE)


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Compute the exact signed line amount. The sign follows the quantity, even on a credit note."""
    return (quantity * unit_price).cast("decimal(29,4)")


def sales_key() -> Column:
    """Build the fact key for a parsed invoice line. The key is stable within one source version."""
    parts = (
        F.col(name).cast("string")
        for name in ("source_row_number", "invoice_no", "stock_code", "invoice_ts")
    )
    return F.sha2(F.concat_ws("|", *parts), 256)


def is_sale() -> Column:
    return F.col("transaction_type") == SALE


def is_return() -> Column:
    return F.col("transaction_type") == RETURN


def abs_quantity() -> Column:
    """Return the absolute quantity, cast to bigint first to avoid overflow on the minimum 32-bit integer."""
    return F.abs(F.col("quantity").cast("bigint"))


def value_if_else_zero(
    condition: Column, value: Column | str = "line_amount"
) -> Column:
    """Return ``value`` where the condition is true and zero otherwise, so that its sum is never null."""
    return F.when(
        condition, F.col(value) if isinstance(value, str) else value
    ).otherwise(0)


def coalesce_zero(total: Column | str) -> Column:
    return F.coalesce(total, F.lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round a final total to two decimal places, half away from zero."""
    return F.round(amount, 2).cast("decimal(38,2)")
