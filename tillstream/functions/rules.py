"""High-value and fraud rules based on the ``price`` and ``quantity`` columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert severities in ascending order, followed by the alert reasons.
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
PRICE_REASON = "High single order value"
QUANTITY_REASON = "High quantity order"
TOTAL_REASON = "High total order value"


def order_value() -> Column:
    """Return price times quantity without rounding."""
    return F.col("price") * F.col("quantity")


def severity_level(severity: Column) -> Column:
    """Map a severity name to a 1-based level for comparisons, preserving nulls."""
    return F.array_position(F.lit(list(SEVERITIES)), severity).cast("int")


def severity_name(level: Column) -> Column:
    """Map a level back to its severity name; the inverse of `severity_level`."""
    return F.get(F.lit(list(SEVERITIES)), level - 1)


@dataclass(frozen=True)
class Rules:
    """Order rule thresholds: inclusive (>=) for prices and totals, exclusive (>) for quantity."""

    high_value_price: int = 1000
    price_limit: int = 5000
    quantity_limit: int = 100
    total_limit: int = 10000
    critical_price: int = 10000

    def is_high_value(self) -> Column:
        """Check whether the price meets the high-value threshold, regardless of quantity."""
        return F.col("price") >= self.high_value_price

    def by_price(self) -> Column:
        """Check whether the unit price meets the fraud threshold."""
        return F.col("price") >= self.price_limit

    def by_quantity(self) -> Column:
        """Check whether the quantity exceeds the fraud threshold."""
        return F.col("quantity") > self.quantity_limit

    def by_total(self) -> Column:
        """Check whether price times quantity meets the threshold, even if both are negative."""
        return order_value() >= self.total_limit

    def is_flagged(self) -> Column:
        """Check whether any fraud rule matches."""
        return self.by_price() | self.by_quantity() | self.by_total()

    def reason(self) -> Column:
        """Return the reason for the first matching rule, or null for an unflagged order."""
        return (
            F.when(self.by_price(), PRICE_REASON)
            .when(self.by_quantity(), QUANTITY_REASON)
            .when(self.by_total(), TOTAL_REASON)
        )

    def severity(self) -> Column:
        """Return the alert severity, or null if unflagged. The order total never escalates it."""
        low, medium, high, critical = SEVERITIES
        price_severity = F.when(
            F.col("price") >= self.critical_price, critical
        ).otherwise(high)
        return (
            F.when(self.by_price(), price_severity)
            .when(self.by_quantity(), medium)
            .when(self.by_total(), low)
        )


DEFAULT_RULES = Rules()
