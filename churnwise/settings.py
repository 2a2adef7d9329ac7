"""Run settings shared by the feature, model and export stages."""

from __future__ import annotations

from dataclasses import dataclass, field


# The 13 model features, in the order every model and report uses.
FEATURE_COLUMNS: tuple[str, ...] = (
    "recency",
    "frequency_lifetime",
    "avg_order_value_lifetime",
    "avg_order_value_recent",
    "days_since_first_purchase",
    "frequency_recent",
    "monetary_recent",
    "is_weekly_buyer",
    "share_Q1",
    "share_Q2",
    "share_Q3",
    "share_Q4",
    "log_monetary_lifetime",
)

# Risk bands in ascending order with the upper percentile bound of each.
RISK_BANDS: tuple[tuple[str, float], ...] = (
    ("Low", 0.60),
    ("Medium", 0.85),
    ("High", 0.95),
    ("Critical", 1.0),
)

# RFM segments in display order.
SEGMENTS: tuple[str, ...] = ("Loyal", "Growth", "Standard", "Inactive")


@dataclass(frozen=True)
class RetentionSettings:
    """Parameters of one churn run.

    churn_days is both the label window and the recent-activity window;
    frequency_threshold feeds the second churn definition.
    """

    churn_days: int = 90
    frequency_threshold: int = 5
    random_state: int = 42
    test_size: float = 0.25
    cv_folds: int = 5
    top_k: float = 0.10
    threshold: float = 0.5
    perm_repeats: int = 5
    features: tuple[str, ...] = field(default=FEATURE_COLUMNS)

    @property
    def weekly_lines(self) -> int:
        """Recent lines needed to count as a weekly buyer."""
        return self.churn_days // 7
