"""Customer-retention analytics on Spark.

The package turns raw order lines into per-customer features, RFM segments and
churn labels, trains and evaluates MLlib churn classifiers, and publishes risk
scores, percentile risk bands and monthly churn trends.  Every step is a
DataFrame function that runs distributed; nothing passes whole through the
driver.
"""

from churnwise.settings import RetentionSettings

__all__ = ["RetentionSettings"]
__version__ = "0.1.0"
