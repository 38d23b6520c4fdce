"""Coupon redemption analytics on Spark: from raw receipt logs to features, tree models and blended predictions."""

__version__ = "0.1.0"
