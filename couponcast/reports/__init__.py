"""Reports on data quality, coupon redemption and model performance."""
