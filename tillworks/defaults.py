"""Default business thresholds, which can be overridden per job."""

# Customers are scored from 1 to 5 on each RFM metric, and a score of 4 or more counts as high.
QUANTILES = 5
HIGH_SCORE = 4

# Association rule thresholds. Support and lift are inclusive; confidence is exclusive.
MIN_SUPPORT = 0.02
MIN_LIFT = 1.0
MIN_CONFIDENCE = 0.5

# A customer lapses after more than this many days without a purchase. Also the forecast horizon.
LAPSE_DAYS = 90
