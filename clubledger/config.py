"""Business defaults shared by all jobs."""

from datetime import date, timedelta

# As-of date for warehouse reports. A membership that ends after this date counts as open.
SNAPSHOT_DATE = date(2025, 2, 28)

# As-of date used after the change feeds have been merged.
FEED_SNAPSHOT_DATE = date(2025, 4, 30)

# A check-in message is late if it arrives more than this long after its event time.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

# Available plans, in ascending order of price.
PLANS = ("Basic", "Standard", "Pro")
