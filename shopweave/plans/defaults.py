"""Default job parameters."""

# Attribution window: how long after a send a behaviour or purchase is still credited to it.
WINDOW_DAYS = 30

# Train/test split date: models are trained on earlier data and evaluated on the rest.
HOLDOUT_FROM = "2024-02-01"

# Row limit for ranked reports, and the query parameters of the three combined reports.
TOP_K = 10
CAMPAIGN_ID = 57
USER_ID = 123
KEYWORDS = "electronics.smartphone"
