"""Reports as of the end of the 2023/24 winter season.

The underlying jobs default to the current time, so their results change while a campaign is in
progress. These wrappers pin ``as_of`` to make the results reproducible.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shopweave.plans import campaigns, learning, loads

SEASON_END = "2024-03-01 00:00:00"


def _as_of_season_end(
    job: Callable[..., DataFrame],
) -> Callable[[SparkSession, str], DataFrame]:
    @wraps(job)
    def wrapper(spark: SparkSession, source: str) -> DataFrame:
        return job(spark, source, as_of=SEASON_END)

    return wrapper


campaign_effectiveness = _as_of_season_end(campaigns.campaign_effectiveness)
checked_campaign_effectiveness = _as_of_season_end(loads.checked_campaign_effectiveness)
campaign_analysis_report = _as_of_season_end(campaigns.campaign_analysis_report)
campaign_scorecard = _as_of_season_end(campaigns.campaign_scorecard)
campaign_interactions = _as_of_season_end(campaigns.campaign_interactions)
purchasing_users = _as_of_season_end(campaigns.purchasing_users)
friend_purchases = _as_of_season_end(campaigns.friend_purchases)
friend_buyer_lift = _as_of_season_end(campaigns.friend_buyer_lift)
campaign_uplift_model = _as_of_season_end(learning.campaign_uplift_model)
