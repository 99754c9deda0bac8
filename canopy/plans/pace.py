"""Weeks in which a borough's treatments leave their usual seasonal pace.

Single weeks vary, so a lasting shift is what counts: cumulative sums add up how far the weeks of
a campaign lie above or below the borough's usual season, and raise a break once they have gone
further than chance would take them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.keys import utc_date
from canopy.plans.records import latest_records


def weekly_pace(treated: DataFrame) -> DataFrame:
    """``(borough_code, campaign_year, week, trees, expected, deviation)`` from one row per treated
    tree and campaign, for every week of the borough's season, weeks without treatments included.

    Weeks count from 1 January, so a date with a mistyped year still falls in its week. A campaign
    is expected to spread its trees over the season as the borough's median campaign does.
    ``deviation`` measures the difference in units of the borough's usual scatter.
    """
    week = F.floor((F.dayofyear(utc_date("injected_on")) - 1) / 7).cast("int").alias("week")
    counts = treated.where(F.col("injected_on").isNotNull()).groupBy("borough_code", "campaign_year", week).agg(F.count("*").alias("trees"))
    # From here on a borough has one row for each week of its campaigns.
    borough, season = Window.partitionBy("borough_code"), Window.partitionBy("borough_code", "week")
    campaign = Window.partitionBy("borough_code", "campaign_year")
    weeks = F.sequence(F.min("week").over(borough), F.max("week").over(borough)).alias("weeks")
    by_week = F.map_from_entries(F.collect_list(F.struct("week", "trees")))
    every = (
        counts.select("*", weeks).groupBy("borough_code", "campaign_year", "weeks").agg(by_week.alias("by_week"))
        .select("borough_code", "campaign_year", "by_week", F.explode("weeks").alias("week"))
        .withColumn("trees", F.coalesce(F.col("by_week")[F.col("week")], F.lit(0)))
        .withColumn("total", F.sum("trees").over(campaign))
        .withColumn("usual", F.median(F.col("trees") / F.col("total")).over(season))
    )
    # Medians of shares need not add up to the whole campaign. With hardly any common weeks they are all 0.
    scaled = F.col("total") * F.try_divide("usual", F.sum("usual").over(campaign))
    rest = (F.col("trees") - F.col("expected")) / F.sqrt(F.col("expected") + 1)
    # 1.4826 medians are one standard deviation; counts scatter by at least their square root.
    scatter = F.greatest(F.lit(1.0), 1.4826 * F.median(F.abs("rest")).over(borough))
    return (
        every.withColumn("expected", F.coalesce(scaled, "trees")).withColumn("rest", rest)
        .select("borough_code", "campaign_year", "week", "trees", "expected", (F.col("rest") / scatter).alias("deviation"))
    )


def pace_breaks(pace: DataFrame, slack: float = 0.5, limit: float = 8.0) -> DataFrame:
    """The weeks that carry a sum of deviations past ``limit``, with the side they lie on, ``ahead`` or
    ``behind``, and ``since``, the week in which the shift began.

    Each week adds its deviation less ``slack``; a sum that would fall below 0 starts anew. Weeks
    in which the sum shrinks again are back at the usual pace and are left out. Chance alone passes
    the default ``limit`` about once in 9,500 weeks.
    """
    campaign = Window.partitionBy("borough_code", "campaign_year")
    so_far = campaign.orderBy("week")

    def past_limit(side: str, sign: int) -> DataFrame:
        walk = pace.withColumn("step", sign * F.col("deviation") - slack).withColumn("walk", F.sum("step").over(so_far))
        # A sum that restarts at 0 is the walk's height above its lowest point, the start included.
        sums = walk.withColumn("strength", F.col("walk") - F.least(F.lit(0.0), F.min("walk").over(so_far)))
        calm = F.last(F.when(F.col("strength") <= 0, F.col("week")), ignorenulls=True).over(so_far)
        since = F.coalesce(calm + 1, F.min("week").over(campaign))
        return sums.select(
            "borough_code", "campaign_year", "week", F.lit(side).alias("side"), "trees", "expected", "strength", "step", since.alias("since")
        ).where((F.col("strength") > limit) & (F.col("step") > 0)).drop("step")

    return past_limit("ahead", 1).unionByName(past_limit("behind", -1))


def borough_pace_breaks(records: DataFrame, slack: float = 0.5, limit: float = 8.0) -> DataFrame:
    """Weeks in which a borough runs ahead of or falls behind its usual season, by campaign.

    Each tree counts once a campaign, by its latest record; records without a date are left out.
    ``week_start`` and ``since`` are dates: weeks of seven days from 1 January.
    """

    def day(week: str) -> Column:
        return F.date_add(F.make_date("campaign_year", F.lit(1), F.lit(1)), F.col(week) * 7).alias(week)

    treated = latest_records(records).select("borough_code", "campaign_year", "injected_on")
    return pace_breaks(weekly_pace(treated), slack, limit).select(
        "borough_code", "campaign_year", day("week").alias("week_start"), "side", "trees",
        F.round("expected", 1).alias("expected"), F.round("strength", 2).alias("strength"), day("since"),
    ).orderBy("borough_code", "campaign_year", "week_start")
