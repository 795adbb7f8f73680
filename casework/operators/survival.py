"""How long employers go without another severe injury, by the Kaplan-Meier estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.schemas import LABEL


def time_to_next_injury(cases: DataFrame) -> DataFrame:
    """Per industry sector and waiting time at which a wait ended with an injury: naics_2_digit, days, at_risk, injuries, survival.

    Severe cases of one employer in one sector on one day are one injury. A wait
    runs from each injury to the next, or to the last event date of all cases,
    where it is still open. Employers are named without regard to case and outer
    spaces. An employer has at most one injury a day and a sector at most one row
    a day of waiting, so no window grows with the number of cases.
    """
    employer = F.lower(F.trim("employer"))
    injuries = (cases.where((F.col(LABEL) == 1) & F.col("event_date").isNotNull() & F.col("naics_2_digit").isNotNull() & (employer != ""))
                .select("naics_2_digit", employer.alias("employer"), "event_date").distinct())
    following = F.lead("event_date").over(Window.partitionBy("naics_2_digit", "employer").orderBy("event_date"))
    waits = injuries.withColumn("next", following).crossJoin(F.broadcast(cases.agg(F.max("event_date").alias("last"))))
    lengths = (waits.groupBy("naics_2_digit", F.datediff(F.coalesce("next", "last"), "event_date").cast("long").alias("days"))
               .agg(F.count("*").alias("waits"), F.count("next").alias("injuries")))
    sector = Window.partitionBy("naics_2_digit")
    at_risk = F.sum("waits").over(sector.orderBy(F.desc("days")))
    return (lengths.withColumn("at_risk", at_risk).where("injuries > 0")
            .withColumn("survival", F.product(1 - F.col("injuries") / F.col("at_risk")).over(sector.orderBy("days")))
            .select("naics_2_digit", "days", "at_risk", "injuries", "survival"))
