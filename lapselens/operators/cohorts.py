"""How long customers stay, by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselens.config import Roles


def cohort_retention(log: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Active customers and spend of each cohort, month by month up to the log's last.

    A cohort is all customers who first bought in one calendar month. Months in
    which none of them bought are listed as well. The lines are summed per
    customer and month before they are shuffled; what follows works on these
    sums, and the gaps are filled on a table with a row per cohort and month.
    """
    month = F.trunc(roles.ts, "month")
    monthly = log.groupBy(roles.customer, month.alias("month")).agg(F.coalesce(F.sum(roles.amount), F.lit(0)).alias("spend"))
    first = F.min("month").over(Window.partitionBy(roles.customer))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spend").alias("spend"))
    )
    last = F.max(F.add_months("cohort_month", F.col("months_since"))).over(Window.partitionBy())
    cohort = Window.partitionBy("cohort_month")
    listed = active.withColumn("last", last).withColumn("customers", F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(cohort))
    # Each row also stands for the months after it in which its cohort bought nothing.
    following = F.lead("months_since").over(cohort.orderBy("months_since"))
    end = F.coalesce(following - 1, F.months_between("last", "cohort_month").cast("int"))
    filled = listed.withColumn("end", end).withColumn("at", F.explode(F.sequence("months_since", "end")))
    bought = F.col("at") == F.col("months_since")
    months = filled.select(
        "cohort_month",
        F.col("at").alias("months_since"),
        "customers",
        F.when(bought, F.col("active_customers")).otherwise(0).alias("active_customers"),
        F.when(bought, F.col("spend")).otherwise(0).cast("decimal(28,2)").alias("spend"),
    )
    to_date = F.sum("spend").over(cohort.orderBy("months_since"))
    return months.select(
        "cohort_month",
        "months_since",
        "customers",
        "active_customers",
        (F.col("active_customers") / F.col("customers")).alias("retained_share"),
        "spend",
        (to_date.cast("double") / F.col("customers")).alias("value_to_date"),
    )
