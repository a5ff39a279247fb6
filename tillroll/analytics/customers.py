"""Customer reports: profiles, RFM segmentation, retention and churn risk.

Orders are aggregated to customer-days or customer-months before any window function, so window
partitions are bounded by the number of calendar days, however many orders one customer places.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_ntz_lit, month_start
from tillroll.functions.money import SHARE_TYPE, TOTAL_TYPE, total, line_amount
from tillroll.functions.text import null_to_empty
from tillroll.marts.customer_features import last_order_day
from tillroll.marts.predictions import latest_scores
from tillroll.marts.sales import compute_order_totals
from tillroll.operators.ordering import add_running_aggregates, top_per_group

NUM_RFM_SCORES = 5


def build_customer_overview(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per stored customer with order history, revenue, distinct products and favourite product."""
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.to_date(F.min("invoice_date")).alias("first_order"),
        F.to_date(F.max("invoice_date")).alias("last_order"),
    )
    sort_key = F.when(
        F.col("stock_code").isNotNull(), F.struct(-F.col("units"), "stock_code")
    )
    purchase_stats = (
        items.join(_drop_null_customers(orders), "order_id")
        .groupBy("customer_id", "stock_code")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
        .groupBy("customer_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count("stock_code").alias("product_count"),
            F.min(sort_key)["stock_code"].alias("favourite_code"),
        )
    )
    first_order = F.col("first_order")
    is_stale = first_order.isNotNull() & F.coalesce(
        F.col("first_purchase") > first_order, F.lit(True)
    )
    return (
        customers.join(order_stats, "customer_id", "left")
        .join(purchase_stats, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            F.zeroifnull("order_count").alias("order_count"),
            "first_order",
            "last_order",
            F.zeroifnull("revenue").cast(TOTAL_TYPE).alias("revenue"),
            F.zeroifnull("product_count").alias("product_count"),
            "favourite_code",
            is_stale.alias("first_purchase_stale"),
        )
    )


def assign_rfm_segments(rfm: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Score customers from 1 to 5 by the fraction of customers ranked strictly lower, and assign an RFM segment.

    Scores are monotonic in each measure, so only the minimum value for each score is needed. These
    fifteen cutoffs are computed from the measures' histograms, which avoids sorting the customers.
    ``rfm`` is read twice; ``also`` lists additional columns to keep from it.
    """
    measures = {
        "r_grade": -F.col("recency_days").cast("double"),
        "f_grade": F.coalesce(F.col("frequency").cast("double"), F.lit(float("inf"))),
        "m_grade": F.coalesce(
            F.col("monetary_value").cast("double"), F.lit(float("inf"))
        ),
    }
    rfm_values = rfm.select(
        "customer_id", *also, *(value.alias(name) for name, value in measures.items())
    )
    histogram = (
        rfm_values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = add_running_aggregates(
        histogram, ["measure"], ["value"], {"rank": F.col("count")}, totals=True
    )
    bucket_index = F.expr(f"{NUM_RFM_SCORES} * (rank - count) div rank_total")
    cutoffs = ranked.groupBy("measure", bucket_index + 1).agg(F.min("value")).collect()

    def score_measure(name: str) -> Column:
        scores = (
            F.when(F.col(name) >= cutoff, score)
            for measure, score, cutoff in cutoffs
            if measure == name
        )
        return F.array_max(F.array(F.lit(1), *scores))

    is_recent = F.col("r_grade") >= 4
    is_lapsed = F.col("r_grade") <= 2
    is_frequent = F.col("f_grade") >= 4
    segment = (
        F.when(is_recent & is_frequent, "best")
        .when(is_lapsed & is_frequent, "at_risk")
        .when(is_lapsed, "lapsed")
    )
    scored = rfm_values.withColumns({name: score_measure(name) for name in measures})
    return scored.withColumn("segment", segment.otherwise("regular"))


def compute_segment_migration(
    earlier_rfm: DataFrame, later_rfm: DataFrame
) -> DataFrame:
    """Return the customer count and total spend for each segment transition, including those from ``new``.

    ``share`` is the fraction of the source segment's customers that made the transition.
    """
    earlier = assign_rfm_segments(earlier_rfm).select(
        "customer_id", F.col("segment").alias("from_segment")
    )
    later = assign_rfm_segments(later_rfm, also=["monetary_value"]).withColumnRenamed(
        "segment", "to_segment"
    )
    return (
        later.join(earlier, "customer_id", "left")
        .fillna({"from_segment": "new"})
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"),
            total("monetary_value").alias("monetary_value"),
        )
        .withColumn(
            "share",
            F.col("customers")
            / F.sum("customers").over(Window.partitionBy("from_segment")),
        )
    )


def compute_cohort_retention(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return active customers, retention and revenue by monthly cohort and months since the first order."""
    customer_months = (
        compute_order_totals(_drop_null_customers(orders), items)
        .groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(F.sum("order_value").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy(
            "cohort_month",
            (_month_index("month") - _month_index("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def compute_repurchase_survival(orders: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier curve of the time to a customer's next order. Open intervals are right-censored."""
    next_order_day = F.lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    intervals = _distinct_order_days(_drop_null_customers(orders)).select(
        F.datediff(F.coalesce(next_order_day, last_order_day(orders)), "day").alias(
            "wait_days"
        ),
        next_order_day.isNotNull().alias("completed"),
    )
    counts = intervals.groupBy("wait_days").agg(
        F.count("*").alias("ended"), F.count_if("completed").alias("repurchased")
    )
    conditional_survival = 1 - F.col("repurchased") / F.col("waiting")
    return (
        counts.withColumn(
            "waiting", F.sum("ended").over(Window.orderBy(F.desc("wait_days")))
        )
        .filter(F.col("repurchased") > 0)
        .select(
            "wait_days",
            "waiting",
            "repurchased",
            F.product(conditional_survival)
            .over(Window.orderBy("wait_days"))
            .alias("still_away"),
        )
    )


def count_daily_active_customers(
    orders: DataFrame, short_days: int = 30, long_days: int = 90
) -> DataFrame:
    """Return daily counts of buyers, active customers in two rolling windows, and new and lapsed customers.

    Order days are converted to events for a customer entering or leaving a window. Cumulative sums of
    these events give exact distinct counts without exploding each order into every day that it covers.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    # Orders without a customer are excluded from all counts, but still contribute to the date range.
    has_customer = F.col("customer_id").isNotNull()
    order_days = _distinct_order_days(orders).select(
        "*",
        F.datediff("day", F.lag("day").over(customer_window)).alias("gap_before"),
        F.datediff(F.lead("day").over(customer_window), "day").alias("gap_after"),
    )

    def count_gaps_over(gap_col: str, days: int) -> Column:
        return F.count_if(
            has_customer & (F.col(gap_col).isNull() | (F.col(gap_col) > days))
        )

    daily = order_days.groupBy("day").agg(
        F.count_if(has_customer).alias("buyers"),
        F.count_if(has_customer & F.col("gap_before").isNull()).alias("new"),
        count_gaps_over("gap_before", short_days).alias("enter_short"),
        count_gaps_over("gap_before", long_days).alias("enter_long"),
        count_gaps_over("gap_after", short_days).alias("leave_short"),
        count_gaps_over("gap_after", long_days).alias("leave_long"),
    )
    days_to_fill = F.zeroifnull(
        F.datediff(F.lead("day").over(Window.orderBy("day")), "day") - 1
    )
    calendar = (
        daily.withColumn("quiet_days", days_to_fill)
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .withColumn("calendar_date", F.date_add("day", "days_on"))
    )
    is_order_day = F.col("days_on") == 0
    counts = calendar.withColumns(
        {
            name: F.when(is_order_day, F.col(name)).otherwise(0)
            for name in daily.columns[1:]
        }
    )

    date_window = Window.orderBy("calendar_date")

    def count_active(suffix: str, days: int) -> Column:
        exits = F.sum(f"leave_{suffix}").over(
            date_window.rowsBetween(Window.unboundedPreceding, -days)
        )
        return (F.sum(f"enter_{suffix}").over(date_window) - F.zeroifnull(exits)).alias(
            f"active_{days}"
        )

    return counts.select(
        "calendar_date",
        "buyers",
        count_active("short", short_days),
        count_active("long", long_days),
        F.col("new").alias("new_customers"),
        F.lag("leave_long", long_days, 0).over(date_window).alias("lapsed"),
    )


def rank_revenue_at_risk(
    predictions: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    snapshot: date,
    top_n: int = 100,
) -> DataFrame:
    """Return the top customers per country for outreach, ranked by churn score times trailing 365-day spend."""
    scores = latest_scores(
        predictions.filter(F.col("snapshot_date") == snapshot), ["customer_id"]
    )
    invoice_date = F.col("invoice_date")
    recent_orders = orders.filter(
        (invoice_date >= timestamp_ntz_lit(snapshot - timedelta(365)))
        & (invoice_date < timestamp_ntz_lit(snapshot))
    )
    spend = (
        compute_order_totals(recent_orders, items, keep_empty=False)
        .groupBy("customer_id")
        .agg(total("order_value").alias("yearly_spend"))
    )
    at_risk_customers = (
        customers.select("customer_id", null_to_empty("country").alias("country"))
        .join(
            scores.select(
                "customer_id", F.col("score").cast(SHARE_TYPE).alias("churn_score")
            ),
            "customer_id",
        )
        .join(spend, "customer_id")
        .withColumn("at_risk", F.col("churn_score") * F.col("yearly_spend"))
        .filter(F.col("at_risk") > 0)
    )
    ranked = top_per_group(
        at_risk_customers, ["country"], [F.desc("at_risk"), "customer_id"], top_n
    )
    return ranked.select(
        "country", "place", "customer_id", "churn_score", "yearly_spend", "at_risk"
    )


def _drop_null_customers(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("customer_id").isNotNull())


def _distinct_order_days(orders: DataFrame) -> DataFrame:
    return orders.select(
        "customer_id", F.to_date("invoice_date").alias("day")
    ).distinct()


def _month_index(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
