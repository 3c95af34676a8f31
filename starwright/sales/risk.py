"""Feature engineering for the order cancellation and return model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import collation_key
from starwright.operators.scoring import Examples
from starwright.runtime import scratch


def build_cancellation_examples(lines: DataFrame, holdout_days: int = 180) -> Examples:
    """Build one labelled example per order, using only features known at order time.

    The most recent orders form the holdout set, as the model will score orders placed after its
    training period.
    """
    orders = scratch.materialize(
        lines.groupBy(
            "order_id", "order_date", "segment", "country", "discount_pct"
        ).agg(
            (1 - F.min("is_valid_sale")).alias("is_cancelled"),
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("gross_revenue").alias("gross"),
        )
    )
    max_order_date = orders.agg(F.max("order_date")).scalar()
    discount = F.col("discount_pct")
    features = {
        "segment": collation_key("segment"),
        "country": collation_key("country"),
        "discount_level": discount.cast("string"),
        "discount": F.least(
            F.greatest(discount.cast("double"), F.lit(0.0)), F.lit(50.0)
        )
        / 10,
        **{
            name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
            for name in ("lines", "units", "gross")
        },
    }
    is_holdout = F.datediff(max_order_date, "order_date") < holdout_days
    return Examples.select(orders, "order_id", "is_cancelled", is_holdout, features)
