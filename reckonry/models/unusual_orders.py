"""Detect anomalous orders that pass validation, such as test data, data entry errors and excessive payments.

An order's peer group is all orders with the same product category and customer segment. Each signal is a z-score
against that group, and the anomaly score is the Euclidean norm of the signals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    lit,
    lower,
    rint,
    sqrt,
    struct,
)

from reckonry.operators.joins import lookup_join
from reckonry.operators.kpis import aggregate_payments_by_order
from reckonry.operators.ordering import with_global_row_number
from reckonry.runtime.scratch import materialize, scratch_folder

# Maps each feature to its SQL expression and minimum standard deviation. Without that floor, any small deviation
# from a low-variance peer group would produce an extreme z-score.
FEATURES = {
    "unit_price": ("log1p(abs(double(order_amount)) / greatest(quantity, 1))", 0.25),
    "discount": (
        "least(double(discount_amount) / greatest(double(order_amount), 1), 2)",
        0.15,
    ),
    "payment_attempts": ("log1p(coalesce(attempts, 0))", 0.3),
    "overpayment": (
        "greatest(log1p(abs(coalesce(amount_paid, 0))) - log1p(greatest(order_amount - discount_amount, 0)), 0)",
        0.25,
    ),
}

# Smoothing prior: each customer's price baseline includes this many pseudo-orders at the peer group mean.
PRIOR_ORDERS = 5


def _deterministic_sum(value: Column) -> Column:
    """Sum values rounded to multiples of 2^-16. These add exactly, so the ranking does not depend on row order."""
    return F.sum(rint(value * 2**16)) / 2**16


def unusual_order_scores(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each order with its signals, ``score``, ``main_signal`` and ``score_rank`` (1 is the most anomalous)."""
    folder = scratch_folder(orders.sparkSession, "scores")
    features = materialize(
        lookup_join(orders, customers, "customer_id", "left")
        .join(aggregate_payments_by_order(payments), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "product_category",
            "order_amount",
            lower(concat_ws("\n", "product_category", "segment")).alias("peers"),
            *(expr(sql_expr).alias(name) for name, (sql_expr, _) in FEATURES.items()),
        ),
        folder,
    )

    def mean(value: Column) -> Column:
        return _deterministic_sum(value) / count("*")

    def stddev(name: str, min_stddev: float) -> Column:
        return sqrt(
            greatest(mean(col(name) ** 2) - mean(col(name)) ** 2, lit(min_stddev**2))
        )

    peer_stats = features.groupBy("peers").agg(
        *(mean(col(name)).alias(f"{name}_mean") for name in FEATURES),
        *(
            stddev(name, min_stddev).alias(f"{name}_spread")
            for name, (_, min_stddev) in FEATURES.items()
        ),
    )
    z_scores = lookup_join(
        features, materialize(peer_stats, folder), "peers"
    ).withColumns(
        {name: expr(f"({name} - {name}_mean) / {name}_spread") for name in FEATURES}
    )

    # Subtract the customer's leave-one-out price baseline, so buyers of expensive goods are not always flagged.
    customer_stats = z_scores.groupBy("customer_id").agg(
        _deterministic_sum(col("unit_price")).alias("summed_prices"),
        count("*").alias("orders"),
    )
    customer_baseline = expr(
        f"(summed_prices - unit_price) / (orders - 1 + {PRIOR_ORDERS})"
    )
    signals = lookup_join(
        z_scores, materialize(customer_stats, folder), "customer_id"
    ).withColumn("unit_price", col("unit_price") - customer_baseline)
    main_signal = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(name).alias("name"))
            for name in FEATURES
        )
    )
    scored = signals.select(
        "order_id",
        "customer_id",
        "order_date",
        "product_category",
        "order_amount",
        *(col(name).alias(f"{name}_signal") for name in FEATURES),
        main_signal["name"].alias("main_signal"),
        sqrt(sum(col(name) ** 2 for name in FEATURES)).alias("score"),
    )
    return with_global_row_number(scored, [desc("score"), "order_id"], "score_rank")
