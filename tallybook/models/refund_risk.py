"""Predict an order's refund probability at the time it is placed.

The model is a logistic regression on the order's value, size, discount, sales channel and product
categories. Channels and categories use feature hashing, so there is no vocabulary to collect, and
values unseen in training contribute nothing.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tallybook.event_format import ORDER, PRODUCT, REFUND
from tallybook.functions import exprs
from tallybook.operators.identity import filter_by_type
from tallybook.operators.products import order_lines
from tallybook.operators.relationships import get_latest_per_entity
from tallybook.operators.unions import union_all

REFUND_WINDOW = "INTERVAL 30 DAYS"

_NUMERIC_FEATURES = ("log_value", "log_lines", "discount")
_HASH_BUCKETS = 1 << 12
# Divided by the row count, so regularization weakens as the training set grows.
_L2_PENALTY = 2.0


def build_examples(events: DataFrame) -> DataFrame:
    """Return one row per current order with its features and a 30-day `refunded` label.

    Features use only the order and the product versions in effect at the time, never later events.
    """
    order_cols = [
        "line",
        "source",
        "event_id",
        "event_type",
        "occurred_at",
        "customer_id",
        "lines",
    ]
    current_orders_df = get_latest_per_entity(events, ORDER, "entity_id", order_cols)
    lines_df = order_lines(
        union_all(current_orders_df, filter_by_type(events, PRODUCT))
    )
    list_value = "double(quantity) * greatest(catalog_price_cents, unit_price_cents)"
    orders_df = lines_df.groupBy("order_id", "occurred_at", "input_source").agg(
        *exprs(
            "log1p(sum(double(booked_cents))) AS log_value",
            "ln(count(*)) AS log_lines",
            f"nvl(1 - try_divide(sum(double(booked_cents)), sum({list_value})), 0) AS discount",
            # An order has at most 100 lines, which bounds the size of this set.
            "collect_set(concat('category:', lower(trim(category)))) AS categories",
        )
    )
    refunds_df = (
        filter_by_type(events, REFUND)
        .groupBy("order_id")
        .agg(*exprs("min(occurred_at) AS first"))
    )
    channel = "concat('channel:', substring_index(input_source, '.', 1))"
    return orders_df.join(refunds_df, "order_id", "left").selectExpr(
        "order_id",
        "occurred_at",
        *_NUMERIC_FEATURES,
        f"array_append(categories, {channel}) AS tokens",
        f"(first <= occurred_at + {REFUND_WINDOW}) IS TRUE AS refunded",
    )


def train(train_df: DataFrame, path: str) -> None:
    """Fit on `build_examples` rows whose 30-day window has closed, and save to a new `path`."""
    # Laplace smoothing: one featureless example per class keeps the fit defined for any input.
    prior_df = train_df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "id = 1 AS refunded",
        "cast(array() AS array<string>) AS tokens",
        *(f"0D AS {name}" for name in _NUMERIC_FEATURES),
    )
    labelled_df = union_all(train_df, prior_df).selectExpr(
        "*", "double(refunded) AS label"
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=_HASH_BUCKETS),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "hashed"], outputCol="features"),
        LogisticRegression(
            regParam=_L2_PENALTY / labelled_df.count(), standardization=False, tol=1e-4
        ),
    ]
    Pipeline(stages=stages).fit(labelled_df).save(path)


def score(orders_df: DataFrame, path: str) -> DataFrame:
    """Score `build_examples` rows with the saved model, adding a refund `probability` column."""
    scored_df = PipelineModel.load(path).transform(orders_df)
    return scored_df.select(
        *orders_df.columns, vector_to_array("probability")[1].alias("probability")
    )
