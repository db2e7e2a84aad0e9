"""Probability that an order arrives after its promised date, with Spark ML.

The model learns from past deliveries and sees only what is known at purchase:
when the order was placed and for when its delivery was promised. Status,
approval, carrier and delivery times of an order never bear on its own score.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.functions.temporal import utc_instant
from sparkelt.plans.orders import latest_order_state

# Deliveries purchased from here on (UTC) are held out to judge the model.
HOLD_OUT_FROM = "2018-07-01 00:00:00"

FEATURES = ["promised_days", "promised_days2", "promised_log", "hour_sin", "hour_cos", "week_sin", "week_cos", "year_sin", "year_cos"]


def _circle(name: str, position: Column, length: float) -> dict[str, Column]:
    """A position on a repeating scale as a point on a circle."""
    angle = position * (2 * math.pi / length)
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def features(raw_orders: DataFrame) -> DataFrame:
    """Every order with purchase and promised times: order_id, the features,
    ``label`` (1 if late, null unless delivered) and ``held_out``."""
    purchased = utc_instant("order_purchase_timestamp")
    promised = utc_instant("order_estimated_delivery_date")
    delivered = utc_instant("order_delivered_customer_date")
    orders = latest_order_state(raw_orders).select(
        "order_id",
        F.unix_seconds(purchased).alias("bought"),
        F.unix_seconds(promised).alias("promised"),
        F.when(F.col("order_status") == "delivered", (delivered > promised).cast("double")).alias("label"),
        (purchased >= F.lit(HOLD_OUT_FROM).cast("timestamp_ntz").cast("timestamp")).alias("held_out"),
    ).where("bought IS NOT NULL AND promised IS NOT NULL")
    day = F.col("bought") / 86_400
    days = F.greatest((F.col("promised") - F.col("bought")) / 86_400, F.lit(0.0))
    return orders.select(
        "order_id",
        "label",
        "held_out",
        days.alias("promised_days"),
        (days * days / 100).alias("promised_days2"),
        F.log1p(days).alias("promised_log"),
        *[
            c.alias(n)
            for n, c in {**_circle("hour", day, 1.0), **_circle("week", day, 7.0), **_circle("year", day, 365.25)}.items()
        ],
    )


def fit(deliveries: DataFrame) -> PipelineModel | None:
    """Learn from labelled deliveries; None if there are none."""
    if deliveries.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=1e-4, maxIter=20)]).fit(deliveries)


def late_delivery_forecast(raw_orders: DataFrame) -> DataFrame:
    """``p_late`` of every order with purchase and promised times.

    Without a single earlier delivery there is nothing to learn from, and every
    order gets 0.5.
    """
    orders = features(raw_orders)
    model = fit(orders.where("label IS NOT NULL AND NOT held_out"))
    if model is None:
        return orders.select("order_id", F.lit(0.5).alias("p_late"))
    return model.transform(orders).select("order_id", vector_to_array("probability")[1].alias("p_late"))
