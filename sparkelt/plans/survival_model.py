"""Survival probability from cleaned sex and age, with Spark ML.

Features: one-hot cleaned sex (null is its own level), the mean-filled age,
its square, a child flag and sex-by-age terms, so that the logistic model
can bend with age differently for each sex. Training and scoring run as
distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.functions.cleaning import fill_with_mean, in_domain
from sparkelt.plans.passengers import SEXES, SURVIVAL_FLAGS

FEATURES = [
    "is_male", "is_female", "age", "age2", "child",
    "male_age", "female_age", "male_child", "female_child",
]


def features(passengers: DataFrame) -> DataFrame:
    """PassengerId, label (null when unlabelled) and the model features."""
    sex = in_domain("Sex", SEXES)
    age = fill_with_mean(passengers, "Age").cast("double")
    base = passengers.select(
        "PassengerId",
        F.when(F.col("Survived").isin(*SURVIVAL_FLAGS), F.col("Survived").cast("double")).alias("label"),
        F.coalesce(sex == "male", F.lit(False)).cast("double").alias("is_male"),
        F.coalesce(sex == "female", F.lit(False)).cast("double").alias("is_female"),
        F.coalesce(age, F.lit(0.0)).alias("age"),
    )
    return (
        base.withColumn("age2", F.col("age") * F.col("age") / 100.0)
        .withColumn("child", (F.col("age") < 13).cast("double"))
        .withColumn("male_age", F.col("is_male") * F.col("age"))
        .withColumn("female_age", F.col("is_female") * F.col("age"))
        .withColumn("male_child", F.col("is_male") * F.col("child"))
        .withColumn("female_child", F.col("is_female") * F.col("child"))
    )


def holdout(df: DataFrame):
    """Labelled rows split by PassengerId: every fifth id is held out."""
    labelled = df.where(F.col("label").isNotNull())
    held = F.col("PassengerId") % 5 == 0
    return labelled.where(~held), labelled.where(held)


def fit(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score(model, df: DataFrame) -> DataFrame:
    """PassengerId and the predicted survival probability."""
    scored = model.transform(df)
    return scored.select(
        "PassengerId", vector_to_array("probability")[1].alias("p_survived")
    )


def held_out_auc(model, held: DataFrame) -> float:
    """Area under the ROC curve on held-out rows."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(held))


def survival_classifier(passengers: DataFrame) -> DataFrame:
    """Train on labelled rows not held out, score every passenger."""
    feats = features(passengers)
    train, _ = holdout(feats)
    model = fit(train)
    return score(model, feats)
