"""Passenger list cleaning, summaries and a survival model.

Cleaning restricts ``Sex`` to male/female and ``Survived`` to 0/1, fills
unknown ages with the whole-table mean of the known ones (a scalar subquery,
so the plan scans the table twice but never collects it), and relabels the
survival flag as No/Yes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.functions.cleaning import fill_with_mean, in_domain, known, relabel

SEXES = ("male", "female")
SURVIVAL_FLAGS = (0, 1)
SURVIVAL_LABELS = {0: "No", 1: "Yes"}

# Declared types of the passenger list, by column name.
PASSENGER_TYPES = {
    "PassengerId": "bigint",
    "Name": "string",
    "Sex": "string",
    "Age": "float",
    "Survived": "int",
}
# The columns the cleaning pipeline keeps.
KEPT_COLUMNS = {k: PASSENGER_TYPES[k] for k in ("Name", "Sex", "Age", "Survived")}


def categorical_domain(passengers: DataFrame) -> DataFrame:
    """Sex and Survived restricted to their domains; other values become null."""
    return passengers.select(
        "PassengerId",
        in_domain("Sex", SEXES).alias("Sex"),
        in_domain("Survived", SURVIVAL_FLAGS).alias("Survived"),
    )


def relabel_categories(passengers: DataFrame) -> DataFrame:
    """Survived 0/1 as No/Yes; anything else is null."""
    return passengers.select(
        "PassengerId", relabel("Survived", SURVIVAL_LABELS).alias("Survived")
    )


def impute_mean(passengers: DataFrame) -> DataFrame:
    """Unknown ages (null or NaN) filled with the mean of the known ages."""
    return passengers.select("PassengerId", fill_with_mean(passengers, "Age").alias("Age"))


def global_mean(passengers: DataFrame) -> DataFrame:
    """Number of known ages and their mean (null when none is known)."""
    return passengers.agg(
        F.count(known("Age")).alias("known_ages"),
        F.avg(known("Age")).alias("mean_age"),
    )


def clean_passengers(passengers: DataFrame, keep_id: bool = False) -> DataFrame:
    """Name, domain-checked Sex, mean-filled Age and No/Yes Survived."""
    cols = [
        "Name",
        in_domain("Sex", SEXES).alias("Sex"),
        fill_with_mean(passengers, "Age").alias("Age"),
        relabel("Survived", SURVIVAL_LABELS).alias("Survived"),
    ]
    if keep_id:
        cols.insert(0, "PassengerId")
    return passengers.select(*cols)


def survival_by_group(passengers: DataFrame) -> DataFrame:
    """Rows, labelled rows, survivors and survival rate per cleaned Sex."""
    labelled = F.col("Survived").isin(*SURVIVAL_FLAGS)
    grouped = passengers.groupBy(in_domain("Sex", SEXES).alias("Sex")).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(labelled).cast("bigint").alias("labelled"),
        F.count_if(F.col("Survived") == 1).cast("bigint").alias("survivors"),
    )
    return grouped.withColumn(
        "survival_rate",
        F.when(F.col("labelled") > 0, F.col("survivors") / F.col("labelled")),
    )
