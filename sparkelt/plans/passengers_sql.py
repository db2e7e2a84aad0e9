"""DuckDB SQL stating what the passenger jobs return, used by the tests."""

_KNOWN_MEAN = "(SELECT avg(Age) FILTER (WHERE NOT isnan(Age)) FROM passengers)"

CATEGORICAL_DOMAIN_SQL = """
SELECT PassengerId,
       CASE WHEN Sex IN ('male', 'female') THEN Sex END AS Sex,
       CASE WHEN Survived IN (0, 1) THEN Survived END AS Survived
FROM passengers
"""

RELABEL_CATEGORIES_SQL = """
SELECT PassengerId,
       CASE Survived WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS Survived
FROM passengers
"""

IMPUTE_MEAN_SQL = f"""
SELECT PassengerId,
       CASE WHEN Age IS NULL OR isnan(Age) THEN CAST({_KNOWN_MEAN} AS FLOAT) ELSE Age END AS Age
FROM passengers
"""

GLOBAL_MEAN_SQL = """
SELECT count(Age) FILTER (WHERE NOT isnan(Age)) AS known_ages,
       avg(Age) FILTER (WHERE NOT isnan(Age)) AS mean_age
FROM passengers
"""

PASSENGER_SURVIVAL_BY_GROUP_SQL = """
SELECT CASE WHEN Sex IN ('male', 'female') THEN Sex END AS Sex,
       count(*) AS passengers,
       count(*) FILTER (WHERE Survived IN (0, 1)) AS labelled,
       count(*) FILTER (WHERE Survived = 1) AS survivors,
       CASE WHEN count(*) FILTER (WHERE Survived IN (0, 1)) > 0
            THEN (count(*) FILTER (WHERE Survived = 1)) / (count(*) FILTER (WHERE Survived IN (0, 1))) END
         AS survival_rate
FROM passengers GROUP BY 1
"""

PASSENGER_CLEANING_SQL = f"""
SELECT Name,
       CASE WHEN Sex IN ('male', 'female') THEN Sex END AS Sex,
       CASE WHEN Age IS NULL OR isnan(Age) THEN CAST({_KNOWN_MEAN} AS FLOAT) ELSE Age END AS Age,
       CASE Survived WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS Survived
FROM passengers
"""

PASSENGERS_CSV_ROUND_TRIP_SQL = """
SELECT PassengerId, Name, Sex, Age, Survived FROM passengers
"""
