"""Secrets in text: a broad pattern proposes, a random forest removes the
false positives.

Everything runs as DataFrame expressions and Spark ML. Candidates come with the
text around them. Findings whose issuer's format or whose assignment settles
the matter are labelled, the forest learns from them by features that do not
look at those formats, and it decides on all candidates.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkelt.llm.scratch import Scratch, drawn_by

# Runs of at least eight key characters that hold a digit, follow an
# assignment, or are twenty capital letters.
CANDIDATE = (
    "(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{8})[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_=-]*+"
    "|(?<=[=:][\"' ]{0,2})[A-Za-z0-9+/_-]{8,}+"
    "|(?<![A-Za-z])[A-Z]{20}(?![A-Za-z])"
)
CONTEXT_CHARS = 40
TRAIN_ROWS = 20_000
TREES, DEPTH = 20, 6
REPLACEMENT = "<SECRET>"

# Words that name a credential before its value.
_NAMED = "(?i)(pass(word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential)s?"
_ASSIGNED = _NAMED + "[\"']?\\s*[=:]\\s*[\"']?$"
# Formats by which issuers mark their keys.
_ISSUED = "^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk[-_][A-Za-z0-9_-]{20,}|eyJ[A-Za-z0-9_-]{10,})$"
# Numbers, dates, phone numbers and words with a number at the end.
_PLAIN = "^([0-9_/+-]+|[A-Za-z]+[0-9]{1,4}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
# Words that make up placeholders and ordinary identifiers.
_DICTIONARY = (
    "(?i)access|account|address|admin|author|change|client|config|count|data|date|default|demo|dummy|example|"
    "file|here|house|image|index|insert|item|label|login|master|model|name|number|order|page|pass|phone|place|"
    "price|private|product|public|report|sample|secret|server|service|system|table|test|text|token|user|value|"
    "version|word|your"
)


def _share(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.greatest(F.length(value), F.lit(1))


def _features() -> dict[str, Column]:
    v, before, after = F.col("value"), F.col("before"), F.col("after")
    covered = F.length(v) - F.length(F.regexp_replace(v, _DICTIONARY, ""))
    flag = lambda c: c.cast("double")
    return {
        "length": F.least(F.length(v), F.lit(200)).cast("double"),
        "digits": _share(v, "[0-9]"),
        "capitals": _share(v, "[A-Z]"),
        "vowels": _share(v, "(?i)[aeiou]"),
        "hex": flag(v.rlike("^[0-9a-fA-F]+$")),
        "letter_to_digit": _share(v, "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
        "case_changes": _share(v, "(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "marks": _share(v, "[+/_=-]"),
        "distinct": F.size(F.array_distinct(F.split(v, ""))) / F.greatest(F.length(v), F.lit(1)),
        "dictionary": covered / F.greatest(F.length(v), F.lit(1)),
        "path": flag(v.rlike("/.*/") | before.rlike("([/\\\\.@]|://\\S*)$") | after.rlike("^[/\\\\.@][A-Za-z0-9]")),
        "named_before": flag(before.rlike(_NAMED)),
        "assigned": flag(before.rlike("[=:]\\s*[\"']?$")),
        "quoted": flag(before.rlike("[\"']$") & after.rlike("^[\"']")),
        "identifier_before": flag(before.rlike("(?i)(commit|sha1|sha256|md5|uuid|isbn|order|invoice|phone|card|version)\\W*$")),
    }


def _pieces(text: Column) -> Column:
    """The text between candidates and the candidates themselves, in order."""
    return F.struct(F.split(text, CANDIDATE, -1).alias("between"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("hits"))


def _candidates(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    cut = docs.where(F.col("text").rlike(CANDIDATE)).select("id", F.md5("text").alias("digest"), _pieces(F.col("text")).alias("c"))
    around = F.transform(
        "c.hits",
        lambda hit, i: F.struct(
            hit.alias("value"),
            F.right(F.get("c.between", i), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get("c.between", i + 1), F.lit(CONTEXT_CHARS)).alias("after"),
            F.length(F.get("c.between", i)).cast("long").alias("skipped"),
        ),
    )
    return cut.select("id", "digest", F.posexplode(around).alias("position", "h")).select("id", "digest", "position", "h.*")


def label_findings(candidates: DataFrame) -> DataFrame:
    """Add ``label``: 1 where the issuer's format or an assignment to a named
    credential settles that it is a secret, 0 for plain numbers and words, and
    null where neither does."""
    v, before = F.col("value"), F.col("before")
    placeholder = F.length(F.regexp_replace(v, _DICTIONARY, "")) * 2 < F.length(v)
    secret = v.rlike(_ISSUED) | (before.rlike(_ASSIGNED) & ~placeholder)
    plain = placeholder | (v.rlike(_PLAIN) & ~before.rlike(_NAMED))
    return candidates.withColumn("label", F.when(secret, 1.0).when(plain, 0.0))


def find_secrets(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    labelled: DataFrame | None = None,
    train_rows: int = TRAIN_ROWS,
) -> DataFrame:
    """Secrets in whole texts, one row each.

    ``labelled`` holds findings to learn from (``value``, ``before``,
    ``after``, ``label`` 0 or 1); by default those that ``label_findings``
    settles, at most about ``train_rows``, drawn by a hash of the finding. With
    labels of one kind only, that label rule decides alone.

    Returns ``doc_id``, ``digest`` (MD5 of the text), ``position`` among the
    text's candidates, ``start`` and ``length`` in characters, ``probability``
    and ``value_sha256``; the secret itself is not repeated. Null and empty
    texts have none, repeated rows are reported once, null ids are kept as
    null, and other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "secrets")
    features = _features()
    found = label_findings(_candidates(documents, id_column, text_column)).dropDuplicates(["id", "digest", "position"])
    found = scratch.save(found.select("*", *[c.alias(f"f_{k}") for k, c in features.items()]), "candidates")
    if labelled is None:
        known = found.where("label is not null")
    else:
        known = labelled.select("*", *[c.alias(f"f_{k}") for k, c in features.items()]).where("label in (0, 1)")
    kinds = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(kinds) == 2:
        # Each kind gives up to half of the rows, since secrets are rare.
        share = F.when(F.col("label") == 1, train_rows / 2 / kinds[1]).otherwise(train_rows / 2 / kinds[0])
        drawn = known.where(drawn_by(F.xxhash64("value", "before", "after"), share))
        columns = VectorAssembler(inputCols=[f"f_{k}" for k in features], outputCol="features")
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11, labelCol="label", featuresCol="features")
        model = forest.fit(columns.transform(drawn).select("features", F.col("label").cast("double").alias("label")))
        found = model.transform(columns.transform(found)).withColumn("probability", vector_to_array("probability")[1])
    else:
        found = found.withColumn("probability", F.coalesce("label", F.lit(0.0)))

    size = F.length("value").cast("long")
    so_far = Window.partitionBy("id", "digest").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    placed = found.withColumn("start", F.sum(F.col("skipped") + size).over(so_far) - size)
    return placed.where("probability >= 0.5").select(
        F.col("id").alias("doc_id"), "digest", "position", "start", size.alias("length"), "probability", F.sha2("value", 256).alias("value_sha256")
    )


def redact_secrets(documents: DataFrame, secrets: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with every secret replaced, all other text unchanged.

    Only texts that hold candidates are joined to the findings; the rest of the
    table is not shuffled. Columns, their order and all rows stay.
    """
    text = documents[text_column]
    suspect = F.coalesce(text.rlike(CANDIDATE), F.lit(False))
    marks = secrets.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(F.collect_set("position").alias("_found"))
    joined = documents.where(suspect).join(marks, documents[id_column].eqNullSafe(marks["_id"]) & (F.md5(text) == marks["_digest"]), "left")
    joined = joined.withColumn("_c", F.when(F.col("_found").isNotNull(), _pieces(F.col(text_column))))
    hit = lambda i: F.when(F.array_contains("_found", i), F.lit(REPLACEMENT)).otherwise(F.coalesce(F.get("_c.hits", i), F.lit("")))
    clean = F.array_join(F.transform("_c.between", lambda part, i: F.concat(part, hit(i))), "")
    changed = joined.withColumn(text_column, F.coalesce(clean, F.col(text_column))).select(*documents.columns)
    return documents.where(~suspect).unionByName(changed)
