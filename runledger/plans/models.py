"""Learned reports: failure risk of running tasks, duration anomalies, completion forecasts and
recurring error kinds.

Models are fitted with grouped aggregates (counts, approximate quantiles) and, for the failure
model, Spark ML's distributed logistic regression; scoring is a join against per-value tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.sources import tables as T

FINISHED = ["SUCCESS", "FAILED"]

# Features of a task run whose failure rates are learned, and the prior weight that pulls a
# rarely seen value's rate toward the overall rate.
FAILURE_FEATURES = ["task_id", "pipeline_id", "connection_id", "integration", "integration_job", "attempts"]
PRIOR_WEIGHT = 20.0


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def _task_features(tasks: DataFrame) -> DataFrame:
    return tasks.withColumn("attempts", F.col("number_of_attempts").cast("string"))


def _encodings(rows: DataFrame, base: float) -> dict[str, DataFrame]:
    """Per feature and value: failures ``f`` and rows ``n`` among the fitting rows."""
    return {
        feature: rows.where(F.col(feature).isNotNull()).groupBy(F.col(feature).alias("value")).agg(
            F.sum("failed").alias("f"), F.count("*").alias("n"))
        for feature in FAILURE_FEATURES
    }


def _encode(rows: DataFrame, counts: dict[str, DataFrame], base: float, leave_one_out: bool) -> DataFrame:
    """Replace each feature by the smoothed log-odds of failure of its value.

    With ``leave_one_out`` a fitting row's own label is taken out of its value's counts, so the
    encoding carries no trace of the label it will be fitted against.
    """
    out = rows
    prior = F.lit(PRIOR_WEIGHT * base)
    for feature, table in counts.items():
        t = table.select(F.col("value").alias(feature), F.col("f").alias("_f"), F.col("n").alias("_n"))
        out = out.join(t, feature, "left")
        f = F.coalesce(F.col("_f"), F.lit(0.0))
        n = F.coalesce(F.col("_n"), F.lit(0)).cast("double")
        if leave_one_out:
            own = F.when(F.col("_n").isNotNull(), F.col("failed")).otherwise(F.lit(0.0))
            f, n = f - own, n - F.when(F.col("_n").isNotNull(), 1.0).otherwise(0.0)
        rate = (f + prior) / (n + F.lit(PRIOR_WEIGHT))
        out = out.withColumn(f"e_{feature}", _logit(rate) - F.lit(_logit_value(base))).drop("_f", "_n")
    return out


@dataclass
class FailureModel:
    base: float
    counts: dict[str, DataFrame]
    classifier: object

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``failure_probability`` to task runs."""
        feats = _encode(_task_features(rows).withColumn("failed", F.lit(0.0)), self.counts, self.base, False)
        scored = self.classifier.transform(_assemble(feats))
        return scored.withColumn("failure_probability", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction", "failed",
            *[f"e_{f}" for f in FAILURE_FEATURES])


def _assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"e_{f}" for f in FAILURE_FEATURES], outputCol="features").transform(df)


def fit_failure_model(finished: DataFrame) -> FailureModel:
    """Fit failure odds from finished task runs.

    Each feature value is target-encoded by its smoothed failure log-odds (leave-one-out on the
    fitting rows), and a logistic regression learns how much each encoding counts, so correlated
    features (a task and its pipeline) are not counted twice.
    """
    rows = _task_features(finished).withColumn("failed", (F.col("status") == "FAILED").cast("double"))
    base = rows.agg(F.avg("failed").alias("p")).first()["p"]
    base = min(max(base if base is not None else 0.5, 1e-6), 1 - 1e-6)
    counts = _encodings(rows, base)
    train = _assemble(_encode(rows, counts, base, True))
    lr = LogisticRegression(featuresCol="features", labelCol="failed", regParam=0.05, maxIter=50)
    return FailureModel(base, counts, lr.fit(train))


def _logit_value(p: float) -> float:
    return math.log(p / (1 - p))


def task_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Score each RUNNING task run with its probability of failing, learned from finished ones."""
    tasks = T.stored(spark, root, "task_runs")
    finished = tasks.where(F.col("status").isin(*FINISHED))
    running = tasks.where(F.col("status") == "RUNNING")
    if finished.isEmpty():  # nothing to learn from: even odds
        model, scored = FailureModel(0.5, {}, None), running.withColumn("failure_probability", F.lit(0.5))
    else:
        model = fit_failure_model(finished)
        scored = model.score(running)
    return scored.select(
        "id", "pipeline_run_id", "task_name", "task_id", "connection_id", "started_at",
        F.round("failure_probability", 6).alias("failure_probability"),
        F.lit(model.base).alias("base_rate"),
    )


def _duration(start: str, end: str) -> Column:
    return (F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 1e6).cast("double")


# A run is anomalous when it lies more than this many scaled median absolute deviations from its
# pipeline's median duration. Pipelines with few runs borrow their spread from all pipelines, whose
# typical spread counts like that of this many runs.
ANOMALY_THRESHOLD = 3.5
BORROWED_RUNS = 10
QUANTILE_ACCURACY = 10000


def _completed(runs: DataFrame) -> DataFrame:
    return runs.select("pipeline_id", _duration("started_at", "completed_at").alias("d")).where("pipeline_id IS NOT NULL AND d IS NOT NULL")


def duration_norms(runs: DataFrame) -> DataFrame:
    """Per pipeline with a completed run: ``runs``, the ``median`` duration and the usual deviation from it (``mad``).

    The deviation is the median one relative to the median duration, averaged with that of all pipelines by number of runs.
    """
    d = _completed(runs)
    med = d.groupBy("pipeline_id").agg(F.count("*").alias("runs"), F.percentile_approx("d", 0.5, QUANTILE_ACCURACY).alias("median"))
    share = F.try_divide(F.abs(F.col("d") - F.col("median")), F.abs("median"))
    away = d.join(med.select("pipeline_id", "median"), "pipeline_id").select("pipeline_id", share.alias("share"))
    middle = F.coalesce(F.percentile_approx("share", 0.5, QUANTILE_ACCURACY), F.lit(0.0))
    usual = away.agg(middle.alias("usual")).first()["usual"]
    blended = (F.col("runs") * F.col("own") + BORROWED_RUNS * usual) / (F.col("runs") + BORROWED_RUNS)
    return med.join(away.groupBy("pipeline_id").agg(middle.alias("own")), "pipeline_id").select(
        "pipeline_id", "runs", "median", (blended * F.abs("median")).alias("mad")
    )


def run_duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Completed runs far outside their pipeline's normal duration (robust z-score on the MAD)."""
    runs = T.stored(spark, root, "pipeline_runs")
    d = runs.select("id", "pipeline_id", "run_status", "started_at", _duration("started_at", "completed_at").alias(
        "duration_seconds")).where(F.col("duration_seconds").isNotNull())
    scale = F.greatest(F.col("mad") * F.lit(1.4826), F.lit(1e-6))
    scored = d.join(duration_norms(runs), "pipeline_id").withColumn("score", (F.col("duration_seconds") - F.col("median")) / scale)
    return scored.where(F.abs("score") > ANOMALY_THRESHOLD).select(
        "id", "pipeline_id", "run_status", "started_at", "duration_seconds",
        F.col("median").alias("typical_seconds"), F.col("mad").alias("deviation_seconds"),
        F.round("score", 3).alias("score"),
        F.when(F.col("score") > 0, "slow").otherwise("fast").alias("direction"),
    )


# Durations of earlier runs are kept as this many evenly spaced quantiles per pipeline.
DURATION_QUANTILES = 200


def forecast_completion(runs: DataFrame) -> DataFrame:
    """When each running run will complete: ``id, pipeline_id, started_at, expected_seconds, predicted_completed_at, basis``.

    A run that has been going for some time is compared only with earlier runs that lasted longer than that: it is expected
    to take their median duration. They are those of its pipeline (``basis`` is ``pipeline``) or, if there are none, of all
    pipelines (``all_pipelines``). A run that has outlasted every earlier one is expected to go on for as long again
    (``age``). Now is the newest change in ``runs``, so no forecast lies before it.
    """
    now = runs.agg(F.max(F.greatest("updated_at", "created_at", "started_at", "completed_at")).alias("now")).first()["now"]
    spread = F.percentile_approx("d", [i / DURATION_QUANTILES for i in range(DURATION_QUANTILES + 1)], QUANTILE_ACCURACY)
    done = _completed(runs)
    everywhere = F.lit(done.agg(spread.alias("all")).first()["all"] or []).cast("array<double>")
    running = runs.where("run_status = 'RUNNING' AND started_at IS NOT NULL").select("id", "pipeline_id", "started_at")
    age = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.lit(now).cast("timestamp_ntz")) / 1e6
    aged = running.withColumn("age", age).join(done.groupBy("pipeline_id").agg(spread.alias("own")), "pipeline_id", "left")

    def usual(durations: Column) -> Column:
        longer = F.filter(durations, lambda d: d > F.col("age"))
        return F.get(longer, F.floor(F.size(longer) / 2).cast("int"))

    guesses = aged.select("*", usual(F.col("own")).alias("_own"), usual(everywhere).alias("_all"))
    expected = F.coalesce("_own", "_all", 2 * F.col("age"))
    return guesses.select(
        "id", "pipeline_id", "started_at", expected.alias("expected_seconds"),
        F.timestamp_add("MICROSECOND", F.ceil(expected * 1e6).cast("bigint"), F.col("started_at")).alias("predicted_completed_at"),
        F.when(F.col("_own").isNotNull(), "pipeline").when(F.col("_all").isNotNull(), "all_pipelines").otherwise("age").alias("basis"),
    )


def completion_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted completion of each running pipeline run, with the progress of its tasks beside it."""
    tasks = T.stored(spark, root, "task_runs").groupBy(F.col("pipeline_run_id").alias("id")).agg(
        F.count(F.when(F.col("status").isin("SUCCESS", "FAILED", "SKIPPED", "CANCELLED"), 1)).alias("tasks_finished"),
        F.count(F.when(F.col("status") == "RUNNING", 1)).alias("tasks_running"),
    )
    forecast = forecast_completion(T.stored(spark, root, "pipeline_runs"))
    return forecast.join(tasks, "id", "left").fillna(0, ["tasks_finished", "tasks_running"])


# Variable parts of error text, masked so messages of one kind share a template: UUIDs, hex
# ids, ISO timestamps, quoted strings, numbers, and runs of white space.
ERROR_MASKS = [
    (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "<uuid>"),
    (r"\b0x[0-9a-fA-F]+\b", "<hex>"),
    (r"\b[0-9a-fA-F]{16,}\b", "<hex>"),
    (r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?", "<ts>"),
    (r"'[^']*'", "'<str>'"),
    (r'"[^"]*"', '"<str>"'),
    (r"\d+(\.\d+)?", "<n>"),
    (r"\s+", " "),
]


def error_template(text: Column) -> Column:
    """A message with its variable parts masked, without its indented lines.

    Those are the frames of a traceback or the rest of a statement, which differ between errors of one kind.
    """
    out = F.regexp_replace(F.trim(text), r"\n[ \t]+[^\n]*", "")
    for pattern, repl in ERROR_MASKS:
        out = F.regexp_replace(out, pattern, repl)
    return F.trim(out)


def error_message_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Failure messages and tracebacks of task runs and operations grouped into recurring kinds."""
    tasks = T.stored(spark, root, "task_runs").where(F.col("status") == "FAILED")
    ops = T.stored(spark, root, "operations").where(F.col("operation_status") == "FAILED")
    texts = (
        tasks.select(F.lit("task_runs").alias("source"), "id", F.lit("message").alias("field"), F.col("message").alias("text"),
                     F.col("updated_at").alias("seen_at"))
        .unionByName(tasks.select(F.lit("task_runs").alias("source"), "id", F.lit("external_message").alias("field"),
                                  F.col("external_message").alias("text"), F.col("updated_at").alias("seen_at")))
        .unionByName(ops.select(F.lit("operations").alias("source"), "id", F.lit("message").alias("field"),
                                F.col("message").alias("text"), F.col("inserted_at").alias("seen_at")))
        .unionByName(ops.select(F.lit("operations").alias("source"), "id", F.lit("external_detail").alias("field"),
                                F.col("external_detail").alias("text"), F.col("inserted_at").alias("seen_at")))
        .where(F.col("text").isNotNull() & (F.trim("text") != ""))
    )
    templated = texts.withColumn("template", error_template(F.col("text")))
    return (
        templated.groupBy("template")
        .agg(
            F.count("*").alias("occurrences"),
            F.countDistinct("id").alias("records"),
            F.collect_set("source").alias("sources"),
            F.collect_set("field").alias("fields"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.min("text").alias("example"),
        )
        .select(F.xxhash64("template").alias("kind_id"), "template", "occurrences", "records",
                F.array_sort("sources").alias("sources"), F.array_sort("fields").alias("fields"),
                "first_seen", "last_seen", "example")
    )
