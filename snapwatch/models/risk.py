"""Predict the probability that a disclosure is silently edited or removed by the next snapshot.

A case is one disclosure in one snapshot, labelled by whether it changed in the next snapshot. A
logistic regression is trained on the cases whose label was known before the latest snapshot.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lead,
    lit,
    log,
    log1p,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType

from snapwatch.functions.dates import parse_iso_date
from snapwatch.functions.hashing import hash_sum
from snapwatch.operators.running import preceding_rows_window
from snapwatch.operators.series import (
    SnapshotSeries,
    date_literal,
    with_row_hash,
    filter_keyed_rows,
)
from snapwatch.operators.skew import lookup
from snapwatch.operators.timeline import disclosure_window
from snapwatch.schema import DISCLOSURE_KEY, schema_of
from snapwatch.session import checkpoint
from snapwatch.sources.tables import literal_table

FEATURES = (
    "operator_log_odds",
    "earlier_changes",
    "is_newcomer",
    "log_rows",
    "log_job_age",
)

_N_FOLDS = 10
# Weight of the prior, in cases, when smoothing an operator's change rate towards the overall rate.
_SMOOTHING_CASES = 20
_TYPICAL_ROWS = 10
_TYPICAL_JOB_AGE_DAYS = 730


def predict_change_risks(series: SnapshotSeries, model_path: str) -> DataFrame:
    """Train a model, save it at `model_path` and score the previous snapshot with the saved copy.

    `changed` is each disclosure's actual outcome in the latest snapshot. It is included for
    evaluation only; no data from that snapshot leaks into the model.
    """
    cases = build_risk_cases(series)
    fit(cases.filter("is_training")).save(model_path)
    return score(
        LogisticRegressionModel.load(model_path), cases.filter("NOT is_training")
    )


def build_risk_cases(series: SnapshotSeries) -> DataFrame:
    """Build cases with `features`, `changed` and `is_training` for all but the latest snapshot."""
    cases = checkpoint(_label_outcomes(series))
    job_age = coalesce(
        datediff("snapshot_date", "job_ended"), lit(_TYPICAL_JOB_AGE_DAYS)
    )
    # Features are centred so that a typical disclosure has the value 0.
    features = {
        "operator_log_odds": col("operator_log_odds"),
        "earlier_changes": log1p("n_earlier_changes"),
        "is_newcomer": col("is_newcomer").cast("double"),
        "log_rows": log(col("n_rows") / _TYPICAL_ROWS),
        "log_job_age": log(greatest(job_age, lit(1)) / _TYPICAL_JOB_AGE_DAYS),
    }
    return lookup(
        cases, _operator_log_odds(cases), ["operator", "fold"], rescan=True
    ).select(
        *DISCLOSURE_KEY,
        array(*(features[name] for name in FEATURES)).alias("features"),
        "changed",
        "is_training",
    )


def fit(cases: DataFrame) -> LogisticRegressionModel:
    """Fit the model, adding one all-zero case per class so that it is defined on any input."""
    schema = schema_of(("features", ArrayType(DoubleType())), ("label", DoubleType()))
    zeros = [0.0] * len(FEATURES)
    prior = literal_table(cases.sparkSession, schema, [(zeros, 0.0), (zeros, 1.0)])
    training = prior.coalesce(1).union(
        cases.select("features", col("changed").cast("double"))
    )
    estimator = LogisticRegression(regParam=1e-3, tol=1e-5, maxIter=50)
    return estimator.fit(
        checkpoint(training.withColumn("features", array_to_vector("features")))
    )


def score(model: LogisticRegressionModel, cases: DataFrame) -> DataFrame:
    """Return each case's predicted `risk` and its actual outcome."""
    scored = model.transform(cases.withColumn("features", array_to_vector("features")))
    risk = vector_to_array("probability")[1].alias("risk")
    return scored.select(*DISCLOSURE_KEY, risk, "changed")


def _label_outcomes(series: SnapshotSeries) -> DataFrame:
    next_version = lead(struct("snapshot_date", "version")).over(disclosure_window())
    unchanged_version = struct(col("next_date").alias("snapshot_date"), "version")
    preceding = preceding_rows_window(DISCLOSURE_KEY, ["snapshot_no"])
    versions = (
        with_row_hash(filter_keyed_rows(series.rows))
        .groupBy("snapshot_date", *DISCLOSURE_KEY)
        .agg(
            hash_sum("row_hash").alias("version"),
            count("*").alias("n_rows"),
            xxhash64(F.min("operator_name")).alias("operator"),
            F.min("job_end_date").alias("job_end_date"),
        )
    )
    return (
        series.with_calendar(versions)
        .withColumn("changed", ~next_version.eqNullSafe(unchanged_version))
        .filter(isnotnull("next_date"))
        .select(
            *DISCLOSURE_KEY,
            "snapshot_date",
            "operator",
            "n_rows",
            "changed",
            parse_iso_date("job_end_date").alias("job_ended"),
            count_if("changed").over(preceding).alias("n_earlier_changes"),
            ((count("*").over(preceding) == 0) & (col("snapshot_no") > 0)).alias(
                "is_newcomer"
            ),
            pmod(xxhash64(*DISCLOSURE_KEY, "snapshot_date"), lit(_N_FOLDS)).alias(
                "fold"
            ),
            (col("snapshot_date") < date_literal(series.previous)).alias("is_training"),
        )
        .withColumn("fold", when(col("is_training"), col("fold")).otherwise(_N_FOLDS))
    )


def _operator_log_odds(cases: DataFrame) -> DataFrame:
    """Target-encode each operator as the log odds ratio of its change rate to the overall rate.

    Training cases are encoded out of fold to prevent target leakage. Cases to be scored have a
    separate fold, so their encoding uses all training cases.
    """

    def log_odds(rate: Column) -> Column:
        return log(rate / (1 - rate))

    def out_of_fold_sum(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("operator")) - col(name)

    counts = (
        count_if("is_training").alias("n_cases"),
        count_if(col("is_training") & col("changed")).alias("n_changed"),
    )
    n_cases, n_changed = cases.agg(*counts).first()
    overall_rate = (n_changed + 1) / (n_cases + 2)
    rate = (out_of_fold_sum("n_changed") + _SMOOTHING_CASES * overall_rate) / (
        out_of_fold_sum("n_cases") + _SMOOTHING_CASES
    )
    log_odds_ratio = (log_odds(rate) - log_odds(lit(overall_rate))).alias(
        "operator_log_odds"
    )
    return (
        cases.groupBy("operator", "fold")
        .agg(*counts)
        .select("operator", "fold", log_odds_ratio)
    )
