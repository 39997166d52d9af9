"""Linear models that predict firearm involvement and reporting delay for individual reports.

Each feature value is tokenized and hashed into a fixed-size vector, so reports with missing or
unseen values can still be scored. Reports with identical features are aggregated into one weighted
example, which does not change the optimum. A saved pipeline includes the tokenization stage, so it
can be applied directly to typed incidents.
"""

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import double, to_aliased_columns
from beatbook.functions.codes import day_part, is_firearm, method_codes
from beatbook.plans.models.holdout import split_train_test
from beatbook.plans.trends.delay import DELAY_DAYS
from beatbook.sources import files
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint, create_scratch_dir

NUM_FEATURES = 2**14
MAX_ITERATIONS = 200
MIN_PROBABILITY = 1e-6

_FEATURE_COLUMNS = ("crm_cd", "crm_cd_desc", "premis_desc", "area", "time_occ")
_FEATURE_EXPRS = {
    "offence": "crm_cd",
    "wording": "crm_cd_desc",
    "premises": "premis_desc",
    "area": "area",
    "day_part": day_part(),
}
_FIREARM_LABEL = f"int({is_firearm()} IS TRUE)"
_SOLVER_PARAMS = {"tol": 1e-4, "weightCol": "weight"}


def fit_firearm_model(
    incidents: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit a firearm-use classifier on offence and context features, excluding victim attributes."""
    method_tokens = (
        f"transform(coalesce({method_codes()}, array()), code -> hash('method', code))"
    )
    tokens_expr = f"concat({_feature_tokens_expr(**_FEATURE_EXPRS)}, {method_tokens})"
    examples = incidents.groupBy(
        *to_aliased_columns(tokens=tokens_expr, label=f"double({_FIREARM_LABEL})")
    )
    examples = examples.agg(*to_aliased_columns(weight="count(*)"))
    estimator = LogisticRegression(
        regParam=0.005, rawPredictionCol="", **_SOLVER_PARAMS
    )
    return _fit_pipeline(
        tokens_expr, examples, estimator.setMaxIter(max_iterations), prior_labels=2
    )


def score_firearm_use(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """Return each report's ``label`` and predicted ``probability``, clipped to exclude 0 and 1."""
    predictions = model.transform(incidents).withColumn(
        "chance", vector_to_array("probability")[1]
    )
    epsilon = double(MIN_PROBABILITY)
    clipped_probability = f"least(greatest(chance, {epsilon}), 1 - {epsilon})"
    return predictions.select(
        "dr_no",
        *to_aliased_columns(label=_FIREARM_LABEL, probability=clipped_probability),
    )


def fit_delay_model(
    incidents: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit a regression of log reporting delay on features known at the time of the offence."""
    tokens_expr = _feature_tokens_expr(
        **_FEATURE_EXPRS, weapon="left(weapon_used_cd, 1)"
    )
    examples = incidents.filter(f"{DELAY_DAYS} >= 0").groupBy(
        *to_aliased_columns(tokens=tokens_expr)
    )
    examples = examples.agg(
        *to_aliased_columns(label=f"avg(log1p({DELAY_DAYS}))", weight="count(*)")
    )
    estimator = LinearRegression(regParam=0.05, solver="l-bfgs", **_SOLVER_PARAMS)
    return _fit_pipeline(
        tokens_expr, examples, estimator.setMaxIter(max_iterations), prior_labels=1
    )


def score_reporting_delay(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """Return the actual and predicted delay for each report with a non-negative delay."""
    predictions = model.transform(incidents.filter(f"{DELAY_DAYS} >= 0"))
    predicted_days = "expm1(greatest(prediction, 0))"
    return predictions.select(
        "dr_no",
        *to_aliased_columns(delay_days=DELAY_DAYS, predicted_days=predicted_days),
    )


def _feature_tokens_expr(**feature_exprs: str) -> str:
    """Build a SQL array with one hash per (feature, value) pair; nulls get their own token."""
    tokens = (f"hash('{name}', {expr})" for name, expr in feature_exprs.items())
    return f"array({', '.join(tokens)})"


def _fit_pipeline(
    tokens_expr: str, examples: DataFrame, estimator: Estimator, prior_labels: int
) -> PipelineModel:
    """Fit a pipeline on examples with ``tokens``, ``label`` and ``weight`` columns.

    One featureless example per prior label is added as a weak prior, so empty or single-class data
    still gives finite coefficients. Raises ``RuntimeError`` if the iteration limit is reached.
    """
    prior = examples.sparkSession.range(prior_labels, numPartitions=1)
    examples = examples.union(prior.selectExpr("array()", "double(id)", "1L"))
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    model = estimator.fit(checkpoint(hasher.transform(examples).drop("tokens")))
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise RuntimeError(
            f"The model did not converge in {estimator.getMaxIter()} iterations."
        )
    tokenizer = SQLTransformer(
        statement=f"SELECT *, {tokens_expr} AS tokens FROM __THIS__"
    )
    return PipelineModel([tokenizer, hasher, model])


def _save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    files.require_safe_to_overwrite(spark, model_dir)
    model.write().overwrite().save(model_dir)


def predict_firearm_use(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train and save the firearm-use model, then score new incidents."""
    columns = (*_FEATURE_COLUMNS, "mocodes", "weapon_used_cd")
    train_df, test_df = split_train_test(DataFolder(spark, data_dir), *columns)
    model = fit_firearm_model(train_df, max_iterations)
    _save_model(spark, model, model_dir or create_scratch_dir(spark, "firearm-model"))
    return score_firearm_use(model, test_df)


def predict_reporting_delay(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train and save the reporting-delay model, then predict delays in days for new incidents."""
    columns = (*_FEATURE_COLUMNS, "date_rptd", "date_occ", "weapon_used_cd")
    train_df, test_df = split_train_test(DataFolder(spark, data_dir), *columns)
    model = fit_delay_model(train_df, max_iterations)
    _save_model(spark, model, model_dir or create_scratch_dir(spark, "delay-model"))
    return score_reporting_delay(model, test_df)
