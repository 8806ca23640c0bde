"""Approval propensity: the chance that a raised preauth is approved.

Gradient-boosted trees (Spark ML; each boosting round is one distributed
pass over the training rows) over what is known when the preauth is raised:
speciality, scheme and their combination, package amount, hospital type and
status, patient age, gender and district. A logistic regression over the
same features is available as ``model="logistic"``. The label is 1
when the case ever reached the approved status group (CD17) in the action
log. Training uses the cases raised before ``cutoff``; every case with a
raised preauth is scored, so cases from the cutoff on are held out and serve
to measure the model (``holdout_auc``).

The features come from joins on case, patient and hospital keys and one
grouped pass over the log; nothing is collected to the driver except the
fitted model. Category levels are indexed by frequency with alphabetical
tie-breaks, unseen levels get their own slot, and the trees use a fixed seed,
so the same inputs always give the same model and scores.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.calendar import as_timestamp
from casewise.operators.status import reached_group
from casewise.sources import warehouse

CATEGORICAL = ["speciality", "scheme", "scheme_speciality", "hosp_type", "hosp_status", "gender", "district"]
NUMERIC = ["log_package", "log_package_sq", "package_missing", "age_years", "age_missing"]
DEFAULT_CUTOFF = "2025-04-01"
MAX_AGE = 120
TASK_ROWS = 20_000  # training rows of a task, at least
TASKS_PER_CORE = 4  # at most: every task reports to the driver in each of some hundred passes


def propensity_features(spark: SparkSession, source) -> DataFrame:
    """One row per case with a raised preauth: features, label and raise time."""
    t = warehouse(spark, source)
    approved = reached_group(t, "CD17").withColumn("label", F.lit(1.0))
    cases = t.cases.filter(F.col("cs_preauth_dt").isNotNull()).select(
        "case_id", "case_patient_no", "case_hosp_code", "cs_preauth_dt",
        F.coalesce("cs_dis_main_code", F.lit("none")).alias("speciality"),
        F.coalesce("patient_scheme", F.lit("none")).alias("scheme"),
        F.concat(F.coalesce("patient_scheme", F.lit("none")), F.lit("|"),
                 F.coalesce("cs_dis_main_code", F.lit("none"))).alias("scheme_speciality"),
        F.log1p(F.greatest(F.col("tot_pckg_amt").cast("double"), F.lit(0.0))).alias("_log_package"))
    age_ok = F.col("age").between(0, MAX_AGE)
    patients = t.patients.select(
        F.col("patient_id").alias("case_patient_no"),
        F.when(F.col("gender").isin("M", "Male"), "M").when(F.col("gender").isin("F", "Female"), "F")
        .otherwise(F.coalesce(F.upper(F.trim("gender")), F.lit("none"))).alias("gender"),
        F.coalesce("district_code", F.lit("none")).alias("district"),
        F.when(age_ok, F.col("age").cast("double")).alias("_age"))
    hospitals = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"),
                                   F.coalesce("hosp_type", F.lit("none")).alias("hosp_type"),
                                   F.coalesce("isactive_ap", F.lit("none")).alias("hosp_status"))
    rows = (cases.join(patients, "case_patient_no", "left").join(hospitals, "case_hosp_code", "left")
            .join(approved, "case_id", "left"))
    return rows.select(
        "case_id", "cs_preauth_dt", *[F.coalesce(c, F.lit("none")).alias(c) for c in CATEGORICAL],
        # Approval falls steeply with the package size above a point, so the
        # log amount enters with its square; a missing amount has its own flag.
        F.coalesce("_log_package", F.lit(0.0)).alias("log_package"),
        F.pow(F.coalesce("_log_package", F.lit(0.0)), 2).alias("log_package_sq"),
        F.col("_log_package").isNull().cast("double").alias("package_missing"),
        (F.coalesce("_age", F.lit(0.0)) / F.lit(100.0)).alias("age_years"),
        F.col("_age").isNull().cast("double").alias("age_missing"),
        F.coalesce("label", F.lit(0.0)).alias("label"))


def propensity_pipeline(model: str = "trees", reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep",
                              stringOrderType="frequencyDesc") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    if model == "logistic":
        clf = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                                 maxIter=100, standardization=True)
    else:
        clf = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=3, maxIter=40, stepSize=0.1,
                            subsamplingRate=1.0, seed=7)
    return Pipeline(stages=[*indexers, encoder, assembler, clf])


def fit_propensity(features: DataFrame, cutoff: str = DEFAULT_CUTOFF, model: str = "trees") -> PipelineModel:
    """Fit on cases raised before ``cutoff`` (kept in memory and disk while
    the optimiser makes its passes). The number of tasks in a pass is bounded by
    the cores, so what they send to the driver doesn't grow with the rows."""
    train = features.filter(F.col("cs_preauth_dt") < as_timestamp(f"{cutoff[:10]} 00:00:00"))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    most = TASKS_PER_CORE * train.sparkSession.sparkContext.defaultParallelism
    dealt = train.repartition(min(most, 1 + train.count() // TASK_ROWS), "case_id").sortWithinPartitions("case_id")
    dealt = dealt.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dealt.count()
        train.unpersist()
        return propensity_pipeline(model).fit(dealt)
    finally:
        train.unpersist()
        dealt.unpersist()


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(case_id, p_approved, label, cs_preauth_dt) for every featured case."""
    return model.transform(features).select(
        "case_id", vector_to_array("probability")[1].alias("p_approved"), "label", "cs_preauth_dt")


def approval_propensity_model(spark: SparkSession, source, cutoff: str = DEFAULT_CUTOFF,
                              model: str = "trees") -> DataFrame:
    """Every case with a raised preauth and its modelled approval chance."""
    features = propensity_features(spark, source)
    fitted = fit_propensity(features, cutoff, model)
    return score(fitted, features).select("case_id", "p_approved")


def holdout_auc(spark: SparkSession, source, cutoff: str = DEFAULT_CUTOFF, model: str = "trees") -> float:
    """Area under the ROC curve on the cases raised on or after ``cutoff``."""
    features = propensity_features(spark, source)
    fitted = fit_propensity(features, cutoff, model)
    held = score(fitted, features).filter(F.col("cs_preauth_dt") >= as_timestamp(f"{cutoff[:10]} 00:00:00"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_approved", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(held)
