"""Two small learned helpers, trained and applied with Spark MLlib.

Both fit on labelled rows, report accuracy on a held-out split and score
every row, so their work is distributed like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from rollcall.session import checkpoint_dir

SEED = 7


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage once before fitting.

    Fitting passes over the rows many times (indexing, IDF, every optimizer
    iteration); a reliable checkpoint in the shared checkpoint folder keeps
    those passes from recomputing the extraction behind the rows, and
    survives the loss of an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def attendance_model(signups: DataFrame, holdout: float = 0.25) -> DataFrame:
    """Probability that a registrant attends, learned from sessions with a recorded outcome.

    Features: role, the days between signing up and the session, the
    session's start hour and weekday.  A registration counts once, as last
    read.  The fit is judged on the latest sessions: those of the last
    ``holdout`` of labelled registrations by date, which it does not see.
    Rows carry their label (if any), the probability, the prediction and the
    held-out accuracy, NULL when all outcomes are from one day.
    """
    key = ("state", "training_id", "schedule_id", "registration_id")
    newest = signups.groupBy(*key).agg(F.max(F.struct(
        "as_of_date", "status", "role", "attended", "session_date", "signup_date", "start_time")).alias("_n"))
    rows = newest.select(*key, "_n.*").filter(F.col("status").isNull() | (F.col("status") != "CANCELLED")).select(
        "as_of_date", "state", "registration_id", "training_id", "schedule_id", "role", "attended", "session_date",
        F.coalesce(F.datediff("session_date", F.to_date("signup_date")), F.lit(0)).cast("double").alias("lead_days"),
        F.coalesce(F.substring("start_time", 1, 2).try_cast("double"), F.lit(0.0)).alias("hour"),
        F.coalesce(F.dayofweek("session_date"), F.lit(0)).cast("double").alias("weekday"),
        F.when(F.col("attended") == "YES", 1.0).when(F.col("attended") == "NO", 0.0).alias("label"))
    rows = _materialize(rows.fillna({"role": "unknown"}))
    labelled = rows.filter(F.col("label").isNotNull())
    if labelled.select("label").distinct().limit(2).count() < 2:
        return rows.select("as_of_date", "state", "registration_id", "training_id", "schedule_id", "role", "attended",
                           F.lit(None).cast("double").alias("p_attend"),
                           F.lit(None).cast("boolean").alias("predicted_attend"),
                           F.lit(None).cast("double").alias("holdout_accuracy"))
    cut = labelled.select(F.percentile_approx("session_date", 1 - holdout)).first()[0]
    later = F.coalesce(F.col("session_date") > F.lit(cut), F.lit(False))
    train, test = labelled.filter(~later), labelled.filter(later)
    if train.select("label").distinct().limit(2).count() < 2:
        train, test = labelled, labelled.limit(0)
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="role", outputCol="role_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["role_ix"], outputCols=["role_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["role_vec", "lead_days", "hour", "weekday"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(train)
    scored_test = model.transform(test)
    accuracy = scored_test.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    scored = model.transform(rows)
    return scored.select(
        "as_of_date", "state", "registration_id", "training_id", "schedule_id", "role", "attended",
        vector_to_array("probability")[1].alias("p_attend"), (F.col("prediction") == 1.0).alias("predicted_attend"),
        F.lit(accuracy).cast("double").alias("holdout_accuracy"))


def incident_category_model(incidents: DataFrame, holdout: float = 0.25) -> DataFrame:
    """Suggested incident category from the narrative, learned from categorized reports.

    Categories are compared trimmed and lower-cased, so spelling variants
    of one category train together.  Every report gets a suggestion.
    """
    rows = _materialize(incidents.select("base_id", "record_id", "category",
                                         F.coalesce("description", F.lit("")).alias("text"),
                                         F.lower(F.trim("category")).alias("label_text")))
    labelled = rows.filter(F.col("label_text").isNotNull() & (F.col("label_text") != ""))
    classes = [r.label_text for r in labelled.select("label_text").distinct().limit(2).collect()]
    if len(classes) < 2:
        only = F.lit(classes[0] if classes else None).cast("string")
        return rows.select("base_id", "record_id", "category", only.alias("suggested_category"),
                           F.when(only.isNotNull(), F.lit(1.0)).alias("confidence"),
                           F.lit(None).cast("double").alias("holdout_accuracy"))
    train, test = labelled.randomSplit([1 - holdout, holdout], seed=SEED)
    if train.select("label_text").distinct().limit(2).count() < 2 or test.limit(1).count() == 0:
        train, test = labelled, None
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip").fit(labelled)
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)\W+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(maxIter=60, regParam=0.05, family="multinomial"),
    ])
    model = pipe.fit(indexer.transform(train))
    accuracy = None
    if test is not None:
        test_scored = model.transform(indexer.transform(test))
        accuracy = test_scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    labels = indexer.labels
    scored = model.transform(rows)
    label_of = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "base_id", "record_id", "category",
        F.get(label_of, F.col("prediction").cast("int")).alias("suggested_category"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        F.lit(accuracy).cast("double").alias("holdout_accuracy"))
