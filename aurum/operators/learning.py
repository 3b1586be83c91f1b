"""A learned match probability for record pairs, trained on steward verdicts.

The fixed score weighs only name similarity and ISIN equality.  Stewards'
verdicts let a logistic regression weigh every attribute the two records
share.  Features are built with Spark expressions (plus the Arrow-batched
Jaro-Winkler UDF for the three name-like columns) and the model is
Spark ML's distributed logistic regression, so training and scoring run
on the executors however many verdicts there are.

Verdicts whose ``(left_record_id + right_record_id) % 5`` is 0 are held
out for evaluation; the model never sees them.
"""

from __future__ import annotations

import dataclasses
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions.similarity import jaro_winkler_col
from aurum.functions.text import clean_code, clean_identifier, name_key
from aurum.operators.linkage import DEFAULT_MATCH, latest_verdicts, score_pairs
from aurum.session import checkpoint_dir

#: Residue of ``(left_record_id + right_record_id) % HOLD_OUT_MOD`` that is held out.
HOLD_OUT_MOD = 5
#: Columns compared for equality: -1 when both are present and differ, 1 when equal, 0 otherwise.
EQUALITY_FEATURES = [
    "isin", "cusip", "sedol", "ticker", "currency", "issuer_key", "lei", "country_of_issue",
    "maturity_date", "type_key",
]
#: Name-like columns compared with Jaro-Winkler.
SIMILARITY_FEATURES = ["name_norm", "legal_key", "issuer_key"]
FEATURES = (
    ["overall_score", "same_source"]
    + [f"eq_{c}" for c in EQUALITY_FEATURES]
    + [f"sim_{c}" for c in SIMILARITY_FEATURES]
)


def _record_values(silver: DataFrame) -> DataFrame:
    return silver.dropDuplicates(["record_id"]).select(
        "record_id", "record_source", "name_norm", "isin", "cusip", "sedol", "ticker", "currency",
        "country_of_issue", "maturity_date",
        name_key("legal_name").alias("legal_key"),
        name_key("issuer").alias("issuer_key"),
        clean_identifier("issuer_lei").alias("lei"),
        clean_code("asset_type").alias("type_key"),
    )


def _agreement(a: Column, b: Column) -> Column:
    return (
        F.when(a.isNull() | b.isNull(), F.lit(0.0))
        .when(a == b, F.lit(1.0))
        .otherwise(F.lit(-1.0))
    )


def pair_features(pairs: DataFrame, silver: DataFrame) -> DataFrame:
    """``pairs`` (``left_record_id, right_record_id, ...``) with one numeric column per feature."""
    rec = _record_values(silver)
    left = rec.select(*[F.col(c).alias(f"left_{c}") for c in rec.columns])
    right = rec.select(*[F.col(c).alias(f"right_{c}") for c in rec.columns])
    sided = pairs.join(left, "left_record_id").join(right, "right_record_id")
    scored = score_pairs(sided, DEFAULT_MATCH)
    feats = {
        "same_source": (F.col("left_record_source") == F.col("right_record_source")).cast("double"),
    }
    for c in EQUALITY_FEATURES:
        feats[f"eq_{c}"] = _agreement(F.col(f"left_{c}"), F.col(f"right_{c}"))
    for c in SIMILARITY_FEATURES:
        if c == "name_norm":
            feats["sim_name_norm"] = F.col("name_sim")
        else:
            feats[f"sim_{c}"] = jaro_winkler_col(f"left_{c}", f"right_{c}")
    return scored.withColumns(feats)


def labelled_pairs(reviews: DataFrame, silver: DataFrame) -> DataFrame:
    """Latest verdict per unordered pair with its features, ``label`` and ``held_out`` flag."""
    verdicts = latest_verdicts(reviews)
    out = pair_features(verdicts, silver)
    return out.withColumns(
        {
            "label": F.col("is_match").cast("double"),
            "held_out": ((F.col("left_record_id") + F.col("right_record_id")) % HOLD_OUT_MOD) == 0,
        }
    )


@dataclasses.dataclass
class PairClassifier:
    """A fitted model and its area under the ROC curve on the held-out verdicts."""

    model: PipelineModel
    held_out_auc: float | None
    baseline_auc: float | None

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``match_probability`` to rows built by :func:`pair_features`."""
        out = self.model.transform(features)
        prob = F.get(vector_to_array(F.col("probability")), 1)
        return out.withColumn("match_probability", prob.cast("double"))

    def save(self, path: str) -> None:
        """Store the model and its held-out scores under ``path``."""
        root = path.rstrip("/")
        self.model.write().overwrite().save(f"{root}/model")
        meta = {"held_out_auc": self.held_out_auc, "baseline_auc": self.baseline_auc, "features": FEATURES}
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{root}/metrics")


def _auc(df: DataFrame, score: str) -> float | None:
    labels = {r.label for r in df.select("label").distinct().collect()}
    if labels != {0.0, 1.0}:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(df))


def fit_pair_classifier(reviews: DataFrame, silver: DataFrame, reg: float = 0.01) -> tuple[PairClassifier, DataFrame]:
    """Train on the non-held-out verdicts; return the model and the scored held-out pairs."""
    checkpoint_dir(reviews.sparkSession)
    data = labelled_pairs(reviews, silver).checkpoint()
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=200),
        ]
    )
    model = pipe.fit(train)
    clf = PairClassifier(model, None, None)
    scored = clf.score(test)
    clf.held_out_auc = _auc(scored, "match_probability")
    clf.baseline_auc = _auc(scored, "overall_score")
    return clf, scored


def held_out_probabilities(reviews: DataFrame, silver: DataFrame) -> DataFrame:
    """``left_record_id, right_record_id, match_probability`` of every held-out pair."""
    _, scored = fit_pair_classifier(reviews, silver)
    return scored.select("left_record_id", "right_record_id", "match_probability")
