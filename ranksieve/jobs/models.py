"""Jobs that train a Spark ML model, save it, and score all rows with the reloaded model.

Each job writes ``model`` and ``quality.json`` (holdout metrics) to a new folder.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ranksieve.operators.dedup.chunking import DEFAULT_CHUNKING, ChunkingConfig
from ranksieve.operators.dedup.store import Store
from ranksieve.operators.dedup.transfer import (
    LISTING_FEATURES,
    compute_stored_fractions,
    with_listing_features,
)
from ranksieve.operators.graph.spam import FEATURES, build_spam_features
from ranksieve.sources.filesystem import write_text_atomically, require_path_absent
from ranksieve.workspace import materialize, measure


def _fit_and_reload(
    pipeline: Pipeline, train_df: DataFrame, output: str
) -> PipelineModel:
    pipeline.fit(train_df).save(f"{output}/model")
    return PipelineModel.load(f"{output}/model")


def score_spam(
    edges: DataFrame, pages: DataFrame, holdout_condition: str, output: str
) -> DataFrame:
    """Train a link spam classifier on ``is_spam``, and return a ``spam_score`` for every vertex.

    ``holdout_condition`` is a SQL predicate on ``id``. Holdout labels are masked before features
    are built and are used only for evaluation. If there are no training labels, every score is 0.5.
    """
    spark = edges.sparkSession
    require_path_absent(spark, output)
    masked_pages = pages.selectExpr(
        "id",
        "site",
        "is_trusted",
        f"if({holdout_condition}, NULL, double(is_spam)) AS label",
    )
    features, train_metrics = measure(
        build_spam_features(edges, masked_pages), materialize, n_train="count(label)"
    )

    predictions = features.withColumn("spam_score", lit(0.5))
    if train_metrics["n_train"]:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(family="binomial", regParam=0.01, maxIter=30, tol=1e-4),
        ]
        train_df = features.filter("label IS NOT NULL")
        model = _fit_and_reload(Pipeline(stages=stages), train_df, output)
        predictions = model.transform(features).withColumn(
            "spam_score", vector_to_array("probability")[1]
        )

    role_sql = f"CASE WHEN is_spam IS NULL THEN 'unlabelled' WHEN {holdout_condition} THEN 'held_out' END"
    scores, eval_metrics = measure(
        predictions.join(pages.select("id", "is_spam"), "id", "left").selectExpr(
            "id",
            f"coalesce({role_sql}, 'train') AS role",
            "spam_score",
            "double(is_spam) AS label",
        ),
        materialize,
        held_out_spam="count_if(role = 'held_out' AND label = 1)",
        held_out_ordinary="count_if(role = 'held_out' AND label = 0)",
    )
    if all(eval_metrics.values()):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="spam_score")
        eval_metrics["area_under_roc"] = evaluator.evaluate(
            scores.filter("role = 'held_out'")
        )
    write_text_atomically(
        spark, f"{output}/quality.json", json.dumps({**train_metrics, **eval_metrics})
    )
    return scores.drop("label")


def predict_savings(
    files: DataFrame,
    store: Store,
    holdout_condition: str,
    output: str,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> DataFrame:
    """Train a model that predicts each file's already-stored fraction from listing metadata alone.

    ``holdout_condition`` is a SQL predicate on ``file_path`` that excludes files from training.
    Returns every non-empty file's actual ``known_share`` and its ``predicted_share``, which is 0
    if the training set is empty.
    """
    spark = files.sparkSession
    require_path_absent(spark, output)
    labelled = compute_stored_fractions(files, store.chunks, chunking).withColumn(
        "held_out", expr(holdout_condition)
    )
    features, train_metrics = measure(
        with_listing_features(labelled, store.parts),
        materialize,
        n_train="count_if(NOT held_out)",
        training_mean="coalesce(avg(if(held_out, NULL, known_share)), 0)",
    )

    predictions = features.withColumn("prediction", lit(0.0))
    if train_metrics["n_train"]:
        stages = [
            FeatureHasher(
                inputCols=list(LISTING_FEATURES), outputCol="features", numFeatures=512
            ),
            LinearRegression(labelCol="known_share", regParam=0.001, solver="normal"),
        ]
        model = _fit_and_reload(
            Pipeline(stages=stages), features.filter("NOT held_out"), output
        )
        predictions = model.transform(features)

    def holdout_mse_sql(prediction: object) -> str:
        return f"avg(if(held_out, pow(known_share - {prediction}, 2), NULL))"

    clipped_share_sql = "least(greatest(prediction, 0), 1) AS predicted_share"
    shares, eval_metrics = measure(
        predictions.selectExpr(
            "file_path", "held_out", "known_share", clipped_share_sql
        ),
        materialize,
        n_held_out="count_if(held_out)",
        mean_squared_error=holdout_mse_sql("predicted_share"),
        error_of_training_mean=holdout_mse_sql(train_metrics["training_mean"]),
    )
    write_text_atomically(
        spark, f"{output}/quality.json", json.dumps({**train_metrics, **eval_metrics})
    )
    return shares
