"""Models trained on triangle features: web spam classification and friend suggestion acceptance prediction.

Each job trains on the ``train`` subset, saves the model, scores every row with the saved model, and
evaluates it on the ``test`` subset. It writes the ``scores`` and ``quality`` tables to its output path.
"""

import logging
import uuid
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.numeric import ratio, total
from trisketch.operators.graph.neighbors import pair_closure
from trisketch.operators.graph.web import host_features
from trisketch.operators.ranking import running_totals
from trisketch.sources.table_store import Snapshot, TableStore
from trisketch.workspace import MaterializedResult, store

logger = logging.getLogger(__name__)

# Labeled rows whose id is a multiple of this value are held out as the test set.
TEST_SPLIT_MODULUS = 5
REGULARIZATION = 1e-3


def classify_spam_hosts(links: DataFrame, labels: DataFrame, path: str) -> Snapshot:
    """Score every linked host as ``host_id, subset, spam_probability``, given labels ``host_id, is_spam``."""
    count_columns = ("in_degree", "out_degree", "mutual_links", "degree", "triangles")
    features = {
        **{f"log_{name}": F.log1p(name) for name in count_columns},
        "reciprocity": ratio("mutual_links", "degree"),
        "clustering": F.col("clustering"),
        "neighbor_clustering": F.col("neighbor_clustering"),
    }
    hosts = host_features(links).join(labels, "host_id", "left")
    return train_and_score(
        hosts, "host_id", "is_spam", features, "spam_probability", path
    )


def predict_acceptance(edges: DataFrame, suggestions: DataFrame, path: str) -> Snapshot:
    """Score every suggestion between two distinct users as ``suggestion_id, subset, accept_probability``."""
    features = {
        **{
            f"log_{name}": F.log1p(name)
            for name in ("triangles_closed", "min_degree", "max_degree")
        },
        **{f"root_{name}": F.sqrt(name) for name in ("jaccard", "resource_allocation")},
        "closes_any": F.col("triangles_closed") > 0,
        "already_linked": F.col("already_linked"),
    }
    pairs = pair_closure(edges, suggestions.filter("src != dst"))
    return train_and_score(
        pairs, "suggestion_id", "accepted", features, "accept_probability", path
    )


def train_and_score(
    rows: DataFrame,
    id_column: str,
    label_column: str,
    features: Mapping[str, Column],
    score_column: str,
    path: str,
) -> Snapshot:
    """Fit a logistic regression to a boolean label and score all rows. Null labels form the ``unlabeled`` subset."""
    subset = (
        F.when(F.isnull(label_column), "unlabeled")
        .when(F.col(id_column) % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    examples = store(
        rows.select(
            id_column,
            subset.alias("subset"),
            F.col(label_column).cast("double").alias("label"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        ),
        positives="count_if(subset = 'train' AND label = 1)",
        negatives="count_if(subset = 'train' AND label = 0)",
    )
    model_path = f"{path}/models/{uuid.uuid4().hex}"
    _fit_pipeline(examples, list(features)).save(model_path)
    scored = PipelineModel.load(model_path).transform(examples.rows)
    table_store = TableStore(rows.sparkSession, path)
    with table_store.commit() as txn:
        txn.replace(
            "scores",
            scored.select(id_column, "subset", F.col("score").alias(score_column)),
        )
        test_metrics = evaluate_model(scored.filter("subset = 'test'")).withColumn(
            "model", F.lit(model_path)
        )
        logger.info(
            "quality on the test rows: %s",
            txn.replace("quality", test_metrics).first().asDict(),
        )
    return table_store.snapshot()


def evaluate_model(scored: DataFrame) -> DataFrame:
    """Return one row of ``examples, positives, roc_auc, mean_squared_error`` from a ``score`` and a 0/1 ``label``."""
    stats_by_score = scored.groupBy("score").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
        F.expr("count_if(label = 0) AS negatives_so_far"),
        F.expr("sum(pow(score - label, 2)) AS squared_error"),
    )
    ranked = running_totals(stats_by_score, ["score"], ["negatives_so_far"])
    positives = total("positives")
    negatives = total("negatives")
    return ranked.withColumn(
        "wins", F.expr("positives * (negatives_so_far - negatives / 2)")
    ).agg(
        (positives + negatives).alias("examples"),
        positives.alias("positives"),
        ratio(ratio(F.sum("wins"), positives), negatives).alias("roc_auc"),
        ratio(F.sum("squared_error"), positives + negatives).alias(
            "mean_squared_error"
        ),
    )


def _fit_pipeline(
    examples: MaterializedResult, feature_columns: list[str]
) -> PipelineModel:
    positives = examples.figures["positives"]
    negatives = examples.figures["negatives"]
    if positives and negatives:
        stages = [
            VectorAssembler(inputCols=feature_columns, outputCol="features"),
            # With so few features, Newton's method needs far fewer passes over the data than gradient descent.
            GeneralizedLinearRegression(
                family="binomial",
                regParam=REGULARIZATION,
                tol=1e-3,
                predictionCol="score",
            ),
        ]
    else:
        # A classifier needs both classes, so fall back to a constant score: the Laplace-smoothed positive rate.
        positive_rate = (positives + 1) / (positives + negatives + 2)
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {positive_rate}D AS score FROM __THIS__"
            )
        ]
    return Pipeline(stages=stages).fit(examples.rows.filter("subset = 'train'"))
