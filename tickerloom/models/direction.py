"""Price direction classifier: a single gradient-boosted tree model for all tickers."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.scores import predicted_class
from tickerloom.models import binned_boosting, mllib_trees, tree_scoring
from tickerloom.operators.splits import class_balance, filter_trainable_rows
from tickerloom.runtime import files
from tickerloom.runtime.parallel import run_concurrently
from tickerloom.runtime.scratch import ensure_shared_folder
from tickerloom.schemas import BAR_KEY, FEATURES

# Each level of each tree is a Spark job. Below this range, scheduling overhead dominates;
# above it, a task's data no longer fits comfortably in one core's share of the cache.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 2_000_000
_DEFAULT_TASK_COUNT = 32
# Below this row count, Python task startup overhead outweighs the speedup from binned boosting.
_MIN_PACKED_ROWS = 400_000

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class SingleClassError(ValueError):
    """Raised when the training data does not contain both positive and negative examples."""

    def __init__(self, up_rows: int, down_rows: int):
        super().__init__(f"Cannot train on {up_rows} rises and {down_rows} other rows.")
        self.row_count = up_rows + down_rows


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. The defaults match the weekly model.

    ``max_bins`` is the maximum number of bins used to discretize each feature.
    """

    n_estimators: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    seed: int = 42
    max_bins: int = 256


class TrainingSet(NamedTuple):
    """Training rows with finite features, a ``target`` label and a class-balancing ``weight``."""

    rows: DataFrame
    row_count: int
    positive_weight: float

    @property
    def total_weight(self) -> float:
        """The sum of all sample weights. Each class contributes half."""
        return 2 * self.row_count * self.positive_weight / (1 + self.positive_weight)


def build_training_set(df: DataFrame) -> TrainingSet:
    """Drop rows with infinite features and add class weights. Both classes must remain."""
    valid_df = filter_trainable_rows(df)
    up_rows, down_rows, positive_weight = class_balance(valid_df).first()
    if not (up_rows and down_rows):
        raise SingleClassError(up_rows, down_rows)
    weight = F.when(F.col("target") == 1, positive_weight).otherwise(1.0)
    weighted_df = valid_df.withColumn("weight", weight)
    return TrainingSet(weighted_df, up_rows + down_rows, positive_weight)


def _choose_task_count(training: TrainingSet) -> int:
    """Choose the task count from the row count alone.

    MLlib samples split thresholds per partition, so the task count affects the fitted model.
    """
    preferred_count = min(
        _DEFAULT_TASK_COUNT, math.ceil(training.row_count / _MIN_ROWS_PER_TASK)
    )
    return max(preferred_count, math.ceil(training.row_count / _MAX_ROWS_PER_TASK))


def _should_use_binned_boosting(training: TrainingSet) -> bool:
    return training.row_count >= _MIN_PACKED_ROWS


def _assembler(
    features: Sequence[str], output_column: str = "_vector"
) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output_column)


def _examples(
    training: TrainingSet, feature_lists: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Repartition and sort the training rows, and return one assembled DataFrame per feature list.

    The shared data is checkpointed unless it is only used to choose thresholds for binned boosting.
    """
    ensure_shared_folder(training.rows.sparkSession)
    vector_columns = {
        tuple(features): f"_vector{n}" for n, features in enumerate(feature_lists)
    }
    df = training.rows.repartition(
        _choose_task_count(training), *BAR_KEY
    ).sortWithinPartitions(*BAR_KEY)
    for features, column in vector_columns.items():
        df = _assembler(features, column).transform(df)
    df = df.select(*vector_columns.values(), "target", "weight")
    if not _should_use_binned_boosting(training):
        df = df.checkpoint()
    return [
        df.select(
            F.col(vector_columns[tuple(features)]).alias("_vector"), "target", "weight"
        )
        for features in feature_lists
    ]


def _build_estimator(settings: BoostingSettings) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="_vector",
        labelCol="target",
        weightCol="weight",
        maxIter=settings.n_estimators,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
        maxBins=settings.max_bins,
    )


def _bin_training_set(
    training: TrainingSet,
    examples: DataFrame,
    settings: BoostingSettings,
    features: Sequence[str],
) -> binned_boosting.BinnedDataset:
    dataset_stats = training.row_count, training.total_weight, len(features)
    thresholds = mllib_trees.candidate_cuts(
        _build_estimator(settings), examples, *dataset_stats
    )
    df = training.rows.select(
        *(F.col(name).cast("double") for name in features), "target"
    )
    return binned_boosting.build_binned_dataset(df, training.row_count, thresholds)


class DirectionModel:
    """Predicts the probability that a ticker's next bar closes higher."""

    def __init__(self, assembler: VectorAssembler, trees: GBTClassificationModel):
        self._assembler = assembler
        self._trees = trees

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        settings: BoostingSettings = BoostingSettings(),
        features: Sequence[str] = FEATURES,
    ) -> "DirectionModel":
        """Fit gradient-boosted trees.

        Rows are first repartitioned and sorted by key, so the model does not depend on input order
        or on the cluster. They are checkpointed to the shared directory, as is the training state
        every few trees. This makes executor loss cheap to recover from and keeps job lineage short.

        Large training sets use binned boosting, which is faster and produces the same trees, except
        where rounding breaks a tie between equally good splits.
        """
        return cls.fit_each(training, [(settings, features)])[0]

    @classmethod
    def fit_each(
        cls,
        training: TrainingSet,
        variants: Sequence[tuple[BoostingSettings, Sequence[str]]],
    ) -> list["DirectionModel"]:
        """Fit one model per (settings, features) pair concurrently, sharing the partitioned data.

        Variants with the same features, ``max_bins`` and seed also share thresholds and binned data.
        """
        spark = training.rows.sparkSession
        examples = _examples(training, [features for _, features in variants])
        fit_args = [(df, *variant) for df, variant in zip(examples, variants)]

        def get_binning_key(
            settings: BoostingSettings, features: Sequence[str]
        ) -> tuple:
            return settings.max_bins, settings.seed, *features

        binning_jobs = {
            get_binning_key(settings, features): partial(
                _bin_training_set, training, df, settings, features
            )
            for df, settings, features in fit_args
            if _should_use_binned_boosting(training) and settings.max_depth
        }
        binned = dict(
            zip(binning_jobs, run_concurrently(spark, *binning_jobs.values()))
        )

        def fit_variant(
            df: DataFrame, settings: BoostingSettings, features: Sequence[str]
        ):
            estimator = _build_estimator(settings)
            if not (binned and settings.max_depth):
                return cls(_assembler(features), estimator.fit(df))
            dataset = binned[get_binning_key(settings, features)]
            weights = mllib_trees.get_tree_weights(estimator)
            max_depth = settings.max_depth
            trees = binned_boosting.fit_boosted_trees(
                dataset, training.positive_weight, weights, max_depth
            )
            return cls(
                _assembler(features),
                mllib_trees.to_mllib_model(spark, estimator, trees, dataset.cuts),
            )

        return run_concurrently(
            spark, *(partial(fit_variant, *args) for args in fit_args)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str] = FEATURES
    ) -> "DirectionModel":
        """Load a saved model, raising if it is missing or its inputs do not match ``features``."""
        if not files.exists(spark, path):
            raise FileNotFoundError(f"There is no direction model at {path}.")
        model = cls(*PipelineModel.load(path).stages)
        if model.features != tuple(features):
            raise ValueError(
                f"The model at {path} reads {model.features}, not {tuple(features)}."
            )
        return model

    def save(self, path: str) -> None:
        """Save the trees and their feature order to a new directory."""
        PipelineModel([self._assembler, self._trees]).save(path)

    @property
    def features(self) -> tuple[str, ...]:
        """The model's input columns, in order."""
        return tuple(self._assembler.getInputCols())

    @property
    def settings(self) -> BoostingSettings:
        """The hyperparameters that the trees were actually trained with."""
        trees = self._trees
        return BoostingSettings(
            trees.getNumTrees,
            trees.getMaxDepth(),
            trees.getStepSize(),
            trees.getSeed(),
            trees.getMaxBins(),
        )

    def importances(self) -> dict[str, float]:
        """Return the normalized, gain-based importance of each feature."""
        return dict(
            zip(self.features, self._trees.featureImportances.toArray().tolist())
        )

    def cut_values(self) -> dict[str, list[float]]:
        """Return the threshold of every split, grouped by feature."""
        thresholds = {name: [] for name in self.features}
        thresholds_by_index = list(thresholds.values())
        for feature_index, threshold in _SPLIT_PATTERN.findall(
            self._trees.toDebugString
        ):
            thresholds_by_index[int(feature_index)].append(float(threshold))
        return thresholds

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_up`` and the ``predicted`` class. Splits route -inf left and +inf right."""
        margins = tree_scoring.predict_staged_margins(
            self._trees, self.features, [self._trees.getNumTrees]
        )
        scored_df = df.select("*", tree_scoring.probability(margins[0]).alias("p_up"))
        return scored_df.withColumn("predicted", predicted_class(F.col("p_up")))

    def score_without_each(
        self, df: DataFrame, fill_values: Mapping[str, float]
    ) -> DataFrame:
        """Score each row unchanged, and with each feature in turn replaced by its fill value.

        ``without`` names the ablated feature and is empty for the baseline. Each row is read and
        binned once for all variants.
        """
        feature_names = self.features
        ordered_fill_values = [fill_values[name] for name in self.features]
        margins = tree_scoring.predict_ablation_margins(
            self._trees, feature_names, ordered_fill_values
        )
        scored_df = df.select(
            "*", F.posexplode(margins).alias("_variant", "_margin")
        ).select(
            *df.columns,
            F.lit(["", *feature_names])[F.col("_variant")].alias("without"),
            tree_scoring.probability(F.col("_margin")).alias("p_up"),
        )
        return scored_df.withColumn("predicted", predicted_class(F.col("p_up")))

    def first_trees(self, count: int) -> "DirectionModel":
        """Return a model truncated to the first ``count`` trees, without refitting."""
        return DirectionModel(self._assembler, self._tree_range(0, count))

    def score_by_stage(self, df: DataFrame, step: int) -> DataFrame:
        """Return staged predictions for each row, after every ``step`` trees and after the last.

        ``trees`` is the number of trees used for ``p_up``. Each tree is evaluated once, because
        margins accumulate from one stage to the next.
        """
        num_trees = self._trees.getNumTrees
        tree_counts = [*range(step, num_trees, step), num_trees]
        margins = tree_scoring.predict_staged_margins(
            self._trees, self.features, tree_counts
        )
        return df.select("*", F.posexplode(margins).alias("_stage", "_margin")).select(
            *df.columns,
            F.lit(tree_counts)[F.col("_stage")].alias("trees"),
            tree_scoring.probability(F.col("_margin")).alias("p_up"),
        )

    def _tree_range(self, start: int, stop: int) -> GBTClassificationModel:
        """Build a model from a slice of the trees. MLlib exposes this constructor only in the JVM."""
        gateway = SparkSession.active().sparkContext._gateway
        java_model = self._trees._java_obj
        mllib = gateway.jvm.org.apache.spark.ml
        trees = gateway.new_array(
            mllib.regression.DecisionTreeRegressionModel, stop - start
        )
        gateway.jvm.System.arraycopy(java_model.trees(), start, trees, 0, stop - start)
        weights = gateway.jvm.java.util.Arrays.copyOfRange(
            java_model.treeWeights(), start, stop
        )
        sliced_java_model = mllib.classification.GBTClassificationModel(
            java_model.uid(),
            trees,
            weights,
            java_model.numFeatures(),
            java_model.numClasses(),
        )
        model = GBTClassificationModel(sliced_java_model)
        param_map = self._trees.extractParamMap({self._trees.maxIter: stop - start})
        for param, value in param_map.items():
            model.set(model.getParam(param.name), value)
        return model
