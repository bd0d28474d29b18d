"""Three-class sentiment model trained on manually labelled headlines."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.scores import SENTIMENT_CLASSES, signed_sentiment
from tickerloom.functions.text import truncate_for_scoring, tokenize
from tickerloom.runtime import files
from tickerloom.runtime.parallel import repartition_small_text
from tickerloom.runtime.scratch import cached

# Number of hashed features. Hashing bounds the model size without dropping any terms.
TERM_BUCKETS = 1 << 18
_REG_PARAM = 0.002
_MAX_ITERATIONS = 40


def filter_valid_labels(labelled_df: DataFrame) -> DataFrame:
    """Keep the rows whose label is one of the three sentiment classes."""
    return labelled_df.where(F.col("label").isin(*SENTIMENT_CLASSES))


def _with_terms(headlines: DataFrame) -> DataFrame:
    """Add each title's unigrams and bigrams. Bigrams distinguish "fails to beat" from "beat"."""
    tokens = F.col("_words")
    bigrams = F.transform(
        tokens, lambda word, i: F.concat(word, F.lit(" "), F.get(tokens, i + 1))
    )
    tokenized_df = headlines.withColumn(
        "_words", tokenize(truncate_for_scoring(F.coalesce("title", F.lit(""))))
    )
    return tokenized_df.withColumn(
        "_terms", F.concat(tokens, F.array_compact(bigrams))
    ).drop("_words")


class HeadlineModel:
    """Callable headline scorer using multinomial logistic regression on unigrams and bigrams."""

    def __init__(self, stages: PipelineModel):
        self._stages = stages

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, num_buckets: int = TERM_BUCKETS
    ) -> "HeadlineModel":
        """Train on rows with a ``title`` and a ``label``, ignoring rows with unknown labels."""
        class_index = (
            F.array_position(F.lit(list(SENTIMENT_CLASSES)), F.col("label")) - 1
        )
        valid_df = repartition_small_text(filter_valid_labels(labelled_df))
        train_df = _with_terms(valid_df).select("_terms", class_index.alias("_class"))
        hashing_tf = HashingTF(
            inputCol="_terms", outputCol="_counts", numFeatures=num_buckets, binary=True
        )
        classifier = LogisticRegression(
            featuresCol="_counts",
            labelCol="_class",
            rawPredictionCol="_margins",
            probabilityCol="_probabilities",
            predictionCol="_predicted",
            family="multinomial",
            regParam=_REG_PARAM,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        with cached(train_df):
            if train_df.select("_class").distinct().count() < 2:
                raise ValueError(
                    "A headline model needs examples of at least two classes."
                )
            return cls(Pipeline(stages=[hashing_tf, classifier]).fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HeadlineModel":
        """Load a saved model, raising ``FileNotFoundError`` if it does not exist."""
        if not files.exists(spark, path):
            raise FileNotFoundError(f"There is no headline model at {path}.")
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self._stages.save(path)

    def __call__(self, headlines: DataFrame) -> DataFrame:
        """Add each title's predicted ``label``, its probability ``score`` and signed ``sentiment``.

        Null titles cannot be scored and get a null label and a sentiment of 0.
        """
        has_title = F.col("title").isNotNull()
        classes = F.lit(list(SENTIMENT_CLASSES))
        label = F.when(has_title, F.get(classes, F.col("_predicted").cast("int")))
        score = F.when(has_title, F.array_max(vector_to_array("_probabilities")))
        score_columns = {
            "label": label,
            "score": score,
            "sentiment": signed_sentiment(label, score),
        }
        return (
            self._stages.transform(_with_terms(repartition_small_text(headlines)))
            .withColumns(score_columns)
            .drop("_terms", "_counts", "_margins", "_probabilities", "_predicted")
        )
