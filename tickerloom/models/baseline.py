"""An interpretable logistic regression baseline for the boosted-tree direction model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler

from tickerloom.models.direction import TrainingSet
from tickerloom.schemas import FEATURES

# L2 regularization strength: multiplies the sum of squared coefficients and makes the optimum unique.
REG_PARAM = 0.005


def fit_logistic_regression(
    training: TrainingSet, l2_penalty: float = REG_PARAM
) -> dict[str, float]:
    """Fit a weighted logistic regression to convergence and return its coefficients and intercept.

    Features are standardized by their unweighted mean and sample standard deviation, so coefficients
    are comparable. Constant features are scaled to 0. The intercept is not regularized.
    """
    assembled_df = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        training.rows
    )
    scaler = StandardScaler(
        inputCol="raw", outputCol="features", withMean=True, withStd=True
    )
    # MLlib halves the L2 penalty, and rescales it by weighted standard deviations by default.
    estimator = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-9,
    )
    model = estimator.fit(scaler.fit(assembled_df).transform(assembled_df))
    coefficients = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    return {**coefficients, "intercept": model.intercept}
