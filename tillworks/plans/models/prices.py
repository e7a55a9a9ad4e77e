"""Estimate each product's price from its text and category.

The model is a ridge regression on log price. Products are split into folds by id, and each fold
is predicted by a model trained only on the other folds.
"""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.operators.lineage import pin_with_metrics
from tillworks.operators.tables import union_all
from tillworks.plans.models.categories import tokenize_product
from tillworks.session import run_concurrently

N_FEATURES = 1 << 16

# L2 penalty: a token seen in about this many examples has its coefficient shrunk by half.
RIDGE_PENALTY = 30.0

# The category token is repeated this many times so that regularization barely shrinks its effect.
CATEGORY_WEIGHT = 5


def estimate_price(products: DataFrame, n_folds: int = 3) -> DataFrame:
    """Return each product id with its actual price and an out-of-fold ``estimated_price``.

    Trains on products with a positive price. The estimate is null only if no other product has one.
    """
    category_tokens = F.array_repeat(
        F.concat_ws(":", F.lit("category"), "category"), CATEGORY_WEIGHT
    )
    tokenized = products.dropna(subset="id").select(
        "id",
        "price",
        F.when(F.col("price") > 0, F.log("price")).alias("label"),
        F.pmod(F.xxhash64("id"), n_folds).alias("fold"),
        F.concat(tokenize_product(), category_tokens).alias("terms"),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES
    )

    def summarize_training_labels(fold: int) -> Column:
        label = F.when(F.col("fold") != fold, F.col("label"))
        return F.struct(F.count(label), F.min(label), F.max(label))

    featurized, metrics = pin_with_metrics(
        hashing_tf.transform(tokenized).drop("terms"),
        n_examples=F.count("label"),
        label_sum=total("label"),
        training=F.array(*map(summarize_training_labels, range(n_folds))),
    )
    leave_one_out_mean = F.try_divide(
        metrics["label_sum"] - F.coalesce("label", F.lit(0.0)),
        metrics["n_examples"] - F.col("label").isNotNull().cast("int"),
    )

    def predict_fold(fold: int) -> DataFrame:
        n_examples, min_label, max_label = metrics["training"][fold]
        holdout = featurized.filter(F.col("fold") == fold)
        log_price = leave_one_out_mean
        if n_examples:
            regression = LinearRegression(
                regParam=RIDGE_PENALTY / n_examples,
                standardization=False,
                solver="l-bfgs",
                maxIter=30,
            )
            model = regression.fit(
                featurized.filter(F.col("fold") != fold).dropna(subset="label")
            )
            holdout = model.transform(holdout)
            log_price = F.least(
                F.greatest("prediction", F.lit(min_label)), F.lit(max_label)
            )
        return holdout.select("id", "price", F.exp(log_price).alias("estimated_price"))

    return union_all(
        run_concurrently(products.sparkSession, predict_fold, range(n_folds)).values()
    )
