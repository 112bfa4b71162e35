"""Operator category classification based on the accounts each operator files.

The model is multinomial naive Bayes over the set of account codes. Training is an aggregation and
prediction is a join, so the model is a regular table and scales to any chart of accounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.text import (
    empty_to_null,
    is_operator_id,
    normalize_operator_key,
)
from quarterbook.operators.accounts import accounts_in_use
from quarterbook.operators.joins import lookup_join
from quarterbook.sources.workspace import materialize, save

# Sentinel account added to every operator. Its weights are the class priors.
PRIOR_KEY = ""
# Operators whose ID ends in one of these digits are held out for testing.
TEST_SPLIT_DIGITS = ("0", "5")
# Weights are stored as integer millionths so that sums do not depend on the order of addition.
WEIGHT_UNIT = 1e-6


def classify_operators(
    ledger: DataFrame, registry: DataFrame, output_dir: str
) -> DataFrame:
    """Predict each operator's category. Saves ``model`` and test ``accuracy`` in ``output_dir``."""
    examples = materialize(
        build_labeled_accounts(ledger, registry), "operator-accounts"
    )
    model = save(fit(examples.filter("data_split = 'train'")), f"{output_dir}/model")
    predictions = save(predict(examples, model), f"{output_dir}/predictions")
    save(compute_test_accuracy(predictions), f"{output_dir}/accuracy")
    return predictions


def get_category_labels(registry: DataFrame) -> DataFrame:
    """Return the ``label`` of each ``operator_id`` with exactly one category in the registry."""
    category = empty_to_null(F.trim("modalidade"))
    return (
        registry.groupBy(
            normalize_operator_key("registro_operadora").alias("operator_id")
        )
        .agg(F.when(F.min(category) == F.max(category), F.min(category)).alias("label"))
        .dropna()
    )


def build_labeled_accounts(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each valid operator ID's distinct accounts, with its ``label`` and ``data_split``."""
    accounts = (
        accounts_in_use(ledger)
        .filter(is_operator_id("operator_id"))
        .withColumn("account", F.explode(F.array("account", F.lit(PRIOR_KEY))))
        .dropna()
        .distinct()
    )
    data_split = (
        F.when(F.isnull("label"), "unlabeled")
        .when(F.substring("operator_id", -1, 1).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    labeled = lookup_join(accounts, get_category_labels(registry), ["operator_id"])
    return labeled.withColumn("data_split", data_split)


def fit(examples: DataFrame) -> DataFrame:
    """Return ``(account, category, weight)`` rows of log-likelihoods with Laplace smoothing."""
    is_prior = F.col("account") == PRIOR_KEY
    counts = examples.groupBy("account", "label").count()
    account_counts = counts.groupBy("account").agg(
        _collect_map_by_label("count").alias("users")
    )
    label_totals = examples.groupBy("label").agg(F.count_if(~is_prior).alias("volume"))
    vocabulary_size = account_counts.agg(F.count_if(~is_prior)).scalar()

    num_operators = F.coalesce(F.try_element_at("users", "category"), F.lit(0))
    likelihood = F.when(is_prior, num_operators).otherwise(
        (num_operators + 1) / (F.col("volume") + vocabulary_size)
    )
    weight = (F.log(likelihood) / WEIGHT_UNIT).cast("bigint")
    return (
        account_counts.withColumn(
            "volumes", label_totals.agg(_collect_map_by_label("volume")).scalar()
        )
        .select("account", "users", F.explode("volumes").alias("category", "volume"))
        .select("account", "category", weight.alias("weight"))
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each operator's highest-scoring category, or null if the model is empty."""
    operator_cols = ["operator_id", "label", "data_split"]
    return (
        lookup_join(examples, model, ["account"])
        .groupBy(*operator_cols, "category")
        .agg(F.sum("weight").alias("score"))
        .groupBy(operator_cols)
        .agg(F.max(F.struct("score", "category"))["category"].alias("predicted"))
    )


def compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the test accuracy and the majority-class baseline."""
    label_stats = (
        predictions.filter("data_split = 'test'")
        .groupBy("label")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.expr("predicted = label")).alias("hits"),
        )
    )
    return label_stats.agg(
        F.sum("size").alias("operators"),
        (F.sum("hits") / F.sum("size")).alias("accuracy"),
        (F.max("size") / F.sum("size")).alias("majority_share"),
    )


def _collect_map_by_label(value_col: str) -> Column:
    """Aggregate ``value_col`` into a map keyed by label."""
    return F.map_from_entries(F.collect_list(F.struct("label", value_col)))
