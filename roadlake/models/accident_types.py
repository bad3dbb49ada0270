"""Predict an accident's type from its report text and circumstances.

Naive Bayes trains in a single pass, so it scales well to free text. The model is a table of counts
and scoring is a join against it, so there is no cap on the number of classes or vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    lit,
    log,
    log1p,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
)

from roadlake.functions.columns import most_frequent
from roadlake.operators.joins import join_lookup
from roadlake.operators.rows import drop_incomplete
from roadlake.schema import PLACEHOLDER
from roadlake.workspace import Store, materialize, scratch_tables

# Dirichlet smoothing: pseudo-tokens added to each type, following the corpus-wide distribution.
_PRIOR_TOKENS = 200

_CIRCUMSTANCE_COLUMNS = (
    "causa_acidente",
    "condicao_tempo",
    "veiculos",
    "classificacao_acidente",
)
_OUTPUT_COLUMNS = ("id", "data_inversa", "tipo_acidente")

# Sentinel token added to every row, so its count equals the row count.
_ANY_ROW = ""


def predict_types(bronze: DataFrame, first_scored_year: int) -> DataFrame:
    """Train on years before `first_scored_year` and return `predicted_type` for dated bronze rows.

    Scores rows whose type is null or the placeholder, plus labelled rows from `first_scored_year`
    onward so accuracy can be evaluated. The prediction is a type seen in training, or null if
    there is no training data.
    """
    df = drop_incomplete(bronze, ["ano"]).withColumn("tokens", _tokens())
    has_label = coalesce(col("tipo_acidente") != PLACEHOLDER, lit(False))
    is_training = has_label & (col("ano") < first_scored_year)
    train_df = df.filter(is_training).select(
        col("tipo_acidente").alias("type"), explode_outer("tokens").alias("token")
    )
    to_score = df.filter(~is_training).select(*_OUTPUT_COLUMNS, "tokens")

    with scratch_tables() as store:
        types, weights = _fit_naive_bayes(
            store(train_df.groupBy("type", "token").count(), "counts"), store
        )
        num_partitions = int(
            bronze.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        to_score = store(
            to_score.withColumn("row", monotonically_increasing_id()), "reports"
        )
        predictions = _predict(
            to_score.repartition(num_partitions, "row"), types, weights
        )
        result = to_score.join(predictions, "row", "left").select(
            *_OUTPUT_COLUMNS, "predicted_type"
        )
        return materialize(result, "predicted-types")


def _fit_naive_bayes(counts: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Return each type's log `prior` and `unseen` token penalty, and each seen token's `weight`."""
    types = counts.groupBy("type").agg(
        log(F.max("count")).alias("prior"),
        log(_PRIOR_TOKENS / (F.sum("count") + _PRIOR_TOKENS)).alias("unseen"),
    )
    types = store(types.withColumn("type_no", monotonically_increasing_id()), "types")
    token_prob = F.sum("count") / (counts.agg(F.sum("count")).first()[0] or 1)
    token_probs = counts.groupBy("token").agg(token_prob.alias("share"))
    weight = log1p(col("count") / (_PRIOR_TOKENS * col("share")))
    weights = join_lookup(join_lookup(counts, token_probs, ["token"]), types, ["type"])
    return types, store(
        weights.select("token", "type_no", weight.alias("weight")), "weights"
    )


def _predict(df: DataFrame, types: DataFrame, weights: DataFrame) -> DataFrame:
    tokens = df.select(
        "row", size("tokens").alias("n"), explode("tokens").alias("token")
    )
    grouped = join_lookup(tokens, weights, ["token"]).groupBy("row", "n", "type_no")
    weight_sums = grouped.agg(F.sum("weight").alias("weight")).join(types, "type_no")
    score = col("prior") + col("n") * col("unseen") + col("weight")
    return weight_sums.groupBy("row").agg(
        most_frequent("type", score).alias("predicted_type")
    )


def _tokens() -> Column:
    """Return the report's distinct words, one token per circumstance, and the sentinel token."""
    report = lower(coalesce("relato", lit("")))
    words = regexp_extract_all(report, lit(r"[\p{L}\p{M}]+"), 0)
    circumstances = [concat_ws("=", lit(name), name) for name in _CIRCUMSTANCE_COLUMNS]
    return array_union(words, array(*circumstances, lit(_ANY_ROW)))
