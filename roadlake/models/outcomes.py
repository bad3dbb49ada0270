"""Fatality risk and severity models, trained on the years before a cutoff."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, greatest, lit, log2, when

from roadlake.functions.dates import utc_hour
from roadlake.functions.severity import SOURCE_LABELS, has_placeholder_label
from roadlake.models.logistic import fit_logistic
from roadlake.operators.rows import drop_incomplete

_FIRST_LIGHT_HOUR, _LAST_LIGHT_HOUR = 6, 18

# Larger counts are binned because they are too rare to model as separate categories.
_LARGEST_EXACT_COUNT = 6


def score_fatal_risk(silver: DataFrame, first_scored_year: int) -> DataFrame:
    """Predict `risk`, the probability of a fatality, for rows from `first_scored_year` onward.

    The only features are the circumstances and the people and vehicle counts. Rows with an
    unparseable death count are excluded. If the training data has no fatalities, every risk is 0.
    """
    df = drop_incomplete(silver, ["mortos"])
    is_fatal = col("mortos") > 0
    is_holdout = col("ano") >= first_scored_year
    model = fit_logistic(
        df.filter(~is_holdout), _circumstance_features(), is_fatal, default=False
    )
    return model.score(df.filter(is_holdout)).select(
        "id",
        "data_inversa",
        "uf",
        is_fatal.alias("is_fatal"),
        coalesce(col("chances")[True], lit(0.0)).alias("risk"),
    )


def predict_severity(typed: DataFrame, first_scored_year: int) -> DataFrame:
    """Return `predicted_label` for typed, unrepaired rows without using death or injury counts.

    Scores rows with the placeholder label, plus rows with a valid label from `first_scored_year`
    onward so accuracy can be evaluated. Defaults to the no-victims label if there is no training
    data.
    """
    unaccounted = col("pessoas").cast("long") - col("ilesos") - col("ignorados")
    features = {**_circumstance_features(), "unaccounted": _bin_count(unaccounted)}
    label = col("classificacao_acidente")
    has_label = label.isin(*SOURCE_LABELS)
    is_holdout = col("ano") >= first_scored_year
    model = fit_logistic(
        typed.filter(has_label & ~is_holdout), features, label, SOURCE_LABELS[-1]
    )
    return model.score(
        typed.filter(has_placeholder_label() | (has_label & is_holdout))
    ).select(
        "id",
        "data_inversa",
        "uf",
        label.alias("source_label"),
        col("likeliest").alias("predicted_label"),
    )


def _circumstance_features() -> dict[str, Column]:
    return {
        "type": col("tipo_acidente"),
        "cause": col("causa_acidente"),
        "weather": col("condicao_tempo"),
        "light": utc_hour("data_horario").between(_FIRST_LIGHT_HOUR, _LAST_LIGHT_HOUR),
        "people": _bin_count(col("pessoas")),
        "vehicles": _bin_count(col("veiculos")),
    }


def _bin_count(count: Column) -> Column:
    """Round large counts up to a power of two, and map null and negative counts to -1."""
    rounded = F.pow(2, ceil(log2(count))).cast("long")
    return when(count > _LARGEST_EXACT_COUNT, rounded).otherwise(
        greatest(count, lit(-1))
    )
