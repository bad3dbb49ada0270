"""Score records for anomalies to catch data quality issues that no validation rule covers.

Each record is scored on several facets. A facet is a value conditioned on a context, such as the
grid cell given the state. Its surprisal is -log2 of the value's relative frequency in that context.
Frequencies come from simple counts, so no training is needed and each score can be broken down by
facet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    lit,
    log2,
    struct,
    weekday,
    when,
    xxhash64,
)

from roadlake.functions.dates import utc_hour
from roadlake.functions.geo import grid_index, has_valid_coordinates
from roadlake.functions.severity import strip_label_accent
from roadlake.operators.joins import join_lookup
from roadlake.workspace import materialize

_OUTPUT_COLUMNS = ("id", "data_inversa", "uf", "municipio", "tipo_acidente")
_UNUSED_COLUMNS = (
    "horario",
    "br",
    "km",
    "condicao_tempo",
    "relato",
    "percentual_fatalidades",
)


def score_anomalies(silver: DataFrame) -> DataFrame:
    """Return each silver row's per-facet surprisal in bits, total score and top facet.

    Surprisal is measured in excess of the context's mean, so a context with many common values
    does not inflate the score. A `score` near 0 is typical; each extra bit means twice as rare.
    """
    facets = _facets()
    keys = []
    for name, (context, value) in facets.items():
        keys.append(_key(name, context).alias(f"{name}_context"))
        keys.append(_key(name, context + value).alias(name))
    df = materialize(silver.drop(*_UNUSED_COLUMNS), "records").select(
        *_OUTPUT_COLUMNS, *keys
    )
    surprisals = materialize(_compute_surprisal(df, list(facets)), "surprises")

    for name in facets:
        lookup = surprisals.filter(col("facet") == name).select(
            col("key").alias(name), col("bits").alias(f"{name}_bits")
        )
        df = join_lookup(df, lookup, [name])

    bits = {name: col(f"{name}_bits") for name in facets}
    top_facet = greatest(
        *(
            struct(value.alias("bits"), lit(name).alias("facet"))
            for name, value in bits.items()
        )
    )
    return df.select(
        *_OUTPUT_COLUMNS,
        sum(bits.values(), lit(0.0)).alias("score"),
        when(top_facet["bits"] > 0, top_facet["facet"]).alias("main_facet"),
        *bits.values(),
    )


def _facets() -> dict[str, tuple[list[Column], list[Column]]]:
    """Map each facet name to its context columns and value columns."""
    accident_type = col("tipo_acidente")
    deaths, minor, serious, uninjured, unknown = (
        col(name).cast("long")
        for name in ("mortos", "feridos_leves", "feridos_graves", "ilesos", "ignorados")
    )
    people_discrepancy = col("pessoas") - (
        deaths + minor + serious + uninjured + unknown
    )
    injured_discrepancy = col("feridos") - (minor + serious)
    cell = [
        when(has_valid_coordinates(), grid_index(name, 1))
        for name in ("latitude", "longitude")
    ]
    return {
        "size": ([accident_type], [col("pessoas"), col("veiculos")]),
        "scale": ([], [floor(log2(name)) for name in ("pessoas", "veiculos")]),
        "casualties": ([accident_type], [deaths, minor + serious]),
        "totals": ([], [people_discrepancy, injured_discrepancy]),
        "label": (
            [deaths > 0, minor + serious > 0],
            [strip_label_accent("classificacao_acidente")],
        ),
        "place": ([col("uf")], cell),
        "year": ([], [col("ano")]),
        "hour": ([weekday("data_inversa")], [utc_hour("data_horario")]),
        "type": ([], [accident_type, col("causa_acidente")]),
    }


def _key(facet: str, columns: list[Column]) -> Column:
    """Hash a facet's columns into a join key, adding null flags because `xxhash64` skips nulls."""
    return xxhash64(lit(facet), *columns, *(column.isNull() for column in columns))


def _compute_surprisal(df: DataFrame, facets: list[str]) -> DataFrame:
    """Compute the surprisal in excess of the context mean, in `bits`, per `facet` and `key`."""
    entries = [
        struct(
            lit(name).alias("facet"),
            col(f"{name}_context").alias("context"),
            col(name).alias("key"),
        )
        for name in facets
    ]
    counts = (
        df.select(inline(array(*entries))).groupBy("facet", "context", "key").count()
    )
    # The context size cancels out when the context mean is subtracted from log2(size / count).
    count = col("count")
    baselines = counts.groupBy("context").agg(
        (F.sum(count * log2(count)) / F.sum(count)).alias("typical")
    )
    bits = greatest(F.round(col("typical") - log2(count), 6), lit(0.0))
    return join_lookup(counts, baselines, ["context"]).select(
        "facet", "key", bits.alias("bits")
    )
