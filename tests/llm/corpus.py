"""Builders for small test corpora. All texts, languages and insults here are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka ri mo tu ne sa lo pi".split(),
    "bb": "sch ung ein ber äu ich gen zu".split(),
    "cc": "да не то ст ов ра ли ко".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\n", "\x00", "12 + 7 = 19", "🚧", "É é", "x"]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate `n_words` random words of two to five syllables each."""
    lengths = rng.choices(range(2, 6), k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct))
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and internal columns."""
    internal_columns = [
        "id",
        "key",
        "node",
        "label",
        "size",
        "row",
        "_key",
        "_found",
        "_computed",
        "a.b",
    ]
    return df.withColumns(
        dict.fromkeys([*internal_columns, *extra_columns], lit("clutter"))
    )


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Compare all pairs and return each row's link count and its connected component's minimum id."""
    link_counts = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if is_linked(left, right):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            if components[left] is not components[right]:
                components[left] |= components[right]
                for row in components[right]:
                    components[row] = components[left]
    member_ids = (
        [ids[row] for row in component if ids[row] is not None]
        for component in components
    )
    return [
        (count, min(members, default=None))
        for count, members in zip(link_counts, member_ids)
    ]
