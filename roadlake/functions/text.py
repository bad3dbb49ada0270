"""Text normalisation for matching spelling variants."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim

from roadlake.functions.columns import ColumnOrName, as_column


def fold_spelling(text: ColumnOrName) -> Column:
    """Normalise text by stripping accents, lowercasing, and trimming and collapsing whitespace.

    Spark has no built-in Unicode normalisation, so that step runs in a pandas UDF. Apply this to
    distinct values rather than to every row.
    """

    # Defined locally so it is pickled by value and executors do not need the package installed.
    @pandas_udf("string")
    def decompose(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFD")

    unaccented = regexp_replace(decompose(as_column(text)), r"\p{M}", "")
    return trim(regexp_replace(lower(unaccented), r"\s+", " "))
