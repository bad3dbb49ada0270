"""Finding benchmark passages in a corpus by a prefix-filtered set join, in built-in functions only.

Each window of consecutive words of a benchmark item is a set of shingles, each tagged with its
offset. The window occurs where a stretch of as many document words contains enough of that set.

1. One pass over the corpus finds where the benchmark's shingles stand, and so how rare each is.
2. A stretch that holds enough of a window must hold some of its rarest shingles, so only that
   prefix of each window is joined to the places found.
3. The window must fit into the document at that place, and the prefix shingles found there must
   leave the required overlap within reach.
4. The remaining candidates are verified on the words themselves, so no hash decides a result.
"""

from fractions import Fraction
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from roadlake.functions.columns import as_column
from roadlake.llm.spans import (
    ROW_KEY,
    SPANS_TYPE,
    join_results,
    total_span_length,
    merge_spans,
    row_key,
)
from roadlake.operators.joins import broadcast_if_small, join_lookup, never_broadcast
from roadlake.workspace import materialize, scratch_tables

# A word: a run of ASCII letters and digits and of any characters beyond ASCII.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Add to each document the benchmark windows that occur in it.

    A window is `window_words` consecutive words of an item, or the whole of a shorter item. It
    occurs where the share `containment` of its shingles stands in place; at 1 that is word for
    word. Only A to Z are compared without case. Lists of up to `broadcast_rows` hashes are
    broadcast to spare a shuffle, and longer ones are joined.

    Adds `n_words`, the `hit_spans` of words inside occurrences, their total `n_hit`, the sorted
    distinct `item_ids` of the windows, and `contaminated`, replacing columns of these names. A null
    text has no words. An item with a null id hits words but is not listed. Every document row is
    judged whole and alone, whatever its id; an empty benchmark hits nothing.
    """
    if not 0 < containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "containment must be above 0 and at most 1, and word counts positive"
        )
    key = row_key(id_column, text_column)
    text = as_column(text_column)
    texts = documents.select(*key, text.alias("text"))
    items = benchmark.select(
        as_column(item_column).alias("item"),
        _tokenize(as_column(item_text_column)).alias("words"),
    )

    with scratch_tables() as store:
        item_windows = store(_explode_item_windows(items, window_words), "item-windows")
        windows = store(
            _build_window_sets(item_windows, shingle_words, containment), "windows"
        )
        members = store(_explode_window_shingles(windows), "window-shingles")
        places = store(
            _find_shingle_matches(texts, members, broadcast_rows), "shingle-places"
        )
        candidates = store(
            _generate_candidates(places, _select_prefix_shingles(members, places)),
            "candidates",
        )
        found = store(
            _verify_candidates(candidates, texts, windows, broadcast_rows),
            "occurrences",
        )
        findings = merge_spans(found).join(
            _aggregate_item_ids(found, windows, item_windows), ROW_KEY
        )
        findings = materialize(findings, "contamination").withColumnRenamed(
            "spans", "hit_spans"
        )

    nothing = {
        "hit_spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast(findings.schema["item_ids"].dataType),
    }
    n_words = coalesce(regexp_count(text, lit(_WORD)), lit(0)).cast("long")
    judged = join_results(
        documents, key, findings, nothing, before={"n_words": n_words}
    )
    return judged.withColumns(
        {
            "n_hit": total_span_length("hit_spans"),
            "contaminated": F.size("hit_spans") > 0,
        }
    )


def _tokenize(text: Column) -> Column:
    lowered = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _explode_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Each `item` with the `words` of each of its windows."""
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    cut = transform(starts, lambda start: F.slice("words", start, window_words))
    return items.select("item", explode(cut).alias("words")).filter(F.size("words") > 0)


def _build_window_sets(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """The distinct windows, numbered, with the `size` of their sets and the overlap `needed`."""
    share = Fraction(containment).limit_denominator()
    length = F.size("words")
    width = least(length, lit(shingle_words))
    size = (length - width + 1).cast("long")
    distinct = item_windows.select("words").distinct()
    return distinct.select(
        monotonically_increasing_id().alias("window"),
        "words",
        length.alias("length"),
        width.alias("width"),
        size.alias("size"),
        ceil(size * share.numerator / share.denominator).alias("needed"),
    )


def _explode_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Replace the `words` of each row by a row per `position` with the hash of its `shingle`."""
    count = greatest(F.size("words") - width + 1, lit(0))
    parts = [
        F.slice("words", shift + 1, count).alias(f"w{shift}") for shift in range(width)
    ]
    others = [column for column in rows.columns if column != "words"]
    exploded = rows.select(
        *others, posexplode(arrays_zip(*parts)).alias("position", "shingle")
    )
    return exploded.withColumn("shingle", xxhash64("shingle"))


def _collect_shingle_widths(windows: DataFrame) -> list[int]:
    """The shingle widths in use; only very short items have narrower ones than the rest."""
    return sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [1]


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    by_width = [
        _explode_shingles(windows.filter(col("width") == n), n)
        for n in _collect_shingle_widths(windows)
    ]
    return reduce(DataFrame.union, by_width).withColumnRenamed("position", "offset")


def _find_shingle_matches(
    texts: DataFrame, members: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Every `position` in the corpus at which a `shingle` of the benchmark stands."""
    split = texts.select(*ROW_KEY, _tokenize(col("text")).alias("words"))
    split = split.withColumn("n_words", F.size("words"))
    shingles = reduce(
        DataFrame.union,
        [_explode_shingles(split, n) for n in _collect_shingle_widths(members)],
    )
    wanted = broadcast_if_small(members.select("shingle").distinct(), broadcast_rows)
    return join_lookup(shingles, wanted, ["shingle"], "semi")


def _select_prefix_shingles(members: DataFrame, places: DataFrame) -> DataFrame:
    """The rarest shingles of each window: two more than an occurrence may lack."""
    frequencies = places.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        "frequency", "shingle", "offset"
    )
    prefix = least("size", col("size") - col("needed") + 2)
    return (
        join_lookup(members, frequencies, ["shingle"], "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter((col("rank") <= prefix) & col("frequency").isNotNull())
        .withColumn("needed_in_prefix", col("needed") - (col("size") - prefix))
        .select("shingle", "window", "offset", "length", "needed_in_prefix")
    )


def _generate_candidates(places: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The `start`s in the documents at which a `window` passes the length and position bounds."""
    fits = col("start").between(0, col("n_words") - col("length"))
    return (
        join_lookup(places, prefixes, ["shingle"])
        .withColumn("start", col("position") - col("offset"))
        .filter(fits)
        .groupBy(*ROW_KEY, "start", "window", "length", "needed_in_prefix")
        .count()
        .filter(col("count") >= col("needed_in_prefix"))
        .select(*ROW_KEY, "start", "window", "length")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, windows: DataFrame, broadcast_rows: int
) -> DataFrame:
    """The candidates whose stretch of the document really holds the needed shingles."""
    suspects = broadcast_if_small(candidates.select(ROW_KEY).distinct(), broadcast_rows)
    asked = candidates.groupBy(ROW_KEY).agg(
        collect_set(struct("start", "length")).alias("at")
    )
    split = (
        join_lookup(texts, suspects, ROW_KEY, "semi").transform(
            join_lookup, never_broadcast(asked), ROW_KEY
        )
        # As a generator's output the words are not split again for each stretch.
        .select(*ROW_KEY, "at", explode(array(_tokenize(col("text")))).alias("words"))
    )
    cut = transform(
        "at",
        lambda at: at.withField(
            "stretch", F.slice("words", at["start"] + 1, at["length"])
        ),
    )
    stretches = split.select(*ROW_KEY, inline(cut))

    in_place = F.filter(
        sequence(lit(1), col("size").cast("int")),
        lambda at: F.slice("stretch", at, col("width"))
        == F.slice("words", at, col("width")),
    )
    return (
        candidates.join(never_broadcast(stretches), [*ROW_KEY, "start", "length"])
        .join(windows.drop("length"), "window")
        .filter(F.size(in_place) >= col("needed"))
        .select(
            *ROW_KEY, "window", "start", (col("start") + col("length")).alias("end")
        )
    )


def _aggregate_item_ids(
    found: DataFrame, windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """For each row key, the `item_ids` that its windows come from."""
    sources = item_windows.join(windows, "words").select("window", "item")
    traced = found.select(*ROW_KEY, "window").distinct().join(sources, "window")
    return traced.groupBy(ROW_KEY).agg(
        sort_array(collect_set("item")).alias("item_ids")
    )
