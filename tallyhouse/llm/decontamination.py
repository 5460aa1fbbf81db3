"""Detect and remove benchmark passages in training documents, using only built-in DataFrame functions.

The benchmark's word windows (n-grams) are hashed into a broadcast lookup table. Every document window is joined
to it by hash, and matches are verified by comparing the words. Hits and word counts are then joined back to the
documents. Document text is shuffled only if the caller keeps that column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    map_from_entries,
    octet_length,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import (
    ascii_lower,
    attach,
    index_range,
    document_key,
    bind_once,
    text_or_empty,
    extract_words,
)
from tallyhouse.llm.scratch import stored

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_ROW_OVERHEAD_BYTES = 96


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    tolerated_percent: int = 5,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Mark the words in each document that are covered by a matching benchmark window.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item, or the whole
    item if it is shorter. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A lookup table larger than ``max_broadcast_bytes`` falls back to a shuffle join, with the same result.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (half-open word ranges), ``item_ids`` (distinct, sorted) and
    ``contaminated``, which is true when there is a match and at least ``tolerated_percent`` of the words are covered.

    Null or empty text has no words in either input. Duplicate documents each keep their row, and duplicate items
    count once. Items with a null id still match but are omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    occurrences = _occurrences(
        documents, _build_window_lookup(benchmark, window), max_broadcast_bytes
    )
    hit = when(col("item_ids").isNotNull(), struct("start", "length"))
    document_hits = occurrences.groupBy("key").agg(
        _merge_hit_spans(collect_set(hit)).alias("hit_spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        F.max("n_words").cast("long").alias("n_words"),
    )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    annotated = attach(documents, document_key(), document_hits).withColumn(
        "n_hit", n_hit
    )
    meets_threshold = 100 * col("n_hit") >= tolerated_percent * col("n_words")
    return annotated.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(df: DataFrame) -> DataFrame:
    """Drop the documents that ``find_contamination`` flagged as contaminated."""
    return df.where(~col("contaminated"))


def remove_contaminated_spans(df: DataFrame) -> DataFrame:
    """Remove the words matched by ``find_contamination`` from ``text``, along with their trailing separators."""
    spans = col("hit_spans")

    def drop_matched_words(words: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    prefix = regexp_extract(text_or_empty(), f"^[{_SEPARATORS}]*", 0)
    clean_words = bind_once(
        extract_words(text_or_empty(), f"{_WORD_PATTERN}[{_SEPARATORS}]*"),
        drop_matched_words,
    )
    return df.withColumn(
        "text",
        when(size(spans) > 0, concat_ws("", prefix, clean_words)).otherwise(
            col("text")
        ),
    )


def _normalised_words() -> Column:
    return extract_words(ascii_lower(text_or_empty()), _WORD_PATTERN).alias("words")


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per sliding window of ``length`` words."""
    starts = explode(index_range(size("words") - col("length") + 1))
    return df.withColumn("start", starts).withColumn(
        "words", F.slice("words", col("start") + 1, col("length"))
    )


def _build_window_lookup(benchmark: DataFrame, window: int) -> DataFrame:
    """Build a lookup table with one row per hash, mapping its windows (one, barring collisions) to their item ids."""
    items = benchmark.select("item_id", _normalised_words()).where(size("words") > 0)
    windows = _explode_windows(
        items.withColumn("length", least(size("words"), lit(window)))
    )
    distinct_windows = windows.groupBy("words").agg(
        collect_set("item_id").alias("item_ids")
    )
    entry = struct(array_join("words", " ").alias("phrase"), "item_ids")
    return stored(
        distinct_windows.groupBy(xxhash64("words").alias("hash")).agg(
            map_from_entries(collect_list(entry)).alias("items_by_phrase"),
            collect_set(size("words")).alias("lengths"),
            F.sum(
                octet_length(entry.cast("string"))
                + 8 * size("item_ids")
                + _ROW_OVERHEAD_BYTES
            ).alias("bytes"),
        )
    )


def _occurrences(
    documents: DataFrame, window_lookup: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return each verified occurrence of a benchmark window, with its document key, start and length.

    A document's first window is kept even without a match (with null ``item_ids``), so that every document reports
    ``n_words``. A document shorter than the window length is treated as a single window.
    """
    lengths, lookup_bytes = window_lookup.agg(
        array_distinct(flatten(collect_set("lengths"))), F.sum("bytes")
    ).first()
    lookup = window_lookup.select("hash", "items_by_phrase")
    if (lookup_bytes or 0) <= max_broadcast_bytes:
        lookup = broadcast(lookup)
    tokenised = documents.select(document_key().alias("key"), _normalised_words())
    with_lengths = tokenised.withColumn(
        "length", explode_outer(lit(sorted(lengths)).cast("array<int>"))
    )
    windows = _explode_windows(
        with_lengths.withColumns(
            {"n_words": size("words"), "length": least("length", size("words"))}
        )
    )
    candidates = windows.join(lookup, xxhash64("words") == col("hash"), "left")
    verified = candidates.withColumn(
        "item_ids", try_element_at("items_by_phrase", array_join("words", " "))
    )
    matched_or_first = verified.where(col("item_ids").isNotNull() | (col("start") == 0))
    return matched_or_first.select("key", "n_words", "start", "length", "item_ids")


def _merge_hit_spans(hits: Column) -> Column:
    """Merge a document's overlapping or adjacent hits into sorted, half-open word ranges."""

    def to_spans(positions: Column) -> Column:
        run_starts = F.filter(
            positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
        )
        run_ends = F.filter(
            positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
        )

    hit_positions = flatten(
        transform(hits, lambda hit: sequence(hit.start, hit.start + hit.length - 1))
    )
    return bind_once(sort_array(array_distinct(hit_positions)), to_spans)
