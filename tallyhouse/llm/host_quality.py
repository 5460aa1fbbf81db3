"""Document- and host-level quality filtering, using only built-in DataFrame functions.

A mostly low-quality site also publishes low-quality pages that happen to pass the rules. Failures are therefore
aggregated per host, and each host's failure rate is shrunk towards the corpus mean using a beta prior fitted to all
hosts. Two failing pages are not enough to reject a small site, but a thousand are.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    rtrim,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tallyhouse.llm.columns import (
    SPACE_SEPARATED_WORD,
    attach_with_skew_handling,
    index_range,
    bind_once,
    text_or_empty,
    expand_struct,
    extract_words,
)
from tallyhouse.llm.scratch import stored

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Bounds on prior strength, in documents: at least that of a uniform prior, and finite when all hosts have the same rate.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. The document thresholds follow Rae et al. (2021), appendix A."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3, 10)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a condition that is true when a document's metrics violate the rule."""
        n_words = col("n_words")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeated_percent * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": col("n_dup_lines")
            > self.max_duplicate_line_share * col("n_lines"),
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def measure_quality(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the rules. Words are split on ASCII whitespace. All metrics are 0 for null or empty text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words covered by a
    trigram that occurs more than once).
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(SPACE_SEPARATED_WORD))

    def build_metrics(parsed: Column) -> Column:
        counts = {
            "n_words": F.size(parsed.words),
            "word_chars": length(concat_ws("", parsed.words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": F.size(parsed.lines),
            "n_dup_lines": F.size(parsed.lines) - F.size(array_distinct(parsed.lines)),
            "n_repeat_words": _count_repeated_words(parsed.words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return expand_struct(
        documents,
        bind_once(
            struct(extract_words(text).alias("words"), lines.alias("lines")),
            build_metrics,
        ),
    )


def apply_quality_rules(
    metrics: DataFrame, *, origin: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply document- and host-level quality rules to the output of ``measure_quality``.

    ``origin`` names a column of URLs or host names. Adds ``host``, ``failed_rules``, ``base_failed`` (too short or
    repetitive), the columns of ``score_hosts``, and ``kept`` (the document passes every rule and its host is not
    rejected). The input is materialised once, so drop unneeded columns first.

    Documents without an origin have a null host, which is never rejected. Duplicate rows are counted and
    evaluated individually. Empty input produces empty output.
    """
    failures = rules.failures()
    result_columns = {
        "host": extract_host(col(origin)),
        "failed_rules": array_compact(
            array(*(when(failed, name) for name, failed in failures.items()))
        ),
        "base_failed": failures["too_short"] | failures["repetitive"],
    }
    evaluated = stored(metrics.withColumns(result_columns))
    host_scores = score_hosts(evaluated, rules.max_host_failure_rate).withColumnRenamed(
        "host", "key"
    )
    evaluated = attach_with_skew_handling(
        evaluated, col("host"), host_scores, "host_documents"
    )
    return evaluated.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~col("host_rejected")
    )


def score_hosts(documents: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed_rules`` per ``host`` into document and failure counts, a smoothed rate and a rejection flag."""
    host_counts = stored(
        documents.groupBy("host").agg(
            F.count("*").alias("host_documents"),
            count_if(F.size("failed_rules") > 0).alias("host_failures"),
        )
    )
    has_host = col("host").isNotNull()
    prior_mean, prior_strength = fit_beta_prior(host_counts.where(has_host))
    rate = (col("host_failures") + prior_mean * prior_strength) / (
        col("host_documents") + prior_strength
    )
    return host_counts.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": has_host & (rate > max_failure_rate),
        }
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (in documents) of a beta prior on failure rates by Kleinman's method of moments.

    The more overdispersed the host rates are, the weaker the prior. With fewer than two hosts, or when all
    documents pass or all fail, there is no variance to estimate and the strength is ``WEAKEST_PRIOR``.
    """
    size = col("host_documents").cast("double")
    failures = col("host_failures").cast("double")
    moments = (
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size * size),
        F.sum(failures * failures / size),
    )
    n_hosts, n_documents, n_failures, sum_squared_sizes, sum_weighted_squares = (
        host_counts.agg(*moments).first()
    )
    if not n_hosts:
        return 0.0, WEAKEST_PRIOR
    mean = n_failures / n_documents
    denominator = n_documents - sum_squared_sizes / n_documents - (n_hosts - 1)
    if denominator <= 0 or mean in (0, 1):
        return mean, WEAKEST_PRIOR
    chi_squared = (sum_weighted_squares - n_failures * mean) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / denominator
    strength = 1 / correlation - 1 if correlation > 0 else STRONGEST_PRIOR
    return mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def extract_host(origin: Column) -> Column:
    """Extract the lowercase host from a URL or host name, without user info, port, ``www.`` or ``m.``; null if absent."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:(?:www|m)\.(?=[^/?#.]+\.\w))?([^/?#:\s]*)"
    return nullif(
        rtrim(regexp_extract(lower(origin.cast("string")), pattern, 1), lit(".")),
        lit(""),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. N-grams are tagged with their position and sorted so duplicates are adjacent."""

    def build_tagged_ngram(start: Column) -> Column:
        return concat_ws(
            " ",
            *(words[start + offset] for offset in range(REPEAT_WINDOW)),
            start.cast("string")
        )

    def find_duplicates(tagged: Column) -> Column:
        def keep_adjacent_matches(ngrams: Column) -> Column:
            return F.filter(
                tagged,
                lambda _, i: ngrams[i].isin(get(ngrams, i - 1), get(ngrams, i + 1)),
            )

        return bind_once(
            transform(tagged, lambda entry: substring_index(entry, " ", REPEAT_WINDOW)),
            keep_adjacent_matches,
        )

    sorted_ngrams = sort_array(
        transform(index_range(F.size(words) - REPEAT_WINDOW + 1), build_tagged_ngram)
    )
    starts = transform(
        bind_once(sorted_ngrams, find_duplicates),
        lambda entry: substring_index(entry, " ", -1).cast("int"),
    )
    positions = flatten(
        transform(starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1))
    )
    return F.size(array_distinct(positions))
