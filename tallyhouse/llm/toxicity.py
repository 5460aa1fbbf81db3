"""Score document toxicity by fuzzy matching against a lexicon learned from labels.

A word within a small edit distance of a term is a match, unless clean documents use it. The surrounding words indicate
whether the term is directed at someone or only quoted. A logistic model converts the weighted matches to a probability.
"""

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    explode,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import text_or_empty, expand_struct
from tallyhouse.llm.lexicon import MAX_TERM_LETTERS, NO_MATCH, STEM_WILDCARD, Lexicon
from tallyhouse.llm.scratch import stored
from tallyhouse.llm.shipping import broadcast_model
from tallyhouse.llm.texts import iter_chunk_slices

CONTEXT_WINDOW = 6
QUOTATION_MARKS = '"“”„«»'
# Reported-speech markers and second-person words in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called quote quoted word term insult slur sagte schrieb nannte wort begriff "
    "dit écrit traité mot terme dijo escribió llamó palabra término".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein bist tu toi vous tú eres usted".split()
)
# Weights for a match inside quotation marks, after a reported-speech marker, or near a second-person word.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 2.0

# Prior for the logistic model: the intercept, then one weight for matches at each edit distance.
PRIOR_COEFFICIENTS = (-3.0, 5.0, 4.0, 2.0)
PRIOR_VARIANCE = 4.0

STEM_LENGTHS = range(4, 9)
_TOKEN_PATTERN = re.compile(rf"\w++(?:[@$*!]\w++)*+|[{QUOTATION_MARKS}]")
# Decay factor applied to a toxic text's weight for each selected term it contains.
_UNEXPLAINED = 0.7
_CHUNK_BYTES = 2 << 20
_MAX_CACHED_WORDS = 400_000


class LexiconMatcher:
    """Finds and weights lexicon matches in texts, caching the edit distances of recently seen words."""

    def __init__(self, lexicon: Lexicon, allowlist: Iterable[str] = ()):
        self.lexicon = lexicon
        self.harmless = frozenset(allowlist)
        self._met, self._hits = set(), {}

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Return each text's context-weighted match counts per edit distance, and its matched words."""
        totals = np.zeros((len(texts), NO_MATCH))
        matched_words = []
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            token_lists = [tokenize_text(text) for text in texts[chunk].to_pylist()]
            distances = self._distances(set(chain.from_iterable(token_lists)))
            for total, tokens in zip(totals[chunk], token_lists):
                matched_words.append(sorted(distances.keys() & tokens))
                if matched_words[-1]:
                    positions = [
                        pos for pos, token in enumerate(tokens) if token in distances
                    ]
                    np.add.at(
                        total,
                        [distances[tokens[pos]] for pos in positions],
                        context_scores(tokens, positions),
                    )
        return totals, matched_words

    def _distances(self, words: set[str]) -> dict[str, int]:
        if len(self._met) > _MAX_CACHED_WORDS:
            self._met, self._hits = set(), {}
        uncached_words = list(words - self._met - self.harmless)
        distances = self.lexicon.distances(uncached_words)
        self._met.update(uncached_words)
        self._hits.update(
            (uncached_words[i], distances[i])
            for i in np.flatnonzero(distances < NO_MATCH)
        )
        return self._hits


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon matcher and logistic regression coefficients for the ``log1p`` of its weighted match counts."""

    matcher: LexiconMatcher
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``toxicity`` and ``toxic_words`` columns that ``score_toxicity`` adds."""
        evidence, words = self.matcher.evidence(texts)
        scores = _logistic(_build_features(evidence) @ self.coefficients)
        return pa.StructArray.from_arrays(
            [scores, pa.array(words, pa.list_(pa.string()))],
            ["toxicity", "toxic_words"],
        )


def tokenize_text(text: str) -> list[str]:
    """Split text into quotation marks and lowercased words, keeping obfuscated words such as ``st*pid`` intact."""
    return _TOKEN_PATTERN.findall(text.lower())


def context_scores(tokens: Sequence[str], positions: Sequence[int]) -> list[float]:
    """Return the weight of the match at each position, based on the ``CONTEXT_WINDOW`` tokens on either side."""
    quote_positions = [
        pos for pos, token in enumerate(tokens) if token in QUOTATION_MARKS
    ]
    scores = []
    for pos, quotes_before in zip(
        positions, np.searchsorted(quote_positions, positions)
    ):
        before = tokens[max(pos - CONTEXT_WINDOW, 0) : pos]
        after = tokens[pos + 1 : pos + 1 + CONTEXT_WINDOW]
        quote_pair = (
            quote_positions[quotes_before - 1 : quotes_before + 1]
            if quotes_before % 2
            else []
        )
        is_quoted = (
            len(quote_pair) == 2
            and min(abs(quote_pos - pos) for quote_pos in quote_pair) <= CONTEXT_WINDOW
        )
        is_reported = not REPORTED_SPEECH_WORDS.isdisjoint(before)
        is_addressed = not (
            is_quoted
            or is_reported
            or SECOND_PERSON_WORDS.isdisjoint([*before, *after])
        )
        scores.append(
            QUOTED**is_quoted * REPORTED**is_reported * ADDRESSED**is_addressed
        )
    return scores


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    known_terms: Iterable[str] = (),
    max_training_rows: int = 40_000,
    max_words: int = 100_000,
    min_documents: int = 3,
) -> ToxicityModel:
    """Learn a lexicon and calibrate its matches from documents and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The model is fitted on at most ``max_training_rows`` labeled ids, sampled by hash. Terms are selected from at most
    ``max_words`` candidates found in at least ``min_documents`` toxic texts, and added to ``known_terms``. The
    allowlist of benign near matches is also capped at ``max_words``. The coefficients are fitted on a 25% holdout
    with a lexicon learned from the rest, so that they are calibrated for unseen text.

    Null ids and labels are ignored. Texts are deduplicated and treated as toxic if any duplicate is labeled toxic.
    Without labels, the model uses only ``known_terms`` and the prior coefficients.
    """
    known_terms = [term.lower() for term in known_terms]
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_training_rows)
    )
    labeled_df = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = stored(labeled_df.groupBy("text").agg((F.max("toxic") > 0).alias("toxic")))

    def fit_matcher(train_df: DataFrame) -> LexiconMatcher:
        counts = stored(_count_document_frequencies(train_df))
        terms = _select_covering_terms(
            train_df,
            _find_candidate_terms(counts, min_documents, max_words),
            min_documents,
        )
        lexicon = Lexicon([*known_terms, *terms])
        return LexiconMatcher(lexicon, _build_allowlist(counts, lexicon, max_words))

    is_holdout = pmod(xxhash64("text"), 4) == 0
    coefficients = _fit_coefficients(
        fit_matcher(sample.where(~is_holdout)), sample.where(is_holdout)
    )
    return ToxicityModel(fit_matcher(sample), coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the distinct matched ``toxic_words``, in one pass over whole texts.

    Texts without matches, including null or empty ones, get the model's lowest score and an empty word list.
    """
    model_bc = broadcast_model(documents.sparkSession, model)

    @arrow_udf("toxicity DOUBLE, toxic_words ARRAY<STRING>")
    def predict(texts: pa.Array) -> pa.Array:
        return model_bc.value.predict(texts)

    return expand_struct(documents, predict(text_or_empty()))


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the toxic and clean texts that contain each word."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic_freq, total_freq = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                words = set(tokenize_text(text.as_py()))
                total_freq.update(words)
                toxic_freq.update(words if label.as_py() else ())
            columns = [
                list(total_freq),
                [toxic_freq.get(word, 0) for word in total_freq],
                list(total_freq.values()),
            ]
            yield pa.record_batch(
                columns,
                pa.schema(
                    {"word": pa.string(), "toxic": pa.int64(), "all": pa.int64()}
                ),
            )

    by_word = sample.mapInArrow(
        count_words, "word STRING, toxic BIGINT, all BIGINT"
    ).groupBy("word")
    return by_word.agg(
        F.sum("toxic").alias("toxic"), F.sum(col("all") - col("toxic")).alias("clean")
    )


def _find_candidate_terms(
    counts: DataFrame, min_documents: int, max_words: int
) -> dict[str, int]:
    """Return words and stems whose toxic count is at least four times their clean count, mapped to the clean count."""
    word = col("word")
    stems = [
        when(length(word) >= size, concat(word.substr(1, size), lit(STEM_WILDCARD)))
        for size in STEM_LENGTHS
    ]
    forms = array_compact(
        array(when(length(word).between(2, MAX_TERM_LETTERS), word), *stems)
    )
    term_counts = counts.withColumn("term", explode(forms)).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    candidates = term_counts.where(
        (col("toxic") >= min_documents) & (col("toxic") >= 4 * col("clean"))
    )
    return dict(
        candidates.orderBy(desc("toxic"), "term")
        .select("term", "clean")
        .take(max_words)
    )


def _select_covering_terms(
    sample: DataFrame, clean_counts: dict[str, int], min_gain: int
) -> list[str]:
    """Greedily select terms by marginal gain: their coverage of the toxic texts minus their clean count.

    A stem counts once for each distinct word it matches in a text. Benign words that happen to occur in a few toxic
    texts, or in near-duplicates of one, lose their gain once the toxic terms in those texts have been selected.
    """
    candidates_bc = broadcast_model(sample.sparkSession, frozenset(clean_counts))

    @arrow_udf("ARRAY<STRING>")
    def extract_candidates(texts: pa.Array) -> pa.Array:
        def match_words(words: set[str]) -> list[str]:
            stems = (
                word[:size] + STEM_WILDCARD
                for word in words
                for size in STEM_LENGTHS
                if size <= len(word)
            )
            return list(filter(candidates_bc.value.__contains__, chain(words, stems)))

        return pa.array(
            [match_words(set(tokenize_text(text.as_py()))) for text in texts],
            pa.list_(pa.string()),
        )

    postings = defaultdict(list)
    cover_counts = Counter()
    for text_id, (terms,) in enumerate(
        sample.where("toxic").select(extract_candidates("text")).collect()
    ):
        for term in terms:
            postings[term].append(text_id)

    def sort_key(term: str) -> tuple[float, bool, int, str]:
        gain = (
            math.fsum(
                _UNEXPLAINED ** cover_counts[text_id] for text_id in postings[term]
            )
            - clean_counts[term]
        )
        return -gain, term.endswith(STEM_WILDCARD), -len(term), term

    selected = []
    heap = sorted(map(sort_key, postings))
    while heap and -heap[0][0] >= min_gain:
        term = heap[0][-1]
        if sort_key(term) != heap[0]:
            heapq.heapreplace(heap, sort_key(term))
            continue
        heapq.heappop(heap)
        # A shorter stem of a selected term would double-count the same words.
        if not (
            term.endswith(STEM_WILDCARD)
            and any(other.startswith(term[:-1]) for other in selected)
        ):
            selected.append(term)
            cover_counts.update(postings[term])
    return selected


def _build_allowlist(counts: DataFrame, lexicon: Lexicon, max_words: int) -> list[str]:
    """Return near matches of lexicon terms that occur mostly in clean texts, most frequent first."""
    lexicon_bc = broadcast_model(counts.sparkSession, lexicon)

    @arrow_udf("BOOLEAN")
    def is_near_match(words: pa.Array) -> pa.Array:
        distances = lexicon_bc.value.distances(words.to_pylist())
        return pa.array((distances > 0) & (distances < NO_MATCH))

    near_matches = counts.where(col("clean") > col("toxic")).where(
        is_near_match("word")
    )
    return [
        word
        for word, in near_matches.orderBy(desc("clean"), "word")
        .select("word")
        .take(max_words)
    ]


def _fit_coefficients(matcher: LexiconMatcher, sample: DataFrame) -> tuple[float, ...]:
    """Fit MAP coefficients under a Gaussian prior by damped Newton steps, clipping negative match weights to zero.

    The prior scales fuzzy-match weights with the exact-match weight, so misspellings count even if no labeled
    text contains any.
    """
    matcher_bc = broadcast_model(sample.sparkSession, matcher)

    @arrow_udf("ARRAY<DOUBLE>")
    def compute_evidence(texts: pa.Array) -> pa.Array:
        return pa.array(
            matcher_bc.value.evidence(texts)[0].tolist(), pa.list_(pa.float64())
        )

    rows = sorted(
        sample.select(compute_evidence("text").alias("evidence"), "toxic").collect()
    )
    features = _build_features(
        np.array([row.evidence for row in rows]).reshape(-1, NO_MATCH)
    )
    labels = np.array([row.toxic for row in rows], float)
    prior = np.array(PRIOR_COEFFICIENTS)
    proportions = np.append(0, prior[1:] / prior[1])
    precision = np.linalg.inv(
        PRIOR_VARIANCE
        * (np.outer(proportions, proportions) + np.diag(proportions != 1))
    )
    coefficients = prior.copy()
    for _ in range(100):
        predicted = _logistic(features @ coefficients)
        gradient = features.T @ (labels - predicted) + precision @ (
            prior - coefficients
        )
        neg_hessian = (features.T * predicted * (1 - predicted)) @ features + precision
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), *np.maximum(coefficients[1:], 0).tolist()


def _build_features(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
