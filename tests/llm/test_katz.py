"""Test the Katz backoff model against a pure-Python implementation of the standard recursion."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tallyhouse.llm import katz
from tallyhouse.llm.katz import FALLBACK_DISCOUNT, MIN_DISCOUNT, KatzModel, train_katz
from tallyhouse.llm.ngrams import tokenize
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal

START, END = "start", "end"


def tokens_of(text):
    return [*(text or "").encode().lower().split(), END]


def ngrams(text, length):
    padded = [START] * (length - 1) + tokens_of(text)
    return [tuple(padded[i : i + length]) for i in range(len(padded) - length + 1)]


def build_reference_model(texts, order):
    counts = Counter(
        ngram
        for text in texts
        for length in range(1, order + 1)
        for ngram in ngrams(text, length)
    )
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    next_word_counts = defaultdict(dict)
    for ngram, count in counts.items():
        next_word_counts[ngram[:-1]][ngram[-1]] = count

    def discount_count(length, count):
        if count > 5:
            return count - MIN_DISCOUNT
        try:
            cutoff_correction = (
                6 * count_of_counts[length, 6] / count_of_counts[length, 1]
            )
            good_turing_count = (
                (count + 1)
                * count_of_counts[length, count + 1]
                / count_of_counts[length, count]
            )
            katz_count = (
                count
                * (good_turing_count / count - cutoff_correction)
                / (1 - cutoff_correction)
            )
        except ZeroDivisionError:
            katz_count = 0
        return (
            katz_count
            if 0 < katz_count <= count - MIN_DISCOUNT
            else count - FALLBACK_DISCOUNT
        )

    @cache
    def backoff_weight(history):
        remaining_mass = 1 - sum(
            probability((*history, word)) for word in next_word_counts[history]
        )
        return (
            remaining_mass
            / (
                1
                - sum(
                    probability((*history[1:], word))
                    for word in next_word_counts[history]
                )
            )
            if history
            else remaining_mass
        )

    @cache
    def probability(ngram):
        if ngram in counts:
            return discount_count(len(ngram), counts[ngram]) / sum(
                next_word_counts[ngram[:-1]].values()
            )
        return backoff_weight(ngram[:-1]) * (
            probability(ngram[1:]) if len(ngram) > 1 else 1
        )

    return probability


def generate_zipf_texts(seed, count, vocab_size=3000):
    rng = random.Random(seed)
    words = [f"W{n}" for n in range(vocab_size)]
    weights = [(n + 1) ** -1.3 for n in range(vocab_size)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 120)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(("order", "n_texts"), [(1, 150), (2, 3), (3, 150), (4, 40)])
def test_scores_match_reference_model(documents, collected, order, n_texts):
    training_texts = [
        *generate_zipf_texts(1, n_texts),
        *EDGE_CASE_TEXTS[:4],
        *["always the same"] * 9,
    ]
    eval_texts = [
        *training_texts[:5],
        *generate_zipf_texts(2, 20),
        *EDGE_CASE_TEXTS,
        "always the other",
        "w1 w0",
    ]
    rows = [*enumerate(eval_texts), (0, eval_texts[0]), (None, eval_texts[1])]
    corpus = tokenize(documents(*enumerate(training_texts)), block_bytes=5000)
    model = train_katz(corpus, order=order, partition_tokens=3000)

    probability = build_reference_model(training_texts, order)
    token_counts = Counter(
        token for text in training_texts for token in tokens_of(text)
    )
    result = collected(model.score(tokenize(documents(*rows), block_bytes=2000)))
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result:
        text = dict(rows)[row.doc_id]
        unigram_probs = [
            (token_counts[token] + 0.5)
            / (token_counts.total() + 0.5 * (len(token_counts) + 1))
            for token in tokens_of(text)
        ]
        assert (row.n_tokens, row.n_known) == (
            len(unigram_probs),
            sum(token in token_counts for token in tokens_of(text)),
        )
        assert row.unigram_log10 == pytest.approx(sum(map(math.log10, unigram_probs)))
        assert row.log10_probability == pytest.approx(
            sum(math.log10(probability(g)) for g in ngrams(text, order))
        )

    for history in [
        (START,) * 3,
        (b"w2", b"w1", b"w0"),
        (START, b"always", b"the"),
        (b"w0", b"w0", b"unheard"),
    ]:
        total = sum(
            probability((*history[4 - order :], word))
            for word in [*token_counts, b"unheard"]
        )
        assert total == pytest.approx(1, abs=1e-12)


def test_scores_are_independent_of_batch_size(spark, documents, monkeypatch):
    corpus = tokenize(
        documents(*enumerate(generate_zipf_texts(4, 100))).select("doc_id", "text"),
        block_bytes=2000,
    )
    held_out_corpus = tokenize(
        documents(*enumerate(generate_zipf_texts(5, 100))).select("doc_id", "text"),
        block_bytes=2000,
    )
    single_batch_df = train_katz(corpus).score(held_out_corpus)
    monkeypatch.setattr(
        "tallyhouse.llm.ngrams.WAVE_TOKENS_PER_CORE",
        2500 // spark.sparkContext.defaultParallelism,
    )
    assert_rows_equal(train_katz(corpus).score(held_out_corpus), single_batch_df)


def test_training_emits_ngrams_once_per_order(documents, monkeypatch):
    original_distinct_ngrams = katz._distinct_ngrams
    ngram_orders = []

    def spy_distinct_ngrams(corpus, summary, histories, counted):
        ngram_orders.extend(history_length + 1 for history_length in histories)
        return original_distinct_ngrams(corpus, summary, histories, counted)

    monkeypatch.setattr(katz, "_distinct_ngrams", spy_distinct_ngrams)
    train_katz(tokenize(documents((1, "a b c"), (2, "b c d"))))
    assert sorted(ngram_orders) == [1, 2, 3]


def test_backoff_weights_deduplicate_ngrams_across_blocks(
    spark, documents, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.llm.ngrams.WAVE_TOKENS_PER_CORE",
        500 // spark.sparkContext.defaultParallelism + 1,
    )
    texts = [*generate_zipf_texts(6, 5), *EDGE_CASE_TEXTS]
    training_rows = [*enumerate(texts), (None, texts[0]), (1, None)] * 3
    held_out_rows = [*enumerate(generate_zipf_texts(7, 10))]
    model = train_katz(
        tokenize(documents(*training_rows), block_bytes=300), partition_tokens=400
    )
    probability = build_reference_model([text for _, text in training_rows], 3)
    for rows, scores_df in [
        (training_rows, model.training_scores),
        (held_out_rows, model.score(tokenize(documents(*held_out_rows)))),
    ]:
        expected = [
            (doc_id, sum(math.log10(probability(g)) for g in ngrams(text, 3)))
            for doc_id, text in rows
        ]
        assert_rows_equal(scores_df.select("doc_id", "log10_probability"), expected)


def test_reloaded_model_reproduces_scores_for_long_text(spark, documents, tmp_path):
    path = str(tmp_path / "the model")
    corpus = tokenize(
        documents((1, " ".join(generate_zipf_texts(3, 4000))), (2, "W0")).select(
            "doc_id", "text"
        )
    )
    scores_df = train_katz(corpus, path).score(corpus)
    assert scores_df.agg({"n_tokens": "max"}).first()[0] > 200_000
    loaded_model = KatzModel.load(spark, path)
    assert_rows_equal(loaded_model.score(corpus), scores_df)
    assert_rows_equal(loaded_model.training_scores, scores_df)
    with pytest.raises(FileExistsError):
        train_katz(corpus, path)


def test_empty_corpora(documents):
    model = train_katz(tokenize(documents()))
    assert model.score(tokenize(documents())).count() == 0
    row = model.score(tokenize(documents((1, "two words")))).first()
    assert (row.n_tokens, row.n_known, row.unigram_log10, row.log10_probability) == (
        3,
        0,
        0,
        0,
    )
