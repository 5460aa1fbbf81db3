"""Test lexicon automata against a reference edit distance, and lexicon training from labels. The insults are made up."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.lexicon import NO_MATCH, Lexicon, allowed_edits
from tallyhouse.llm.toxicity import (
    LexiconMatcher,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, prose

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["blorgface", "snerd", "quaffwit"]
SPELLINGS = st.text("abé", min_size=1, max_size=11)
TERMS = SPELLINGS | SPELLINGS.map("{}*".format)


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(TERMS, max_size=6), st.lists(st.text("abéx", max_size=16), max_size=30))
def test_automata_match_reference_edit_distance(terms, words):
    def compute_term_distance(word, term):
        candidates = (
            [word[:end] for end in range(len(word) + 1)]
            if term.endswith("*")
            else [word]
        )
        edits = min(
            edit_distance(candidate, term.rstrip("*")) for candidate in candidates
        )
        return edits if edits <= allowed_edits(term) else NO_MATCH

    expected = [
        min((compute_term_distance(word, term) for term in terms), default=NO_MATCH)
        for word in words
    ]
    assert Lexicon(terms).distances(words).tolist() == expected


def test_quoted_insults_score_lower_than_direct_abuse(documents):
    texts = [
        "You are a snerd.",
        "What a snerd.",
        'The sign read "snerd" there.',
        'They said "you snerd".',
        "Hi.",
    ]
    scored_df = score_toxicity(
        documents(*enumerate(texts)), ToxicityModel(LexiconMatcher(Lexicon(INSULTS)))
    )
    targeted, untargeted, quoted, reported, clean = (
        row.toxicity for row in scored_df.collect()
    )
    assert targeted > untargeted > 0.3 > quoted > reported > clean


def test_trained_model_flags_misspellings_but_not_similar_benign_words(
    frame, documents, collected
):
    rng = random.Random(1)
    toxic = [f"{prose(rng, 20)} {', '.join(rng.sample(INSULTS, 2))}" for _ in range(60)]
    clean = [prose(rng, 30) + " nerd" * (n % 3) for n in range(300)]
    labels_df = frame(
        LABELS_SCHEMA,
        *enumerate([1] * 60 + [0] * 300),
        (0, 1),
        (None, 1),
        (70, None),
        (999, 1),
    )
    model = train_toxicity_model(
        documents(*enumerate(toxic + clean), (None, "x"), (71, None)), labels_df
    )
    assert model.matcher.lexicon.terms == sorted(INSULTS)

    abusive = [
        "a Snerd",
        "bl0rgface",
        "what a qu*ffwit!",
        "snerrd",
        "fine " * 300_000 + "snerd",
    ]
    benign = ["a nerd", "the quaffing of wit", *EDGE_CASE_TEXTS]
    result = collected(
        score_toxicity(documents(*((None, text) for text in abusive + benign)), model)
    )
    assert [row.toxicity >= 0.3 for row in result] == [True] * len(abusive) + [
        False
    ] * len(benign)
    assert result[2].toxic_words == ["qu*ffwit"] and all(
        0 < row.toxicity < 1 for row in result
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_training_falls_back_to_known_terms_with_too_few_labels(
    frame, documents, labels
):
    model = train_toxicity_model(
        documents((1, "some text")),
        frame(LABELS_SCHEMA, *labels),
        known_terms=["Snerd"],
    )
    assert [
        row.toxicity >= 0.3
        for row in score_toxicity(documents((1, "snerd"), (2, "")), model).collect()
    ] == [1, 0]
    assert score_toxicity(documents(), model).count() == 0
