"""Small synthetic corpora with edge cases for the corpus operators."""

import random

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Names that operators use for output or temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "_key",
    "_found",
    "_fields",
    "_hot",
    "_row",
    "rest",
    "block",
    "words",
    "start",
    "a.b`c",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "12 34 !?",
    "Ünïcödé 東京 🙂 İ nbsp em",
    "nul\x00byte\x1cfs\x0bvt\x0cff\r",
)


def prose(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    """Generate random words of varying length and case, separated by mixed whitespace."""
    stems = ("ka", "Lo", "mé", "nu", "ß", "東")
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return "".join(
        f"{stems[n % 6] * (1 + n % 3)}{n}{rng.choice([' '] * 8 + ['\n', '\t '])}"
        for n in word_ids
    )


def generate_overlapping_documents(
    seed: int, count: int = 60
) -> list[tuple[int | None, str | None]]:
    """Generate documents with shared and self-repeated substrings, plus edge-case texts, IDs and duplicate rows."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        text = ""
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(
                [*texts[-8:], text, prose(rng, 60), prose(rng, 60, vocabulary=2)]
            )
            start = rng.randrange(len(source) // 2 + 1)
            text += source[start : start + rng.randint(20, 600)] + prose(
                rng, rng.randint(0, 20)
            )
        texts.append(text)
    texts += [*EDGE_CASE_TEXTS, texts[3], texts[3], "ab " * 400, "ab " * 90, "z" * 900]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    edge_case_id_rows = [
        (rows[6][0], texts[7]),
        (None, texts[8]),
        (None, None),
        (2**63 - 1, texts[9]),
        (-(2**63), texts[10]),
    ]
    return [*rows, rows[5], *edge_case_id_rows]
