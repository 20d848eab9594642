"""Synthetic test texts generated from a small set of syllables."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "key",
        "size",
        "Shard",
        "slot",
        "range",
        "rank",
        "ids",
        "fingerprint",
        "bands",
    ),
    *(
        "score",
        "label",
        "draw",
        "row_id",
        "unit",
        "count",
        "cell",
        "node",
        "start",
        "a.b",
    ),
]

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "é", "vo", "ni", "pe", "dor", "u"]


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, lines: int = 3) -> str:
    sentences = (
        " ".join(random_words(rng, rng.randint(4, 40))).capitalize()
        for _ in range(lines)
    )
    return "\n".join(f"{sentence}." for sentence in sentences)


def junk(rng: random.Random, lines: int = 3) -> str:
    """Generate low-quality text: symbol noise, all caps, a navigation menu or a repeated word."""
    corrupt = rng.choice(
        [
            lambda words: "### ".join(words),
            lambda words: "!! ".join(words).upper(),
            " | ".join,
            lambda words: " ".join([words[0]] * len(words)),
        ]
    )
    return "\n".join(
        corrupt(random_words(rng, rng.randint(10, 40))) for _ in range(lines)
    )


def abusive(rng: random.Random, lines: int = 3) -> str:
    """Generate prose with three mild insults as a proxy for toxic content."""
    tokens = prose(rng, lines).split(" ")
    for insult in rng.choices(["dolt", "nitwit", "oaf", "blockhead"], k=3):
        tokens.insert(rng.randrange(1, len(tokens)), insult)
    return " ".join(tokens)


def edge_case_documents() -> list[tuple]:
    """Return rows covering edge cases.

    Includes nulls in every column; empty, blank and very long texts; and duplicate texts and rows.
    """
    rng = random.Random(0)
    duplicate_text = prose(rng)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \n\t ", "a"),
        (4, duplicate_text, "b"),
        (4, duplicate_text, "b"),
        (5, duplicate_text, "c"),
        (None, prose(rng), "c"),
        (None, None, None),
        (6, prose(rng, lines=3000), "a"),
        (7, "x" * 70_000, "b"),
        (-8, "Übergröße 漢字 🙂\r\n\x00", "d"),
    ]
