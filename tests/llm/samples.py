"""Small test corpora. All texts, including the garbled ones, are synthetic."""

import random

from entitylink.runtime import create_small_dataframe

# Extra columns whose names collide with those the operators use internally.
COLLIDING_COLUMNS = [
    "key",
    "doc",
    "count",
    "size",
    "length",
    "rank",
    "digest",
    "row",
    "copies",
    "a.b",
]
SCHEMA = "doc_id long, text string, source string, " + ", ".join(
    f"`{name}` string" for name in COLLIDING_COLUMNS
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "it's  two\tspaces \n and. commas,, x,y\r\nend ",
    "Ünï cödé İstanbul ΣΑΣ é ß 한글 하 漢字 😀  　x  y \x1c z\x00",
    "before <|endoftext|> between<|startoftext|>after <|endoftext|>",
    "a" * 3000,
    "ab " * 1500,
]


def random_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(1, 9)))
        for _ in range(num_words)
    ]


def replace_random_words(words: list[str], count: int, seed: int) -> list[str]:
    modified = list(words)
    for index in random.Random(seed).sample(range(len(words)), count):
        modified[index] = f"x{seed}y{index}"
    return modified


def table(spark, rows):
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows, in shuffled order."""
    padded_rows = [(*row, *[None] * (3 - len(row)), *COLLIDING_COLUMNS) for row in rows]
    random.Random(0).shuffle(padded_rows)
    return create_small_dataframe(spark, padded_rows, SCHEMA)


def create_documents_df(spark, texts):
    """Create a documents DataFrame using each text's index in `texts` as its `doc_id`."""
    return table(spark, list(enumerate(texts)))


def by_id(result):
    return sorted(result.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
