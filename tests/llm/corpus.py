"""Small test corpora. All texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "block bucket content count digest finding held_out ids kept key lang_pred length node owner position "
    "rank rest row salt score spans start text_hash weight winner word"
).split()

SYLLABLES = {
    "en": "th he in er an re on ing tion ly".split(),
    "de": "sch ung ein ich keit über zu lich äu ß".split(),
    "es": "ción os as que ñ ado ez rr mente í".split(),
}


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "dotted.name"])
    )


def make_edge_case_rows():
    """Return rows covering nulls in each column, empty and very long texts, ties, duplicate rows and a duplicate ID."""
    duplicate_text = generate_text("twice", 60)
    return [
        (1, generate_text(1, 80), "en", "web"),
        (2, None, "en", "web"),
        (3, "", None, None),
        (4, " \t\r\n\x0b\x0c", "de", "web"),
        (5, generate_text(5, 60_000, "de"), "de", "books"),
        (6, duplicate_text, "en", None),
        (6, duplicate_text, "en", None),
        (7, duplicate_text, None, "web"),
        (8, generate_text("one", 50, "es"), "es", "web"),
        (8, generate_text("other", 50, "es"), "es", "web"),
        (None, generate_text("unnamed", 40), "en", "web"),
        (None, None, None, None),
        (
            -(2**63),
            "Ünïcödé  ▁ ﬁ 😀 漢字 é \x00 <s> <|endoftext|>  two  blanks ",
            "en",
            "web",
        ),
        (2**63 - 1, "12345 !!! ...", "en", "web"),
    ]


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
