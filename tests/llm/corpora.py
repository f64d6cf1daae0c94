"""Small test corpora consisting mostly of edge cases. All texts and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = """row key group text_hash fingerprint score blob findings terms entry position count block start anchor id
    label quality training draw others""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui rö su ta".split()


def generate_text(seed, n_words, syllables=_SYLLABLES):
    """Generate text from random pseudo-words. Texts with different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


BENCHMARK_ITEMS = [
    (10, generate_text("long item", 30)),
    (9, generate_text("long item", 14).upper()),
    (9, "Who wrote it?"),
    (None, "nameless item"),
    (3, "la la la"),
    (4, "no document has this"),
    (5, None),
    (6, "?!"),
]


def make_edge_case_rows():
    """Return (id, text) pairs with nulls, repetition, duplicates, shared passages, unusual whitespace and a very long text."""
    base_text = generate_text("base", 900)
    passage = generate_text("passage", 60)
    return [
        (40, None),
        (41, ""),
        (42, " \t\r\n\x0b\x0c"),
        (None, None),
        (43, "one"),
        (44, "Two WORDS"),
        (45, "two words"),
        (
            46,
            "ÉÀ \u00a0no\u2003break \x1c \x85 İ \u212a 🍷 漢字 nul\x00byte END <|endoftext|> it's  \n\n ",
        ),
        (7, base_text),
        (7, base_text),
        (-3, base_text),
        (2**62, base_text + " more"),
        (None, base_text.replace(" ", "\n  ")),
        (None, generate_text("nameless", 40)),
        (8, f"{generate_text(1, 30)} {passage} {generate_text(2, 30)}"),
        (8, generate_text("same id", 50)),
        (
            9,
            f"{passage}\n{generate_text(3, 25)}\n{passage}\n\n\n{generate_text(3, 25)}",
        ),
        (10, " ".join(passage.split()[:20])),
        (11, " ".join(passage.split()[:19])),
        (12, "la " * 700),
        (13, "z" * 1000),
        (14, "# menu | <b> $5 & 100% *" + generate_text(4, 30)),
        (15, f"{generate_text(5, 20)} {BENCHMARK_ITEMS[0][1]}, {generate_text(6, 20)}"),
        (16, f"{generate_text(7, 57)} WHO, wrote-it"),
        (17, f"{generate_text(8, 58)} who wrote it"),
        (18, "a nameless item"),
        (
            19,
            f'🍷 API_key = "{"0a1b" * 6}" and AKIA{"EXAMPLE0" * 2}, token: short {"f" * 15} {"e" * 16}',
        ),
        (
            20,
            f"{generate_text('very long', 40_000)} {passage} passwd=made-up-password who wrote it",
        ),
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (id, text) pairs, with the ``documents`` schema plus conflicting column names."""
    return spark.createDataFrame(make_documents_table(rows)).coalesce(partitions)


def make_documents_table(rows):
    """Build an Arrow table from (id, text) pairs, with the ``documents`` schema plus conflicting column names."""
    texts = pa.array([text for _, text in rows], pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": texts,
            "lang": nulls,
            "source": nulls,
            "n_chars": pa.array(
                [None if text is None else len(text) for _, text in rows], pa.int64()
            ),
            **dict.fromkeys(
                CONFLICTING_COLUMN_NAMES, pa.array(["mine"] * len(rows), pa.string())
            ),
        }
    )


def read_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
