"""Small synthetic test corpora and brute-force reference implementations of the operators."""

import os
import random
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow as pa

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "content",
    "range",
    "score",
    "spans",
    "node",
    "member",
    "ids",
    "pool",
]


def make_random_text(seed, n_words):
    """Generate a text of random words, some containing non-ASCII letters."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si tö ve zé an or ul ñi st ch".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Build rows covering nulls, empty and long texts, exact and near duplicates, shared passages and repeated rows."""
    base_text = make_random_text(1, 300)
    passage = make_random_text(2, 70)
    texts = [
        *[None, "", " \n\t", "one", "One", "ÉTÉ", "été", "a\0", "a", "漢字😀 two"],
        *[
            base_text,
            base_text.replace("ka", "KA"),
            replace_random_words(base_text, 1, 2),
            replace_random_words(base_text, 2, 30),
        ],
        *[
            f"{make_random_text(3, 90)}\n{passage}\n{make_random_text(4, 90)}",
            f"{make_random_text(5, 200)} {passage}",
        ],
        *["again " * 400, "x" * 3000, make_random_text(6, 30_000)],
    ]
    duplicate_row = (40, make_random_text(7, 80))
    return [
        *enumerate(texts, -3),
        duplicate_row,
        duplicate_row,
        (40, "other"),
        (None, base_text),
        (None, "lone"),
    ]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, adding extra columns with conflicting names."""
    ids, texts = zip(*rows) if rows else ([], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_column = pa.array([None if text else "extra" for text in texts], pa.string())
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, extra_column))
    )


def to_multiset(rows, *columns):
    """Convert a DataFrame or tuples to a multiset of rows for order-independent comparison."""
    if hasattr(rows, "collect"):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def folded(text):
    return (text or "").encode().lower()


def shingles(tokens, size=5):
    return {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}


def find_similar_pairs(sets, threshold=0.8):
    """Compare all pairs of sets and return the index pairs that meet the Jaccard threshold."""
    pairs = combinations(enumerate(sets), 2)
    return [(i, j) for (i, a), (j, b) in pairs if len(a & b) / len(a | b) >= threshold]


def components(n_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "labels", "pages"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(statement).to_arrow_table()
