"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import os
import random
import string

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from martwright.operators.frames import create_small_dataframe

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that operators use internally.
CONFLICTING_COLUMNS = "id key line lines row kept count content removed spans matches worker _node".split()


def prose(seed, num_words):
    """Generate random words. Texts with different seeds share almost no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements=1):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = prose(f"{seed} {index}", 1)
    return " ".join(words)


def make_edge_case_rows(first_id=9000):
    """Return null, empty, blank, non-ASCII and very long texts, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \n\t\r\n",
        "É\0é 🙂 漢字 x",
        prose("long", 40_000),
        "twice over again",
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, "this row has no id")]


def create_documents_df(spark, rows, partitions=3):
    """Create a (doc_id, text) DataFrame with extra columns to expose name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def index_texts_by_id(rows):
    """Map each distinct non-null document ID to its text."""
    return {doc_id: text for doc_id, text in rows if doc_id is not None}


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def get_generated_dir(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_generated_rows(table_name, *columns, scale="sf0.001"):
    table = pq.read_table(
        os.path.join(get_generated_dir(scale), f"{table_name}.parquet")
    )
    return list(zip(*(table[column].to_pylist() for column in columns)))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def summarise_links(nodes, edges):
    """Map each node to its degree, component ID and whether it is the component's smallest node."""
    degrees = dict.fromkeys(nodes, 0)
    for edge in edges:
        for node in edge:
            degrees[node] += 1
    roots = find_connected_components(nodes, edges)
    return {node: (degrees[node], roots[node], node == roots[node]) for node in nodes}


def jaccard(left, right):
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap) if overlap else 0
