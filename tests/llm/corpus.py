"""Small test corpora and helpers. All text is synthetic, and some is deliberately malformed."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc_rank",
    "text_hash",
    "fingerprint",
    "members",
    "first",
    "block",
    "pool",
    "digest",
    "removed",
    "line",
    "value",
    "n_words",
    "score",
    "_salt",
    "a.b",
    "two words",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "?!... 123"),
    (9005, "ÄÖÜ Straße İstanbul 東京   🙂 é \x00 nul <|endoftext|> end"),
    (
        9006,
        "A row that is sent twice, with the same id and the same text, word for word.\nAgain.",
    ),
    (
        9006,
        "A row that is sent twice, with the same id and the same text, word for word.\nAgain.",
    ),
    (
        9007,
        "One id for two texts: this is the first, and both end in the very same long way.",
    ),
    (9007, "The second under this id, and both end in the very same long way."),
    (
        None,
        "A row that is sent twice, with the same id and the same text, but without an id.",
    ),
    (None, None),
    (-5, "one"),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], column_names: str = "doc_id text"
) -> DataFrame:
    """Create a DataFrame with one integer column followed by string columns."""
    fields = column_names.split()
    columns = list(zip(*rows)) or [[]] * len(fields)
    types = [pa.int64()] + [pa.string()] * (len(fields) - 1)
    arrays = [pa.array(values, dtype) for values, dtype in zip(columns, types)]
    return spark.createDataFrame(pa.table(arrays, fields)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int = 1) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice("xyz") + text[pos + 1 :]
    return text


def doc_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Return the rows as a multiset, converting lists and structs to tuples."""

    def to_hashable(value):
        if isinstance(value, bytearray):
            return bytes(value)
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, rows))


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into (start, length) spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos for pos in positions if pos + 1 not in positions)
    return [(start, end - start + 1) for start, end in zip(starts, ends)]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: frozenset(component) for node, component in components.items()}
