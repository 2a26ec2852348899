"""Small test corpora. All words, texts and addresses are synthetic."""

import os
import random
import re
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "item",
        "shard",
        "count",
        "size",
        "score",
        "kept",
        "normal",
        "suspect",
        "sender",
        "fingerprint",
    ),
    *(
        "lines",
        "boilerplate",
        "wording",
        "text_hash",
        "component",
        "features",
        "payload",
        "digest",
        "_hash",
        "_salt",
    ),
)
_SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "je",
    "ki",
    "lo",
    "mu",
    "né",
    "pa",
    "ri",
    "so",
    "tü",
    "ve",
)


def get_sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: list) -> bool:
    return all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, word_count: int = 120) -> str:
    rng = random.Random(-seed)
    parts = []
    starts_sentence = True
    for word in words(seed, word_count):
        punctuation = rng.choices(["", ",", ".", ".\n"], [40, 3, 4, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + punctuation)
        starts_sentence = punctuation.startswith(".")
    return " ".join(parts)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls, blanks, unusual characters, very long text, extreme IDs, and duplicate rows and IDs."""
    return [
        (-(2**63), generate_text(901)),
        (2**63 - 1, generate_text(902)),
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "one"),
        (
            9004,
            "It's  e\u0301 İstanbul ΟΔΟΣ 漢字かな 𝔘 🙂\x00\u00a0x <|endoftext|> <|ENDOFTEXT|> <s> don't. Été?! 12.5",
        ),
        (9005, generate_text(903, 30_000)),
        (9006, "x" * 3000),
        (9007, generate_text(904)),
        (9007, generate_text(904)),
        (9008, generate_text(905)),
        (9008, generate_text(906)),
        (None, generate_text(907)),
        (None, generate_text(904)),
        (None, None),
    ]


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_component_roots(edges) -> dict:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def brute_force_near_duplicates(
    rows: list[tuple], threshold_percent: int
) -> list[tuple]:
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    eligible_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if doc_id is not None and shingles
    ]
    roots = find_component_roots(
        (a, b)
        for (a, x), (b, y) in combinations(eligible_docs, 2)
        if 100 * (overlap := len(x & y))
        >= threshold_percent * (len(x) + len(y) - overlap)
    )
    return [
        (key, len(shingles), roots.get(key, key), roots.get(key, key) == key)
        for key, shingles in doc_shingles
    ]
