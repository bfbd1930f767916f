"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import DOCUMENTS
from tallyline.scratch import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 ...",
    "Two WORDS",
    "no break space \u0085 \x1c\x1f 　 end",
    "it's we'll I'M ''s don't 'tis",
    "tabs\t\tand   spaces \n\n \n trailing  ",
    "naïve Ärger İstanbul é ß",
    "漢字 かな 한글   x",
    "😀 a😀b 👩‍👩‍👧",
    "nul\x00byte <|endoftext|> 1e5x ٣٤",
]


def generate_text(
    seed: object, n_words: int, syllables: str = "ka to mi re su na lo vi pe du sha gri"
) -> str:
    """Generate words of two to four random syllables, so that different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [
                [],
                [generate_text(rng.random(), 1)],
                [words[i], generate_text(rng.random(), 1)],
            ]
        )
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def build_shingles(words: list, width: int) -> set[tuple]:
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_documents_df(
    spark: SparkSession, texts: Iterable | Mapping, lang: str | None = "en"
) -> DataFrame:
    """Create a documents DataFrame from texts (with IDs starting at 0) or from a mapping of IDs to texts."""
    pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_documents_df_from_rows(
        spark, [(doc_id, text, lang, "web") for doc_id, text in pairs]
    )


def make_documents_df_from_rows(
    spark: SparkSession, rows: Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples."""
    return create_small_df(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in rows],
        DOCUMENTS.schema,
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = (
        "_ count rank owner bucket digest head item first last page words text_hash draw number language score "
        "rejected lang_pred predicted label ids decoded n_tokens start rate copy shuffle_key size weight findings "
        "component_id n_words kept fingerprint class_id"
    )
    return docs_df.withColumns({name: F.lit("clash") for name in names.split()})


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in parents}
