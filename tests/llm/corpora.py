"""Small synthetic text corpora for tests."""

import random
import re
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ein ung ber tz keit ö ach".split(),
    "cc": "жа ко ли мы ну ст вь ра".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "x",
    "12 345 !?",
    "Ünï ÇÖDÉ 漢字かな 🙂🙂 á   wide\u0085 \x00 \x1c",
    "it's  they're\n\n  we'll 'd ''s I'M",
    "<|endoftext|> <s> inside </s><|endoftext|>",
    "z" * 20_000,
    "long text " * 30_000,
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "digest lot n_bytes n_tokens score lang_pred hash position bitmap row_key row kept key keys "
    "size chunk bucket copies component_id anchor ids decoded word weights rate grade features "
    "start shard n_lines n_dropped domain number width column query_id rank held_out"
).split()


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``num_edits`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for every name that the operators use internally."""
    return df.withColumns({name: F.lit("clash") for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add clashing columns."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return with_clashing_columns(
        spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts, a duplicate row, an ID with two texts, and rows with null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, generate_text(50))] * 2,
        (51, generate_text(51)),
        (51, generate_text(52)),
        (None, generate_text(53)),
        (None, None),
    ]


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    """Return the word shingles of ``text``, as a pure-Python reference implementation."""
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_groups(rows, shingle_size: int, threshold: str) -> list[tuple]:
    """Return (ID, shingle count, connected component, degree) using all-pairs Jaccard similarity."""
    shingles = {doc_id: shingle_set(text, shingle_size) for doc_id, text in rows}
    components, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and Fraction(len(left & right), len(left | right)) >= Fraction(
            threshold
        ):
            degrees[left_id], degrees[right_id] = (
                degrees[left_id] + 1,
                degrees[right_id] + 1,
            )
            min_root, max_root = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


def near_duplicate_rows() -> list[tuple]:
    """Return documents with random IDs for testing near-duplicate detection.

    Covers loose and tight clusters, a transitive chain, exact duplicates, a shared passage and
    edge-case texts.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        "X",
        "Two  words",
        "two\nWORDS",
        *[generate_text(1)] * 4,
    ]
    texts += [
        make_near_duplicate(generate_text(2, 150), seed, seed % 5) for seed in range(45)
    ]
    texts += [make_near_duplicate(generate_text(3, 300), seed, 1) for seed in range(30)]
    words = generate_text(4, 600).split()
    texts += [" ".join(words[start : start + 150]) for start in range(0, 400, 10)]
    texts += [
        generate_text(5, 90) + " " + generate_text(seed, seed % 40)
        for seed in range(100, 140)
    ]
    texts += [generate_text(seed) for seed in range(200, 230)]
    return list(zip(random.Random(0).sample(range(-50, 1000), len(texts)), texts))
