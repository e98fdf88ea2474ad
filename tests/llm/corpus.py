"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key key group kept rank node size length order bucket owner text_sha256 counts "
    "fences set found weight seed host template a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "web"),
    (9003, " \t\r\n\x0b\x0c ", "en", None),
    (9004, "Ünï çödé ΣΑΣ 漢字 🙂 é ▁x \x00 <|endoftext|> don't", None, "web"),
    (9005, generate_text(9005, 60_000), "en", "web"),
    (9006, "z" * 3000, "en", "web"),
    (9007, generate_text(9007, 40), "en", "web"),
    (9007, generate_text(9007, 40), "en", "web"),
    (9007, generate_text(9008, 40), "en", "web"),
    (None, generate_text(9009, 40), "en", "web"),
    (None, generate_text(9007, 40), "en", "web"),
    (None, None, None, None),
]


def make_document_rows(
    texts: Iterable[str | None], lang: str = "en", source: str = "web"
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with operator-internal names."""
    return table(spark, rows, DOCUMENTS_SCHEMA).select(
        "*", *(lit(n).alias(n) for n in CONFLICTING_COLUMNS)
    )
