"""Small test corpora. All texts are synthetic."""

import os
import random
import re
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from reckonry.llm.queries import TOKENIZER

type Rows = list[tuple[int | None, str | None]]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "rank",
    "slice",
    "copies",
    "score",
    "length",
    "offset",
    "start",
    "size",
    "kept",
    "digest",
    "ids",
    "row",
    "serial",
    "component_id",
    "signature",
    "fingerprint",
    "finding",
    "_slice",
    "a.b",
)


def generate_text(
    seed: int, num_words: int, vocabulary: int = 5000, words_per_line: int = 12
) -> str:
    """Generate lines of random words with two to four syllables each."""
    rng = random.Random(seed)
    words = [_make_word(rng.randrange(vocabulary)) for _ in range(num_words)]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def _make_word(word_id: int) -> str:
    syllables = ("ka", "lo", "mi", "ne", "su", "ra", "té", "vo", "di", "pu")
    return "".join(syllables[int(digit)] for digit in f"{word_id:02}")


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, empty, blank and very long texts, unusual characters, duplicates and extreme ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "ONE"),
        (6, "Two Words"),
        (
            7,
            "É é İ ß \u00a0 x\u2003y \u3000 z\x85 😀👩\u200d👩\u200d👧 漢字 \x00\x1c end",
        ),
        (8, "it's  they'll \n\n  <|endoftext|> 12 345 ...  "),
        (9, "a repeated row with a few words"),
        (9, "a repeated row with a few words"),
        (10, "one id with this text"),
        (10, "one id with another text"),
        (None, "a row without an id"),
        (None, "one"),
        (None, None),
        (-(2**63), "the lowest id"),
        (2**63 - 1, "the highest id"),
        (11, generate_text(11, 60_000)),
        (12, "again " * 20_000),
        (13, "xy" * 3_000),
    ]


def create_documents_df(
    spark: SparkSession, rows: Rows, clashing: bool = True
) -> DataFrame:
    """Create a documents DataFrame, by default with extra columns whose names collide with operator columns."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs_df.select(
        "*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS if clashing)
    )


@cache
def tokenizer(name: str = TOKENIZER) -> Tokenizer:
    loaded_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    loaded_tokenizer.encode_special_tokens = True
    return loaded_tokenizer


def token_ids(text: str | None, *ending: int) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids + list(ending)


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", fold(text))


def get_shingles(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def uses_python(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
