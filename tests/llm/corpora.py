"""Small test corpora. All text is synthetic, generated from syllables."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi ta nu ri so pe".split(),
    "bb": "sch ung ein ber tz ach ü keit".split(),
    "cc": "eau ment é oi que tion ai ç".split(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` words in a synthetic language."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame in up to three partitions, padding short rows with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return table(spark, padded_rows, DOCUMENT_SCHEMA)


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame in up to three partitions, JVM-backed so scans need no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)
