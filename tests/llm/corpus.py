"""Synthetic test documents: random text and edge-case rows."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import create_small_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "doc_key",
        "host",
        "lines",
        "line",
        "document",
        "kept",
        "count",
        "start",
        "length",
        "size",
        "shard",
        "lane",
    ),
    *(
        "blob",
        "path",
        "node",
        "fingerprint",
        "bucket",
        "payload",
        "block",
        "item_id",
        "n_words",
        "_salt",
        "a.b",
    ),
)


def generate_text(num_words: int, seed: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "né", "Ko", "ru", "ßi", "mo", "Lu", "ven", "dra", "çu"]
    word_ids = (str(int(vocab_size ** rng.random())) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_rows(long_doc_words: int = 150_000) -> list[tuple]:
    """Return edge-case `(doc_id, text, source)` rows, with regular IDs starting at 9000."""
    duplicate_row = (9010, generate_text(120, 9010), "odd")
    return [
        (9000, None, "odd"),
        (9001, "", None),
        (9002, " \t\r\n\x0b\x0c\n", "odd"),
        (9003, "one", "odd"),
        (
            9004,
            "Ünïcödé 😀 wörds and spaces \x00 \x1c\x85 <|endoftext|> it's  1234\n\n\nend ",
            "",
        ),
        (9005, generate_text(long_doc_words, 9005), "odd"),
        (9006, "x" * 3000, None),
        (9007, "again and again and so on\n" * 40, "odd"),
        (-9008, generate_text(80, 9008), "odd"),
        (2**62, generate_text(80, 9008), "odd"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(90, 9011), "odd"),
        (None, generate_text(70, 9012), None),
    ]


def table(spark, rows: Iterable[Sequence], num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, source])` rows and add all `CLASHING_COLUMNS`."""
    padded_rows = [(*row, "site")[:3] for row in rows]
    docs = create_small_dataframe(
        spark, padded_rows, "doc_id long, text string, source string"
    )
    return docs.select(
        "*", *[F.lit(name).alias(name) for name in CLASHING_COLUMNS]
    ).repartition(num_partitions)


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_python_plan_nodes(spark, action) -> list[str]:
    """Return the physical plan nodes that run Python, across all queries triggered by `action`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    first_id = status_store.executionsList().last().executionId() + 1
    action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(first_id, status_store.executionsList().last().executionId() + 1),
    )
    plans = " ".join(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
    assert "Exchange" in plans
    return re.findall(r"\w*(?:EvalPython|InPandas|InArrow|ExistingRDD)\w*", plans)
