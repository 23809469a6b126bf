"""Helpers for building small test corpora and checking results. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id bigint, text string"

# Output and intermediate column names that could collide with input columns.
CLASHING_NAMES = (
    "score kept group component_id count row ids key length offset rules statistics trusted "
    "content shard size node n rank gram sentence_ids"
).split()

SYLLABLES = {
    "aa": "ka ki ku ta to mi na no shi ra ru".split(),
    "bb": "ber sch ung ein lich keit ge zu pf öl".split(),
    "cc": "да не что по ски ов ра ли ст ый".split(),
}


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = TEXTS_SCHEMA
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("unrelated") for name in CLASHING_NAMES})


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, n_sentences: int, language: str = "aa") -> str:
    sentences = (
        " ".join(words(rng, rng.randint(5, 15), language)) for _ in range(n_sentences)
    )
    return "".join(
        text.capitalize() + rng.choice([". ", ". ", ".\n"]) for text in sentences
    ).strip()


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_native_plan(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|Arrow", get_executed_plan(df))
