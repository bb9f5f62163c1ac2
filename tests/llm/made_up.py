"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pickrank.llm.tables import SCHEMAS

SYLLABLES = {
    "en": "the ing er on wh sh ly ea th ou".split(),
    "pt": "ção lh ã nh ei da que ar om vi".split(),
    "de": "sch ung ie ß keit pf ü zu ch tz".split(),
}

# Column names the operators use internally, for testing collisions with input columns.
CLASHING_COLUMNS = (
    "address bucket carried cuts declared fold hash host item label language layout line marks n_lines position "
    "quality rank rare row score shingles site size spans token token_ids turns vector version word"
).split()


def generate_text(seed, n_words=60, lang="en"):
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def arrow_table(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def table(spark, table_name, rows):
    """Build a DataFrame from tuples using the given input table's schema. Omitted trailing columns are null."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_COLUMNS})


def write_tables(folder, **tables):
    """Write every input table to `folder` as Parquet. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
