"""Typed Parquet readers for the three workloads' input tables.

Each table is read with a fixed schema, so no job depends on schema
inference and Parquet column pruning and filter pushdown always apply.
A table called ``name`` lives at ``<base>/<name>.parquet`` (a file or a
folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import join_path

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # movie ratings
    "ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _S), ("ts", _L),
                       ("source_file", _S)),
    "movies": _schema(("movie_id", _L), ("title", _S), ("genres", _S)),
    "users": _schema(("user_id", _L), ("gender", _S), ("age", _S), ("occupation_id", _L),
                     ("zip", _S)),
    "occupations": _schema(("occupation_id", _L), ("occupation", _S)),
    # hotel reviews
    "hotel_reviews": _schema(("id", _S), ("review", _S), ("aspect", _S), ("category", _S),
                             ("sentiment", _S)),
    "stopwords": _schema(("word", _S)),
    # marketplace
    "shop_orders": _schema(("order_id", _S), ("customer_trx_id", _S), ("order_status", _S),
                           ("purchase_ts", _TS), ("approved_ts", _TS), ("carrier_ts", _TS),
                           ("delivered_ts", _TS), ("estimated_ts", _TS)),
    "customer_list": _schema(("customer_trx_id", _S), ("subscriber_id", _S), ("country", _S)),
    "order_lines": _schema(("order_id", _S), ("line_no", _I), ("product_id", _S),
                           ("seller_id", _S), ("ship_limit_ts", _TS), ("price", _MONEY),
                           ("freight", _MONEY)),
    "products": _schema(("product_id", _S), ("category", _S), ("name_length", _I),
                        ("description_length", _I), ("photos_qty", _I), ("weight_g", _L),
                        ("length_cm", _I), ("height_cm", _I), ("width_cm", _I)),
    "order_reviews": _schema(("review_id", _S), ("order_id", _S), ("score", _I),
                             ("comment_title", _S), ("comment", _S), ("created_ts", _TS),
                             ("answered_ts", _TS)),
}


def table_path(base: str, name: str) -> str:
    """Where input table ``name`` is stored below ``base``."""
    return join_path(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read input table ``name`` below ``base`` with its fixed schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
