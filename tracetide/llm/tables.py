"""Corpus table schemas and reader, plus hash-based folds for train/test splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id string, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet corpus table, selecting only the columns in its schema and casting them to the declared types."""
    fields = (field.split() for field in CORPUS_SCHEMAS[table_name].split(", "))
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(
        [col(name).cast(dtype) for name, dtype in fields]
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
