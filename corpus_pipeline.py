"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``: a session, the previous stage's output, and the corpus directory. All but
the last preserve the input schema. Nulls, duplicates and empty tables are handled as documented by the
operators in :mod:`tracetide.llm`.

Usage: ``spark-submit corpus_pipeline.py run CORPUS --store-dir TOKENS --work-dir WORK``.
"""

from pyspark.sql import DataFrame, SparkSession

from tracetide.cli import main
from tracetide.llm.decontamination import drop_contaminated
from tracetide.llm.encoding import resolve_tokenizer_path
from tracetide.llm.language import LanguageIdentifier
from tracetide.llm.mixing import DataMixture, assign_cyclic_weights
from tracetide.llm.queries import (
    END_ID,
    MAX_EPOCHS,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    TOKENIZER,
)
from tracetide.llm.simhash import drop_near_duplicates
from tracetide.llm.tables import read_corpus_table
from tracetide.llm.token_store import TokenStore
from tracetide.maintenance.intake import compute_listing_checksum
from tracetide.sources.filesystem import FileSystem
from tracetide.sources.workspace import make_unique_folder_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on ``lang``, then drop documents with no letters or an ambiguous prediction."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each connected component of SimHash fingerprints within Hamming distance 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to two times and keeps its ID."""
    return DataMixture(
        assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    ).apply(docs)


def store_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write each row's token IDs to a new store, by default in the shared directory, and return its manifest."""
    output_dir = store_dir or make_unique_folder_path(spark, "tokens")
    return TokenStore.write(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER), END_ID
    ).manifest()


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_id_output", store_token_ids),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    store_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output.

    With a ``work_dir``, an interrupted run resumes after the last completed stage, unless an input file has since
    been added, removed or modified. Token IDs are never checkpointed: each run writes them to a new ``store_dir``.
    """
    run_dir = (
        f"{work_dir}/{_input_fingerprint(spark, sf_dir)}"
        if work_dir
        else make_unique_folder_path(spark, "pipeline")
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    fs = FileSystem(spark, run_dir)
    *filter_stages, (_, store_stage) = STAGES
    for name, stage in filter_stages:
        if not fs.exists(marker_path := f"{run_dir}/{name}.done"):
            output_dir = fs.claim(run_dir, name)
            stage(spark, docs, sf_dir).write.parquet(output_dir)
            fs.publish_text(marker_path, output_dir.rpartition("/")[2])
        docs = spark.read.schema(docs.schema).parquet(
            f"{run_dir}/{fs.read_text(marker_path)}"
        )
    return store_stage(spark, docs, sf_dir, store_dir=store_dir)


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    checksums = [
        compute_listing_checksum(spark, f"{sf_dir}/{table}.parquet") or 0
        for table in ("documents", "benchmark")
    ]
    return "-".join(f"{checksum % 2**64:016x}" for checksum in checksums)


if __name__ == "__main__":
    main(jobs={"run": run})
