"""Compression-based language identification: a text compresses best with the dictionary of its own language."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    expr,
    lit,
    lower,
    octet_length,
    xxhash64,
)

from tracetide.functions.numeric import hash_bucket
from tracetide.llm.arrays import to_list_array
from tracetide.llm.batches import (
    apply_text_udf,
    shared,
    sanitized_text,
    with_struct_fields,
)
from tracetide.llm.model_files import read_model, write_model
from tracetide.llm.words import ALPHABETIC, Words, count_words
from tracetide.operators.joins import lookup_table
from tracetide.sources.workspace import materialize_as_parquet

UNDETERMINED = "und"
_MAX_MODEL_BYTES = 128 << 20
_MAX_WORD_BYTES = 1024
# Compress in segments, because a long text would soon back-reference itself instead of the dictionary.
_SEGMENT_BYTES = 2048
# Zstandard stores barely compressible input raw, so all languages would tie on short texts. Padding prevents this.
_PADDING = b" " * 64


@dataclass
class LanguageIdentifier:
    """A language classifier with one zstandard raw-content dictionary per language, most frequent language first.

    Texts are first lowercased and reduced to their words, so case, numbers and punctuation are ignored.
    """

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        max_texts_per_language: int = 4096,
        dictionary_bytes: int = 1 << 17,
    ) -> "LanguageIdentifier":
        """Build a dictionary per ``lang`` from the words with the highest document frequency, most frequent last.

        Training uses at most ``max_texts_per_language`` distinct full texts, sampled by hash, so duplicates count
        once. Rows with a null ``lang`` are ignored. Raises ``ValueError`` if the dictionaries could total over 128 MB.
        """
        labelled_df = documents.filter(col("lang").isNotNull()).select(
            col("lang").cast("string"), sanitized_text()
        )
        hashed_df = labelled_df.withColumn("hash", xxhash64("lang", "text"))
        buckets = hashed_df.groupBy(
            "lang", hash_bucket(max_texts_per_language, "hash").alias("slot")
        )
        sample_keys_df = materialize_as_parquet(
            buckets.agg(F.min("hash").alias("hash"), count("*").alias("n")),
            "language-sample",
        )
        max_languages = _MAX_MODEL_BYTES // dictionary_bytes
        language_counts_df = (
            sample_keys_df.groupBy("lang")
            .agg(F.sum("n").alias("n"))
            .orderBy(desc("n"), "lang")
        )
        languages = [row.lang for row in language_counts_df.take(max_languages + 1)]
        if len(languages) > max_languages:
            raise ValueError(
                f"more than {max_languages} languages need smaller dictionaries"
            )
        sample_df = hashed_df.join(
            lookup_table(sample_keys_df.select("hash")), "hash", "semi"
        ).dropDuplicates(["hash"])
        label = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
        word_counts_df = count_words(
            sample_df.withColumn("text", lower("text")),
            label,
            ALPHABETIC,
            once_per_text=True,
        )
        words_by_label = dict(
            _select_most_frequent_words(word_counts_df, dictionary_bytes).collect()
        )
        return cls(
            {
                language: words_by_label.get(idx, "").encode()
                for idx, language in enumerate(languages)
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load an identifier written by :meth:`save`."""
        return cls(
            {
                language: words.encode()
                for language, words in read_model(spark, path, cls)["dictionaries"]
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the dictionaries to a new directory, preserving their order."""
        dictionaries = [
            (language, words.decode()) for language, words in self.dictionaries.items()
        ]
        write_model(spark, path, type(self), {"dictionaries": dictionaries})

    def identify(self, documents: DataFrame, min_margin: float = 0.005) -> DataFrame:
        """Add the predicted language ``lang_pred``, its ``score`` and a ``rejected`` flag.

        The score is the margin: the fraction of bytes the best dictionary saves relative to the runner-up. With only
        one language, the runner-up is an empty dictionary. Predictions below ``min_margin`` are still returned but
        marked as rejected; ties go to the more frequent language. If a text has no letters, or the model has no
        languages, the prediction is ``und`` with score 0 and is rejected.
        """
        return with_struct_fields(documents, self._verdict(documents, min_margin))

    def keep_identified(
        self, documents: DataFrame, min_margin: float = 0.005
    ) -> DataFrame:
        """Return the documents that :meth:`identify` does not reject."""
        return documents.filter(~self._verdict(documents, min_margin).rejected)

    def compressed_sizes(self, texts: pa.StringArray) -> np.ndarray:
        """Return the compressed size in bytes of each text with each dictionary."""
        words = Words.split(pc.utf8_lower(texts), ALPHABETIC)
        normalized = pc.binary_join(
            to_list_array(words.values, words.bounds), " "
        ).cast(pa.binary())
        sizes = np.zeros((len(texts), len(self._compressors)), np.int64)
        for text_idx, text in enumerate(
            b" " + unpadded + _PADDING for unpadded in normalized.to_pylist()
        ):
            segments = [
                text[start : start + _SEGMENT_BYTES]
                for start in range(0, len(text), _SEGMENT_BYTES)
            ]
            sizes[text_idx] = [
                sum(map(len, map(compressor.compress, segments)))
                for compressor in self._compressors
            ]
        return sizes

    def _verdict(self, documents: DataFrame, min_margin: float) -> Column:
        get_model = shared(
            documents.sparkSession, LanguageIdentifier(self.dictionaries)
        )
        labels = [*self.dictionaries, UNDETERMINED]

        def predict_batch(texts: pa.StringArray) -> tuple:
            sizes = get_model().compressed_sizes(texts)
            best, runner_up = np.sort(sizes, axis=1)[:, :2].T
            is_identifiable = np.array(pc.match_substring_regex(texts, r"\pL")) & (
                len(labels) > 1
            )
            margins = is_identifiable * (runner_up - best) / np.maximum(runner_up, 1)
            label_indices = np.where(
                is_identifiable,
                sizes.argmin(axis=1) if len(labels) > 2 else 0,
                len(labels) - 1,
            )
            return (
                pa.array(labels).take(label_indices),
                margins,
                ~is_identifiable | (margins < min_margin),
            )

        return apply_text_udf(
            predict_batch, "lang_pred string, score double, rejected boolean"
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        contents = [*self.dictionaries.values(), b"", b""][
            : max(len(self.dictionaries), 2)
        ]
        return list(map(_build_compressor, contents))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Level 5 is the lowest that searches the dictionary well, and matching single words needs a small min_match.
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_SEGMENT_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _select_most_frequent_words(word_counts_df: DataFrame, max_bytes: int) -> DataFrame:
    """Concatenate each label's top words that fit in ``max_bytes``, most frequent last. Expects a bounded sample."""
    window_spec = Window.partitionBy("label").orderBy(
        desc("n"), xxhash64("word"), "word"
    )
    cumulative_bytes = F.sum(octet_length("word") + 1).over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked_df = word_counts_df.filter(
        octet_length("word") <= _MAX_WORD_BYTES
    ).withColumn("used", cumulative_bytes)
    content = expr("listagg(word, ' ') WITHIN GROUP (ORDER BY used DESC)")
    return ranked_df.filter(col("used") <= max_bytes).groupBy("label").agg(content)
