"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns, including arbitrary extra ones. No stage truncates
long texts, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from remitlake.llm.language import filter_by_language_score, train_languages
from remitlake.llm.mixing import assign_cyclic_weights, mix_sources
from remitlake.llm.near_duplicates import drop_near_duplicates
from remitlake.llm.packing import tokenize_into_pieces, assign_sequences
from remitlake.llm.quality_rules import clean_documents
from remitlake.llm.queries import (
    END_OF_DOCUMENT_ID,
    SOURCE_WEIGHTS,
    read_table,
    get_tokenizer_path,
)
from remitlake.sources.scratch import materialize_result


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, and recompute ``n_chars``.

    Rows with null or empty text are dropped. Duplicates and rows with other null values are kept.
    """
    return clean_documents(docs).withColumn("n_chars", length("text").cast("long"))


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which one of the corpus languages makes up at least half of the text.

    Texts that are null or contain no letters are dropped. Rows with a null ``lang`` are excluded
    from training but still scored, and duplicates are scored like any other row. If no row has a
    language label, there is nothing to train on and every text containing a letter is kept.
    """
    model = train_languages(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_by_language_score(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using five-word shingles and a similarity threshold of 0.8.

    The document with the smallest id in each cluster is kept. Null and empty texts never match and
    are kept. Rows are also deduplicated by id, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep the original id.

    A null source is treated as its own source. Null and empty texts are dropped, and duplicate
    rows are counted separately.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a training sequence.

    A null or empty text yields only the end-of-document token. Every row is packed, including
    duplicates and rows with a null id. Extra columns are ignored.
    """
    chunks = tokenize_into_pieces(docs, get_tokenizer_path(), END_OF_DOCUMENT_ID)
    return assign_sequences(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", clean),
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
