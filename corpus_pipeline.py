"""From raw documents to packed training sequences.

Five stages, each written as Parquet and read again by the next: documents of poor quality
go and the others lose their junk lines; one document of each group of near duplicates
stays; secrets are masked; sources are thinned or repeated to their target weights; and
the result is tokenized and packed.

Every stage takes empty tables, repeated rows, and NULLs in any column: a NULL text counts
as empty, a NULL source as a source of its own. All stages but the last return the columns
they were given. Columns besides those of a document pass through unchanged, whatever their
names; the last stage leaves them out.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatt.llm.mixing import mix_documents, word_count
from nightwatt.llm.neardup import near_duplicates
from nightwatt.llm.packing import pack_with_ids, token_pieces
from nightwatt.llm.quality import judge_documents
from nightwatt.llm.secrets import ledger_store, redacted, scan_unseen
from nightwatt.sources.scratch import ScratchTables

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def beside_other_columns(stage: Stage) -> Stage:
    """``stage`` with all columns but those of a document put away while it works, so that
    none is mistaken for one that the stage adds."""
    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return stage(spark, docs, source_dir)
        own = [c for c in docs.columns if c in DOCUMENT]
        done = stage(spark, docs.select(*own, F.struct(*others).alias("_others")), source_dir)
        return done.select(*own, "_others.*").select(*docs.columns)
    return apart


def with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """``docs`` with a changed text and its length, in the given columns."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


@beside_other_columns
def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents worth keeping, without their junk lines."""
    return with_text(judge_documents(docs).where("kept"), F.col("clean_text"), docs.columns)


@beside_other_columns
def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_duplicates(docs, ScratchTables(spark, "pipeline-groups")).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


@beside_other_columns
def documents_without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, their secrets masked."""
    found = scan_unseen(docs, ledger_store(spark, source_dir), ScratchTables(spark, "pipeline-secrets"))
    return with_text(found, redacted("text", "findings"), docs.columns)


@beside_other_columns
def mixed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as its source's target asks for, up to twice."""
    mixed = mix_documents(docs.withColumn("size", word_count("text")), ScratchTables(spark, "pipeline-mixing"))
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids in pieces, and where each lies in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs.select("doc_id", "source", "text"), tokenizer)
    return pack_with_ids(pieces, ["doc_id", "piece"], ScratchTables(spark, "pipeline-packing"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder; the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    written = ScratchTables(spark, "pipeline")
    for _, stage in STAGES:
        docs = written.keep(stage(spark, docs, source_dir))
    return docs
