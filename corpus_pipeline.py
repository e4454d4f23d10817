"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it kept, and returns a table that is
written as Parquet before the next stage reads it. All but the last return the columns of ``documents``.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")   # needs documents.parquet and labels.parquet there
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateplane.llm.columns import spare_name
from rateplane.llm.jaccard_join import similar_documents
from rateplane.llm.mixing import mix_sources
from rateplane.llm.packing import default_tokenizer, pack, tokenize
from rateplane.llm.quality import good_documents, keep_good
from rateplane.llm.suffix_dedup import remove_repeats
from rateplane.plans.warehouse import materialize
from rateplane.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops junk, by importance weights against the documents labelled good.

    Null and empty texts weigh 0 and go if that is too little. Rows that repeat a doc_id stay or go together if their texts are equal.
    """
    return keep_good(docs, good_documents(spark, sf_dir)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies.

    Of rows that repeat a doc_id, as after loading a file twice, the one with the longest text stays.
    """
    kept_id = spare_name(docs, "kept_id")
    kept = similar_documents(docs).filter(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias(kept_id))
    chosen = docs.join(kept.distinct(), F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")
    # The join deals rows out by these two, so the texts need not be shuffled again.
    same_id = Window.partitionBy(F.coalesce("doc_id", F.lit(0).cast("long")), F.isnull("doc_id"))
    row = F.row_number().over(same_id.orderBy(F.desc(F.char_length("text")), *docs.columns))
    name = spare_name(docs, "row")
    return chosen.withColumn(name, row).filter((F.col(name) == 1) | F.col("doc_id").isNull()).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occurred before out of the texts, and counts their characters anew.

    All rows stay, also those with null texts or with nothing left.
    """
    return remove_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops whole documents so that each source comes near its target.

    Documents without words go. Null sources are one source.
    """
    mixed_id, times = spare_name(docs, "mixed_id"), spare_name(docs, "times")
    copies = mix_sources(docs).filter("copies > 0").groupBy(F.col("doc_id").alias(mixed_id)).agg(F.max("copies").cast("int").alias(times))
    mixed = docs.join(copies, F.col("doc_id").eqNullSafe(F.col(mixed_id)))
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), times)).alias(times)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the texts and packs them into sequences: a row for each piece, with its tokens and its place."""
    return pack(tokenize(docs, default_tokenizer()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
