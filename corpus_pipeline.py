"""From raw documents to a training corpus, in five stages.

Each stage is a function of (spark, docs, root): ``docs`` is what the stage
before has kept, ``root`` the folder with the tables of labels and benchmark
texts.  :func:`run` writes each stage's result to the shared working folder,
so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorpulse.llm import decontamination, line_dedup, mixing, ngram_join, toxicity
from sectorpulse.llm.shared import bound_batches, small_side
from sectorpulse.sources.tables import run_folder


def _stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rows of a narrow list, written so that their number is known."""
    path = f"{run_folder(spark, 'list')}/rows"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with an id for every row: its text's hash stands in where there is none."""
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")))


def _without(spark: SparkSession, docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``removed``, which are those of :func:`_named`."""
    gone = small_side(_stored(spark, removed.select(F.col("doc_id").alias("_gone"))))
    return docs.join(gone, F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")) == F.col("_gone"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model takes for toxic go; a score of 0.5 says nothing, so they stay.

    Null and empty texts are scored like any other, and repeated rows alike.
    """
    bound_batches(spark)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score(docs, toxicity.train(docs, labels)).where("score <= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lines that five or more documents share stay in one of them; a null text stays null."""
    bound_batches(spark)
    kept = line_dedup.drop_repeated_lines(spark, docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the one with the smallest id stays.

    Of rows that repeat an id and a text, one stays.  Documents without words are
    no copies of each other.
    """
    bound_batches(spark)
    kept = _without(spark, docs, ngram_join.similar_groups(spark, _named(docs)).where("component_id <> doc_id"))
    repeated = _stored(spark, _named(docs).groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_gone")))
    if repeated.isEmpty():
        return kept
    same_id = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")) == F.col("_gone")
    single = kept.join(small_side(repeated), same_id, "left_anti")
    return single.unionByName(kept.join(small_side(repeated), same_id, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str, least_words: int = 8) -> DataFrame:
    """Documents with ten consecutive words of a benchmark text go, or with all of a text of eight or nine words.

    Benchmark texts of fewer than ``least_words`` words may be common phrases, so
    they remove nothing.  Null and empty texts stay, and repeated rows fare alike.
    """
    bound_batches(spark)
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet").where(words >= least_words)
    return _without(spark, docs, decontamination.find_benchmark(spark, _named(docs), benchmark).where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents in training order, with the columns block, slot and place; nothing is removed."""
    return mixing.interleave(spark, docs).orderBy("slot", "place")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; each result is written as Parquet and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
