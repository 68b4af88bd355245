"""The training-data operators applied to the tables of a folder, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import run_folder
from . import decontamination, licenses, line_dedup, mixing, ngram_join, packing, pii, quality_rules, toxicity, url_filter, warc

#: Used where the session sets no ``spark.sectorpulse.pseudonymKey``; anyone can read it here, so set your own.
OPEN_KEY = "open-key"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def url_verdicts(pages: DataFrame, rules: list[url_filter.Rule], labelled: DataFrame) -> DataFrame:
    """Per page: host, path, the rule that decided, and whether to allow or block the URL."""
    judged = url_filter.judge(pages.select("page_id", "url"), rules, url_filter.train(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: measurements, failed rules as bits, and the verdicts of the base and the standard policy."""
    entries = quality_rules.ledger(_table(spark, root, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failed",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"),
    )


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by keyed pseudonyms."""
    return pii.pseudonymise(_table(spark, root, "documents"), spark.conf.get("spark.sectorpulse.pseudonymKey", OPEN_KEY))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(spark, _table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside ten-word benchmark passages, and which items they come from."""
    found = decontamination.find_benchmark(spark, _table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of three-word shingles and its group at a similarity of 0.9."""
    return ngram_join.similar_groups(spark, _table(spark, root, "documents"), ngram_join.Similarity(words=3, percent=90))


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its place in an order whose every prefix follows the sources' target weights."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.interleave(spark, docs).drop("text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives, and return what the archives say of each."""
    folder = run_folder(spark, "warc")
    warc.write_archive(spark, _table(spark, root, "pages"), folder)
    read = warc.read_archive(spark, folder, payloads=False)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: toxicity by a model that has not seen the labels of the held-out fifth."""
    docs, labels = _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The known license notices and full license texts in the documents, each with its place and coverage."""
    return licenses.scan(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Per piece of a document: its place in a sequence of at most 4096 tokens, and a checksum of its token ids."""
    pieces = packing.pack(_table(spark, root, "documents"), tokenizer)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
