"""The operators over a folder of tables: one function of (spark, folder) per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.llm import quality
from mercadata.llm.decontaminate import leaked_items
from mercadata.llm.fingerprints import fingerprint_documents
from mercadata.llm.html_text import extract_text
from mercadata.llm.jaccard_tree import jaccard_classes
from mercadata.llm.lattice import score_texts
from mercadata.llm.mixture import sample_mixture
from mercadata.llm.product_search import largest_products
from mercadata.llm.sharding import shard_documents
from mercadata.llm.source_audit import audit_sources
from mercadata.llm.suffix_dedup import remove_repeated_strings
from mercadata.llm.window_dedup import remove_repeated_windows
from mercadata.sources.tables import read_table


def repeated_window_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without 13-word windows that an earlier one has."""
    return remove_repeated_windows(read_table(spark, root, "documents")).drop("kept_text")


def similarity_classes(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.85 on four-word shingles."""
    return jaccard_classes(read_table(spark, root, "documents"))


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without 50-byte strings that an earlier one has."""
    return remove_repeated_strings(read_table(spark, root, "documents")).drop("kept_text")


def vocabulary_scores(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, by default the one in the folder TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Lattice and single-word log probabilities of each document; one in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, root, "documents"), vocabulary_scores(), held_out)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is good; one label in five is held out of training."""
    docs, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = quality.score(docs, quality.train(docs, labels, ~held_out), ["doc_id"])
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats, whole or edited."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def text_form() -> Column:
    """The kind of a text by its form, which stands in for a topic where none is recorded."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = F.length(text) - F.length(F.replace(text, F.lit("|")))
    return (F.when(rows * 50 > F.length(text), "table").when(F.length(text) < 800, "note")
            .when(F.length(text) < 4000, "article").otherwise("long read"))


def mixture_sample(spark: SparkSession, root: str) -> DataFrame:
    """Each document's weight and draw in a mixture that lifts small sources, languages and topics."""
    docs = read_table(spark, root, "documents")
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    dimensions = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form()}
    return sample_mixture(docs, dimensions, words).drop("text")


def shard_plan(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes among 16 shards, and where it would go with one more."""
    return shard_documents(read_table(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of a copy edited with the next one."""
    return fingerprint_documents(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of each web page."""
    return extract_text(read_table(spark, root, "pages"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten other vectors with the largest inner products for one vector in a hundred, in steps of 1/1024."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    whole = F.when(finite, F.transform(x, lambda v: F.floor(v * 1024)))
    return largest_products(read_table(spark, root, "embeddings").withColumn("vector", whole), "vec_id % 100 = 0")


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of each source is from that of the others and of its language."""
    return audit_sources(read_table(spark, root, "documents"))
