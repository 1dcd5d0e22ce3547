"""From crawled documents to sharded training data, in five stages.

Each stage takes the documents that the one before kept and returns those that stay, with the same
columns; the last adds the shard. Tables are written between the stages, so a failed run repeats
one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.llm import quality
from mercadata.llm.decontaminate import leaked_items
from mercadata.llm.exchange import stored
from mercadata.llm.jaccard_tree import jaccard_classes
from mercadata.llm.mixture import kept_documents
from mercadata.llm.queries import text_form
from mercadata.llm.sharding import assign_shards, regions
from mercadata.sources.tables import read_table

LEAST_QUALITY = 0.3
MIXTURE_POWER = 0.9
MIXTURE_SHARE = 0.7
SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of at least ``LEAST_QUALITY``; the model learns from all labels.

    A missing or blank text is scored like any other; rows without an id and repeated rows stay apart.
    """
    weights = quality.train(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return quality.score(docs, weights, name="__score").where(F.col("__score") >= LEAST_QUALITY).drop("__score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies (0.8 on five-word shingles).

    Rows without an id belong to no class and stay; of rows with the same id and text one stays.
    """
    classes = jaccard_classes(docs, size=5, percent=80).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item; those without an id or a text stay."""
    leaked = leaked_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with ``MIXTURE_SHARE`` of the tokens that lifts small sources, languages and kinds of text.

    A missing source or language is a value of its own.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    dimensions = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form()}
    return kept_documents(docs, dimensions, words, power=MIXTURE_POWER, keep=MIXTURE_SHARE)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``shard``, which replaces a column of that name; a missing id has a shard too."""
    return assign_shards(docs, regions(SHARDS))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_leaked),
    ("mixture", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
