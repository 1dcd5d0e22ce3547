"""Sampling a corpus so that its tokens meet target shares by source, language and topic.

Iterative proportional fitting: the tokens are summed once by cell, a combination of all
dimensions; then each dimension in turn scales the cells to its targets, until the shares hold.
A document's weight is its cell's scale, and documents are kept with a probability in proportion
to it, up to 1: cells that are too small for their share are kept whole, and the others make up a
stated share of all tokens. Only Spark expressions, joins and aggregates are used; every step after
the first works on one row per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercadata.llm.exchange import stored

ROUNDS = 5
MOST_PASSES = 6


def shares(cells: DataFrame, name: str, power: float) -> DataFrame:
    """Target shares of one dimension in proportion to its tokens raised to ``power``.

    1 keeps the shares of the corpus, 0 makes all values equal; between them, small values gain.
    """
    tokens = cells.groupBy(name).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share"))
    return tokens.crossJoin(tokens.agg(F.sum("share").alias("__all"))).select(name, (F.col("share") / F.col("__all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.001) -> DataFrame:
    """Add ``scale`` to cells with ``tokens``, so that scaled tokens have each target's shares.

    ``targets`` has, for each dimension, a table of its values and their ``share``. A value without
    a target gets none of the mixture. Ends when each share is within ``tolerance`` of its target,
    or after a fixed number of passes if the targets contradict each other.
    """
    total = cells.agg(F.sum("tokens").alias("__total"))
    cells = cells.crossJoin(total).withColumn("scale", F.lit(1.0))
    for name, target in targets.items():
        wanted = target.select(F.col(name).alias("__value"), F.col("share").alias(f"__{name}"))
        cells = cells.join(wanted, F.col(name).eqNullSafe(F.col("__value")), "left").drop("__value").fillna(0.0, [f"__{name}"])
    cells = stored(cells, "cells")
    mass = F.col("tokens") * F.col("scale")
    for _ in range(MOST_PASSES):
        for _ in range(ROUNDS):
            for name in targets:
                # A window, not a join, so that the plan grows by one step and not to double its size.
                now = F.sum(mass).over(Window.partitionBy(name))
                cells = cells.withColumn("__now", now).withColumn(
                    "scale", F.when(F.col("__now") > 0, F.col("scale") * F.col(f"__{name}") * F.col("__total") / F.col("__now"))
                    .otherwise(0.0)).drop("__now")
        cells = stored(cells, "cells")
        off = [cells.groupBy(name).agg(F.abs(F.sum(mass) / F.first("__total") - F.first(f"__{name}")).alias("off"))
               .agg(F.max("off")).first()[0] for name in targets]
        if max(x or 0.0 for x in off) <= tolerance:
            break
    return cells.drop("__total", *[f"__{name}" for name in targets])


def with_probability(cells: DataFrame, keep: float) -> DataFrame:
    """Add ``probability``, the least of 1 and c * ``scale``, with the c that keeps the share ``keep`` of the tokens.

    For every number of cells kept whole, largest scales first, the other cells need some factor to
    give the rest of the tokens. A wrong number gives too small a factor, so c is the largest.
    """
    onward = Window.orderBy(F.desc("scale")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    steps = cells.select(F.sum("tokens").over(onward).alias("left"),
                         F.sum(F.col("tokens") * F.col("scale")).over(onward).alias("mass"))
    total = cells.agg(F.sum("tokens").alias("all"))
    factor = steps.crossJoin(total).where("mass > 0").agg(
        F.max((keep * F.col("all") - (F.col("all") - F.col("left"))) / F.col("mass")).alias("__factor"))
    return cells.crossJoin(factor).withColumn(
        "probability", F.coalesce(F.least(F.lit(1.0), F.col("__factor") * F.col("scale")), F.lit(0.0))).drop("__factor")


def drawn(docs: DataFrame, dimensions: dict[str, Column], tokens: Column, targets: dict[str, DataFrame] | None,
          power: float, keep: float) -> DataFrame:
    """``docs`` with ``__tokens``, ``__weight``, ``__probability`` and ``__kept``, which clash with no column."""
    named = {f"__by_{k}": v for k, v in dimensions.items()}
    rows = docs.withColumns({**named, "__tokens": F.coalesce(tokens, F.lit(0)).cast("long")})
    cells = stored(rows.groupBy(*named).agg(F.sum("__tokens").alias("tokens")), "tokens")
    wanted = {f"__by_{k}": (targets[k].withColumnRenamed(k, f"__by_{k}") if targets else shares(cells, f"__by_{k}", power))
              for k in dimensions}
    scales = with_probability(rake(cells, wanted), keep).select(
        *[F.col(k).alias(f"{k}_") for k in named], F.col("scale").alias("__weight"), F.col("probability").alias("__probability"))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in named]
    draw = F.pmod(F.xxhash64(F.lit("mixture"), *[F.col(c) for c in docs.columns]), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(scales, same, "left").withColumn("__kept", draw < F.col("__probability")).drop(
        *named, *[f"{k}_" for k in named])


def sample_mixture(docs: DataFrame, dimensions: dict[str, Column], tokens: Column, targets: dict[str, DataFrame] | None = None,
                   power: float = 0.7, keep: float = 0.35) -> DataFrame:
    """Every row of ``docs`` with ``tokens``, ``weight``, ``probability`` and ``kept``.

    ``dimensions`` names the expressions to balance. Without ``targets`` each dimension's shares are
    its tokens to the power ``power``. ``probability`` is in proportion to the weight, up to 1, so that
    about the share ``keep`` of all tokens is kept, or all rows with a weight if they have fewer.
    ``kept`` draws with it by a hash of the row, so a repeated run keeps the same rows. A missing
    value is a value of its own; an empty table gives an empty one. Columns of ``docs`` with the name of an
    added one are replaced by it; ``kept_documents`` keeps them.
    """
    added = ["tokens", "weight", "probability", "kept"]
    rows = drawn(docs, dimensions, tokens, targets, power, keep)
    return rows.select(*[c for c in docs.columns if c not in added], *[F.col(f"__{c}").alias(c) for c in added])


def kept_documents(docs: DataFrame, dimensions: dict[str, Column], tokens: Column, targets: dict[str, DataFrame] | None = None,
                   power: float = 0.7, keep: float = 0.35) -> DataFrame:
    """The rows of ``docs`` that ``sample_mixture`` keeps, as they were."""
    return drawn(docs, dimensions, tokens, targets, power, keep).where("__kept").select(*docs.columns)
