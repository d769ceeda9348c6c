"""Mix the sources of a corpus to target shares of its tokens."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelforge.session import checkpoint

#: Topics by the first pattern that a text contains; the patterns are plain strings.
TOPICS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("legal", ("All rights reserved", "License", "Copyright")),
    ("contacts", ("@", "+1 (")),
    ("tables", (" | ",)),
)


def topic_of(text: Column, topics: Sequence[tuple[str, Sequence[str]]] = TOPICS) -> Column:
    """The first topic with a string that the text contains, else ``prose``; null is ``prose``."""
    topic = F.lit("prose")
    for name, marks in reversed(topics):
        found = F.lit(False)
        for mark in marks:
            found = found | F.coalesce(text.contains(mark), F.lit(False))
        topic = F.when(found, name).otherwise(topic)
    return topic


def token_count(text: Column) -> Column:
    """Words of the text, for which any run of white space counts once; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float | None]], weight: str = "tokens", sweeps: int = 25) -> DataFrame:
    """Add ``raked``: ``weight`` fitted in turn to the target shares of each marginal.

    Iterative proportional fitting.  Values without any cell leave their share to the others.
    A value whose share is ``None`` keeps the share it has; the others divide the rest.
    The number of cells is at most the product of the targets' sizes, so they are fitted in one
    partition, where no sweep needs a shuffle.
    """
    total = F.sum(weight).over(Window.partitionBy())
    fitted = cells.coalesce(1).withColumn("total", total.cast("double")).withColumn("raked", F.col(weight).cast("double"))
    for column, shares in targets.items():
        share = F.create_map(*[F.lit(x) for pair in shares.items() if pair[1] is not None for x in pair])[F.col(column)]
        ranks = F.row_number().over(Window.partitionBy(column).orderBy(*targets))
        fitted = fitted.withColumn("rank", ranks).withColumn(f"share_{column}", share)
        present = F.sum(F.when(F.col("rank") == 1, F.col(f"share_{column}"))).over(Window.partitionBy())
        free = F.col(f"share_{column}").isNull()
        unchanged = F.coalesce(F.try_divide(F.sum(F.when(free, F.col("raked"))).over(Window.partitionBy()), "total"), F.lit(0.0))
        own = F.try_divide(F.sum("raked").over(Window.partitionBy(column)), "total")
        wanted = F.try_divide(F.col(f"share_{column}"), present) * (1 - unchanged)
        fitted = fitted.withColumn(f"share_{column}", F.coalesce(F.when(free, own).otherwise(wanted), F.lit(0.0)))
    for sweep in range(sweeps):
        for column in targets:
            now = F.sum("raked").over(Window.partitionBy(column))
            fitted = fitted.withColumn("raked", F.when(now > 0, F.col("raked") * F.col(f"share_{column}") * F.col("total") / now).otherwise(0.0))
        if sweep % 5 == 4:
            fitted = checkpoint(fitted).coalesce(1)
    return fitted.select(*cells.columns, "raked")


def mix_to_targets(docs: DataFrame, targets: Mapping[str, Mapping[str, float | None]], seed: int = 1) -> DataFrame:
    """All columns of ``docs`` plus ``mix_topic, mix_tokens, mix_probability, mix_selected``.

    ``targets`` gives for some of ``source``, ``lang`` and ``topic`` the share of tokens wanted
    of each value; all other values and nulls together are ``other``, whose share has that name:
    ``None`` keeps the share they have in ``docs`` and scales the listed ones to the rest, 0 (also
    if it is missing) drops them.  Cells of the three are raked to these marginals.  A cell's
    documents are kept with a probability in proportion to raked by actual tokens, 1 for the cell
    that needs most, so the sample is as large as it can be without repeating a document.

    The draw is a hash of the id (of the text where the id is null), so it is the same in every
    run and repeated rows share it.  Null and empty texts have no tokens; they follow their cell.
    """
    labels = {}
    for column, shares in targets.items():
        value = topic_of(F.col("text")) if column == "topic" else F.col(column)
        labels[f"mix_{column}"] = F.when(value.isin(*shares), value).otherwise("other")
    docs_columns = [c for c in docs.columns if not c.startswith("mix_")]
    rows = docs.select(*docs_columns).withColumns(labels | {"mix_tokens": token_count(F.col("text"))})
    wanted = {f"mix_{column}": {"other": 0.0} | dict(shares) for column, shares in targets.items()}
    cells = rows.groupBy(*wanted).agg(F.sum("mix_tokens").alias("tokens"))
    factor = F.when(F.col("tokens") > 0, F.col("raked") / F.col("tokens")).otherwise(0.0)
    fitted = rake(cells, wanted).withColumn("factor", factor)
    chances = checkpoint(
        fitted.select(*wanted, F.coalesce(F.col("factor") / F.max("factor").over(Window.partitionBy()), F.lit(0.0)).alias("mix_probability"))
    )
    draw = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id"), F.xxhash64("text")), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    # At most one row for each combination of target values: settings bound its size.
    mixed = rows.join(F.broadcast(chances), list(wanted)).withColumn("mix_selected", draw < F.col("mix_probability"))
    topic = [F.col("mix_topic")] if "topic" in targets else []
    return mixed.select(*docs_columns, *topic, "mix_tokens", "mix_probability", "mix_selected")
