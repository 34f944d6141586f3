"""Mixing sources, languages and topics to target shares of the tokens.

Token counts are summed by source, language and topic.  Iterative proportional
fitting scales these cells in turn to the target share of each source, language
and topic until all three hold together, never beyond the tokens a cell has.  A
document is then kept with the probability that its cell calls for, decided by
a hash of the document, so a rerun keeps the same ones.

Every value has a target of its own, however many there are.  A table of few
cells is fitted in memory, a larger one by joins over the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlescope.llm.text import Words, slices

#: Cells that are fitted in memory at most.
CELLS_IN_MEMORY = 200_000
MISSING = "(none)"
ROUNDS = 500

#: Words that place a text in a topic; the first topic with a match counts.
#: Masked addresses and numbers tell of contacts like the ones they replace.
TOPICS = {
    "licensing": ("License", "Copyright", "copyright"),
    "contact": ("@", "+1 (", "[EMAIL]", "[PHONE]"),
    "tables": (" | ",),
}


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] | None = None) -> Column:
    """The first topic that one of its words occurs for, or ``general``."""
    found = F.lit("general")
    for name, words in reversed((TOPICS if topics is None else topics).items()):
        hit = F.lit(False)
        for word in words:
            hit = hit | F.contains(text, F.lit(word))
        found = F.when(hit, name).otherwise(found)
    return found


def _count(texts: pa.Array) -> pa.Array:
    counts = [np.diff(Words(part).first) for _, part in slices(texts)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64))


def rake(tokens: np.ndarray, margins: list[np.ndarray], targets: list[np.ndarray], total: float
         ) -> np.ndarray:
    """Tokens wanted from each cell: ``total`` in all, each margin's values in
    their target shares, and at most the tokens there are.

    margins: for each margin, the number of every cell's value.  Where the caps
    stand against the targets, the result is as near as the caps allow.
    """
    wanted = tokens * (total / max(tokens.sum(), 1e-9))
    for _ in range(ROUNDS):
        before = wanted
        for values, target in zip(margins, targets):
            sums = np.bincount(values, wanted, len(target))
            factor = np.divide(target * total, sums, out=np.ones(len(sums)), where=sums > 0)
            wanted = np.minimum(wanted * factor[values], tokens)
        if np.abs(wanted - before).max(initial=0) <= 1e-9 * max(total, 1):
            break
    return wanted


def _chances_in_memory(sums: DataFrame, names: list[str], keep: float, power: float,
                       targets: list[dict[str, float]]) -> DataFrame:
    """The cells of sums with mix_probability."""
    cells = sums.orderBy(*names).toPandas()
    tokens = cells["tokens"].to_numpy(np.float64)
    numbers, shares = [], []
    for name, wanted in zip(names, targets):
        number, found = cells[name].factorize()
        present = np.bincount(number, tokens, len(found)) / max(tokens.sum(), 1)
        share = present ** power
        if wanted:
            named = np.array([wanted.get(v, np.nan) for v in found])
            open_ = np.isnan(named)
            rest = max(0.0, 1 - np.nansum(named))
            share = np.where(open_, present / max(present[open_].sum(), 1e-12) * rest, named)
        numbers.append(number)
        shares.append(share / max(share.sum(), 1e-12))
    wanted = rake(tokens, numbers, shares, keep * tokens.sum())
    cells["mix_probability"] = np.minimum(wanted / np.maximum(tokens, 1), 1)
    return sums.sparkSession.createDataFrame(
        cells[[*names, "mix_probability"]].values.tolist(),
        ", ".join(f"{n} string" for n in names) + ", mix_probability double")


def _chances_by_joins(sums: DataFrame, names: list[str], keep: float, power: float,
                      targets: list[dict[str, float]]) -> DataFrame:
    """The same as ``_chances_in_memory``, for any number of cells."""
    there = sums.agg(F.sum("tokens")).first()[0]
    cells = sums.withColumn("wanted", F.col("tokens") * F.lit(float(keep)))
    for name, wanted in zip(names, targets):
        found = sums.groupBy(name).agg((F.sum("tokens") / there).alias("present"))
        share = F.pow("present", F.lit(power))
        if wanted:
            found = found.join(sums.sparkSession.createDataFrame(
                [(v, float(s)) for v, s in wanted.items()], f"{name} string, named double"), name, "left")
            open_, named = found.agg(F.sum(F.when(F.col("named").isNull(), F.col("present"))),
                                     F.sum("named")).first()
            rest = max(0.0, 1 - (named or 0.0)) / max(open_ or 0.0, 1e-12)
            share = F.coalesce("named", F.col("present") * rest)
        found = found.select(name, share.alias("share"))
        scale = keep * there / max(found.agg(F.sum("share")).first()[0], 1e-12)
        cells = cells.join(found.select(name, (F.col("share") * scale).alias(f"{name}_goal")), name)
    cells = cells.checkpoint()
    for _ in range(ROUNDS):
        cells = cells.withColumn("before", F.col("wanted"))
        for name in names:
            now = cells.groupBy(name).agg(F.sum("wanted").alias("sum"))
            factor = F.when(F.col("sum") > 0, F.col(f"{name}_goal") / F.col("sum")).otherwise(1.0)
            cells = cells.join(now, name).withColumn(
                "wanted", F.least(F.col("wanted") * factor, F.col("tokens"))).drop("sum")
        cells = cells.checkpoint()
        if cells.agg(F.max(F.abs(F.col("wanted") - F.col("before")))).first()[0] <= 1e-9 * max(keep * there, 1):
            break
    return cells.select(*names, F.least(F.col("wanted") / F.col("tokens"), F.lit(1.0)).alias("mix_probability"))


def mix(docs: DataFrame, margins: list[str], keep: float = 0.6, power: float = 0.7,
        targets: dict[str, dict[str, float]] | None = None, key: str = "doc_id",
        text: str = "text") -> DataFrame:
    """The sampled rows of docs with mix_tokens and mix_probability.

    margins: columns to balance.  targets gives a margin's wanted shares by
    value; values it leaves out share what is left of 1.  A margin without
    targets gets its present shares raised to ``power`` and rescaled, which
    lifts rare values.  ``keep`` is the share of all tokens to keep.

    Tokens are words separated by white space.  Documents without words count
    as one token, so that they follow the same rule.  Null values are a value of
    their own.  Rows with equal key and text are kept or dropped together.  All
    columns of docs stay, but for former ones with the two new names.
    """
    names = [f"_mix_{i}" for i in range(len(margins))]
    counted = docs.drop("mix_tokens", "mix_probability") \
        .withColumn("mix_tokens", F.greatest(F.arrow_udf(_count, "bigint")(F.col(text)), F.lit(1)))
    by_value = [F.coalesce(F.col(m).cast("string"), F.lit(MISSING)) for m in margins]
    sums = counted.select("mix_tokens", *(v.alias(n) for v, n in zip(by_value, names))) \
        .groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")).checkpoint()
    few = sums.count() <= CELLS_IN_MEMORY
    chances = (_chances_in_memory if few else _chances_by_joins)(
        sums, names, keep, power, [(targets or {}).get(m, {}) for m in margins])
    own = counted.withColumns(dict(zip(names, by_value)))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key), F.col(text)), 11) / float(1 << 53)
    return own.join(F.broadcast(chances) if few else chances, names).where(draw < F.col("mix_probability")).drop(*names)
