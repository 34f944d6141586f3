"""Rule thresholds judged by engineers' verdicts on uploads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_FAULT = "no_fault"


def judged_runs(run_archives: DataFrame, status: DataFrame, triage: DataFrame) -> DataFrame:
    """run_key, product, faulty: runs ingested whole with a verdict on one of
    their archives; faulty if any verdict names a fault."""
    verdicts = triage.where(F.col("verdict").isNotNull()).select(
        F.col("path").alias("archive_path"), (F.col("verdict") != NO_FAULT).alias("fault"))
    done = status.where(F.col("status") == "Done").select("run_key")
    return run_archives.join(verdicts, "archive_path").join(done, "run_key", "left_semi") \
        .groupBy("run_key", "product").agg(F.max("fault").alias("faulty"))


def tune_thresholds(judged: DataFrame, hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule with the accuracy of its threshold and the best one there is.

    A threshold fires on the runs with at least as many hits.  Its accuracy is
    the mean of the share of faulty runs on which it fires and the share of
    sound runs on which it doesn't.  Accuracy only changes just above a number
    of hits that some run has, so those thresholds are compared, as whole
    numbers over a common denominator.  ``best_min_hits`` and ``best_accuracy``
    are null where nothing beats 0.5, and all results where a product lacks
    faulty or sound runs.
    """
    key = ["product", "pattern_name"]
    runs = judged.groupBy("product").agg(F.count_if("faulty").alias("faults"),
                                         F.count_if(~F.col("faulty")).alias("sounds")) \
        .where((F.col("faults") > 0) & (F.col("sounds") > 0))
    counts = judged.join(rules.select(*key).distinct(), "product") \
        .join(hits, ["run_key", "pattern_name"], "left") \
        .groupBy(*key, F.coalesce("hits", F.lit(0)).alias("hits")) \
        .agg(F.count_if("faulty").alias("faulty"), F.count_if(~F.col("faulty")).alias("sound")) \
        .join(runs, "product").checkpoint()
    # Correct decisions over faults * sounds * 2.
    right = F.col("fired") * F.col("sounds") + F.col("silent") * F.col("faults")
    scale = F.col("faults") * F.col("sounds")
    by_hits = Window.partitionBy(*key).orderBy("hits")
    steps = counts.select(*key, "faults", "sounds", (F.col("hits") + 1).alias("t"),
                          (F.col("faults") - F.sum("faulty").over(by_hits)).alias("fired"),
                          F.sum("sound").over(by_hits).alias("silent"))
    best = steps.withColumn("right", right).where(F.col("right") > scale) \
        .groupBy(*key, "faults", "sounds").agg(
            F.max(F.struct("right", (-F.col("t")).alias("t"))).alias("top")) \
        .select(*key, (-F.col("top.t")).alias("best_min_hits"),
                (F.col("top.right") / (2 * scale)).alias("best_accuracy"))
    own = rules.select(*key, "min_hits").where(F.col("min_hits").isNotNull()).distinct() \
        .join(counts.withColumnRenamed("pattern_name", "_p"), "product") \
        .where(F.col("pattern_name").eqNullSafe(F.col("_p"))) \
        .groupBy(*key, "min_hits", "faults", "sounds").agg(
            F.sum(F.when(F.col("hits") >= F.col("min_hits"), F.col("faulty")).otherwise(0)).alias("fired"),
            F.sum(F.when(F.col("hits") < F.col("min_hits"), F.col("sound")).otherwise(0)).alias("silent")) \
        .select(*key, "min_hits", (right / (2 * scale)).alias("accuracy"))

    def renamed(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.withColumnsRenamed({c: f"_{c}" for c in columns})

    def same(columns: list[str]) -> Column:
        return reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))

    three = [*key, "min_hits"]
    judged_rules = rules.select("rule_name", *three).join(renamed(own, three), same(three), "left") \
        .select("rule_name", *three, "accuracy")
    return judged_rules.join(renamed(best, key), same(key), "left") \
        .select("rule_name", *three, "accuracy", "best_min_hits", "best_accuracy")
