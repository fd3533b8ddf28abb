"""Training mixtures: give every source its share of a token budget and pick its documents.

Weights sit on the levels of a tree (domain, language, source).  The budget flows from the root to the
leaves by weight.  A branch never gets more than its documents can give over the allowed number of epochs;
what it can't take goes to its siblings first, and only what a whole family can't take goes to the family
above.  Each leaf then reads its documents in an order drawn anew for each epoch, up to its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.llm.joins import sized
from worklens.session import cut_lineage

LEVELS = ("domain", "lang", "source")
SLOTS = 4096
"""Each leaf's order is cut into so many slots, so that running totals need no task that holds a whole leaf."""
TOKEN = r"[^\x20\x09-\x0D]+"
WEIGHTS = [("domain", "reference", 3.0), ("domain", "education", 3.0), ("domain", "code", 2.0), ("domain", "news", 2.0),
           ("lang", "en", 4.0), ("lang", "de", 2.0), ("lang", "fr", 2.0), ("lang", "es", 2.0)]
"""Share of each branch among its siblings; branches not listed weigh 1."""
BUDGET_SHARE, MAX_EPOCHS = 0.5, 3


def _level(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("unknown"))


def leaf_budgets(supply: DataFrame, weights: DataFrame, budget: float, levels: tuple[str, ...] = LEVELS,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Tokens to take from each leaf.

    ``supply`` has the levels and ``tokens`` for each leaf, ``weights`` has level, branch and weight.
    Returns the levels, tokens and ``granted``.  The grants add up to ``budget``, or to all that
    ``max_epochs`` passes can give if that is less.  Weights of zero or below, and null ones, count as 1.
    """
    weights = (weights.where("weight > 0").groupBy("level", "branch").agg(F.max("weight").alias("weight")))
    plan = None
    for depth, level in enumerate(levels):
        family, path = list(levels[:depth]), list(levels[:depth + 1])
        branches = (supply.groupBy(*path).agg((F.sum("tokens") * F.lit(float(max_epochs))).alias("room"))
                    .join(weights.where(F.col("level") == level).select(F.col("branch").alias(level), "weight"), level, "left")
                    .fillna(1.0, ["weight"]))
        branches = (branches.join(plan, family) if family else branches.withColumn("budget", F.lit(float(budget))))
        # Branches that fill up first come first.  What a unit of weight is worth rises while those leave more to
        # the others than they would have taken, and falls once branches count as full that aren't.
        order = Window.partitionBy(*(family or [F.lit(0)])).orderBy(F.col("room") / F.col("weight"), level)
        everyone = Window.partitionBy(*(family or [F.lit(0)]))
        rate = ((F.col("budget") - F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("room"))
                / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        plan = (branches.withColumn("rate", rate).withColumn("worth", F.max("rate").over(everyone))
                .select(*path, F.least("room", F.col("worth") * F.col("weight")).alias("budget")))
    return supply.join(plan.withColumnRenamed("budget", "granted"), list(levels))


def mix_sources(docs: DataFrame, weights: DataFrame, budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS,
                seed: int = 7, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Documents of the mixture, once for each epoch that reads them.

    Keeps all columns of ``docs`` (doc_id, text and the levels are needed) and adds ``n_tokens``, ``epoch``
    (from 0) and ``leaf_budget``; columns of these names are replaced.  The budget is ``budget_share`` of all
    tokens.  A leaf reads all its documents in each full epoch and, in the last, the longest run of the drawn
    order that stays within its budget.  Null levels form the branch ``unknown``; texts that are null or
    empty have no tokens and are never taken.  Repeated rows are taken or left together.
    """
    added = ["n_tokens", "epoch", "leaf_budget"]
    sized = docs.drop(*added).withColumn("n_tokens", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TOKEN)).cast("long"))
    keys = [f"_{level}" for level in levels]
    sized = sized.withColumns({key: _level(level) for key, level in zip(keys, levels)}).where("n_tokens > 0")
    sizes = cut_lineage(sized.select("doc_id", "n_tokens", *keys))
    supply = sizes.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens"))
    total = supply.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    named = weights.replace({level: key for level, key in zip(levels, keys)}, subset=["level"])
    leaves = (leaf_budgets(supply, named, total * budget_share, tuple(keys), max_epochs)
              .withColumn("full", F.floor(F.col("granted") / F.col("tokens")).cast("int"))
              .withColumn("rest", F.col("granted") - F.col("full") * F.col("tokens")))

    def draw(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))

    slot = F.pmod(F.shiftright(F.col("drawn"), 40), F.lit(SLOTS))
    drawn = (sizes.join(leaves.select(*keys, "full", "rest"), keys).where("rest >= 1")
             .withColumn("drawn", draw(F.col("full"))).withColumn("slot", slot))
    by_slot = Window.partitionBy(*keys).orderBy("slot")
    edges = (drawn.groupBy(*keys, "slot").agg(F.sum("n_tokens").alias("here"), F.first("rest").alias("rest"))
             .withColumn("through", F.sum("here").over(by_slot)).where("through > rest")
             .groupBy(*keys).agg(F.min(F.struct("slot", (F.col("through") - F.col("here")).alias("before"))).alias("edge")))
    within = Window.partitionBy(*keys).orderBy("drawn").rangeBetween(Window.unboundedPreceding, 0)
    last = (drawn.join(edges, keys).where("slot = edge.slot")
            .withColumn("through", F.col("edge.before") + F.sum("n_tokens").over(within))
            .where("through <= rest").groupBy(*keys).agg(F.max("drawn").alias("last")))
    limits = (leaves.join(edges.select(*keys, F.col("edge.slot").alias("edge_slot")), keys, "left").join(last, keys, "left")
              .select(*keys, "full", "rest", "edge_slot", "last", F.col("granted").alias("leaf_budget")))
    chosen = (sized.join(limits, keys).withColumn("drawn", draw(F.col("full"))).withColumn("slot", slot)
              .withColumn("partly", (F.col("rest") >= 1) & (F.col("edge_slot").isNull() | (F.col("slot") < F.col("edge_slot"))
                                     | ((F.col("slot") == F.col("edge_slot")) & F.coalesce(F.col("drawn") <= F.col("last"), F.lit(False)))))
              .withColumn("passes", F.col("full") + F.col("partly").cast("int")).where("passes > 0")
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("passes") - 1))))
    return chosen.select(*[c for c in docs.columns if c not in added], *added)


def with_domain(docs: DataFrame, domains: DataFrame) -> DataFrame:
    """``docs`` with the domain of their source, from ``domains`` (source, domain).

    Documents whose source is null or not listed have none.  A source listed more than once has the first of its domains.
    """
    listed = domains.where("source IS NOT NULL").groupBy("source").agg(F.min("domain").alias("domain"))
    return docs.drop("domain").join(sized(listed, listed.count()), "source", "left")


def corpus_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The training mixture over all documents: which are read, how often, and what their source was granted."""
    docs = with_domain(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/source_domains.parquet"))
    return mix_sources(docs, spark.createDataFrame(WEIGHTS, "level string, branch string, weight double")).drop("text")
