"""Sample a corpus to target weights by allocating tokens over a domain-language-source hierarchy.

Each node splits its token budget among its children by weight. A child's capacity is its token
count times the maximum number of epochs, and any excess is redistributed to its siblings. Excess
goes to the parent's siblings only when all children are at capacity. Each leaf then samples its
documents epoch by epoch, with a separate seeded order per epoch, until its budget is exhausted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.llm.expressions import WORD_PATTERN
from tickerloom.llm.tables import doc_key, skew_aware_join, checkpoint_to_storage
from tickerloom.runtime.parallel import repartition_small_text

LEVELS = ("domain", "language", "source")


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights for each level, relative to sibling nodes, and the total token budget.

    Unlisted names, including null, use ``other_weight``; a weight of 0 excludes a name.
    If ``tokens`` is not set, the budget defaults to the corpus token count.
    """

    domains: Mapping[str, float] = field(default_factory=dict)
    languages: Mapping[str, float] = field(default_factory=dict)
    sources: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            *self.domains.values(),
            *self.languages.values(),
            *self.sources.values(),
        ]
        if (
            min(*weights, self.other_weight, self.tokens or 0) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "Weights and tokens cannot be negative, and a mix needs an epoch."
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the path's node at ``depth``, from 1 (domain) to 3 (source)."""
        level_weights = (self.domains, self.languages, self.sources)[depth - 1]
        names = F.lit(list(level_weights)).cast("array<string>")
        weights = F.lit([float(weight) for weight in level_weights.values()]).cast(
            "array<double>"
        )
        configured_weight = F.try_element_at(
            F.map_from_arrays(names, weights), path[depth - 1]
        )
        return F.coalesce(configured_weight, F.lit(float(self.other_weight)))


def _exclusive_cumsum(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(col_name)


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` by water-filling into integer token counts that sum to it."""
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    desc_window = parent_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    # The fill level is tokens per unit weight, assuming only preceding siblings are at capacity.
    remaining_budget = F.col("budget") - _exclusive_cumsum("capacity", asc_window)
    levels = children.withColumn(
        "level", remaining_budget / F.sum("weight").over(desc_window)
    )
    share = F.least("capacity", F.max("level").over(parent_window) * F.col("weight"))
    shares = levels.withColumn("share", share)
    shares = shares.withColumn(
        "through", F.round(F.sum("share").over(asc_window)).cast("long")
    )
    rounded_share = F.col("through") - F.lag("through", 1, 0).over(asc_window)
    return shares.select("path", F.least(rounded_share, "capacity").alias("budget"))


class CorpusMix:
    """Per-leaf token counts for a corpus, and the budgets allocated by a ``MixConfig``.

    ``domain`` is an expression over ``docs``; the other levels are ``lang`` and ``source``. Null
    is treated as its own category. Tokens are words delimited by ASCII whitespace, unless
    ``tokens`` supplies a count. Documents with no tokens, such as null texts, are never sampled.
    """

    def __init__(
        self,
        docs: DataFrame,
        domain: Column,
        config: MixConfig,
        tokens: Column | None = None,
    ):
        if tokens is None:
            tokens = F.regexp_count("text", F.lit(WORD_PATTERN))
        path = F.array(domain.cast("string"), "lang", "source")
        key = doc_key(text=F.struct("text", F.to_json(path))).alias("doc")
        self._rows = docs.select(key, F.struct("*").alias("row"))
        self._recipe = config

        sizes = repartition_small_text(docs).select(
            key, path.alias("path"), tokens.alias("tokens")
        )
        sizes = sizes.groupBy("doc", "path").agg(F.sum("tokens").alias("tokens"))
        self._sizes = checkpoint_to_storage(sizes.where("tokens > 0"))
        leaves = self._sizes.groupBy("path").agg(
            F.count("*").alias("documents"), F.sum("tokens").alias("available")
        )
        self._leaves = checkpoint_to_storage(
            self._with_budgets(checkpoint_to_storage(leaves))
        )

    def budgets(self) -> DataFrame:
        """Return each leaf's level names, ``documents``, ``available`` tokens and ``budget``."""
        level_cols = (
            F.col("path")[depth].alias(level) for depth, level in enumerate(LEVELS)
        )
        return self._leaves.select(*level_cols, "documents", "available", "budget")

    def rows(self) -> DataFrame:
        """Return the sampled rows with all columns, once per zero-based ``epoch`` they appear in.

        Texts are never truncated: the document that exhausts a leaf's budget is the last sampled.
        Ties are broken by id, and duplicate rows are sampled together. An existing ``epoch`` column
        is overwritten. Empty input returns no rows, regardless of the budget.
        """
        sampled = self._rows.join(
            checkpoint_to_storage(self._epochs().where("epochs > 0")), "doc"
        )
        epoch = F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch")
        row_with_epoch = F.col("row").withField("epoch", F.col("epoch")).alias("row")
        return sampled.select("row", epoch).select(row_with_epoch).select("row.*")

    def _with_budgets(self, leaves: DataFrame) -> DataFrame:
        config = self._recipe
        path = F.col("path")
        depths = range(1, len(LEVELS) + 1)
        is_included = F.least(*(config.weight(path, depth) for depth in depths)) > 0
        capacity = F.sum(F.when(is_included, F.col("available") * config.max_epochs))
        available, max_tokens = leaves.agg(F.sum("available"), capacity).first()
        total = min(
            (available or 0) if config.tokens is None else config.tokens,
            max_tokens or 0,
        )

        budgets = None
        for depth in depths:
            nodes = leaves.where(is_included).groupBy(
                F.slice(path, 1, depth).alias("path")
            )
            nodes = nodes.agg(capacity.alias("capacity")).withColumns(
                {
                    "parent": F.slice(path, 1, depth - 1),
                    "weight": config.weight(path, depth),
                }
            )
            if budgets is None:
                budgets = _allocate_sibling_budgets(
                    nodes.withColumn("budget", F.lit(total).cast("long"))
                )
            else:
                budgets = _allocate_sibling_budgets(
                    nodes.join(budgets.toDF("parent", "budget"), "parent")
                )
        return leaves.join(budgets, "path", "left").fillna(0, ["budget"])

    def _epochs(self) -> DataFrame:
        """Count each document's full epochs, plus the partial epoch if it starts within budget.

        A leaf of n documents is range-partitioned into about sqrt(n) buckets by random sort key.
        Running sums are computed within and across buckets, so no task processes a whole large leaf.
        """
        full_epochs = F.expr("budget div available")
        sort_key = F.xxhash64(F.lit(self._recipe.seed), full_epochs, "doc")
        bucket = F.floor(sort_key / 2.0**64 * F.sqrt("documents"))
        bucketed = skew_aware_join(self._sizes, self._leaves, "path", ["doc"]).select(
            "doc",
            "tokens",
            full_epochs.alias("full_epochs"),
            (F.col("budget") % F.col("available")).alias("rest"),
            sort_key.alias("draw"),
            F.struct("path", bucket.alias("number")).alias("strip"),
        )
        buckets = bucketed.groupBy("strip").agg(F.sum("tokens").alias("tokens"))
        leaf_window = Window.partitionBy("strip.path").orderBy("strip.number")
        buckets = buckets.select(
            "strip", _exclusive_cumsum("tokens", leaf_window).alias("strip_start")
        )
        bucket_window = Window.partitionBy("strip").orderBy("draw", "doc")
        token_offset = F.col("strip_start") + _exclusive_cumsum("tokens", bucket_window)
        epochs = F.col("full_epochs") + (token_offset < F.col("rest")).cast("long")
        return bucketed.join(buckets, "strip").select(
            "doc", epochs.cast("int").alias("epochs")
        )
