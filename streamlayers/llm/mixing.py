"""Samples a corpus to match target token distributions over several columns at once.

Documents are aggregated into *cells*, one per combination of *levels* (the columns' values).
Iterative proportional fitting, or raking, then scales the cell weights to each column's targets in
turn (Deming and Stephan, 1940), and every document is sampled at its cell's rate. The
implementation uses only DataFrame operations. Documents are only aggregated map-side and joined to
the rates, so a source that dominates the corpus does not cause task skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from streamlayers.llm.expressions import working_name
from streamlayers.operators.skew import size_aware_lookup, lookup
from streamlayers.storage import materialize_as_parquet

SWEEPS_PER_JOB = 4
MAX_CELLS_IN_ONE_TASK = 100_000
# Weights diverge when targets conflict; clamping to this range keeps them finite.
WEIGHT_RANGE = 1e30


@dataclass(frozen=True)
class Marginal:
    """The target token distribution over the levels of ``column``. Null counts as a level.

    If given, ``shares`` sets the relative proportions, and unlisted levels are excluded. Otherwise
    each level's share is proportional to its token count raised to ``exponent``: 1 preserves the
    corpus distribution, and 0 makes it uniform.
    """

    column: str
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def share(self, level: Column, tokens: Column) -> Column:
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        share = when(lit(False), 0.0)
        for name, target_share in self.shares.items():
            share = share.when(level.eqNullSafe(name), float(target_share))
        return share.otherwise(0.0)


@dataclass(frozen=True)
class Mix:
    """Settings for sampling ``volume`` times the available tokens, distributed by ``marginals``.

    No document is sampled more than ``max_copies`` times. A level that is too small for its share
    is included in full, and the shortfall is redistributed proportionally. Raking stops once a
    sweep reallocates less than a ``tolerance`` fraction of the tokens, or after about
    ``max_sweeps`` sweeps. If marginals conflict, the last one takes precedence.
    """

    marginals: Sequence[Marginal]
    volume: float = 0.5
    max_copies: int = 1
    tolerance: float = 1e-4
    max_sweeps: int = 60

    def __post_init__(self):
        if not self.marginals or not 0 < self.volume <= self.max_copies:
            raise ValueError(
                "A mix needs a marginal, and a volume above 0 and up to max_copies"
            )

    def cell(self) -> Column:
        return array(
            *(col(marginal.column).cast("string") for marginal in self.marginals)
        )

    def rate(self) -> Column:
        return least("weight", lit(float(self.max_copies)))


def _with_targets(cells: DataFrame, mix: Mix) -> DataFrame:
    """Add ``targets``: the target token count of the cell's level for each marginal.

    Uses water-filling. Levels are ordered by how soon they are exhausted, and each yields the scale
    factor needed if all earlier levels are included in full. The largest factor is the solution.
    """
    cell_levels = cells.select(
        "*", posexplode("cell").alias("axis", "name")
    ).withColumn("level", struct("axis", "name"))
    shares = [
        marginal.share(col("level.name"), col("tokens")) for marginal in mix.marginals
    ]
    levels = cell_levels.groupBy("level").agg(F.sum("tokens").alias("tokens"))
    levels = levels.withColumn("share", get(array(*shares), col("level.axis")))

    capacity = col("tokens") * mix.max_copies
    axis_window = Window.partitionBy("level.axis")
    ordered_window = axis_window.orderBy(capacity / col("share"), "level")
    allocated = (
        F.sum(capacity).over(ordered_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    remaining_share = F.sum("share").over(
        axis_window.orderBy((capacity / col("share")).desc(), desc("level"))
    )
    token_budget = F.sum("tokens").over(axis_window) * mix.volume
    levels = levels.withColumn("height", (token_budget - allocated) / remaining_share)
    target = least(capacity, col("share") * F.max("height").over(axis_window))
    cell_targets = lookup(
        cell_levels, levels.select("level", target.alias("target")), "level"
    )
    targets = sort_array(collect_list(struct("axis", "target")))["target"]
    return cell_targets.groupBy("cell", "tokens").agg(targets.alias("targets"))


def _with_sampled_tokens(
    cells: DataFrame, mix: Mix, axis: int, single_partition: bool
) -> DataFrame:
    """Add ``drawn``: the expected tokens sampled from the cell's level on ``axis`` at current rates.

    With ``single_partition``, all cells are processed in one task to avoid a shuffle at each step.
    """
    level = col("cell")[axis]
    sampled_tokens = F.sum(col("tokens") * mix.rate())
    if single_partition:
        return cells.coalesce(1).withColumn(
            "drawn", sampled_tokens.over(Window.partitionBy(level))
        )
    cells = materialize_as_parquet(
        cells.drop("drawn").withColumn("level", struct(level))
    )
    return lookup(
        cells, cells.groupBy("level").agg(sampled_tokens.alias("drawn")), "level"
    )


def _run_raking_sweep(cells: DataFrame, mix: Mix, single_partition: bool) -> DataFrame:
    """Scale the weights to each marginal once, saving the previous rates in ``before``."""
    cells = cells.withColumn("before", mix.rate())
    for axis in range(len(mix.marginals)):
        cells = _with_sampled_tokens(cells, mix, axis, single_partition)
        scaled = col("weight") * col("targets")[axis] / col("drawn")
        clamped = least(greatest(scaled, lit(1 / WEIGHT_RANGE)), lit(WEIGHT_RANGE))
        cells = cells.withColumn("weight", clamped)
    return cells


def mixing_rates(docs: DataFrame, mix: Mix, tokens_col: str = "n_tokens") -> DataFrame:
    """Return each ``cell`` (an array of levels), its ``tokens`` and its calibrated ``rate``.

    Every document counts as at least one token, even if its token count is null.
    """
    sizes = docs.select(
        mix.cell().alias("cell"), greatest(tokens_col, lit(1)).alias("tokens")
    )
    cells = sizes.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    for axis, marginal in enumerate(mix.marginals):
        cells = cells.filter(marginal.share(col("cell")[axis], col("tokens")) > 0)
    cells = materialize_as_parquet(cells)
    single_partition = cells.count() <= MAX_CELLS_IN_ONE_TASK

    cells = _with_targets(cells.coalesce(1) if single_partition else cells, mix)
    cells = cells.withColumn("weight", lit(float(mix.volume)))
    rate_change = F.sum(col("tokens") * F.abs(mix.rate() - col("before"))) / F.sum(
        "tokens"
    )
    for _ in range(0, mix.max_sweeps, SWEEPS_PER_JOB):
        for _ in range(SWEEPS_PER_JOB):
            cells = _run_raking_sweep(cells, mix, single_partition)
        cells = materialize_as_parquet(cells)
        if (cells.agg(rate_change).first()[0] or 0) < mix.tolerance:
            break
    return cells.select("cell", "tokens", mix.rate().alias("rate"))


def mix_documents(
    docs: DataFrame,
    mix: Mix,
    tokens_col: str = "n_tokens",
    rate_col: str = "rate",
    seed: int = 0,
) -> DataFrame:
    """Return the sampled rows, with their cell's sampling rate in ``rate_col``.

    A rate up to 1 is a probability; a rate of 2.3 yields two copies, plus a third with probability
    0.3. Sampling uses a hash of ``doc_id``, the cell, the token count and ``seed``, so it is
    deterministic and duplicate rows get the same outcome. Empty input produces empty output.
    """
    cell_col = working_name("cell")
    copy_col = working_name("copy")
    rates = (
        mixing_rates(docs, mix, tokens_col)
        .select("cell", "rate")
        .toDF(cell_col, rate_col)
    )
    with_rates = size_aware_lookup(
        docs.withColumn(cell_col, mix.cell()).drop(rate_col),
        rates,
        cell_col,
        how="inner",
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", cell_col, tokens_col), 24)
        / 2.0**40
    )
    n_copies = floor(col(rate_col) + uniform_draw).cast("int")
    return with_rates.withColumn(
        copy_col, explode(array_repeat(lit(0), n_copies))
    ).drop(cell_col, copy_col)
