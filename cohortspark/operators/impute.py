"""Chained-equation imputation of the provider feature table with regression trees.

Every numeric feature with a missing value is imputed in turn, sweep after sweep.  Each missing
cell starts from a random observed value of its column.  In each sweep, for each imputed column,
a regression tree (at least ``min_leaf`` rows per leaf, no other limit) is grown on the rows where
the column is observed, using the current values of the predictors; every missing cell then takes
the observed value of a random donor from the leaf its row falls in.  Observed cells never change,
and each imputed value is an observed value of its column.

Each tree is grown over all rows.  A node with more rows than one task should hold is split by sums over
all tasks; smaller nodes are handed out, and a task grows the rest of the tree below its node.  Where few
rows are observed, every task gets those and draws for its share of the others.  A table that is one small
node goes through several sweeps in a task.  Splits and donors are the same either way: random numbers
depend on the seed, row, sweep and column only.  The state after every sweep, and around every column with
a large tree, is written to ``work_dir``, and a stopped run goes on from the last one written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.joins import join_null_safe
from cohortspark.functions.running import running_totals
from cohortspark.operators.features import DOUBLE_FEATURES
from cohortspark.session import materialize
from cohortspark.sources import fs

# Predictors beside the numeric features: the group flag and the specialty, as a category.
EXTRA_PREDICTORS = ["prov_gdr", "spec"]
MISSING = "__miss_"
ROW = "__row"
LUCK = "__luck"
PART = "__part"

#: Random numbers of rows are taken modulo this prime, so that their products fit 64 bits.
PRIME = 2**31 - 1

#: Share of a node's sum of squares below which a split counts as none.
LEAST_GAIN = 1e-12


def predictors_for(column: str, columns: Sequence[str] = DOUBLE_FEATURES) -> list[str]:
    """The other numeric columns in table order, then the group flag and the specialty."""
    return [c for c in columns if c != column] + EXTRA_PREDICTORS


def imputation_summary(features: DataFrame, columns: Sequence[str] = DOUBLE_FEATURES) -> DataFrame:
    """Per numeric column: missing count, method ('cart' when anything is missing) and predictors."""
    counts = features.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"m_{i}") for i, c in enumerate(columns)])
    empty = F.array().cast("array<string>")
    rows = [
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(c).alias("column_name"),
            F.col(f"m_{i}").alias("n_missing"),
            F.when(F.col(f"m_{i}") > 0, F.lit("cart")).otherwise(F.lit("")).alias("method"),
            F.when(F.col(f"m_{i}") > 0, F.array(*[F.lit(p) for p in predictors_for(c, columns)])).otherwise(empty).alias("predictors"),
        )
        for i, c in enumerate(columns)
    ]
    long = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return long.orderBy("pos").drop("pos")


def split_gain(total: float, n: int, below: np.ndarray, n_below: np.ndarray) -> np.ndarray:
    """Fall in squared error when the ``n_below`` values that sum to ``below`` are parted from the rest of a node."""
    off = below - n_below * (total / n)
    return off * off * (1.0 / n_below + 1.0 / (n - n_below))


def best_split(x: np.ndarray, y: np.ndarray, min_leaf: int) -> tuple[int, float] | None:
    """The column and value of ``x`` that split ``y`` with the least squared error; None if nothing does.

    Of equal splits the first column's lowest value counts.
    """
    n = len(y)
    if n < 2 * min_leaf or not x.shape[1] or y.min() == y.max():
        return None
    order = np.argsort(x, axis=0, kind="stable")
    ranked = np.take_along_axis(x, order, axis=0)[min_leaf - 1 : n - min_leaf + 1]
    below = np.cumsum(y[order], axis=0)
    n_below = np.arange(min_leaf, n - min_leaf + 1)[:, None]
    gain = np.where(ranked[:-1] < ranked[1:], split_gain(below[-1, 0], n, below[min_leaf - 1 : n - min_leaf], n_below), 0.0)
    column, row = np.unravel_index(np.argmax(gain.T), gain.T.shape)
    if gain[row, column] <= LEAST_GAIN * (y @ y):
        return None
    return int(column), ranked[row, column]


def draw_from_leaves(x: np.ndarray, y: np.ndarray, to: np.ndarray, picks: np.ndarray, min_leaf: int) -> np.ndarray:
    """For each row of ``to``, the ``y`` of one row of its leaf in a tree grown on ``x`` and ``y``.

    A leaf of n rows gives its row number ``pick`` modulo n.  Branches that no row of ``to`` falls into are not grown.
    """
    varying = (x != x[0]).any(axis=0)  # Nothing is split by a column of one value.
    x, to = x[:, varying], to[:, varying]
    drawn = np.empty(len(to))
    branches = [(np.arange(len(y)), np.arange(len(to)))]
    while branches:
        rows, asking = branches.pop()
        if not len(asking):
            continue
        split = best_split(x[rows], y[rows], min_leaf)
        if split is None:
            drawn[asking] = y[rows][picks[asking] % len(rows)]
            continue
        column, value = split
        low, low_asking = x[rows, column] <= value, to[asking, column] <= value
        branches += [(rows[low], asking[low_asking]), (rows[~low], asking[~low_asking])]
    return drawn


def _factor(seed: int, sweep: int, column: int) -> int:
    """Turns a row's own random number into another one for every sweep and column."""
    return int(np.random.default_rng([seed, sweep, column]).integers(1, PRIME))


def _cells(table: pa.Table, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The predictors of each row, with room for the specialty in the last column, and the number of its specialty."""
    x = np.column_stack([*(table[c].to_numpy().astype(float) for c in columns), table["prov_gdr"].fill_null(-1).to_numpy(), np.zeros(len(table))])
    return np.nan_to_num(x), table["spec"].combine_chunks().dictionary_encode("encode").indices.to_numpy()


def _redraw(x: np.ndarray, spec: np.ndarray, at: int, to: np.ndarray, picks: np.ndarray, min_leaf: int) -> np.ndarray:
    """New values for the rows ``to`` of column ``at``, from a tree grown on the other rows."""
    y = x[~to, at]
    n = np.bincount(spec[~to], minlength=spec.max() + 1)
    sums = np.bincount(spec[~to], y, minlength=spec.max() + 1)
    x[:, -1] = np.where(n > 0, sums / np.maximum(n, 1), y.sum() / len(y))[spec]
    others = np.delete(x, at, axis=1)
    return draw_from_leaves(others[~to], y, others[to], picks, min_leaf)


def _sweeps_in_one_node(columns: Sequence[str], imputed: Sequence[str], done: int, last: int, seed: int, min_leaf: int) -> Callable[[pa.Table], pa.Table]:
    """Run sweeps ``done + 1`` to ``last`` on a table that fits one node, and return its state after each."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(ROW)
        x, spec = _cells(table, columns)
        luck = table[LUCK].to_numpy()
        missing = {c: table[MISSING + c].to_numpy() for c in imputed}
        states = []
        for sweep in range(done + 1, last + 1):
            for j, c in enumerate(imputed):
                to, at = missing[c], list(columns).index(c)
                x[to, at] = _redraw(x, spec, at, to, luck[to] * _factor(seed, sweep, j) % PRIME, min_leaf)
            state = table.set_column(table.schema.get_field_index("sweep"), "sweep", pa.array(np.full(len(table), sweep, np.int32)))
            for c in imputed:
                state = state.set_column(state.schema.get_field_index(c), c, pa.array(x[:, list(columns).index(c)]))
            states.append(state)
        return pa.concat_tables(states)

    return run


def _impute_from_few(state: DataFrame, column: str, columns: Sequence[str], factor: int, min_leaf: int, parts: int) -> DataFrame:
    """``state`` with the missing cells of ``column`` drawn anew, where its observed rows fit one node.

    The rows are dealt into ``parts``.  Each part also gets every observed row, grows the same tree and draws for its own rows.
    This is one shuffle and needs no result on the way, so the columns of a sweep make one job.
    """
    own = F.pmod(ROW, F.lit(parts))
    part = F.when(F.col(MISSING + column), F.array(own)).otherwise(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(ROW)
        x, spec = _cells(table, columns)
        to, at = table[MISSING + column].to_numpy(), list(columns).index(column)
        if to.any():
            x[to, at] = _redraw(x, spec, at, to, table[LUCK].to_numpy()[to] * factor % PRIME, min_leaf)
        drawn = table.set_column(table.schema.get_field_index(column), column, pa.array(x[:, at]))
        here = table[ROW].to_numpy() % parts == table[PART][0].as_py()
        return drawn.drop_columns([PART]).filter(pa.array(here))

    return state.withColumn(PART, F.explode(part)).groupBy(PART).applyInArrow(run, state.schema)


def _draw_by_rank(donors: DataFrame, asking: DataFrame, pick: Column) -> DataFrame:
    """(row, node, drawn): the value of the donor whose place in its node is ``pick`` modulo the node's donors.

    ``donors`` has the columns node, row and y, ``asking`` node and row.
    """
    ranked = running_totals(donors.select("node", ROW, "y", F.lit(1).alias("n")), ["node"], ROW, ["n"])
    sizes = ranked.groupBy("node").agg(F.first("n_all").alias("size"))
    asked = asking.join(sizes, "node").select(ROW, "node", (pick % F.col("size") + 1).alias("n_upto"))
    return asked.join(ranked.select("node", "n_upto", "y"), ["node", "n_upto"]).select(ROW, "node", F.col("y").alias("drawn"))


def _split_nodes(rows: DataFrame, predictors: Sequence[str], min_leaf: int) -> DataFrame:
    """The best split of every node, as (node, column, value), from sums over all its rows; none where nothing splits it.

    ``rows`` has the columns node, y and the predictors.
    """
    cells = F.array(*(F.struct(F.lit(i).alias("at"), F.col(c).cast("double").alias("value")) for i, c in enumerate(predictors)))
    values = rows.select("node", "y", F.explode(cells).alias("x")).groupBy("node", "x.at", "x.value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"), F.sum(F.col("y") * F.col("y")).alias("squares"))
    runs = running_totals(values, ["node", "at"], "value", ["n", "total", "squares"])
    n, n_below = F.col("n_all"), F.col("n_upto")
    off = F.col("total_upto") - n_below * (F.col("total_all") / n)
    gain = off * off * (F.lit(1.0) / n_below + F.lit(1.0) / (n - n_below))
    fits = runs.where(F.least(n_below, n - n_below) >= min_leaf).withColumn("gain", gain).where(F.col("gain") > LEAST_GAIN * F.col("squares_all"))
    best = fits.groupBy("node").agg(F.max(F.struct("gain", -F.col("at"), -F.col("value"))).alias("best"))
    return best.select("node", (-F.col("best.col2")).alias("column"), (-F.col("best.col3")).alias("split"))


def _impute_column(
    state: DataFrame, column: str, predictors: Sequence[str], pick: Column, min_leaf: int, node_rows: int
) -> DataFrame:
    """``state`` with the missing cells of ``column`` drawn anew, from a tree over all rows.

    Nodes of more than ``node_rows`` rows are split by sums over all tasks.  Smaller ones are finished in one task each.
    """
    missing = F.col(MISSING + column)
    value = F.col(column).cast("double")
    means = state.where(~missing).groupBy("spec").agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("n"))
    overall = means.agg(F.sum("total") / F.sum("n")).first()[0]
    coded = join_null_safe(state, means.select("spec", (F.col("total") / F.col("n")).alias("__spec")), ["spec"], "left")
    names = [f"x{i}" for i in range(len(predictors) + 2)]
    inputs = [*(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in predictors), F.coalesce(F.col("prov_gdr"), F.lit(-1)).cast("double"),
              F.coalesce("__spec", F.lit(overall))]
    rows = coded.select(ROW, pick.alias("pick"), missing.alias("asks"), F.when(~missing, value).alias("y"), F.lit(0).cast("bigint").alias("node"),
                        *(c.alias(name) for name, c in zip(names, inputs)))
    drawn: list[DataFrame] = []
    while True:
        rows = materialize(rows, "impute_nodes")
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.count_if("asks").alias("asking")).where("asking > 0")
        rows = rows.join(sizes, "node")
        small = rows.where(F.col("size") <= node_rows)
        kind = f"{ROW} bigint, drawn double"
        drawn.append(materialize(small.groupBy("node").applyInArrow(_finish_node(names, min_leaf), kind), "impute_drawn"))
        large = rows.where(F.col("size") > node_rows)
        if large.isEmpty():
            break
        splits = materialize(_split_nodes(large.where("not asks"), names, min_leaf), "impute_splits")
        split = large.join(splits, "node", "left").drop("size", "asking")
        leaf = split.where("column IS NULL")
        if not leaf.isEmpty():
            drawn.append(materialize(_draw_by_rank(leaf.where("not asks"), leaf.where("asks"), F.col("pick")).drop("node"), "impute_drawn"))
        side = F.element_at(F.array(*names), F.col("column") + 1) <= F.col("split")
        rows = split.where("column IS NOT NULL").withColumn("node", F.xxhash64("node", side)).drop("column", "split")
    values = reduce(DataFrame.union, drawn)
    return state.join(values, ROW, "left").withColumn(column, F.coalesce("drawn", column)).select(*state.columns)


def _finish_node(names: Sequence[str], min_leaf: int) -> Callable[[pa.Table], pa.Table]:
    """Grow the rest of the tree below one node and draw for its asking rows."""

    def run(node: pa.Table) -> pa.Table:
        node = node.sort_by(ROW)
        x = np.column_stack([node[name].to_numpy() for name in names])
        to, y = node["asks"].to_numpy(), node["y"].to_numpy()
        drawn = draw_from_leaves(x[~to], y[~to], x[to], node["pick"].to_numpy()[to], min_leaf)
        return pa.table({ROW: node[ROW].to_numpy()[to], "drawn": drawn})

    return run


def _row_hash(df: DataFrame) -> Column:
    """Hash of a row with its nulls; doubles count to seven digits, so the order of summing does not matter."""
    values = [F.col(c).cast("float") if kind == "double" else F.col(c) for c, kind in df.dtypes]
    return F.xxhash64(*values, *(F.col(c).isNull() for c in df.columns))


def content_fingerprint(df: DataFrame) -> str:
    """A short digest of a table's rows, independent of row order, to name resumable work."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_hash(df) % F.lit(1 << 40)).alias("h")).first()
    return f"{row['n']}-{row['h'] or 0}"


def _start(features: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    """The table before the first sweep: rows numbered and every missing cell filled with a random observed value.

    Each imputed column has a flag for its missing cells, and each row a random number of its own.
    """
    counts = features.agg(F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(c) for c in columns)).first()
    imputed = [c for c in columns if 0 < counts[c] < counts["rows"]]
    rows = features.select("*", *(F.col(c).isNull().alias(MISSING + c) for c in imputed), F.lit(0).alias("sweep"), _row_hash(features).alias("__hash"))
    # Equal rows share a hash and are told apart by their count, so every row has a number of its own.
    sizes = running_totals(rows.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")), [], "__hash", ["n"])
    rows = rows.join(sizes.select("__hash", (F.col("n_upto") - F.col("n")).alias("before")), "__hash")
    copies = Window.partitionBy("__hash").orderBy("__hash")
    rows = rows.withColumn(ROW, F.col("before") + F.row_number().over(copies)).drop("__hash", "before")
    state = materialize(rows.withColumn(LUCK, F.pmod(F.xxhash64(ROW, F.lit(seed)), F.lit(PRIME - 1)) + 1), "impute_start")
    if not imputed:
        return state
    # The columns are the nodes: all are drawn at once, so the plan does not grow with every column.
    cells = F.array(*(F.struct(F.lit(j).alias("node"), F.col(c).cast("double").alias("y"), F.lit(_factor(seed, 0, j)).alias("factor"))
                      for j, c in enumerate(imputed)))
    cells = state.select(ROW, LUCK, F.explode(cells).alias("cell")).select(ROW, LUCK, "cell.*")
    drawn = _draw_by_rank(cells.where("y IS NOT NULL"), cells.where("y IS NULL"), F.col(LUCK) * F.col("factor") % PRIME)
    drawn = drawn.groupBy(ROW).agg(*(F.max(F.when(F.col("node") == j, F.col("drawn"))).alias(f"drawn_{j}") for j in range(len(imputed))))
    filled = {c: F.coalesce(c, f"drawn_{j}") for j, c in enumerate(imputed)}
    return state.join(drawn, ROW, "left").withColumns(filled).select(*state.columns)


def imputation_states(
    features: DataFrame,
    work_dir: str,
    columns: Sequence[str] = DOUBLE_FEATURES,
    sweeps: int = 50,
    seed: int = 123,
    min_leaf: int = 5,
    node_rows: int = 20_000,
    sweeps_per_write: int = 10,
) -> DataFrame:
    """The table as it stands after every sweep, with ``sweep`` and a flag ``__miss_<column>`` per imputed column.

    Columns with a missing value and at least one observed value are imputed.  Without any, the table
    stands as it is in sweep 0.  ``node_rows`` is the number of rows that one task grows a tree on; it
    changes how the work is shared, not the result.  ``work_dir`` must be a fresh or previously used folder
    of this same input and seed: whatever was completed there is reused.
    """
    spark = features.sparkSession

    def complete(prefix: str) -> str | None:
        names = sorted(n for n in fs.list_names(spark, work_dir) if n.startswith(prefix) and fs.exists(spark, f"{work_dir}/{n}/_SUCCESS"))
        return f"{work_dir}/{names[0]}" if names else None

    def written(df: DataFrame, prefix: str) -> str:
        path = f"{work_dir}/{prefix}{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    state = spark.read.parquet(complete("start-") or written(_start(features, columns, seed), "start-"))
    imputed = [c for c in columns if MISSING + c in state.columns]
    if not imputed:
        return state
    sizes = state.agg(F.count(F.lit(1)).alias("rows"), *(F.count_if(~F.col(MISSING + c)).alias(c) for c in imputed)).first()
    one_node, parts = sizes["rows"] <= node_rows, -(-sizes["rows"] // node_rows)
    done, paths = 0, []
    while done < sweeps:
        path = complete(f"after-{done:04d}-")
        if path is None and one_node:
            run = _sweeps_in_one_node(columns, imputed, done, min(done + sweeps_per_write, sweeps), seed, min_leaf)
            path = written(state.where(F.col("sweep") == done).groupBy("sweep").applyInArrow(run, state.schema), f"after-{done:04d}-")
        elif path is None:
            now = state.where(F.col("sweep") == done).withColumn("sweep", F.lit(done + 1))
            for j, c in enumerate(imputed):
                factor = _factor(seed, done + 1, j)
                if sizes[c] <= node_rows:
                    now = _impute_from_few(now, c, columns, factor, min_leaf, parts)
                    continue
                # Large trees are grown in several jobs, which all read the state before and after them.
                step = f"during-{done:04d}-{j:03d}-"
                before = spark.read.parquet(complete(step + "before-") or written(now, step + "before-"))
                others = [p for p in columns if p != c]
                now = spark.read.parquet(complete(step + "after-") or written(
                    _impute_column(before, c, others, F.col(LUCK) * factor % PRIME, min_leaf, node_rows), step + "after-"))
            path = written(now, f"after-{done:04d}-")
        paths.append(path)
        state = spark.read.parquet(path)
        done = state.agg(F.max("sweep")).first()[0]
    return spark.read.parquet(*paths).filter(F.col("sweep") <= sweeps)


def completed(states: DataFrame, features: DataFrame, sweeps: int = 50) -> DataFrame:
    """The table after the last sweep, in the columns of ``features``."""
    untouched = not any(c.startswith(MISSING) for c in states.columns)
    return states.filter(F.col("sweep") == (0 if untouched else sweeps)).select(*features.columns)


def impute_chained(features: DataFrame, work_dir: str, columns: Sequence[str] = DOUBLE_FEATURES, sweeps: int = 50, **options) -> DataFrame:
    """Complete ``features`` by chained trees; ``options`` are those of ``imputation_states``.

    A column with no observed value stays as it is.
    """
    return completed(imputation_states(features, work_dir, columns, sweeps, **options), features, sweeps)


def imputation_diagnostics(states: DataFrame) -> DataFrame:
    """Per imputed column and sweep, number, mean and sample SD of the imputed cells."""
    columns = [c.removeprefix(MISSING) for c in states.columns if c.startswith(MISSING)]
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(MISSING + c).alias("missing"), F.col(c).alias("value")) for c in columns))
    if not columns:
        cells = F.array().cast("array<struct<column_name:string,missing:boolean,value:double>>")
    return states.select("sweep", F.explode(cells).alias("cell")).filter("cell.missing").groupBy("cell.column_name", "sweep").agg(
        F.count(F.lit(1)).alias("n_imputed"), F.avg("cell.value").alias("mean"), F.stddev_samp("cell.value").alias("sd"))
