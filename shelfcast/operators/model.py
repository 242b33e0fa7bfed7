"""The demand model: category slots, feature vectors and a boosted-tree regressor.

The whole model is one MLlib ``PipelineModel``, so encoder and regressor are
saved and loaded together:

1. a SQL stage copies the numeric inputs with missing values replaced by an
   out-of-range sentinel (tree learning rejects NaN, and rows must never be
   dropped) and renders each category as text, NULL as a value of its own;
2. one string indexer per category, with labels fixed from history in
   ascending order (numeric categories by number), unseen values mapped to the
   extra last index;
3. the numerics in at most 64 quantile bins each;
4. steps 1 and 3 once more for the inputs that a price or promotion sets, so
   that everything before can be done once per context, however many actions
   are then tried for it (``encode_contexts``);
5. an assembler putting the category indexes first, then the 17 numerics, 26
   inputs whatever the number of stores. A category of more than
   ``MOST_BINS`` values takes two inputs, a group of values that sell alike and
   the place within the group, which together tell every value apart: tree
   learning keeps statistics for each value of an input, tree node and task, so
   one input with all values would cost memory and traffic with the square of
   the data;
6. a squared-error gradient-boosted tree regressor on ``log1p(units)``, which
   splits categories as sets of values.

``feature_pipeline`` lays the same inputs out as one-hot vectors, with unseen
values as all zeros, for learners that need numbers only.

Tree learning is distributed by MLlib: split statistics are aggregated across
partitions per level, so training scales with the cluster. Predictions are
``max(0, expm1(output))``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, OneHotEncoder, QuantileDiscretizer, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import log_target, to_units
from shelfcast.schemas import CATEGORICAL_INPUTS, NUMERIC_CATEGORIES, NUMERIC_INPUTS
from shelfcast.session import materialize

# Numeric inputs that an action sets; the others belong to its context.
ACTION_INPUTS = ("price", "discount_pct", "is_promo", "promo_feature", "promo_display", "promo_tpr_only")
CONTEXT_INPUTS = tuple(c for c in NUMERIC_INPUTS if c not in ACTION_INPUTS)
# Last stages of the model, which read what an action sets: its inputs and their bins, the vector and the trees.
ACTION_STAGES = 4
# Most values of a category that one tree input tells apart, and the groups that a category of more values is cut into.
MOST_BINS, GROUPS = 1024, 512
# Text standing for a NULL category; a NUL character never occurs in sheet text.
NULL_CATEGORY = "\u0000"
# Replacement for a missing numeric input, below every valid price and discount.
MISSING_NUMBER = -2.0


@dataclass(frozen=True)
class DemandModelParams:
    """Boosted-tree settings: 20 trees of depth 5 with a 0.3 step, each on half the rows.

    Tree learning bins every feature of every sampled row once per tree level,
    so trees x depth x sampled rows drives the training time; row subsampling
    halves it at almost no cost in holdout error. ``LARGE_MODEL`` is the slow,
    fine-grained preset.
    """

    max_iter: int = 20
    step_size: float = 0.3
    max_depth: int = 5
    min_instances_per_node: int = 20
    subsampling_rate: float = 0.5
    feature_subset_strategy: str = "all"
    max_bins: int = 64
    seed: int = 42
    checkpoint_interval: int = 10


# Closest MLlib settings to a 2,500-tree, rate-0.03, 63-leaf boosted model with
# 80% column sampling; slow, for offline runs.
LARGE_MODEL = DemandModelParams(max_iter=2500, step_size=0.03, max_depth=6, subsampling_rate=1.0,
                                feature_subset_strategy="0.8", max_bins=255)


def _cat(c: str) -> str:
    return f"{c}__cat"


def _idx(c: str) -> str:
    return f"{c}__idx"


def _vec(c: str) -> str:
    return f"{c}__vec"


def _num(c: str) -> str:
    return f"{c}__in"


def _bin(c: str) -> str:
    return f"{c}__bin"


def _category_values(columns: Sequence[str]) -> Column:
    """All categories of a row as an array of (column_name, value, _num)."""
    return F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                (F.col(c).try_cast("decimal(38,0)") if c in NUMERIC_CATEGORIES else F.lit(None).cast("decimal(38,0)"))
                .alias("_num"),
            )
            for c in columns
        ]
    )


def _place(c: str) -> str:
    return f"{c}__place"


def category_slots(history: DataFrame, columns: Sequence[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """One-hot slot of every category value seen in history.

    One row per column and distinct value (``value`` as plain text, NULL for
    NULL): ``slot`` is the 0-based position among the column's values sorted
    ascending (numeric categories by number, text by code point), NULL last;
    ``slots`` is the column's number of values. All columns are collected in
    one pass: the rows are exploded into (column, value) pairs and reduced by a
    partial aggregate before the shuffle.
    """
    pairs = history.select(F.inline(_category_values(columns)))
    return _slots(pairs.groupBy("column_name", "value", "_num").agg(F.lit(1).alias("_one")))


def category_first_weeks(frame: DataFrame, columns: Sequence[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """Every category value with the first week that holds it, so that one pass serves histories of any length."""
    pairs = frame.select("week_end_date", F.inline(_category_values(columns)))
    return pairs.groupBy("column_name", "value", "_num").agg(F.min("week_end_date").alias("first_week"))


def category_slots_until(first_weeks: DataFrame, last_week: dt.date) -> DataFrame:
    """``category_slots`` of the history up to ``last_week``."""
    return _slots(first_weeks.where(F.col("first_week") <= F.lit(last_week)))


def _slots(distinct: DataFrame) -> DataFrame:
    order = Window.partitionBy("column_name").orderBy(F.col("value").isNull(), F.col("_num"), F.col("value"))
    return distinct.select(
        "column_name",
        "value",
        (F.row_number().over(order) - 1).cast("int").alias("slot"),
        F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int").alias("slots"),
    )


def category_labels(slots: DataFrame) -> dict[str, list[str]]:
    """Labels per column in slot order, NULL as its reserved text (the model's category dictionary)."""
    labels: dict[str, list[str]] = {}
    for r in slots.orderBy("column_name", "slot").collect():
        labels.setdefault(r["column_name"], []).append(NULL_CATEGORY if r["value"] is None else r["value"])
    return labels


def input_stage(numeric: Sequence[str] = NUMERIC_INPUTS,
                categorical: Sequence[str] = CATEGORICAL_INPUTS) -> SQLTransformer:
    """Numeric inputs with missing values as the sentinel; categories as text, NULL as a NUL character."""
    nums = [f"COALESCE(CAST(`{c}` AS DOUBLE), {MISSING_NUMBER}) AS `{_num(c)}`" for c in numeric]
    cats = [f"COALESCE(CAST(`{c}` AS STRING), '\\u0000') AS `{_cat(c)}`" for c in categorical]
    return SQLTransformer(statement=f"SELECT *, {', '.join(nums + cats)} FROM __THIS__")


def indexer_stages(labels: dict[str, list[str]], categorical: Sequence[str] = CATEGORICAL_INPUTS) -> list:
    """Indexers with fixed labels; unseen values take the extra last index."""
    return [
        StringIndexerModel.from_labels(labels.get(c, []), inputCol=_cat(c), outputCol=_idx(c), handleInvalid="keep")
        for c in categorical
    ]


def encoder_stages(labels: dict[str, list[str]], categorical: Sequence[str] = CATEGORICAL_INPUTS) -> list:
    """The indexers and the one-hot encoder."""
    ohe = OneHotEncoder(
        inputCols=[_idx(c) for c in categorical],
        outputCols=[_vec(c) for c in categorical],
        # The indexers' extra index for unseen values is the last category,
        # which dropLast removes: unseen values encode as all zeros.
        dropLast=True,
        handleInvalid="error",
    )
    return [*indexer_stages(labels, categorical), ohe]


def assembler(numeric: Sequence[str] = NUMERIC_INPUTS, categorical: Sequence[str] = CATEGORICAL_INPUTS,
              output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=[_vec(c) for c in categorical] + [_num(c) for c in numeric], outputCol=output)


def wide_categories(labels: dict[str, list[str]], most: int = MOST_BINS) -> list[str]:
    """Categories with more values than one tree input takes."""
    return [c for c in CATEGORICAL_INPUTS if len(labels.get(c, [])) > most]


def labels_by_sales(history: DataFrame, labels: dict[str, list[str]], most: int = MOST_BINS) -> dict[str, list[str]]:
    """The labels, with those of wide categories by rising mean of the model's target instead of their own order."""
    out = dict(labels)
    for c in wide_categories(labels, most):
        value = F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY))
        means = history.groupBy(value.alias("value")).agg(F.round(F.avg(log_target("units")), 6).alias("mean")).collect()
        mean = {r["value"]: r["mean"] for r in means}
        out[c] = sorted(labels[c], key=lambda v: (mean.get(v) or 0.0, v))
    return out


def _group_stages(column: str, values: int, groups: int) -> list:
    """Group and place within it for each category index; unseen values get a group and a place of their own."""
    idx, group, place = _idx(column), f"{column}__group", _place(column)
    size = -(-values // groups)
    starts = [float(k) for k in range(0, values, size)]
    return [
        SQLTransformer(statement=f"SELECT *, IF(`{idx}` >= {values}, {size}D, `{idx}` % {size}) AS `{column}__in_group` FROM __THIS__"),
        Bucketizer(inputCols=[idx, f"{column}__in_group"], outputCols=[group, place],
                   splitsArray=[[*starts, float(values), values + 1.0], [float(k) for k in range(size + 2)]]),
    ]


def tree_input_stages(labels: dict[str, list[str]], bins: int, most: int = MOST_BINS, groups: int = GROUPS) -> list:
    """Category indexes and binned numerics in one vector, those of the context first.

    The labels of wide categories should stand in an order in which neighbours sell alike.
    """

    def binned(columns: Sequence[str]) -> QuantileDiscretizer:
        return QuantileDiscretizer(inputCols=[_num(c) for c in columns], outputCols=[_bin(c) for c in columns],
                                   numBuckets=bins, relativeError=0.1 / bins)

    wide = wide_categories(labels, most)
    grouped = [stage for c in wide for stage in _group_stages(c, len(labels[c]), groups)]
    categories = [name for c in CATEGORICAL_INPUTS for name in ((f"{c}__group", _place(c)) if c in wide else (_idx(c),))]
    of_context = [input_stage(CONTEXT_INPUTS), *indexer_stages(labels), *grouped, binned(CONTEXT_INPUTS)]
    of_action = [input_stage(ACTION_INPUTS, ()), binned(ACTION_INPUTS)]
    return [*of_context, *of_action, VectorAssembler(inputCols=[*categories, *map(_bin, NUMERIC_INPUTS)], outputCol="features")]


def regressor(params: DemandModelParams, labels: dict[str, list[str]], most: int = MOST_BINS, groups: int = GROUPS) -> GBTRegressor:
    """The tree learner; it needs a bin for every value of a category input, and one for unseen values."""
    values = [max(min(n, groups), -(-n // groups)) if n > most else n for n in map(len, labels.values())]
    most_values = max(values, default=0) + 1
    return GBTRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="log_units_pred",
        lossType="squared",
        maxIter=params.max_iter,
        stepSize=params.step_size,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_instances_per_node,
        subsamplingRate=params.subsampling_rate,
        featureSubsetStrategy=params.feature_subset_strategy,
        maxBins=max(params.max_bins, most_values),
        seed=params.seed,
        # Walking a shallow tree costs less than keeping every row's node in memory for each level.
        cacheNodeIds=params.max_depth > 10,
        checkpointInterval=params.checkpoint_interval,
    )


def feature_pipeline(labels: dict[str, list[str]]) -> Pipeline:
    """Input, encoder and assembler stages (no regressor)."""
    return Pipeline(stages=[input_stage(), *encoder_stages(labels), assembler()])


def train_demand_model(history: DataFrame, params: DemandModelParams = DemandModelParams(),
                       labels: dict[str, list[str]] | None = None) -> PipelineModel:
    """Fit encoder and regressor on history rows, with log1p(units) as label.

    The rows are encoded once and written, so that the tree learner has the executors' memory for its own copy.
    """
    if labels is None:
        labels = category_labels(category_slots(history))
    labels = labels_by_sales(history, labels)
    train = history.withColumn("label", log_target("units"))
    encoder = Pipeline(stages=tree_input_stages(labels, params.max_bins)).fit(train)
    encoded = materialize(encoder.transform(train).select("features", "label"), "encoded-history")
    return PipelineModel([*encoder.stages, regressor(params, labels).fit(encoded)])


def predict_units(model: PipelineModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Score rows: ``units_pred = max(0, expm1(output))``; the original columns are kept."""
    cols = list(df.columns) if keep is None else list(keep)
    return model.transform(df).select(*cols, to_units("log_units_pred").alias("units_pred"))


def encoded_inputs(model: PipelineModel) -> list[str]:
    """The tree learner's inputs as the encoding stages leave them."""
    return model.stages[-2].getInputCols()


def encode_contexts(model: PipelineModel, contexts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` of the contexts with their encoded inputs, ready for any number of actions each."""
    encoded = PipelineModel(model.stages[:-ACTION_STAGES]).transform(contexts)
    return encoded.select(*keep, *[c for c in encoded_inputs(model) if c in encoded.columns])


def model_scorer(model: PipelineModel):
    """A scorer of candidates from encoded contexts (price, discount and flags as set by the candidate)."""
    of_action, encoded = PipelineModel(model.stages[-ACTION_STAGES:]), set(encoded_inputs(model))

    def score(cands: DataFrame) -> DataFrame:
        return predict_units(of_action, cands, keep=[c for c in cands.columns if c not in encoded])

    return score


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Importance per model input; a wide category has that of its two tree inputs."""
    total = dict.fromkeys((*CATEGORICAL_INPUTS, *NUMERIC_INPUTS), 0.0)
    for name, importance in zip(encoded_inputs(model), model.stages[-1].featureImportances.toArray().tolist()):
        total[name.rpartition("__")[0]] += importance
    return list(total.items())
