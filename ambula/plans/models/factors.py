"""A multiplicative model with parameters stored as tables.

A prediction is a base value multiplied by one effect per factor, such as the visit reason or the doctor. A factor
can have as many levels as there are patients, so effects are fitted with aggregations, saved as tables and applied
with joins; no coefficient vector or vocabulary is ever collected to the driver.

A level's effect is its observed total divided by its expected total, shrunk toward 1 by credibility weighting
(Bühlmann and Straub, 1970). The shrinkage strength is estimated from the data, and factors with no explanatory power
are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit, try_divide

from ambula.operators.joins import lookup_join
from ambula.scratch import materialize
from ambula.sources.snapshot import Snapshot, Tables
from ambula.sources.store import save


@dataclass(frozen=True)
class FactorModel:
    """A multiplicative model. ``effects`` maps each factor column to a DataFrame of ``level`` and ``effect``."""

    base: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, train_df: DataFrame, stages: Sequence[Sequence[str]], fallback: float
    ) -> FactorModel:
        """Fit the model to the non-negative ``label`` column.

        Args:
            stages: groups of roughly independent factors. Each group takes one pass over the training data and is
                fitted to the residuals of the preceding groups.
            fallback: the prediction to use when the training data is empty.
        """
        train_df = materialize(train_df.select("label", *chain(*stages)))
        mean = train_df.agg(avg("label")).first()[0]
        if not mean:
            return cls(fallback if mean is None else mean, {})
        model = cls(mean, {})
        for factors in stages:
            model = cls(
                mean,
                {**model.effects, **_fit_effects(model.predict(train_df), factors)},
            )
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Unseen levels get a neutral effect of 1."""
        columns = df.columns
        df = df.withColumn("prediction", lit(float(self.base)))
        for factor, effects_df in self.effects.items():
            joined_df = lookup_join(
                df.selectExpr("*", f"{_level_sql(factor)} AS level"),
                effects_df,
                "level",
            )
            df = joined_df.selectExpr(
                *columns, "prediction * coalesce(effect, 1) AS prediction"
            )
        return df

    def save(self, spark: SparkSession, output: str | None, name: str) -> Snapshot:
        """Commit the model as the one-row metadata table ``name`` and one ``<name>_<factor>`` table per factor."""
        metadata_df = spark.range(0, 1, 1, 1).select(
            lit(float(self.base)).alias("base"),
            lit(list(self.effects)).cast("array<string>").alias("factors"),
        )
        effect_dfs = {f"{name}_{factor}": df for factor, df in self.effects.items()}
        return save(spark, output, **{name: metadata_df}, **effect_dfs)

    @classmethod
    def load(cls, tables: Tables, name: str) -> FactorModel:
        """Load the model that :meth:`save` committed under ``name``."""
        metadata = tables[name].first()
        return cls(
            metadata.base,
            {factor: tables[f"{name}_{factor}"] for factor in metadata.factors},
        )


def _level_sql(factor: str) -> str:
    """Return SQL that wraps a factor's value in a struct, so that null is treated as a regular level in joins."""
    return f"struct(CAST({factor} AS string) AS value)"


def _fit_effects(
    predictions_df: DataFrame, factors: Sequence[str]
) -> dict[str, DataFrame]:
    stack_args = ", ".join(f"'{factor}', {_level_sql(factor)}" for factor in factors)
    level_stats_df = materialize(
        predictions_df.selectExpr(
            "label",
            "prediction",
            f"stack({len(factors)}, {stack_args}) AS (factor, level)",
        )
        .groupBy("factor", "level")
        .agg(
            expr("sum(label) AS observed"),
            expr("sum(prediction) AS expected"),
            expr("sum(pow(label - prediction, 2)) AS squared_errors"),
            expr("sum(pow(prediction, 2)) AS squared_predictions"),
        ),
        split_by="factor",
    )
    # Within-level variance is row-level noise. Between-level variance is the variation across levels beyond that noise.
    within_variance = expr("sum(squared_errors) / sum(expected)")
    between_variance = try_divide(
        expr("sum((pow(observed - expected, 2) - squared_errors) / expected)"),
        expr("sum((pow(expected, 2) - squared_predictions) / expected)"),
    )
    priors = dict(
        level_stats_df.groupBy("factor")
        .agg(try_divide(within_variance, between_variance).alias("prior"))
        .filter("prior > 0")
        .collect()
    )
    return {
        factor: level_stats_df.filter(col("factor") == factor).select(
            "level",
            (
                (col("observed") + priors[factor]) / (col("expected") + priors[factor])
            ).alias("effect"),
        )
        for factor in factors
        if factor in priors
    }
