"""A robust additive model, fitted with one grouped median per factor."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from punctual.scratch import stage

# Scale the effect of a level with n rows by n / (n + _SHRINKAGE) to regularise rare levels.
_SHRINKAGE = 2
_MEDIAN_SQL = "percentile_approx({}, 0.5, 1000)"


@dataclass(frozen=True)
class MedianEffects:
    """Predicts an overall median plus one effect per factor; an unseen level has no effect.

    Medians minimise absolute error and are robust to outliers from bad positions. Effects are
    DataFrames rather than in-memory weights, which allows high-cardinality factors such as stops.
    """

    intercept: float
    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, factors: Sequence[Sequence[str]]
    ) -> "MedianEffects":
        """Fit each factor (a list of columns) to the residuals of the preceding factors."""
        model = cls(df.selectExpr(_MEDIAN_SQL.format(target)).first()[0] or 0.0)
        for factor in factors:
            median_residual = _MEDIAN_SQL.format(f"({target}) - predicted")
            effect = expr(
                f"{median_residual} * count(*) / (count(*) + {_SHRINKAGE}) AS effect"
            )
            level_effects = model.predict(df).groupBy(*factor).agg(effect)
            model = cls(
                model.intercept, (*model.effects, stage(level_effects, "effects"))
            )
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` column."""
        df = df.withColumn("predicted", lit(float(self.intercept)))
        for level_effects in self.effects:
            df = df.join(
                level_effects, level_effects.drop("effect").columns, "left"
            ).selectExpr(
                "* EXCEPT (predicted, effect)",
                "predicted + nvl(effect, 0) AS predicted",
            )
        return df
