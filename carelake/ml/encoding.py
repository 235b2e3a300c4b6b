"""Encode feature columns as an MLlib vector, using statistics from the training set only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, try_element_at

from carelake.functions.literals import nested_literal
from carelake.operators.joins import lookup_join
from carelake.operators.quantiles import unpivot_columns
from carelake.sources.workspace import materialise

# Encodings for up to this many categories are inlined as literals. Above that, they are joined from a lookup table.
INLINE_CATEGORIES = 1_000

# Weight of the prior, in rows, when smoothing a category's mean label toward the global mean.
_SMOOTHING_ROWS = 50


@dataclass(frozen=True)
class Encoder:
    """Encodes each column as one dense feature, suitable for both tree and linear models.

    Numeric nulls are imputed with the median. Categories are target-encoded with their smoothed mean label, and
    unseen categories fall back to the global mean. The means are stored either in ``category_means`` or in
    ``table``, with columns ``column_name``, ``value`` and ``mean``.
    """

    medians: dict[str, float]
    category_means: dict[str, dict[str, float]]
    mean_label: float
    table: DataFrame | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, categorical_cols: Sequence[str], mean_label: float
    ) -> "Encoder":
        """Fit the target encodings. The ``medians`` do not depend on labels and are left to the caller."""
        category_means = {name: {} for name in categorical_cols}
        if not categorical_cols:
            return cls({}, category_means, mean_label)
        label_sum = F.sum(col("label").cast("double"))
        smoothed_mean = (label_sum + _SMOOTHING_ROWS * mean_label) / (
            count("*") + _SMOOTHING_ROWS
        )
        unpivoted_df = unpivot_columns(
            train_df, categorical_cols, keep=["label"], as_type="string"
        ).dropna(subset="value")
        means_df = unpivoted_df.groupBy("column_name", "value").agg(
            smoothed_mean.alias("mean")
        )
        collected_means = means_df.limit(INLINE_CATEGORIES + 1).collect()
        if len(collected_means) > INLINE_CATEGORIES:
            return cls({}, category_means, mean_label, materialise(means_df))
        for name, value, mean in sorted(collected_means):
            category_means[name][value] = mean
        return cls({}, category_means, mean_label)

    @property
    def names(self) -> list[str]:
        return [*self.medians, *self.category_means]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column, with elements in the order of ``names``."""
        feature_cols = [
            coalesce(col(name).cast("double"), lit(median))
            for name, median in self.medians.items()
        ]
        encoded_df = df
        for index, (name, means) in enumerate(self.category_means.items()):
            mean = try_element_at(nested_literal(means, "map<string, double>"), name)
            if self.table is not None:
                lookup_df = self.table.filter(col("column_name") == name).select(
                    "value", "mean"
                )
                encoded_df = lookup_join(
                    encoded_df, lookup_df.toDF(name, f"_mean{index}"), name
                )
                mean = col(f"_mean{index}")
            feature_cols.append(coalesce(mean, lit(self.mean_label)))
        return encoded_df.select(
            *df.columns, array_to_vector(array(*feature_cols)).alias("features")
        )
