"""Model inputs: imputation with frozen medians and one-hot encoding with fitted levels.

:class:`FeatureEncoder` is fitted on the train rows of a typed feature frame and keeps
its state in two small maps (medians and levels), so it can be saved beside a model
and applied to batch or streaming rows alike.  Encoded inputs are:

* every numeric feature, unscaled, nulls filled with the train median;
* ``has_results`` as 0/1 (null reads as 0);
* one indicator per level of each categorical: every distinct train value for
  phase, allocation, masking, has_dmc_str and sponsor_class; for condition_bucket the
  vocabulary plus 'other' and 'unknown'.  An unseen value has all indicators zero.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import config
from riskframe.operators.features import FrozenMedians

ROLLED_UP_PARENTS = config.CATEGORICAL_FEATURES


class FeatureEncoder:
    def __init__(self, medians: dict[str, float | None], levels: dict[str, list[str]]):
        self.medians = dict(medians)
        self.levels = {k: list(v) for k, v in levels.items()}

    # -- fitting ---------------------------------------------------------------------
    @classmethod
    def fit(
        cls,
        train: DataFrame,
        vocabulary: Sequence[str] | None = None,
        numeric: Sequence[str] = config.NUMERIC_FEATURES,
        categorical: Sequence[str] = config.CATEGORICAL_FEATURES,
    ) -> FeatureEncoder:
        """Medians of numerics and levels of categoricals from the train rows (a few values each)."""
        aggs = [F.array_sort(F.collect_set(F.col(c))).alias(f"l_{c}") for c in categorical]
        if vocabulary is None:
            counts = (
                train.where(~F.col(config.CONDITION_FEATURE).isin(config.OTHER, config.UNKNOWN))
                .groupBy(config.CONDITION_FEATURE)
                .count()
                .orderBy(F.desc("count"), F.asc(config.CONDITION_FEATURE))
                .limit(config.VOCABULARY_SIZE)
            )
            vocabulary = [r[0] for r in counts.collect()]
        row = train.agg(*aggs).collect()[0]
        fitted = FrozenMedians.fit(train, numeric).values
        medians = {c: fitted[c] for c in numeric}
        levels = {c: list(row[f"l_{c}"] or []) for c in categorical}
        cond: list[str] = []
        for v in [*vocabulary, config.OTHER, config.UNKNOWN]:
            if v not in cond:
                cond.append(v)
        levels[config.CONDITION_FEATURE] = cond
        return cls(medians, levels)

    # -- naming ----------------------------------------------------------------------
    @property
    def numeric(self) -> list[str]:
        return list(self.medians)

    @property
    def input_names(self) -> list[str]:
        names = [*self.numeric, *config.BOOLEAN_FEATURES]
        for feature, levels in self.levels.items():
            names += [f"{feature}={level}" for level in levels]
        return names

    def parent_of(self, name: str, rolled: Sequence[str] = ROLLED_UP_PARENTS) -> str:
        """Parent feature of an encoded name: one-hot parts of ``rolled`` map to their feature."""
        if "=" in name:
            feature = name.split("=", 1)[0]
            if feature in rolled:
                return feature
        return name

    # -- applying --------------------------------------------------------------------
    def encoded_columns(self) -> list[Column]:
        """One double Column per encoded input, in ``input_names`` order."""
        cols = []
        for c in self.numeric:
            m = self.medians.get(c)
            v = F.col(c).cast("double")
            cols.append(F.coalesce(v, F.lit(float(m))) if m is not None else F.coalesce(v, F.lit(0.0)))
        for c in config.BOOLEAN_FEATURES:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        for feature, levels in self.levels.items():
            for level in levels:
                cols.append(F.coalesce((F.col(feature) == F.lit(level)).cast("double"), F.lit(0.0)))
        return cols

    def transform(self, df: DataFrame, output: str = "features_vec", keep: Sequence[str] = ()) -> DataFrame:
        """Rows with the assembled input vector ``output`` and the ``keep`` columns."""
        names = [f"_x{i}" for i in range(len(self.input_names))]
        wide = df.select(*keep, *[c.alias(n) for c, n in zip(self.encoded_columns(), names)])
        return VectorAssembler(inputCols=names, outputCol=output, handleInvalid="keep").transform(wide).select(
            *keep, output
        )

    def as_array(self, df: DataFrame, output: str = "x", keep: Sequence[str] = ()) -> DataFrame:
        return df.select(*keep, F.array(*self.encoded_columns()).alias(output))

    # -- persistence -----------------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps({"medians": self.medians, "levels": self.levels})

    @classmethod
    def from_json(cls, text: str) -> FeatureEncoder:
        d = json.loads(text)
        return cls(d["medians"], d["levels"])


def prepared_rows(flat: DataFrame) -> DataFrame:
    """Stored rows ready for encoding: categorical nulls read as 'unknown' (absent keys included)."""
    out = flat
    for c in (*config.CATEGORICAL_FEATURES, config.CONDITION_FEATURE):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(config.UNKNOWN)))
    return out
