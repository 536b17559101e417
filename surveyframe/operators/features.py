"""Feature preparation learned on training rows and applied to any rows.

Numeric features are median-imputed and standardised with the population sd
(a constant feature becomes 0). Categorical features are mode-imputed (ties to
the smallest value) and one-hot encoded with one indicator per training value,
none dropped; an unseen value is all zeros. All statistics come from a few
aggregates over the training rows, gathered as a small :class:`FeatureSpec`;
applying it is pure column arithmetic plus ``VectorAssembler``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.operators.profile import long_values
from surveyframe.operators.stats import column_quantiles

# A categorical feature is a code list; refuse one with more values than this.
MAX_CATEGORIES = 10_000


@dataclass
class FeatureSpec:
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    sds: dict[str, float | None] = field(default_factory=dict)
    rows: int = 0
    vocabulary: dict[str, list[tuple[str, int]]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """Encoded feature names in vector order: numerics, then ``<column>_<value>``."""
        out = list(self.numeric)
        for c in self.categorical:
            out += [f"{c}_{v}" for v, _ in self.vocabulary.get(c, [])]
        return out

    @property
    def sources(self) -> list[str]:
        """The source column of each encoded feature, in vector order."""
        out = list(self.numeric)
        for c in self.categorical:
            out += [c] * len(self.vocabulary.get(c, []))
        return out


def filled(spec: FeatureSpec) -> list[Column]:
    """Imputed (not yet scaled) feature columns under their own names."""
    cols = []
    for c in spec.numeric:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(spec.medians[c]).cast("double")).alias(c))
    for c in spec.categorical:
        cols.append(F.coalesce(F.col(c).cast("string"), F.lit(spec.modes[c]).cast("string")).alias(c))
    return cols


def fit_features(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> FeatureSpec:
    """Learn medians, modes, means, population sds and vocabularies from training rows."""
    spec = FeatureSpec(tuple(numeric), tuple(categorical))
    aggs = [F.mode(F.col(c).cast("string"), True).alias(f"mode__{c}") for c in categorical]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    first = train.agg(*aggs).first()
    medians = column_quantiles(train, list(numeric), [0.5])
    spec.medians = {c: medians[c][0] for c in numeric}
    spec.modes = {c: first[f"mode__{c}"] for c in categorical}
    spec.rows = int(first["_rows"])
    imputed = train.select(*filled(spec))
    if numeric:
        moments = imputed.agg(
            *[F.avg(c).alias(f"mean__{c}") for c in numeric],
            *[F.stddev_pop(c).alias(f"sd__{c}") for c in numeric],
        ).first()
        spec.means = {c: moments[f"mean__{c}"] for c in numeric}
        spec.sds = {c: moments[f"sd__{c}"] for c in numeric}
    if categorical:
        counts = (
            long_values(imputed, categorical)
            .where(F.col("value").isNotNull())
            .groupBy("variable", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .limit(MAX_CATEGORIES * len(categorical) + 1)
            .collect()
        )
        vocab: dict[str, list[tuple[str, int]]] = {c: [] for c in categorical}
        for r in counts:
            vocab[r["variable"]].append((r["value"], int(r["n"])))
        for c in categorical:
            if len(vocab[c]) > MAX_CATEGORIES:
                raise ValueError(f"{c} has more than {MAX_CATEGORIES} values; not a categorical feature")
            # Ascending code-point order, as Spark compares strings.
            vocab[c].sort(key=lambda kv: kv[0].encode("utf-8"))
        spec.vocabulary = vocab
    return spec


def scaled(spec: FeatureSpec) -> list[Column]:
    """Imputed and standardised numerics followed by the one-hot indicators, as double columns."""
    out = []
    for c in spec.numeric:
        mean, sd = spec.means.get(c), spec.sds.get(c)
        x = F.coalesce(F.col(c).cast("double"), F.lit(spec.medians[c]).cast("double"))
        if sd is None or sd == 0 or (isinstance(sd, float) and math.isnan(sd)):
            out.append(F.lit(0.0))
        else:
            out.append((x - F.lit(mean)) / F.lit(sd))
    for c in spec.categorical:
        value = F.coalesce(F.col(c).cast("string"), F.lit(spec.modes[c]).cast("string"))
        for v, _ in spec.vocabulary.get(c, []):
            out.append(F.when(value == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
    return [col.alias(f"_f{i}") for i, col in enumerate(out)]


def assemble(df: DataFrame, spec: FeatureSpec, output: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` with the feature vector (in :attr:`FeatureSpec.names` order) and the ``keep`` columns."""
    cols = scaled(spec)
    names = [f"_f{i}" for i in range(len(cols))]
    staged = df.select(*keep, *cols)
    out = VectorAssembler(inputCols=names, outputCol=output, handleInvalid="keep").transform(staged)
    return out.select(*keep, output)
