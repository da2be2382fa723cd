"""Principal components fitted on a training split, applied to every split.

The covariance of the training vectors is built by MLlib (a distributed
tree aggregate of a d x d Gramian) and decomposed on the driver; only the
d-vector mean, d x d components and d ratios are state.  Projection runs in
the JVM: centre by the training mean, MLlib's matrix product, then the
first k columns with a fixed sign.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class PcaFit:
    mean: list[float]
    ratios: list[float]
    k: int
    signs: list[float]
    model: object

    def explained(self, spark) -> DataFrame:
        """(component, ratio, cumulative) of the kept components."""
        cum = np.cumsum(self.ratios[:self.k])
        rows = [(j, float(self.ratios[j]), float(cum[j])) for j in range(self.k)]
        return spark.createDataFrame(rows, "component int, ratio double, cumulative double")

    def project(self, df: DataFrame, features: str = "features",
                out: str = "projection") -> DataFrame:
        mean = F.array(*[F.lit(float(m)) for m in self.mean])
        signs = F.array(*[F.lit(float(s)) for s in self.signs])
        centred = F.zip_with(F.col(features), mean, lambda a, m: a - m)
        vec = df.withColumn("_pca_in", array_to_vector(centred))
        projected = self.model.transform(vec)
        full = vector_to_array(F.col("_pca_out"))
        kept = F.zip_with(F.slice(full, 1, self.k), signs, lambda a, s: a * s)
        return projected.withColumn(out, kept).drop("_pca_in", "_pca_out")


def fit_pca(train: DataFrame, features: str = "features", variance: float = 0.95) -> PcaFit:
    """Fit on the train vectors: centred, unscaled, k components explaining
    more than ``variance`` of the total; each component's largest-magnitude
    loading made positive."""
    vec = train.select(array_to_vector(features).alias("_pca_in"))
    d = len(vec.first()["_pca_in"])
    mean = vec.select(Summarizer.mean(F.col("_pca_in")).alias("m")).first()["m"].toArray()
    model = PCA(k=d, inputCol="_pca_in", outputCol="_pca_out").fit(vec)
    ratios = np.asarray(model.explainedVariance.toArray(), dtype=float)
    cum = np.cumsum(ratios)
    k = int(min(d, np.searchsorted(cum, variance, side="right") + 1))
    pc = model.pc.toArray()
    signs = []
    for j in range(k):
        col = pc[:, j]
        signs.append(1.0 if col[np.argmax(np.abs(col))] >= 0 else -1.0)
    return PcaFit(mean=[float(x) for x in mean], ratios=[float(r) for r in ratios], k=k,
                  signs=signs, model=model)
