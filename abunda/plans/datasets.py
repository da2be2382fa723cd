"""The twelve feature datasets: demographics, panel, panel CLR, CLR + PCA.

Each family is split once (shared validation and test) and offered in three
balancing settings: none, undersampled and SMOTE (train only).  Rows are
(dataset, split, sample_id, synthetic, healthy, features array<double>) with
the feature names as a side table (dataset, idx, name).

The current profiles and the labeled cohort feed every family, so they are
materialised once in the shared checkpoint folder (``StudyData``); each
family is then one lazy plan with a few small actions for fitted state
(class counts, category levels, taxon counts, PCA).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.operators import cohort as co
from abunda.operators import features as fe
from abunda.operators import profiles as pr
from abunda.operators import sampling as sa
from abunda.operators.oversample import smote
from abunda.operators.pca import PcaFit, fit_pca
from abunda.session import cut_lineage

ROW_COLUMNS = ["dataset", "split", "sample_id", "synthetic", "healthy", "features"]
BALANCINGS = ("", "_undersampled", "_smote")


@dataclass
class StudyData:
    """Shared inputs of every dataset: current profiles and labeled cohort."""
    current: DataFrame
    cohort: DataFrame
    panel: DataFrame | None = None
    _split: DataFrame | None = None

    @classmethod
    def build(cls, sample_meta: DataFrame, profile_counts: DataFrame,
              panel_lines: DataFrame | None = None, materialise: bool = True) -> "StudyData":
        current = pr.current_profiles(profile_counts, ["sample_id", "taxon", "rel_abundance"])
        if materialise:
            current = cut_lineage(current)
        cohort = co.labeled_cohort(sample_meta, current)
        if materialise:
            cohort = cut_lineage(cohort)
        panel = fe.scan_panel(panel_lines) if panel_lines is not None else None
        return cls(current=current, cohort=cohort, panel=panel)

    def split(self) -> DataFrame:
        """stratified_split of the whole labeled cohort (computed once)."""
        if self._split is None:
            self._split = sa.stratified_split(self.cohort.select("sample_id", "healthy"))
        return self._split

    def cohort_rows(self) -> DataFrame:
        """Current profile rows of the labeled cohort's samples."""
        return self.current.join(self.cohort.select("sample_id"), "sample_id", "left_semi")


def _balanced(name: str, rows: DataFrame, integer_from: int | None = None) -> list[DataFrame]:
    """The three balancing settings of one family, as (dataset, ...) rows.

    The family's vectors are stored once; every setting reads them.
    """
    rows = cut_lineage(rows).withColumn("dataset", F.lit(name))
    plain = rows.withColumn("synthetic", F.lit(False))
    under = (sa.undersample(rows).withColumn("dataset", F.lit(name + "_undersampled"))
             .withColumn("synthetic", F.lit(False)))
    over = smote(rows.withColumn("dataset", F.lit(name + "_smote")),
                 integer_from=integer_from)
    return [d.select(*ROW_COLUMNS) for d in (plain, under, over)]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _names(spark, datasets: list[str], names: list[str]) -> DataFrame:
    rows = [(d, i, n) for d in datasets for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "dataset string, idx int, name string")


def demographic_datasets(data: StudyData):
    """'baseline*': age z-score, then one-hot demographics (first level dropped).

    Levels come from the whole cohort, scaling from the rows with an age,
    both before the split.  Synthetic one-hot entries are truncated.
    """
    cohort = data.cohort
    levels = fe.one_hot_levels(cohort)
    feats = sorted(fe.one_hot_features(cohort, levels), key=lambda t: t[0])
    scaled = fe.standardize(cohort, "age")
    vec = F.array(F.col("age_z").cast("double"), *[v.cast("double") for _, v in feats])
    rows = scaled.select("sample_id", "healthy", vec.alias("features"))
    split = sa.stratified_split(rows.select("sample_id", "healthy"))
    rows = rows.join(split.select("sample_id", "split"), "sample_id")
    frames = _balanced("baseline", rows, integer_from=1)
    spark = cohort.sparkSession
    names = ["age_z"] + [n for n, _ in feats]
    return _union(frames), _names(spark, [f"baseline{b}" for b in BALANCINGS], names)


def _panel_vectors(data: StudyData):
    vectors, names = fe.panel_feature_vectors(data.current, data.cohort, data.panel)
    return vectors, names


def panel_datasets(data: StudyData):
    """'50SPC*': raw panel-species abundances in lineage order."""
    vectors, names = _panel_vectors(data)
    rows = vectors.join(data.split().select("sample_id", "split"), "sample_id")
    spark = data.cohort.sparkSession
    taxa = [r.taxon for r in names.orderBy("idx").collect()]
    return (_union(_balanced("50SPC", rows)),
            _names(spark, [f"50SPC{b}" for b in BALANCINGS], taxa))


def panel_clr_plain(data: StudyData, names: DataFrame, size: int, eps: float = fe.PSEUDOCOUNT) -> DataFrame:
    """'50SPC_CLR': CLR over every taxon of the cohort's profiles, then the
    ``size`` panel taxa of ``names`` kept."""
    clr = fe.clr_long(data.cohort_rows(), eps)
    sample_zero = clr.groupBy("sample_id").agg(F.first("zero_clr").alias("_zero"))
    samples = data.cohort.select("sample_id", "healthy").join(sample_zero, "sample_id", "left")
    # absent panel taxa take the sample's zero_clr
    whole = fe.dense_vectors(clr, names, samples, size, value="clr", fill=F.col("_zero")).drop("_zero")
    return (whole.join(data.split().select("sample_id", "split"), "sample_id")
            .withColumn("dataset", F.lit("50SPC_CLR"))
            .withColumn("synthetic", F.lit(False)).select(*ROW_COLUMNS))


def panel_clr_datasets(data: StudyData, eps: float = fe.PSEUDOCOUNT):
    """'50SPC_CLR*'.

    Unbalanced: ``panel_clr_plain``.  Balanced: CLR over the panel vector alone,
    then undersampling or SMOTE on the transformed values.
    """
    vectors, names = _panel_vectors(data)
    spark = data.cohort.sparkSession
    taxa = [r.taxon for r in names.orderBy("idx").collect()]
    plain = panel_clr_plain(data, names, len(taxa), eps)
    panel_only = cut_lineage(vectors.withColumn("features", fe.clr_dense("features", eps))
                             .join(data.split().select("sample_id", "split"), "sample_id"))
    under = (sa.undersample(panel_only).withColumn("dataset", F.lit("50SPC_CLR_undersampled"))
             .withColumn("synthetic", F.lit(False)).select(*ROW_COLUMNS))
    over = smote(panel_only.withColumn("dataset", F.lit("50SPC_CLR_smote"))).select(*ROW_COLUMNS)
    return (_union([plain, under, over]),
            _names(spark, [f"50SPC_CLR{b}" for b in BALANCINGS], taxa))


def raw_vectors(data: StudyData):
    """Each cohort sample's raw vector over all D taxa of the cohort's
    profiles, in lineage order, and the taxon dictionary."""
    rows = data.cohort_rows()
    dictionary = fe.index_taxa(rows)
    d = dictionary.count()
    vectors = fe.dense_vectors(rows, dictionary, data.cohort.select("sample_id", "healthy"), d)
    return vectors, dictionary, d


def clr_pca_family(data: StudyData, min_pct: float = 0.1, variance: float = 0.95,
                   eps: float = fe.PSEUDOCOUNT, balancings=BALANCINGS):
    """Pre-projection rows and PCA fits of the 'CLR_PCA_LowAbFilt*' datasets.

    Per balancing: balance the raw train vectors, keep the taxa with at
    least ``min_pct`` percent of the (balanced) train total, CLR over all D
    taxa, keep the chosen positions, and fit PCA on train.
    The raw vectors are stored once; a balancing adds only its synthetic rows.
    Returns a list of (dataset, rows, fit) with rows before projection.
    """
    vectors, _, _ = raw_vectors(data)
    rows = cut_lineage(vectors.join(data.split().select("sample_id", "split"), "sample_id")
                       .withColumn("dataset", F.lit("CLR_PCA_LowAbFilt")))
    out = []
    for suffix in balancings:
        name = "CLR_PCA_LowAbFilt" + suffix
        frame = rows.withColumn("dataset", F.lit(name))
        if suffix == "_undersampled":
            frame = sa.undersample(frame)
        made = smote(frame).where("synthetic").select(*ROW_COLUMNS) if suffix == "_smote" else None
        frame = frame.withColumn("synthetic", F.lit(False)).select(*ROW_COLUMNS)
        if made is not None:
            frame = frame.unionByName(cut_lineage(made))
        train = frame.where(F.col("split") == "train")
        kept = [r.idx for r in fe.low_abundance_filter(fe.vector_share(train), min_pct)
                .select("idx").orderBy("idx").collect()]
        transformed = cut_lineage(
            frame.withColumn("features", fe.clr_dense("features", eps, kept)))
        fit = fit_pca(transformed.where(F.col("split") == "train"), variance=variance)
        out.append((name, transformed, fit))
    return out


def clr_pca_datasets(data: StudyData, min_pct: float = 0.1, variance: float = 0.95):
    """'CLR_PCA_LowAbFilt*': principal components of CLR over abundant taxa.

    Returns (rows, feature_names, explained) where explained holds
    (dataset, component, ratio, cumulative).
    """
    spark = data.cohort.sparkSession
    frames, names, explained = [], [], []
    for name, rows, fit in clr_pca_family(data, min_pct, variance):
        projected = fit.project(rows).withColumn("features", F.col("projection"))
        frames.append(projected.select(*ROW_COLUMNS))
        names.append(_names(spark, [name], [str(j) for j in range(fit.k)]))
        explained.append(fit.explained(spark).withColumn("dataset", F.lit(name)))
    return _union(frames), _union(names), _union(explained)


def all_datasets(data: StudyData):
    """Rows and feature names of all twelve datasets."""
    parts = [demographic_datasets(data), panel_datasets(data), panel_clr_datasets(data)]
    rows, names, _ = clr_pca_datasets(data)
    frames = [p[0] for p in parts] + [rows]
    name_frames = [p[1] for p in parts] + [names]
    return _union(frames), _union(name_frames)


def pca_fit_of(data: StudyData, dataset: str = "CLR_PCA_LowAbFilt") -> tuple[DataFrame, PcaFit]:
    """Pre-projection rows and PCA fit of one CLR + PCA dataset."""
    suffix = dataset[len("CLR_PCA_LowAbFilt"):]
    (_, rows, fit), = clr_pca_family(data, balancings=(suffix,))
    return rows, fit
