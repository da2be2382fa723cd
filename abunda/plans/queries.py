"""Named jobs over a study folder: each takes (spark, root) and returns a DataFrame.

``root`` holds the study tables (sample_meta, profile_counts, taxon_tree,
panel_lines, published_counts, model_predictions, result_files) as Parquet.
Each job states in its docstring what it returns.  Jobs that write tables as
part of their work (quarantine, wide exports, dataset files, metric tables,
leaderboards) write below a fresh folder of the shared checkpoint root, see
``abunda.session.scratch_path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abunda.operators import cohort as co
from abunda.operators import compare as cmp
from abunda.operators import features as fe
from abunda.operators import metrics as me
from abunda.operators import neighbours as nb
from abunda.operators import profiles as pr
from abunda.operators import sampling as sa
from abunda.operators.oversample import smote as smote_rows
from abunda.operators.svc_search import search_linear_svc
from abunda.plans import datasets as ds
from abunda.plans import suite
from abunda.session import cut_lineage, scratch_path, store
from abunda.sources.tables import Study

MODEL_DATASET = "CLR_PCA_LowAbFilt"
SCORE_INPUT = ["split", "sample_id", "healthy", "features"]


def _study(spark, root) -> Study:
    return Study(spark, root)


def _current(st: Study) -> DataFrame:
    return pr.current_profiles(st.profile_counts)


def _data(st: Study, panel: bool = False) -> ds.StudyData:
    return ds.StudyData.build(st.sample_meta, st.profile_counts,
                              st.panel_lines if panel else None)


# ----- profiles and cohorts -----

def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's current valid profile: latest release, no repeats or invalid values."""
    return _current(_study(spark, root))


def validate_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Rejected profile rows and samples with one reason each, written to a
    quarantine table and read back from it."""
    st = _study(spark, root)
    path = scratch_path(spark, "quarantine")
    pr.quarantine_profiles(st.profile_counts, st.sample_meta, path)
    schema = "sample_id string, taxon string, rel_abundance double, reason string"
    return spark.read.schema(schema).parquet(path)


def select_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Adult stool samples of the latest metadata export."""
    return co.select_cohort(_study(spark, root).sample_meta)


def labeled_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The clean cohort with the healthy label, samples with a profile only."""
    st = _study(spark, root)
    return co.labeled_cohort(st.sample_meta, _current(st))


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Metadata columns with at least one value in the cohort, with counts."""
    return co.drop_empty_columns(co.cohort_samples(_study(spark, root).sample_meta))


def condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cohort samples per study condition, ranked."""
    return co.condition_counts(co.cohort_samples(_study(spark, root).sample_meta))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct study conditions and age categories of the cohort."""
    return co.distinct_values(co.cohort_samples(_study(spark, root).sample_meta))


def cohort_size(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows before and after the surgery-history exclusion, and subjects."""
    return co.cohort_size(co.cohort_samples(_study(spark, root).sample_meta))


def study_age_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-study summary of the healthy cohort with age statistics."""
    return co.study_age_summary(co.healthy_samples(_study(spark, root).sample_meta))


def study_bmi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-study summary of the healthy cohort with BMI statistics."""
    return co.study_bmi_summary(co.healthy_samples(_study(spark, root).sample_meta))


def taxon_species(spark: SparkSession, root: str) -> DataFrame:
    """Species name of every profiled taxon."""
    return fe.taxon_species(_current(_study(spark, root)))


def taxon_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Every profiled taxon with index, species and tree membership."""
    st = _study(spark, root)
    return fe.taxon_dictionary(_current(st), st.taxon_tree)


# ----- sources -----

def scan_panel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clean species names of the panel file."""
    return fe.scan_panel(_study(spark, root).panel_lines)


def _labeled_with_rows(st: Study):
    current = cut_lineage(_current(st))
    cohort = co.labeled_cohort(st.sample_meta, current)
    return current, cohort


# ----- features -----

def panel_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cohort profile rows of taxa whose species is in the panel."""
    st = _study(spark, root)
    current, cohort = _labeled_with_rows(st)
    return fe.panel_profiles(current, cohort, fe.scan_panel(st.panel_lines))


def panel_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One dense panel vector and label per cohort sample; names written beside."""
    data = _data(_study(spark, root), panel=True)
    vectors, names = fe.panel_feature_vectors(data.current, data.cohort, data.panel)
    names.write.mode("overwrite").parquet(scratch_path(spark, "panel-feature-names"))
    return vectors


def one_hot_demographics(spark: SparkSession, root: str) -> DataFrame:
    """One-hot encoded demographics of the cohort, first level dropped."""
    st = _study(spark, root)
    return fe.one_hot_demographics(cut_lineage(co.labeled_cohort(st.sample_meta, _current(st))))


def standardize_age(spark: SparkSession, root: str) -> DataFrame:
    """Cohort age as a z-score (population deviation)."""
    st = _study(spark, root)
    return fe.standardize(cut_lineage(co.labeled_cohort(st.sample_meta, _current(st))), "age").select(
        "sample_id", "age_z")


def clr_transform(spark: SparkSession, root: str) -> DataFrame:
    """Centred log-ratios of every current profile over the full dictionary."""
    return fe.clr_long(_current(_study(spark, root)))


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every split projected on the principal components fitted on train."""
    rows, fit = ds.pca_fit_of(_data(_study(spark, root)), MODEL_DATASET)
    return fit.project(rows).select("split", "sample_id", "projection")


def explained_variance(spark: SparkSession, root: str) -> DataFrame:
    """Explained-variance ratio of each kept component and its running total."""
    _, fit = ds.pca_fit_of(_data(_study(spark, root)), MODEL_DATASET)
    return fit.explained(spark)


# ----- splitting and balancing -----

def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Train, validation and test with exact class-stratified counts."""
    return _data(_study(spark, root), panel=False).split().select("sample_id", "healthy", "split")


def split_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Class shares and row count of each split of the labeled cohort."""
    split = _data(_study(spark, root)).split().withColumn("dataset", F.lit("cohort"))
    return sa.class_distribution(split)


def undersample(spark: SparkSession, root: str) -> DataFrame:
    """The split with a balanced, undersampled train part."""
    return sa.undersample(_data(_study(spark, root)).split()).select(
        "sample_id", "healthy", "split")


def _all_datasets(spark, root):
    data = _data(_study(spark, root), panel=True)
    return ds.all_datasets(data)


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Class shares and row counts per dataset and split of all twelve datasets."""
    rows, _ = _all_datasets(spark, root)
    return sa.class_distribution(rows)


def _panel_family(spark, root):
    return ds.panel_datasets(_data(_study(spark, root), panel=True))


def minority_class(spark: SparkSession, root: str) -> DataFrame:
    """Minority label and counts of each panel dataset's training split."""
    rows, _ = _panel_family(spark, root)
    return sa.minority_class(rows.where(F.col("split") == "train"))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five stratified folds over the training rows of every panel dataset."""
    rows, _ = _panel_family(spark, root)
    return sa.stratified_folds(rows.where(F.col("split") == "train")
                               .select("dataset", "sample_id", "healthy")).select(
        "dataset", "sample_id", "healthy", "fold")


def _panel_clr_plain(spark, root) -> DataFrame:
    data = _data(_study(spark, root), panel=True)
    names = fe.index_taxa(fe.panel_profiles(data.current, data.cohort, data.panel))
    return cut_lineage(ds.panel_clr_plain(data, names, names.count()))


def smote(spark: SparkSession, root: str) -> DataFrame:
    """The unbalanced panel CLR dataset with SMOTE rows added to train."""
    rows = _panel_clr_plain(spark, root).drop("synthetic")
    return smote_rows(rows).select(*ds.ROW_COLUMNS)


def minority_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Exact five nearest minority neighbours of every minority train row."""
    return nb.minority_neighbours(_panel_clr_plain(spark, root))


def approx_minority_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Approximate five nearest minority neighbours (inverted-file search)."""
    rows = nb.minority_rows(_panel_clr_plain(spark, root))
    nn = nb.approx_neighbours(rows, rows, 5, exclude_self=True)
    return nn.select("dataset", F.col("qid").alias("sample_id"), "rank",
                     F.col("cid").alias("neighbour_id"), "distance")


# ----- feature datasets -----


# ----- models -----

def _model_input(spark, root, dataset: str = MODEL_DATASET) -> DataFrame:
    data = _data(_study(spark, root), panel=dataset.startswith("50SPC"))
    if dataset.startswith("CLR_PCA"):
        rows, fit = ds.pca_fit_of(data, dataset)
        rows = fit.project(rows).withColumn("features", F.col("projection"))
    elif dataset.startswith("50SPC_CLR"):
        rows = ds.panel_clr_datasets(data)[0]
    elif dataset.startswith("50SPC"):
        rows = ds.panel_datasets(data)[0]
    else:
        rows = ds.demographic_datasets(data)[0]
    return cut_lineage(rows.where(F.col("dataset") == dataset).select(*SCORE_INPUT))


# ----- evaluation -----

def _predictions(spark, root) -> DataFrame:
    return _study(spark, root).model_predictions


def accuracy_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per run, dataset, model and split."""
    return me.accuracy_by_model(_predictions(spark, root))


def balanced_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-class recall per run, dataset, model and split."""
    return me.balanced_accuracy(_predictions(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class and mean precision, recall, F1 and support."""
    return me.classification_report(_predictions(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per group, collinear inner points dropped."""
    return me.roc_curve(_predictions(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC per group."""
    return me.roc_auc(_predictions(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall points per group."""
    return me.pr_curve(_predictions(spark, root))


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid area under the precision-recall points per group."""
    return me.pr_auc(_predictions(spark, root))


def write_evaluation(preds: DataFrame, path: str) -> DataFrame:
    """Store metrics (partitioned by run and dataset, replacing only the
    partitions present), per-class reports, test ROC AUCs and curve points."""
    metrics = cut_lineage(me.evaluate(preds))

    def save(df, sub, parts=("run_id", "dataset")):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(f"{path}/{sub}"))

    save(metrics, "metrics")
    save(me.classification_report(preds), "reports")
    save(metrics.where(F.col("split") == "test").select("run_id", "dataset", "model", "roc_auc"),
         "test_roc_auc")
    steps = cut_lineage(me.score_steps(preds))
    save(me.roc_curve_from_steps(steps), "roc_points")
    save(me.pr_curve_from_steps(steps), "pr_points")
    return metrics


def evaluate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every metric of every group, with the stored tables written."""
    return write_evaluation(_predictions(spark, root), scratch_path(spark, "evaluation"))


def rank_models(spark: SparkSession, root: str, by: str = "roc_auc") -> DataFrame:
    """Test-split models ranked by a metric, per run and per dataset."""
    return cmp.rank_models(me.evaluate(_predictions(spark, root)), by)


def compare_curves(spark: SparkSession, root: str, split: str = "test",
                   models=None) -> DataFrame:
    """ROC and PR points with their areas for chosen models."""
    preds = _predictions(spark, root).where(F.col("split") == split)
    if models:
        preds = preds.where(F.col("model").isin(*models))
    steps = cut_lineage(me.score_steps(preds))
    return cmp.compare_curves(me.roc_curve_from_steps(steps), me.pr_curve_from_steps(steps),
                              me.roc_auc_from_steps(steps), me.pr_auc_from_steps(steps), split)


def comparator_report(spark: SparkSession, root: str) -> DataFrame:
    """Full reports of the published comparators; text reports written beside."""
    counts = _study(spark, root).published_counts
    report = me.comparator_report(counts)
    text = me.report_text(report.join(
        counts.select("count_id", (F.col("tn") + F.col("fp")).alias("_s0"),
                      (F.col("tp") + F.col("fn")).alias("_s1")), "count_id"))
    text.write.partitionBy("comparator").text(scratch_path(spark, "comparator-reports"))
    return report
