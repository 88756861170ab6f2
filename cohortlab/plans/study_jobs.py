"""Jobs on a complete labelled study: marker genes, trained classifiers, new patients.

The arrays of the study lie in ``study_values``. Its control samples were all
chosen beforehand, so none is left out for its tissue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import clean_double
from cohortlab.functions.sizing import broadcast_if_small
from cohortlab.operators import diffexpr as de
from cohortlab.operators import enrichment as en
from cohortlab.operators import matrix as mx
from cohortlab.operators import metrics, mlp, normalize, sampling, vectors
from cohortlab.operators.annotate import first_symbol
from cohortlab.operators.similarity import similar_profiles
from cohortlab.plans.analysis_jobs import CountModel
from cohortlab.plans.cohort_jobs import preparation
from cohortlab.plans.model_jobs import (ForestRun, labelled_vectors, score_with_stored, split_forest, standardised_vectors,
                                        train_and_store)
from cohortlab.session import materialize, scratch_path
from cohortlab.sources.gene_sets import read_gmt, scan_gene_sets
from cohortlab.sources.tables import read_table


def study_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean, aligned, imputed, log-scale matrix of the study."""
    values, annotation, id_map = (
        read_table(spark, data_dir, t) for t in ("study_values", "probe_annotation", "ensembl_map"))
    return preparation(mx.collapse_duplicates(values, annotation, id_map))["prepared"]


class Markers:
    """Test results of all genes, and the study's matrix cut to the significant ones."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.study = study_matrix(spark, data_dir)
        self.tests = materialize(CountModel(self.study).results())
        self.genes = materialize(de.significant_genes(self.tests))
        self.matrix = materialize(mx.restrict_to_genes(self.study, self.genes))


def marker_genes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Genes that separate cases from controls, with their mean in each cohort.

    Files the test results of all genes (``tests``) and each cohort's matrix
    cut to the marker genes (``matrix``).
    """
    found = Markers(spark, data_dir)
    out = (out_dir or scratch_path(spark, "markers")).rstrip("/")
    found.tests.write.parquet(f"{out}/tests")
    found.matrix.write.partitionBy("cohort").parquet(f"{out}/matrix")
    case = F.col("condition") == mx.CASE
    means = mx.combine_cohorts(found.matrix).groupBy("gene").agg(
        F.avg(F.when(case, F.col("value"))).alias("case_mean"),
        F.avg(F.when(~case, F.col("value"))).alias("control_mean"))
    return means.join(found.genes, "gene").select(
        "gene", "case_mean", "control_mean", "log2_fold_change", "padj")


def forest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the forest does on its training rows (synthetic ones included) and on the test samples."""
    run = split_forest(standardised_vectors(Markers(spark, data_dir).matrix))
    scores = materialize(run.scores())
    real = scores.groupBy("split").agg(F.count_if(~F.col("sample_id").startswith("smote-")).alias("n_samples"))
    return metrics.binary_metrics(scores).join(metrics.roc_auc(scores), ["model", "split"]).join(
        real, "split").select("split", "n_samples", F.col("n").alias("n_scored"), "accuracy", "precision",
                              "recall", "f1", "auc")


def compare_trained_models(spark: SparkSession, data_dir: str, seed: int = 42,
                           out_dir: str | None = None) -> DataFrame:
    """Default forest, tuned forest and network, trained and tested on the same samples.

    Files the test scores, ROC and precision-recall curves, confusion matrices,
    class reports and the tuned forest's settings.
    """
    matrix = Markers(spark, data_dir).matrix
    split = materialize(sampling.stratified_split(
        vectors.encode_labels(mx.stack_samples(matrix)), 0.2, seed)).select("sample_id", "split")
    known = split.where("split = 'train'")
    scaling = materialize(normalize.gene_scaling(matrix.join(broadcast_if_small(known), "sample_id", "left_semi")))
    both = labelled_vectors(matrix, scaling).join(split, "sample_id")
    train, test = (materialize(both.where(F.col("split") == s).drop("split")) for s in ("train", "test"))
    forest = ForestRun(train, test, seed)
    params, _ = mlp.fit(train, seed=seed)
    network = mlp.predict(test, params).select(
        F.lit("network").alias("model"), F.lit("test").alias("split"), "sample_id", "label", "probability",
        (F.col("probability") >= 0.5).cast("int").alias("prediction"))
    scores = materialize(forest.scores().where("split = 'test'").unionByName(forest.tuned_scores())
                         .unionByName(network))
    out = (out_dir or scratch_path(spark, "comparison")).rstrip("/")
    for name, table in {
        "scores": scores, "roc_curve": metrics.roc_curve(scores), "pr_curve": metrics.pr_curve(scores),
        "confusion_matrix": metrics.confusion_matrix(scores), "class_report": metrics.classification_report(scores),
        "forest_settings": forest.candidates.where("best"),
    }.items():
        table.write.parquet(f"{out}/{name}")
    table = materialize(metrics.binary_metrics(scores).join(metrics.roc_auc(scores), ["model", "split"]))
    top = table.agg(F.max("accuracy").alias("_top"))
    return table.join(F.broadcast(top), F.lit(True)).select(
        "model", F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1", "auc",
        (F.col("accuracy") == F.col("_top")).alias("best"))


def patient_genes(values: DataFrame, annotation: DataFrame) -> DataFrame:
    """(sample_id, gene, value) of unlabelled arrays on the case platform, each put on log2 scale by itself."""
    symbols = broadcast_if_small(first_symbol(annotation), bound=annotation.count())
    cells = values.select("sample_id", "probe_id", clean_double(F.col("value")).alias("value")).distinct()
    per_gene = cells.join(symbols, "probe_id", "left").groupBy("sample_id", "gene").agg(
        F.avg("value").alias("value"))
    usable = F.when(F.col("gene") != "", F.col("value"))  # other rows only keep their sample in the table
    return normalize.log2_if_needed(materialize(per_gene.withColumn("value", usable)), by="sample_id")


def score_new_patients(spark: SparkSession, data_dir: str, seed: int = 42,
                       out_dir: str | None = None) -> DataFrame:
    """Probability of disease of new patients and of the samples held out from training.

    The network is stored with its gene order and scaling (``weights``,
    ``scaling``); the reloaded model gives the probabilities (``probabilities``).
    """
    matrix = Markers(spark, data_dir).matrix
    held = materialize(sampling.holdout_last(mx.stack_samples(matrix))).select("sample_id")
    known = matrix.join(F.broadcast(held), "sample_id", "left_anti")  # two samples per cohort
    out = (out_dir or scratch_path(spark, "diagnosis")).rstrip("/")
    train_and_store(known, out, seed)

    patients = patient_genes(read_table(spark, data_dir, "patient_values"),
                             read_table(spark, data_dir, "probe_annotation"))
    held_out = matrix.join(F.broadcast(held), "sample_id", "left_semi")
    labels = vectors.encode_labels(mx.stack_samples(held_out)).select("sample_id", "label")
    asked = held_out.select("sample_id", "gene", "value").unionByName(patients.select("sample_id", "gene", "value"))
    scored = score_with_stored(asked, out).join(F.broadcast(labels), "sample_id", "left").select("sample_id", "label", "probability")
    scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int")).write.parquet(f"{out}/probabilities")
    return spark.read.parquet(f"{out}/probabilities")


def repeated_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of samples with nearly the same profile: deposits repeated under another accession."""
    combined = mx.combine_cohorts(study_matrix(spark, data_dir)).withColumnRenamed("condition", "cohort")
    vecs = materialize(vectors.sample_vectors(combined))
    side = broadcast_if_small(vecs.select("sample_id", "label"))
    return similar_profiles(vecs).join(side.toDF("sample_a", "_a"), "sample_a").join(
        side.toDF("sample_b", "_b"), "sample_b").select(
        "sample_a", "sample_b", (F.col("_a") == F.col("_b")).alias("same_cohort"), "n_genes", "r")


def gene_set_enrichment_all_genes(spark: SparkSession, data_dir: str, n_perm: int = 1000, seed: int = 42,
                                  out_dir: str | None = None) -> DataFrame:
    """Enrichment of every gene set along the ranking of all measured genes."""
    ranking = materialize(en.signal_to_noise(mx.combine_cohorts(study_matrix(spark, data_dir))))
    sets = materialize(scan_gene_sets(read_table(spark, data_dir, "gmt_lines")))
    walk = materialize(en.enrichment_walk(ranking, sets, en.filter_gene_sets(ranking, sets)))
    sizes = [r["size"] for r in walk.select("size").distinct().collect()]
    null = materialize(en.permutation_null(ranking, sizes, n_perm, seed))
    judged = en.enrichment_significance(walk, null).select(
        *en.SET_KEY, "nes", F.col("p_nominal").alias("pvalue"), F.col("fdr_q").alias("fdr"))
    lead = en.leading_edge(ranking, sets, walk).select(*en.SET_KEY, "lead_genes")
    table = walk.join(judged, en.SET_KEY, "left").join(lead, en.SET_KEY, "left").select(
        *en.SET_KEY, "size", "es", "nes", "pvalue", "fdr", "lead_genes")
    out = (out_dir or scratch_path(spark, "enrichment")).rstrip("/")
    table.write.parquet(f"{out}/terms")
    return spark.read.parquet(f"{out}/terms")


def over_represented_sets(spark: SparkSession, data_dir: str, library_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gene sets of a folder of library files that hold more of the study's marker genes than chance would give.

    The folder has one file per library in GMT layout, named after it.
    """
    found = Markers(spark, data_dir)
    sets = materialize(scan_gene_sets(read_gmt(spark, library_dir)))
    table = en.over_represented(materialize(found.study.select("gene").distinct()), found.genes, sets)
    out = (out_dir or scratch_path(spark, "over-represented")).rstrip("/")
    table.write.parquet(f"{out}/terms")
    return spark.read.parquet(f"{out}/terms")
