"""Classifier jobs: projection, oversampling, random forests and the neural classifier."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import matrix as mx
from cohortlab.operators import metrics, models, normalize, sampling, vectors
from cohortlab.operators.diffexpr import significant_genes
from cohortlab.operators.forest_tuning import candidate_accuracy
from cohortlab.plans.analysis_jobs import CountModel
from cohortlab.plans.cohort_jobs import prepared_matrix
from cohortlab.session import materialize, scratch_path


def selected_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared matrix cut to the genes that separate cases from controls.

    Without any such gene, as in a study without controls, all shared genes stay.
    """
    prepared = prepared_matrix(spark, data_dir)
    genes = materialize(significant_genes(CountModel(prepared).results()))
    return prepared if genes.isEmpty() else materialize(mx.restrict_to_genes(prepared, genes))


def complete_vectors(vecs: DataFrame) -> DataFrame:
    """Vectors without NULL features (samples that had no value at all are left out)."""
    return vecs.where(~F.exists("features", lambda x: x.isNull()))


def standardised_vectors(matrix: DataFrame, clip: bool = True) -> DataFrame:
    """Per-sample vectors of a log-scale matrix, genes z-scored within each cohort.

    The forest's input is clipped at 0 after that, the neural classifier's is not.
    """
    z = normalize.zscore_genes(matrix)
    if clip:
        comb = mx.combine_cohorts(z, False).withColumnRenamed("condition", "cohort")
        z = comb.select("cohort", "gene", "sample_id", "sample_ord", "value")
    return materialize(complete_vectors(vectors.sample_vectors(z)))


class ForestRun:
    """Oversample, project to 2 components and fit the forest, reusing each stage."""

    def __init__(self, train: DataFrame, test: DataFrame, seed: int = 42):
        self.seed = seed
        self.resampled = materialize(models.smote(train, 5, seed))
        _, train_2d, test_2d = models.pca_project(self.resampled, test, 2)
        self.train_2d = materialize(train_2d)
        self.test_2d = materialize(test_2d)

    @cached_property
    def model(self):
        return models.forest().fit(self.train_2d)

    @cached_property
    def candidates(self) -> DataFrame:
        """Cross-validated accuracy of every setting of the grid, one marked best."""
        folds = sampling.stratified_folds(self.train_2d.select("sample_id", "label"), 5, self.seed)
        rows = self.train_2d.select("sample_id", "label", vector_to_array("pca").alias("features"))
        return materialize(candidate_accuracy(rows, folds, seed=self.seed))

    @cached_property
    def tuned_model(self):
        """The forest fitted on all training rows with the best settings."""
        best = self.candidates.where("best").first()
        return models.forest(best["num_trees"], best["max_depth"], best["min_leaf"], 2,
                             best["max_features"], self.seed).fit(self.train_2d)

    def scores(self) -> DataFrame:
        return models.forest_scores(self.model, self.train_2d, "train").unionByName(
            models.forest_scores(self.model, self.test_2d, "test"))

    def tuned_scores(self) -> DataFrame:
        return models.forest_scores(self.tuned_model, self.test_2d, "test", "forest_tuned")


def split_forest(vecs: DataFrame, seed: int = 42) -> ForestRun:
    """A forest run on a random 80/20 split of sample vectors."""
    both = vecs.join(sampling.random_split(vecs, 0.2, seed).select("sample_id", "split"), "sample_id")
    return ForestRun(materialize(both.where("split = 'train'").drop("split")),
                     materialize(both.where("split = 'test'").drop("split")), seed)


def _forest(spark: SparkSession, data_dir: str) -> ForestRun:
    return split_forest(standardised_vectors(selected_matrix(spark, data_dir)))


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _forest(spark, data_dir)
    return run.resampled.select("sample_id", "label", "features")


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _forest(spark, data_dir)

    def flat(df, split):
        arr = vector_to_array("pca")
        return df.select("sample_id", F.lit(split).alias("split"), F.col("label").cast("int"),
                         arr[0].alias("pc1"), arr[1].alias("pc2"))
    return flat(run.train_2d, "train").unionByName(flat(run.test_2d, "test"))


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fitted tree: its index, depth and node count."""
    run = _forest(spark, data_dir)
    trees = [(i, t.depth, t.numNodes) for i, t in enumerate(run.model.trees)]
    return spark.createDataFrame(trees, "tree int, depth int, num_nodes int")


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forest(spark, data_dir).scores()


def forest_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions of training and test samples with the per-split metrics beside them."""
    scores = materialize(_forest(spark, data_dir).scores())
    return scores.join(metrics.binary_metrics(scores), ["model", "split"]).join(
        metrics.roc_auc(scores), ["model", "split"])


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of every grid candidate; the best one refitted and tested."""
    run = _forest(spark, data_dir)
    if run.candidates.isEmpty():
        return run.candidates.withColumn("test_accuracy", F.lit(None).cast("double"))
    tested = metrics.binary_metrics(run.tuned_scores()).select(F.col("accuracy").alias("test_accuracy"))
    return run.candidates.join(F.broadcast(tested), F.col("best"), "left")


def sample_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five principal-component scores per sample of the rounded count matrix of shared genes."""
    comb = mx.combine_cohorts(prepared_matrix(spark, data_dir), True)
    full = comb.groupBy("gene").agg(F.count_if(F.col("value").isNull()).alias("_nulls")).where(
        F.col("_nulls") == 0).select("gene")
    kept = comb.join(full, "gene", "left_semi").withColumnRenamed("condition", "cohort")
    vecs = vectors.sample_vectors(kept).join(
        kept.groupBy("sample_id").agg(F.min("cohort").alias("condition")), "sample_id")
    return models.sample_pca(materialize(vecs.select("sample_id", "condition", "features")), 5)


class NetworkRun:
    """Hold out the last samples, split the rest, train the network once and reuse it."""

    def __init__(self, spark: SparkSession, data_dir: str, epochs: int = 50, seed: int = 42):
        from cohortlab.operators import mlp
        vecs = standardised_vectors(selected_matrix(spark, data_dir), clip=False)
        samples = mx.sample_metadata(vecs.select(
            "sample_id", "sample_ord", F.when(F.col("label") == 1, "AML").otherwise("Healthy").alias("cohort")))
        held = sampling.holdout_last(samples)
        self.held = materialize(vecs.join(held.select("sample_id"), "sample_id", "left_semi"))
        pool = vecs.join(held.select("sample_id"), "sample_id", "left_anti")
        split = sampling.stratified_split(materialize(pool), 0.2, seed)
        both = pool.join(split.select("sample_id", "split"), "sample_id")
        self.train = materialize(both.where(F.col("split") == "train").drop("split"))
        self.valid = materialize(both.where(F.col("split") == "test").drop("split"))
        self.params, self.history = mlp.fit(self.train, epochs=epochs, seed=seed)

    def scores(self) -> DataFrame:
        from cohortlab.operators import mlp
        parts = []
        for name, df in (("train", self.train), ("validation", self.valid), ("holdout", self.held)):
            p = mlp.predict(df, self.params)
            parts.append(p.select(F.lit("mlp").alias("model"), F.lit(name).alias("split"), "sample_id",
                                  "label", "probability",
                                  (F.col("probability") >= 0.5).cast("int").alias("prediction")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained network as a parameter table (tensor, row, values)."""
    from cohortlab.operators import mlp
    run = NetworkRun(spark, data_dir)
    return mlp.params_table(spark, run.params)


def mlp_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """(epoch, loss): mean training batch loss per epoch."""
    run = NetworkRun(spark, data_dir)
    return spark.createDataFrame(run.history, "epoch int, loss double")


def mlp_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network scores of training, validation and held-out samples with per-split metrics."""
    scores = materialize(NetworkRun(spark, data_dir).scores())
    return scores.join(metrics.binary_metrics(scores), ["model", "split"], "left")


def labelled_vectors(matrix: DataFrame, scaling: DataFrame) -> DataFrame:
    """(sample_id, label, features) of a cohort matrix under a given scaling."""
    labels = vectors.encode_labels(mx.stack_samples(matrix)).select("sample_id", "label")
    return materialize(normalize.scaled_vectors(matrix, scaling).join(labels, "sample_id"))


def train_and_store(known: DataFrame, out_dir: str, seed: int = 42) -> None:
    """Train the network on a cohort matrix and file all that later samples need.

    ``weights`` holds the network, ``scaling`` the order of the genes with the
    mean and spread of each.
    """
    from cohortlab.operators import mlp
    scaling = materialize(normalize.gene_scaling(known))
    params, _ = mlp.fit(labelled_vectors(known, scaling), seed=seed)
    mlp.params_table(known.sparkSession, params).write.parquet(f"{out_dir}/weights")
    scaling.write.parquet(f"{out_dir}/scaling")


def score_with_stored(samples: DataFrame, model_dir: str) -> DataFrame:
    """(sample_id, probability) of the samples in (sample_id, gene, value), whatever the order of their genes."""
    from cohortlab.operators import mlp
    read = samples.sparkSession.read.parquet
    vecs = normalize.scaled_vectors(samples, read(f"{model_dir}/scaling")).withColumn("label", F.lit(None).cast("int"))
    return mlp.predict(vecs, mlp.params_from_table(read(f"{model_dir}/weights"))).drop("label")


def sink_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and store the network, and score the samples held out from training with the stored one."""
    matrix = selected_matrix(spark, data_dir)
    held = materialize(sampling.holdout_last(mx.stack_samples(matrix))).select("sample_id")
    out = (out_dir or scratch_path(spark, "model")).rstrip("/")
    train_and_store(matrix.join(F.broadcast(held), "sample_id", "left_anti"), out)  # two samples per cohort
    asked = matrix.join(F.broadcast(held), "sample_id", "left_semi")
    labels = vectors.encode_labels(mx.stack_samples(asked)).select("sample_id", "label")
    return score_with_stored(asked, out).join(labels, "sample_id")
