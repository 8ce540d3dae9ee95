"""Named queries: each reads the corpus tables under ``data_dir`` and returns a DataFrame.

Every function has the signature ``(spark, data_dir) -> DataFrame`` and runs
over the whole tables.  The heavy lifting lives in ``crystalsieve.operators``;
these functions only wire tables to operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crystalsieve.functions.text import before_first, before_last
from crystalsieve.operators import audits, chemistry, corpus, diagnose, domain, duplicates, frames, labels, runs, screening
from crystalsieve.operators.elements import ElementTable
from crystalsieve.operators.scoring import compose_structures, score_compositions, score_structures
from crystalsieve.operators.structures import STRUCTURE_COLUMNS, cell_volume_check, parse_structures, \
    site_table as _site_table, split_outcomes as _split_outcomes
from crystalsieve.sources import xyz
from crystalsieve.sources.tables import read_table


def _files(spark, d):
    return read_table(spark, d, "cif_files")


def _current(spark, d) -> DataFrame:
    return corpus.current_versions(_files(spark, d))


def _structures(spark, d) -> DataFrame:
    return parse_structures(_current(spark, d))


def _elements(spark, d) -> ElementTable:
    return ElementTable(read_table(spark, d, "elements"))


def _models(spark, d, ids=None) -> chemistry.LinearModels:
    return chemistry.LinearModels(read_table(spark, d, "model_terms"), ids)


def _current_errors(spark, d) -> DataFrame:
    return diagnose.read_error_log(read_table(spark, d, "error_log"))


def _diagnosed(spark, d) -> DataFrame:
    return diagnose.diagnose_errors(_current_errors(spark, d), _files(spark, d))


def _scored(spark, d) -> DataFrame:
    return score_structures(_structures(spark, d), _elements(spark, d), _models(spark, d, [1]), 1)


def _predicted(spark, d) -> DataFrame:
    return _scored(spark, d).where(F.col("outcome") == "predicted")


# -- listing ------------------------------------------------------------------------------------

def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.list_files(_files(spark, data_dir))


def file_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _files(spark, data_dir).select("path").unionByName(
        read_table(spark, data_dir, "error_log").select("path"))
    return corpus.file_provenance(paths)


def empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.empty_files(_files(spark, data_dir))


# -- parsing and structure transforms -------------------------------------------------------------

def parse_structures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _structures(spark, data_dir).select(*STRUCTURE_COLUMNS)


def split_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_outcomes(_structures(spark, data_dir))


def cell_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_volume_check(_structures(spark, data_dir))


def expand_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return chemistry.expand_symmetry(chemistry.expand(_structures(spark, data_dir)))


def composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return chemistry.composition(chemistry.expand(_structures(spark, data_dir)), _elements(spark, data_dir))


def canonical_site_order(spark: SparkSession, data_dir: str) -> DataFrame:
    ordered = chemistry.canonical_site_order(_structures(spark, data_dir), _elements(spark, data_dir))
    return chemistry.canonical_site_rows(ordered)


def site_element_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return chemistry.site_element_properties(_structures(spark, data_dir), _elements(spark, data_dir))


def site_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _site_table(_structures(spark, data_dir))


def featurize(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = chemistry.featurize(chemistry.expand(_structures(spark, data_dir)), _elements(spark, data_dir))
    return feats.select(*chemistry.FEATURE_COLUMNS)


def _features(spark, d) -> DataFrame:
    return chemistry.featurize(chemistry.expand(_structures(spark, d)), _elements(spark, d))


def predict_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).score(_features(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir, [1, 2])
    if not {1, 2} <= set(models.models):
        return spark.createDataFrame([], "path string, p1 double, p2 double, diff double, large boolean")
    f = _features(spark, data_dir)
    both = f.select("path", models.predict(1, F.col("volume_per_atom"), F.col("fractions")).alias("p1"),
                    models.predict(2, F.col("volume_per_atom"), F.col("fractions")).alias("p2"))
    return both.select("path", "p1", "p2", (F.col("p2") - F.col("p1")).alias("diff"),
                       (F.abs(F.col("p2") - F.col("p1")) > 0.5).alias("large"))


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans.gate import gate_job
    from crystalsieve.session import job_dir
    return gate_job(spark, _structures(spark, data_dir), _elements(spark, data_dir), job_dir(spark, "gate"))


# -- audits -----------------------------------------------------------------------------------------

def volume_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.volume_consistency(cell_volume_check(_structures(spark, data_dir)))


def formula_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = chemistry.composition(chemistry.expand(_structures(spark, data_dir)), _elements(spark, data_dir),
                                 keep=("declared_formula_sum",))
    return audits.formula_consistency(comp)


def multiplicity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.multiplicity_audit(chemistry.expand(_structures(spark, data_dir)))


def symmetry_operations_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.symmetry_operations_audit(_structures(spark, data_dir).where("ok"),
                                            read_table(spark, data_dir, "space_groups"))


def overlapping_atoms_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.overlapping_atoms(chemistry.expand(_structures(spark, data_dir)))


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.encoding_audit(audits.with_encoding(_current(spark, data_dir)))


def element_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.element_frequency(chemistry.expand_symmetry(chemistry.expand(_structures(spark, data_dir))))


def space_group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.space_group_distribution(_structures(spark, data_dir))


# -- duplicates -------------------------------------------------------------------------------------

def exact_duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.exact_duplicate_content(duplicates.with_content_key(_current(spark, data_dir)))


def unordered_duplicate_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.unordered_duplicate_structures(_structures(spark, data_dir).where("ok"))


def checkpoint_copy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.checkpoint_copy_audit(duplicates.with_content_key(_current(spark, data_dir)))


def _near_duplicates(structures: DataFrame, elements: ElementTable) -> DataFrame:
    from crystalsieve.operators.components import CELL, near_duplicate_groups as groups
    return groups(chemistry.composition(chemistry.expand(structures), elements, keep=CELL))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _near_duplicates(_structures(spark, data_dir), _elements(spark, data_dir))


# -- runs -------------------------------------------------------------------------------------------

def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_summary(_scored(spark, data_dir))


def orphan_run_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.orphan_run_directories(corpus.list_files(_files(spark, data_dir)),
                                       read_table(spark, data_dir, "generation_runs"))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.late_files(corpus.list_files(_files(spark, data_dir)),
                           read_table(spark, data_dir, "generation_runs"))


def run_source_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_source_mismatch(read_table(spark, data_dir, "generation_runs"))


def run_novelty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.novelty_trend(composition(spark, data_dir), _current(spark, data_dir), read_table(spark, data_dir, "generation_runs"))


def element_property_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.property_drift(_features(spark, data_dir), _current(spark, data_dir), read_table(spark, data_dir, "generation_runs"))


# -- failures ---------------------------------------------------------------------------------------

def read_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_errors(spark, data_dir)


def diagnose_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diagnosed(spark, data_dir).select("norm_path", "source", "stage", "message", "size_bytes",
                                              "flagged", "missing_tags", "category")


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diagnosed(spark, data_dir).select("norm_path", "category")


def category_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.with_hints(_diagnosed(spark, data_dir)).select("norm_path", "category", "hint")


def error_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.error_total(_current_errors(spark, data_dir))


def errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.errors_by_category(_diagnosed(spark, data_dir))


def errors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.errors_by_source(_current_errors(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.top_categories(diagnose.errors_by_category(_diagnosed(spark, data_dir)), 5)


def top_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.top_messages(_diagnosed(spark, data_dir), 3)


def example_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.example_files(_diagnosed(spark, data_dir), 3)


def diagnosis_compact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.compact_report(_diagnosed(spark, data_dir))


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.missing_files(_current_errors(spark, data_dir), _files(spark, data_dir))


def repeated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.repeated_failures(read_table(spark, data_dir, "error_log"), _files(spark, data_dir))


def error_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.error_trend_daily(read_table(spark, data_dir, "error_log"))


def reprocess_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.reprocess_queue(
        _diagnosed(spark, data_dir), diagnose.with_marker(_current(spark, data_dir)))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.compare_runs(_diagnosed(spark, data_dir), read_table(spark, data_dir, "generation_runs"))


def reconcile_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.reconcile_errors(_current_errors(spark, data_dir), _scored(spark, data_dir))


# -- predictions and labels -------------------------------------------------------------------------

def candidate_shortlist(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    from pyspark.sql import Window
    w = Window.partitionBy("source").orderBy(F.desc("prediction"), F.asc("path"))
    ranked = _predicted(spark, data_dir).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("source", "rank", "path", "formula", "prediction")


def duplicate_free_shortlist(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The candidate shortlist with one place for each group of near copies; files are parsed and expanded once."""
    from crystalsieve.operators.components import CELL, near_duplicate_groups as groups
    from crystalsieve.session import job_dir
    composed, elements = f"{job_dir(spark, 'shortlist')}/compositions", _elements(spark, data_dir)
    compose_structures(_structures(spark, data_dir), elements, keep=CELL).write.parquet(composed)
    compositions = spark.read.parquet(composed)
    scored = score_compositions(compositions, elements, _models(spark, data_dir, [1]), 1).where("outcome = 'predicted'")
    best = screening.best_of_groups(scored.select("path", "source", "formula", "prediction"), groups(compositions.where("ok")))
    return screening.shortlist(best, k)


def prediction_histogram(spark: SparkSession, data_dir: str, width: float = 0.25) -> DataFrame:
    p = _predicted(spark, data_dir)
    return p.groupBy("source", (F.lit(width) * F.floor(F.col("prediction") / width)).alias("bin_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


def approx_prediction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    q = F.percentile_approx("prediction", [0.5, 0.9, 0.99], 10000)
    out = _predicted(spark, data_dir).groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                                            q.alias("_q"))
    return out.select("source", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_distinct_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = chemistry.composition(chemistry.expand(_structures(spark, data_dir)), _elements(spark, data_dir))
    # Distinct (run, formula) pairs first: exact, and the shuffle carries each pair once per task.
    pairs = comp.select(before_last(F.col("path")).alias("run"), "reduced_formula").dropDuplicates()
    return pairs.groupBy("run").agg(F.count(F.lit(1)).cast("bigint").alias("est_distinct"))


def approx_frequent_elements(spark: SparkSession, data_dir: str, min_share: float = 1.0) -> DataFrame:
    per = chemistry.expand_symmetry(chemistry.expand(_structures(spark, data_dir)))
    counts = per.groupBy(before_first(F.col("path")).alias("source"), "element").agg(F.sum("atoms").alias("n"))
    from pyspark.sql import Window
    total = F.sum("n").over(Window.partitionBy("source"))
    shares = counts.select("source", "element", (F.lit(100.0) * F.col("n") / total).alias("share"))
    return shares.where(F.col("share") >= min_share)


def moment_label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.moment_label_consensus(read_table(spark, data_dir, "moment_labels"))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_coverage(_structures(spark, data_dir), read_table(spark, data_dir, "moment_labels"))


def composition_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = chemistry.composition(chemistry.expand(_structures(spark, data_dir)), _elements(spark, data_dir))
    return labels.composition_novelty(comp, read_table(spark, data_dir, "moment_labels"))


def evaluate_model_on_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans.training import labelled_features
    consensus = labels.moment_label_consensus(read_table(spark, data_dir, "moment_labels"))
    preds = _models(spark, data_dir).score(labelled_features(spark, data_dir, consensus))
    return labels.evaluate_models(preds, consensus)


def train_moment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans.training import train_job
    return train_job(spark, data_dir)


def moment_model_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans.training import cross_validate
    return cross_validate(spark, data_dir)


def prediction_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    consensus = labels.moment_label_consensus(read_table(spark, data_dir, "moment_labels"))
    return domain.nearest_labelled(_features(spark, data_dir), consensus)


# -- extended XYZ -----------------------------------------------------------------------------------

def parse_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return xyz.parse_frames(read_table(spark, data_dir, "xyz_files")).select(
        "path", "frame", "n_declared", "n_read", "lattice", "pbc", "ok")


def frames_to_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    structs = frames.frames_to_structures(xyz.parse_frames(read_table(spark, data_dir, "xyz_files")))
    return frames.frame_site_rows(structs)


def xyz_frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return xyz.xyz_frame_audit(xyz.parse_frames(read_table(spark, data_dir, "xyz_files")))


# -- end-to-end jobs --------------------------------------------------------------------------------

def predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans import jobs
    return jobs.predict_job(spark, data_dir)


def diagnose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans import jobs
    return jobs.diagnose_job(spark, data_dir)


def error_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans import jobs
    return jobs.error_report_job(spark, data_dir)


def ingest_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans import jobs
    return jobs.ingest_structures(spark, data_dir)


def xyz_to_cif_export(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans import jobs
    return jobs.xyz_to_cif_export(spark, data_dir)


def export_cif(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans import jobs
    return jobs.export_cif(_structures(spark, data_dir))


def clean_structures_export(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans import jobs
    return jobs.clean_structures_export(spark, data_dir)


def reprocess_postprocess_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    from crystalsieve.plans import jobs
    return jobs.reprocess_postprocess_failures(spark, data_dir)


def upsert_relisted_files(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the listing in ``batches`` hash-split batches, out of order and one batch twice."""
    from crystalsieve.plans import incremental
    from crystalsieve.session import job_dir
    state = job_dir(spark, "upsert")
    files = _files(spark, data_dir)
    part = F.pmod(F.xxhash64("path", "modified"), F.lit(batches))
    order = list(range(batches - 1, -1, -1)) + [batches - 1]
    result = None
    for b in order:
        result = incremental.upsert_batch(spark, files.where(part == b), state)
    return result


def incremental_predict(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Score the listing arriving in ``batches`` hash-split batches; only new versions are scored."""
    from crystalsieve.plans import incremental
    from crystalsieve.session import job_dir
    state = job_dir(spark, "incremental_predict")
    files = _files(spark, data_dir)
    part = F.pmod(F.xxhash64("path", "modified"), F.lit(batches))
    elements, models = _elements(spark, data_dir), _models(spark, data_dir, [1])
    result = None
    for b in list(range(batches)) + [0]:
        result = incremental.predict_batch(spark, files.where(part == b), state, elements, models)
    return result
