"""End-to-end batch jobs: predict, diagnose, report, ingest, export and repair.

Every job writes its outputs under an output folder (by default a fresh
folder under the session's checkpoint root) and returns its main table read
back from what it wrote, so the returned rows are exactly the persisted ones.
Each file is parsed once per job: the parsed table is written first and every
output is derived from that written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crystalsieve.functions.text import after_last, before_first, before_last
from crystalsieve.operators import chemistry, corpus, diagnose, frames
from crystalsieve.operators.elements import ElementTable
from crystalsieve.operators.scoring import score_structures
from crystalsieve.operators.structures import parse_structures
from crystalsieve.plans.repair import repair
from crystalsieve.session import job_dir
from crystalsieve.sources import sinks, xyz
from crystalsieve.sources.cif_writer import render_cif
from crystalsieve.sources.files import scan_files, write_files
from crystalsieve.functions.cif import CELL_TAGS
from crystalsieve.sources.tables import read_table

INGEST_BUCKETS = 4


def _out(spark, out_dir, name):
    return out_dir or job_dir(spark, name)


# -- predict ------------------------------------------------------------------------------------

def predict_files(spark: SparkSession, current: DataFrame, elements: DataFrame, model_terms: DataFrame, out: str,
                  model_id: int = 1) -> DataFrame:
    """Parse and score each of ``current`` (path, size_bytes, content) once; write predictions and failures under ``out``."""
    models = chemistry.LinearModels(model_terms, [model_id])
    score_structures(parse_structures(current), ElementTable(elements), models, model_id).write.mode("overwrite").parquet(f"{out}/scored")
    table = spark.read.parquet(f"{out}/scored")
    sinks.write_predictions(table.where(F.col("outcome") == "predicted"), f"{out}/predictions")
    sinks.write_errors(table.where(F.col("outcome") == "failed"), f"{out}/errors", f"{out}/errors_debug")
    return table.select("path", "source", "outcome", "formula", "n_atoms", "prediction", "stage", "message")


def predict_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_id: int = 1) -> DataFrame:
    """Read the corpus (0-byte files included), parse once, score, write predictions and failures."""
    current = corpus.current_versions(read_table(spark, data_dir, "cif_files"))
    return predict_files(spark, current, read_table(spark, data_dir, "elements"), read_table(spark, data_dir, "model_terms"),
                         _out(spark, out_dir, "predict"), model_id)


def predict_folder(spark: SparkSession, root: str, elements: DataFrame, model_terms: DataFrame, out_dir: str | None = None,
                   model_id: int = 1) -> DataFrame:
    """Predict for every ``*.cif`` file at any depth below the folder ``root``, as ``predict_job`` does for a listing."""
    files = scan_files(spark, root).withColumnRenamed("length", "size_bytes")
    return predict_files(spark, files, elements, model_terms, _out(spark, out_dir, "predict_folder"), model_id)


# -- diagnose -----------------------------------------------------------------------------------

def diagnose_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 failures_csv: str | None = None) -> DataFrame:
    """Read a saved failure table, inspect the files, classify, write detailed and compact reports.

    ``failures_csv`` is a failure table written by ``sinks.write_failure_log``;
    by default the corpus' error log is saved that way first, so the job reads
    exactly what a scoring run leaves behind.
    """
    out = _out(spark, out_dir, "diagnose")
    if failures_csv is None:
        failures_csv = f"{out}/failure_log"
        sinks.write_failure_log(read_table(spark, data_dir, "error_log"), failures_csv)
    errors = sinks.read_failure_log(spark, failures_csv)
    current = diagnose.read_error_log(errors)
    diagnosed = diagnose.with_hints(diagnose.diagnose_errors(current, read_table(spark, data_dir, "cif_files")))
    columns = ["norm_path", "source", "stage", "message", "size_bytes", "flagged", "missing_tags", "category",
               "hint"]
    diagnosed.select(*columns).write.mode("overwrite").parquet(f"{out}/diagnosis")
    table = spark.read.parquet(f"{out}/diagnosis")
    sinks.write_csv(table.withColumn("missing_tags", F.array_join("missing_tags", ";")), f"{out}/diagnosis_csv")
    compact = table.groupBy("source", "category").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    sinks.write_csv(compact, f"{out}/diagnosis_compact")
    return table


# -- report -------------------------------------------------------------------------------------

# What to do about each category; a report gives the advice for those that occur in it.
ADVICE = {
    "missing_file": "look for the files in storage, then list the corpus again",
    "empty_file": "find out why the generator stopped before writing, and generate these again",
    "crystallm_postprocess_failed": "run the reprocess job, which fills in the operations of known space groups",
    "no_structures_parsed": "read the parser's detail for a few examples; the cell or the sites are incomplete",
    "other": "read the logged detail; the structure itself was parsed",
}


def error_report(diagnosed: DataFrame, k: int = 5) -> DataFrame:
    """The Markdown failure report as ordered lines: DataFrame[line_no, line].

    Totals and tables are computed by aggregation; only the bounded report
    lines are ordered together at the end.
    """
    spark = diagnosed.sparkSession
    total = diagnosed.agg(F.count(F.lit(1)).alias("total"))
    by_cat = diagnose.errors_by_category(diagnosed)
    by_src = diagnose.errors_by_source(diagnosed)
    msgs = diagnose.top_messages(diagnosed, 3)
    examples = diagnose.example_files(diagnosed, 3)

    def lines(df, section, order, text):
        return df.select(F.lit(section).alias("s"), order.alias("o"), text.alias("line"))

    head = lines(total, 0, F.lit(0), F.format_string("# Prediction errors report\n\nTotal error rows: %d", "total"))
    cat_head = spark.createDataFrame([(1, 0, "\n## Errors by category\n\n| Category | Count | Share | Hint |\n"
                                             "|---|---:|---:|---|")], "s int, o int, line string")
    cat_rows = lines(by_cat, 1, F.col("rank"), F.format_string("| %s | %d | %.2f%% | %s |", "category", "count",
                                                                "share", "hint"))
    src_head = spark.createDataFrame([(2, 0, "\n## Errors by source\n\n| Source | Count | Share |\n|---|---:|---:|")],
                                     "s int, o int, line string")
    src_rows = lines(by_src, 2, F.col("rank"), F.format_string("| %s | %d | %.2f%% |", "source", "count", "share"))
    top = diagnose.top_categories(by_cat, k).select("category", F.col("rank").alias("crank"), "count", "share")
    detail_head = lines(top, 3, F.col("crank") * 1000, F.format_string(
        "\n## %d. %s (%d rows, %.2f%%)\n\nMost frequent messages:", "crank", "category", "count", "share"))
    msg_rows = lines(msgs.join(top, "category"), 3, F.col("crank") * 1000 + F.col("rank"),
                     F.format_string("- %s (%d)", "message", "n"))
    ex_head = lines(top, 3, F.col("crank") * 1000 + 100, F.lit("\nExample files:"))
    ex_rows = lines(examples.join(top, "category"), 3, F.col("crank") * 1000 + 100 + F.col("rank"),
                    F.format_string("- %s", "norm_path"))
    advice_head = spark.createDataFrame([(4, 0, "\n## Recommendations\n")], "s int, o int, line string")
    advice = F.create_map(*[F.lit(x) for pair in ADVICE.items() for x in pair])
    advice_rows = lines(by_cat, 4, F.col("rank"), F.format_string(
        "- %s (%d): %s.", F.col("category"), F.col("count"), F.try_element_at(advice, F.col("category"))))
    parts = [head, cat_head, cat_rows, src_head, src_rows, detail_head, msg_rows, ex_head, ex_rows,
             advice_head, advice_rows]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p.select(F.col("s").cast("int"), F.col("o").cast("int"), "line"))
    w = Window.orderBy("s", "o")
    return allp.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def error_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "report")
    current = diagnose.read_error_log(read_table(spark, data_dir, "error_log"))
    diagnose.diagnose_errors(current, read_table(spark, data_dir, "cif_files")).write.mode("overwrite") \
        .parquet(f"{out}/diagnosis")
    report = error_report(spark.read.parquet(f"{out}/diagnosis"))
    report.write.mode("overwrite").parquet(f"{out}/report_lines")
    table = spark.read.parquet(f"{out}/report_lines")
    table.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(f"{out}/report_md")
    return table


# -- ingest -------------------------------------------------------------------------------------

INGEST_COLUMNS = ("path", "source", "modified", "flagged", "ok", "a", "b", "c", "alpha", "beta", "gamma",
                  "space_group", "n_sites", "error_detail")


def ingest_structures(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      buckets: int = INGEST_BUCKETS, stop_after: int | None = None) -> DataFrame:
    """Parse the corpus into a structures table partitioned by source, one path bucket at a time.

    Paths are split into ``buckets`` by a stable hash; all versions of a path
    fall in one bucket.  Each bucket is written to its own folder in overwrite
    mode and is finished once Spark's ``_SUCCESS`` marker exists, so a restart
    skips finished buckets and rewrites an interrupted one whole: no path is
    lost or repeated.  ``stop_after`` stops after that many buckets (to
    exercise restarts).
    """
    out = _out(spark, out_dir, "ingest")
    table = f"{out}/structures"
    files = read_table(spark, data_dir, "cif_files")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    done = 0
    for b in range(buckets):
        target = f"{table}/bucket={b}"
        marker = hadoop(f"{target}/_SUCCESS")
        if marker.getFileSystem(conf).exists(marker):
            continue
        if stop_after is not None and done >= stop_after:
            break
        part = files.where(F.pmod(F.xxhash64("path"), F.lit(buckets)) == b)
        parsed = parse_structures(corpus.current_versions(part)).withColumn("source", before_first(F.col("path")))
        (parsed.select(*INGEST_COLUMNS).write.mode("overwrite").partitionBy("source").parquet(target))
        done += 1
    return spark.read.option("basePath", table).parquet(table).select(*INGEST_COLUMNS[:-1])


# -- extended XYZ export ------------------------------------------------------------------------

def xyz_to_cif_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One CIF file per complete frame at '<xyz path without .extxyz>_cif/gen_<frame>.cif'."""
    out = _out(spark, out_dir, "xyz_export")
    frame_rows = xyz.parse_frames(read_table(spark, data_dir, "xyz_files"))
    frame_rows.write.mode("overwrite").parquet(f"{out}/frames")
    frame_rows = spark.read.parquet(f"{out}/frames")
    structs = frames.frames_to_structures(frame_rows)
    cif_path = F.concat(F.regexp_replace("path", r"\.extxyz$", ""), F.lit("_cif/gen_"),
                        F.col("frame").cast("string"), F.lit(".cif"))
    sites = F.transform("sites", lambda s: F.struct(
        s["element"].alias("element"), s["label"].alias("label"), F.lit(1).alias("multiplicity"),
        s["x"].alias("x"), s["y"].alias("y"), s["z"].alias("z"), F.lit(1.0).alias("occupancy")))
    cell = [(F.col(k), v) for k, v in CELL_TAGS.items()]
    text = render_cif(F.lit("image0"), cell, F.lit("P 1"), F.array(F.lit("x, y, z")), sites)
    rendered = structs.select("path", "frame", cif_path.alias("out_path"), text.alias("text"))
    write_files(rendered, f"{out}/files")
    result = frame_rows.join(structs.select("path", "frame", "a", "b", "c", "alpha", "beta", "gamma",
                                            F.size("sites").alias("n_atoms")), ["path", "frame"], "left")
    result = result.select("path", "frame", cif_path.alias("cif_path"), "ok", "a", "b", "c", "alpha", "beta",
                           "gamma", F.col("n_atoms").cast("int"))
    result.where(~F.col("ok")).write.mode("overwrite").parquet(f"{out}/failed_frames")
    return result


# -- CIF export and cleaning --------------------------------------------------------------------

def _site_structs(sites):
    return F.transform(sites, lambda s: F.struct(
        s["element"].alias("element"), s["label"].alias("label"), s["multiplicity"].alias("multiplicity"),
        s["x"].alias("x"), s["y"].alias("y"), s["z"].alias("z"), s["occupancy"].alias("occupancy")))


def export_cif(structures: DataFrame) -> DataFrame:
    """CIF text for every parsed structure; parsing it back gives the same structure."""
    cell = [(F.col(k), v) for k, v in CELL_TAGS.items()]
    return structures.where("ok").select(
        "path", render_cif(F.col("block"), cell, F.col("space_group"), F.col("symops"),
                           _site_structs(F.col("sites"))).alias("cif_text"))


def clean_structures_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned copies (sites in canonical order, labels kept) at run/cif_clean/name."""
    out = _out(spark, out_dir, "clean_export")
    structures = parse_structures(corpus.current_versions(read_table(spark, data_dir, "cif_files")))
    ordered = chemistry.canonical_site_order(structures, ElementTable(read_table(spark, data_dir, "elements")))
    clean_path = F.concat(before_last(F.col("path")), F.lit("/cif_clean/"), after_last(F.col("path")))
    cell = [(F.col(k), v) for k, v in CELL_TAGS.items()]
    rendered = ordered.select(
        "path", clean_path.alias("clean_path"),
        F.transform("canonical", lambda s: s["element"]).alias("elements_in_order"), "n_sites",
        render_cif(F.col("block"), cell, F.col("space_group"), F.col("symops"),
                   _site_structs(F.col("canonical"))).alias("text"))
    rendered.write.mode("overwrite").parquet(f"{out}/cleaned")
    table = spark.read.parquet(f"{out}/cleaned")
    write_files(table.withColumnRenamed("clean_path", "out_path"), f"{out}/files")
    return table.select("path", "clean_path", "elements_in_order", "n_sites")


# -- repair -------------------------------------------------------------------------------------

def reprocess_postprocess_failures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill in operations for queued post-processing failures and merge them into the structures table.

    Writes ``structures`` (every path that parses, repaired ones replaced) and ``still_failed``.
    """
    out = _out(spark, out_dir, "reprocess")
    files = read_table(spark, data_dir, "cif_files")
    parse_structures(corpus.current_versions(files)).write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    diagnosed = diagnose.diagnose_errors(diagnose.read_error_log(read_table(spark, data_dir, "error_log")), files)
    queue = diagnose.reprocess_queue(diagnosed, parsed).select("path")
    result = repair(parsed.join(queue, "path", "left_semi"), read_table(spark, data_dir, "space_groups"))
    result.write.mode("overwrite").parquet(f"{out}/results")
    table = spark.read.parquet(f"{out}/results")
    keep = ["path", "block", "flagged", "a", "b", "c", "alpha", "beta", "gamma", "space_group", "symops", "sites"]
    repaired = table.where(F.col("status") == "repaired").select(*keep)
    others = parsed.where("ok").select(*keep).join(repaired.select("path"), "path", "left_anti")
    others.unionByName(repaired).write.mode("overwrite").parquet(f"{out}/structures")
    table.where(F.col("status") != "repaired").select(
        "path", F.lit("postprocess").alias("stage"), F.col("status").alias("message")).write.mode(
        "overwrite").parquet(f"{out}/still_failed")
    return table.select("path", F.col("space_group").alias("symbol"), "status", "n_operations")
