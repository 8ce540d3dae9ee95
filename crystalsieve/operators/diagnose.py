"""Failure diagnosis: current errors, the file version each failure saw, categories and hints.

The failure table is a log: a file may fail in several scoring attempts and
its path may be spelled with ``\\`` or ``/``.  ``read_error_log`` keeps one
current row per normalised path.  ``diagnose_errors`` then looks up, for each
current error, the file version that was current when the failure was logged
(an as-of join on path), and assigns exactly one category by a fixed
precedence.  The parse message alone never decides the category when the file
itself shows the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crystalsieve.functions import cif
from crystalsieve.functions.stages import materialize
from crystalsieve.functions.text import before_first, before_last, decode_text, starts_with_marker
from crystalsieve.operators.corpus import normalize_path, rows_at
from crystalsieve.session import checkpoint_root

CATEGORIES = ("missing_file", "empty_file", "crystallm_postprocess_failed", "no_structures_parsed", "other")

# One explanatory hint per failure category, shown in reports.
CATEGORY_HINTS = {
    "empty_file": "Generated CIF is empty (0 bytes).",
    "no_structures_parsed": "Parser could not build any structure from CIF.",
    "crystallm_postprocess_failed": "CrystaLLM reported post-processing failure.",
    "missing_file": "Listed file is not in the corpus.",
    "other": "Failure after parsing; see detail.",
}

# The message the scorer writes for every parse failure, whatever its cause.
PARSE_FAILURE_MESSAGE = "Invalid CIF file with no structures!"


def hint_for(category: F.Column) -> F.Column:
    expr = F.lit(None).cast("string")
    for cat, hint in CATEGORY_HINTS.items():
        expr = F.when(category == cat, F.lit(hint)).otherwise(expr)
    return expr


def read_error_log(errors: DataFrame) -> DataFrame:
    """One current row per normalised path: the latest logged failure and the attempt count."""
    norm = errors.select(
        normalize_path(F.col("path")).alias("norm_path"), "stage",
        F.trim(F.col("message")).alias("message"), "detail", "logged_at",
    ).dropDuplicates()
    return (
        norm.groupBy("norm_path")
        .agg(F.max(F.struct("logged_at", "stage", "message", "detail")).alias("cur"),
             F.count_distinct("logged_at").cast("int").alias("attempts"))
        .select("norm_path", before_first(F.col("norm_path")).alias("source"),
                "cur.stage", "cur.message", "cur.detail", "cur.logged_at", "attempts")
    )


def file_facts(files: DataFrame, keep_content: bool = False) -> DataFrame:
    """What diagnosis needs from each listed version, computed where the file is read.

    Output: path, modified, length, flagged, missing_tags, k (a fingerprint of
    the bytes) and, with ``keep_content``, the content itself.
    """
    read = files.select("path", "modified", "length", "content", cif.cif_content(F.col("content")).alias("_read"))
    missing = cif.missing_cell_tags({name: F.col(f"_read.{name}") for name in cif.CELL_TAGS})
    return materialize(read.select(
        "path", "modified", "length", "_read.flagged",
        F.when(F.col("length") == 0, F.array().cast("array<string>")).otherwise(missing).alias("missing_tags"),
        F.xxhash64(F.col("content")).alias("k"),
        *(["content"] if keep_content else []),
    ))


def category_of(size_bytes: F.Column, flagged: F.Column, message: F.Column) -> F.Column:
    return (F.when(size_bytes.isNull(), "missing_file")
            .when(size_bytes == 0, "empty_file")
            .when(flagged, "crystallm_postprocess_failed")
            .when(F.lower(message).contains("no structures"), "no_structures_parsed")
            .otherwise("other"))


def seen_versions(current_errors: DataFrame, files: DataFrame) -> DataFrame:
    """For each current error, the facts of the listed version it saw (none for missing files).

    The version is the listing row of the same path whose ``modified`` is the
    latest not after ``logged_at``; versions tied on ``modified`` are decided
    by the greatest content in byte order.  Only small facts and a content
    fingerprint travel through the join; the bytes of tied versions, which
    are rare, are fetched afterwards for just those paths.
    """
    errors = current_errors.select("norm_path", "logged_at")
    files = rows_at(files, errors.select(F.col("norm_path").alias("path")))
    facts = file_facts(files)
    cand = errors.join(facts, (errors["norm_path"] == facts["path"]) & (facts["modified"] <= errors["logged_at"]))
    # The greatest and the smallest fingerprint among the latest versions: they
    # differ exactly when two different contents share the latest instant.
    negated = (-F.col("k").cast("decimal(20,0)")).alias("neg")
    per = cand.groupBy("norm_path").agg(
        F.max(F.struct("modified", "k", "length", "flagged", "missing_tags")).alias("hi"),
        F.max(F.struct(F.col("modified"), negated)).alias("lo"))
    per = per.select(
        "norm_path", F.col("hi.modified").alias("m"),
        (F.col("hi.k").cast("decimal(20,0)") != -F.col("lo.neg")).alias("tied"),
        F.struct("hi.length", "hi.flagged", "hi.missing_tags").alias("v"))
    checkpoint_root(per.sparkSession)
    per = per.checkpoint()  # one small row per failed file; both branches below read it
    tied = per.where("tied").select(F.col("norm_path").alias("path"), F.col("m").alias("modified"))
    tied_facts = file_facts(rows_at(files, tied), keep_content=True)
    resolved = tied_facts.groupBy(F.col("path").alias("norm_path")).agg(
        F.max(F.struct("content", "length", "flagged", "missing_tags")).alias("w")).select(
        "norm_path", F.struct("w.length", "w.flagged", "w.missing_tags").alias("v"))
    return per.where(~F.col("tied")).select("norm_path", "v").unionByName(resolved)


def diagnose_errors(current_errors: DataFrame, files: DataFrame) -> DataFrame:
    """Each current error with the state of the file version it saw, and its category."""
    seen = current_errors.join(seen_versions(current_errors, files), "norm_path", "left")
    size = F.col("v.length")
    flagged = F.coalesce(F.col("v.flagged"), F.lit(False))
    return seen.select(
        "norm_path", "source", "stage", "message", "detail", "logged_at", "attempts",
        size.alias("size_bytes"), flagged.alias("flagged"),
        F.coalesce(F.col("v.missing_tags"), F.array().cast("array<string>")).alias("missing_tags"),
        category_of(size, flagged, F.col("message")).alias("category"),
    )


def with_hints(diagnosed: DataFrame) -> DataFrame:
    return diagnosed.withColumn("hint", hint_for(F.col("category")))


def error_total(current_errors: DataFrame) -> DataFrame:
    return current_errors.agg(F.count(F.lit(1)).cast("bigint").alias("total_errors"))


def _with_share_and_rank(counts: DataFrame, key: str) -> DataFrame:
    """Share of the grand total and rank on an already aggregated, small table."""
    from crystalsieve.functions.text import share_percent
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.desc("count"), F.asc(key))
    return counts.select(
        "*", share_percent(F.col("count"), F.sum("count").over(everything)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"))


def errors_by_category(diagnosed: DataFrame) -> DataFrame:
    counts = diagnosed.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    out = _with_share_and_rank(counts, "category")
    return out.select("category", "count", "share", hint_for(F.col("category")).alias("hint"), "rank")


def errors_by_source(current_errors: DataFrame) -> DataFrame:
    counts = current_errors.groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return _with_share_and_rank(counts, "source").select("source", "count", "share", "rank")


def top_categories(by_category: DataFrame, k: int = 5) -> DataFrame:
    return by_category.where(F.col("rank") <= k).select("category", "count", "share", "rank")


def top_messages(diagnosed: DataFrame, k: int = 3) -> DataFrame:
    counts = diagnosed.groupBy("category", F.trim("message").alias("message")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))
    w = Window.partitionBy("category").orderBy(F.desc("n"), F.asc("message"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def example_files(diagnosed: DataFrame, k: int = 3) -> DataFrame:
    """The k smallest paths per category.  ``row_number() <= k`` lets Spark cut each
    partition to k rows per category before the shuffle, so a category holding most
    errors never gathers in one task."""
    w = Window.partitionBy("category").orderBy("norm_path")
    return (diagnosed.select("category", "norm_path")
            .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k))


def compact_report(diagnosed: DataFrame) -> DataFrame:
    """Counts by source and category, with share of all current errors."""
    from crystalsieve.functions.text import share_percent
    counts = diagnosed.groupBy("source", "category").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return counts.select("source", "category", "count",
                         share_percent(F.col("count"), F.sum("count").over(Window.partitionBy())).alias("share"))


def missing_files(current_errors: DataFrame, files: DataFrame) -> DataFrame:
    """Current errors whose path names no listed file in any version."""
    listed = files.select(F.col("path").alias("norm_path")).distinct()
    return current_errors.join(listed, "norm_path", "left_anti").select(
        "norm_path", "source", before_last(F.col("norm_path")).alias("run"), "stage", "logged_at")


def repeated_failures(errors: DataFrame, files: DataFrame) -> DataFrame:
    """Paths that failed in two or more distinct attempts, and whether they are still listed."""
    attempts = (errors.select(normalize_path(F.col("path")).alias("norm_path"), "logged_at")
                .groupBy("norm_path")
                .agg(F.count_distinct("logged_at").cast("int").alias("attempts"),
                     F.min("logged_at").alias("first_logged_at"), F.max("logged_at").alias("last_logged_at"))
                .where(F.col("attempts") >= 2))
    listed = files.select(F.col("path").alias("norm_path")).distinct().withColumn("still_listed", F.lit(True))
    return attempts.join(listed, "norm_path", "left").select(
        "norm_path", "attempts", "first_logged_at", "last_logged_at",
        F.coalesce(F.col("still_listed"), F.lit(False)).alias("still_listed"))


def error_trend_daily(errors: DataFrame) -> DataFrame:
    distinct_rows = errors.dropDuplicates()
    return distinct_rows.groupBy(F.to_date("logged_at").alias("day"), "stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(F.translate(F.col("path"), "\\", "/")).cast("bigint").alias("n_paths"))


def with_marker(files: DataFrame) -> DataFrame:
    """Add whether each file starts with the post-processing failure marker."""
    return files.withColumn("flagged", starts_with_marker(decode_text(F.col("content"))))


def reprocess_queue(diagnosed: DataFrame, current_files: DataFrame) -> DataFrame:
    """Post-processing failures whose current file version (path, modified, flagged) still carries the marker."""
    queued = diagnosed.where(F.col("category") == "crystallm_postprocess_failed").select(
        F.col("norm_path").alias("path"), "logged_at")
    marked = current_files.where("flagged").select("path", "modified")
    return queued.join(marked, "path").select("path", "modified", "logged_at")


def compare_runs(diagnosed: DataFrame, runs: DataFrame) -> DataFrame:
    """Category counts per registered run with the change from the previous run of its source."""
    registry = runs.groupBy("run_path").agg(F.min("started_at").alias("started_at"))
    counts = (diagnosed.select(before_last(F.col("norm_path")).alias("run_path"), "category")
              .groupBy("run_path", "category").agg(F.count(F.lit(1)).cast("bigint").alias("c")))
    grid = registry.select("*", F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"))
    full = grid.join(counts, ["run_path", "category"], "left").withColumn("n", F.coalesce("c", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("source", "category").orderBy("started_at", "run_path")
    return full.withColumn("source", before_first(F.col("run_path"))).select(
        "run_path", "source", "started_at", "category", "n",
        F.lag("n").over(w).alias("prev_n"),
    ).withColumn("change", F.col("n") - F.col("prev_n"))


def reconcile_errors(current: DataFrame, scored: DataFrame) -> DataFrame:
    """What became of each logged failure, and which failures were never logged.

    ``current`` is what ``read_error_log`` returns, ``scored`` has path, modified, outcome and
    stage of every current file.  Status is gone (no longer in the corpus), fixed (predicted
    now), failing or unlogged.  ``changed`` tells whether the file was written after the
    failure was logged.
    """
    logged = current.select(F.col("norm_path").alias("path"), F.col("stage").alias("logged_stage"), "logged_at")
    now = scored.select("path", "modified", "outcome", F.col("stage").alias("current_stage"))
    both = logged.join(now, "path", "full_outer").where("logged_at IS NOT NULL OR outcome = 'failed'")
    status = (F.when(F.col("logged_at").isNull(), "unlogged").when(F.col("outcome").isNull(), "gone")
              .when(F.col("outcome") == "failed", "failing").otherwise("fixed"))
    return both.select("path", status.alias("status"), "logged_stage", "current_stage", (F.col("modified") > F.col("logged_at")).alias("changed"))
