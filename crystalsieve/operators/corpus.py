"""The file listing: current versions, provenance fields and empty files.

A listing may name one path several times: verbatim repeats, and newer
versions written later.  The current version of a path is the row with the
greatest ``modified``; among rows tied on it, the one whose content is greatest
in byte order.

Most paths are listed once.  For the others, small facts about each row tell which
one is current, and the row's place in storage (its file and its number there) is kept.
The scan then skips the outdated rows, so the files' bytes stay where they are read and
whatever is derived from them is derived once for each path.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.functions.text import after_last, before_first, before_last
from crystalsieve.session import checkpoint_root

# (path, modified) pairs up to this number are broadcast: some 30 MB at 150 bytes a pair.
BROADCAST_KEYS = 200_000
# Bytes of files up to which a listing can lie in one or two row groups, each read by one task.
SMALL_LISTING = 256 << 20


def version_key(content) -> F.Column:
    """A compact fingerprint of one version's bytes, for counting distinct versions."""
    return F.struct(F.length(content).alias("n"), F.xxhash64(content).alias("h"),
                    F.crc32(content).alias("c"))


def rows_at(files: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``files`` that agree with a row of ``keys`` in all of its columns, nulls included.

    Where the keys are few, they go to the files, and no bytes are shuffled.
    """
    wanted = keys.select(*[F.col(c).alias(f"wanted_{c}") for c in keys.columns])
    if keys.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    return files.join(wanted, [F.col(c).eqNullSafe(F.col(f"wanted_{c}")) for c in keys.columns], "left_semi")


def with_places(files: DataFrame) -> DataFrame | None:
    """``files`` with the column place, the input file and row number of each row; None where rows have no such place."""
    try:
        return files.select("*", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"))
    except AnalysisException:
        return None


def repeated_paths(placed: DataFrame) -> DataFrame:
    """Rows (path, place, versions) for paths listed more than once: the place of the current row, and how many versions differ.

    Only fingerprints of the bytes are compared, but for different contents of one path and instant.
    """
    checkpoint_root(placed.sparkSession)
    facts = placed.select("path", "modified", "place", version_key(F.col("content")).alias("k"))
    by_time = facts.groupBy("path", "modified").agg(
        F.count(F.lit(1)).alias("n"), F.size(F.collect_set("k")).alias("contents"), F.min("place").alias("place"))
    repeated = by_time.groupBy("path").agg(
        F.sum("n").alias("n"), F.sum("contents").cast("int").alias("versions"),
        F.max(F.struct("modified", "contents", "place")).alias("latest")).where("n > 1").checkpoint()
    tied = repeated.where("latest.contents > 1").select("path", "latest.modified")
    if tied.isEmpty():
        return repeated.select("path", "latest.place", "versions")
    greatest = rows_at(placed, tied).groupBy(F.col("path").alias("tied_path")).agg(F.max_by("place", F.struct("content", "place")).alias("decided"))
    return repeated.join(greatest, F.col("path").eqNullSafe(F.col("tied_path")), "left").select(
        "path", F.coalesce("decided", "latest.place").alias("place"), "versions")


def current_versions(files: DataFrame) -> DataFrame:
    """One row per path: its current version and the number of distinct versions.

    Input columns: path, modified, length, content.  Output: path, modified,
    size_bytes, content, versions.  Rows read from Parquet files stay where they are
    read, as long as the paths listed more than once are few enough to broadcast.  Only a
    listing of a few hundred megabytes is dealt out again, so that all tasks share its work.
    """
    placed = with_places(files)
    if placed is None:
        version = F.struct("modified", version_key(F.col("content")).alias("k"))
        return files.groupBy("path").agg(
            F.max(F.struct("modified", "content", "length")).alias("v"), F.size(F.collect_set(version)).alias("versions")
        ).select("path", "v.modified", F.col("v.length").alias("size_bytes"), "v.content", "versions")
    repeated = repeated_paths(placed).select(F.col("path").alias("repeated_path"), F.col("place").alias("current"), F.col("versions").alias("found"))
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    current = placed.join(repeated, F.col("path").eqNullSafe(F.col("repeated_path")), "left").where("current IS NULL OR place = current").select(
        "path", "modified", F.col("length").alias("size_bytes"), "content", F.coalesce("found", F.lit(1)).alias("versions"))
    small = (files.agg(F.sum("length")).first()[0] or 0) < SMALL_LISTING
    return current.repartition(files.sparkSession.sparkContext.defaultParallelism) if small else current


def _contents_at(places: DataFrame) -> DataFrame:
    """Rows (place, content) read again from the Parquet files that ``places`` name."""
    files = [unquote(r[0]) for r in places.select("place.file").distinct().collect()]
    return rows_at(with_places(places.sparkSession.read.parquet(*files)).select("place", "content"), places.select("place"))


def newest_versions(versions: DataFrame) -> DataFrame:
    """The current one of each path's ``versions``, rows of path, modified, k, place and other facts but not the bytes.

    Bytes are read again, from where the listing is stored, only for different contents of
    one path and instant.  Adds ``versions``, the number of distinct ones.
    """
    names = [c for c in versions.columns if c not in ("path", "modified")]
    by_time = versions.groupBy("path", "modified").agg(F.size(F.collect_set("k")).alias("contents"), F.min_by(F.struct(*names), "place").alias("facts"))
    checkpoint_root(versions.sparkSession)
    latest = by_time.groupBy("path").agg(
        F.sum("contents").cast("int").alias("versions"), F.max_by(F.struct("modified", "contents", "facts"), F.struct("modified")).alias("v")).checkpoint()
    tied = latest.where("v.contents > 1").select("path", "v.modified")
    settled = latest.select("path", "v.modified", "versions", "v.facts")
    if not tied.isEmpty():
        rivals = rows_at(versions, tied).checkpoint()
        greatest = rivals.join(_contents_at(rivals), "place").groupBy(F.col("path").alias("tied_path")).agg(
            F.max_by(F.struct(*names), F.struct("content", "place")).alias("greatest"))
        settled = settled.join(greatest, F.col("path").eqNullSafe(F.col("tied_path")), "left").select(
            "path", "modified", "versions", F.coalesce("greatest", "facts").alias("facts"))
    return settled.select("path", "modified", "versions", "facts.*")


def with_location(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add source (first path segment), run (parent folder) and name (file name)."""
    p = F.col(path_col)
    return df.withColumns({"source": before_first(p), "run": before_last(p), "name": after_last(p)})


def list_files(files: DataFrame) -> DataFrame:
    """The corpus listed once, current versions only, 0-byte files included."""
    cur = with_location(current_versions(files))
    return cur.select(
        "path", "source", "run", "name", "modified", "size_bytes",
        (F.col("size_bytes") == 0).alias("is_empty"), "versions",
    )


def empty_files(files: DataFrame) -> DataFrame:
    """Current paths whose current version has 0 bytes."""
    cur = with_location(current_versions(files))
    return cur.where(F.col("size_bytes") == 0).select("path", "source", "run", "modified")


def normalize_path(path: F.Column) -> F.Column:
    """Windows separators to '/', outer spaces removed."""
    return F.trim(F.translate(path, "\\", "/"))


def file_provenance(paths: DataFrame) -> DataFrame:
    """Source, run, run timestamp, generator group, checkpoint, index and family of each raw path.

    Input: a DataFrame with a ``path`` column of raw paths, either separator.
    """
    norm = F.translate(F.col("path"), "\\", "/")
    name = F.regexp_replace(after_last(norm), r"\.cif$", "")
    ts_text = F.regexp_extract(before_last(norm), r"([0-9]{8}_[0-9]{6})", 1)
    fm = F.regexp_extract(name, r"^eval_gen_(?:partial_)?FM([0-9]+)_", 1)
    ckpt = F.regexp_extract(name, r"^eval_gen_partial_FM[0-9]+_([0-9]+)_[0-9]+$", 1)
    index = F.regexp_extract(name, r"([0-9]+)(?!.*[0-9])", 1)
    source = before_first(norm)
    family = F.when(
        (source == "CrystalLLM") & (F.instr(name, "__") > 0)
        & (F.instr(name, "_") < F.instr(name, "__")),
        F.substring_index(name, "_", 1),
    )
    return paths.select("path").distinct().select(
        "path",
        norm.alias("norm_path"),
        source.alias("source"),
        before_last(norm).alias("run"),
        name.alias("name"),
        F.try_to_timestamp(F.when(ts_text != "", ts_text), F.lit("yyyyMMdd_HHmmss")).alias("run_ts"),
        F.when(fm != "", fm.try_cast("int")).alias("fm_group"),
        F.when(ckpt != "", ckpt.try_cast("int")).alias("checkpoint"),
        F.when(index != "", index.try_cast("bigint")).alias("index"),
        family.alias("family"),
    )
