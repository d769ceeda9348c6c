"""Dataset audit: inventory, content digests, exact copies, split leakage and corrupt files.

The plan shape is the same for every function here: the scan labels each file from its path
and hashes its bytes in one stage, the bytes are dropped right after (they never cross a
shuffle), and all grouping is by digest with partial aggregation, so one very common image
(a blank placeholder repeated across folders) is pre-aggregated on the map side instead of
landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelforge.functions import paths
from labelforge.functions.udfs import image_error
from labelforge.operators.ordinal import row_number
from labelforge.operators.skew import salted_join

DEFAULT_AUDIT_ROOT = "file:/data/cxr/splits/"
#: Formats that Spark's image source decodes and this library's own reader does not.
SOURCE_FORMATS = ("jpeg", "bmp", "tiff")


def audited_files(
    files: DataFrame, root: str, extensions: Iterable[str] | None = None, *, any_extension: bool = False
) -> DataFrame:
    """Files under ``root`` with a listed extension, labelled by the audit path rule.

    Columns: path, relative_path, file_name, extension, file_size_bytes, split, class_name,
    content, modification_time.  ``content`` is only read when a later step uses it.
    """
    selected = files.filter(paths.under_root(F.col("path"), root))
    rel = paths.relative_to(F.col("path"), root)
    out = selected.select(
        "path",
        rel.alias("relative_path"),
        paths.file_name(rel).alias("file_name"),
        F.col("length").alias("file_size_bytes"),
        "content",
        "modification_time",
    ).withColumn("extension", paths.extension(F.col("file_name")))
    if not any_extension:
        out = out.filter(F.col("extension").isin(paths.normalize_extensions(extensions)))
    labels = paths.split_and_class(F.col("relative_path"))
    return out.withColumn("split", labels["split"]).withColumn("class_name", labels["class_name"])


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise ``ValueError`` when ``df`` is empty (one cheap probe, not a full count)."""
    if df.select(F.lit(1)).isEmpty():
        raise ValueError(f"no {what}")
    return df


def with_digest(df: DataFrame) -> DataFrame:
    """Add ``sha256``, the lower-case hex SHA-256 of the raw bytes (empty files included)."""
    return df.withColumn("sha256", F.sha2(F.col("content"), 256))


def is_corrupt(error: Column) -> Column:
    """Whether an image error means damage, not just a format that this library does not read."""
    return F.coalesce(~error.startswith("unsupported"), F.lit(False))


def labelled_files(
    files: DataFrame,
    root: str = DEFAULT_AUDIT_ROOT,
    extensions: Iterable[str] | None = None,
    check_images: bool = False,
) -> DataFrame:
    """Audited files with ``sha256`` (and ``image_error`` when checked), bytes dropped.

    This is the one stage that reads file bytes; every report below can start from it, or
    from a stored inventory with the same columns.
    """
    audited = audited_files(files, root, extensions)
    err = image_error(F.col("content")) if check_images else F.lit(None).cast("string")
    return with_digest(audited).select(
        "path",
        "relative_path",
        "file_name",
        "extension",
        "file_size_bytes",
        "split",
        "class_name",
        "sha256",
        err.alias("image_error"),
    )


def file_inventory(labelled: DataFrame) -> DataFrame:
    """One row per labelled file with names, size, path labels, digest and decodability.

    ``labelled`` is :func:`labelled_files` output.  ``index`` numbers files from 1 in part-by-part
    order of their relative path.  Numbering passes over its input twice, so a stored table saves
    reading all bytes again.  Without checked images every file counts as valid, and so do files
    of formats that are not read, which ``image_error`` names.
    """
    rows = labelled.withColumn("is_valid_image", ~is_corrupt(F.col("image_error")))
    ranked = row_number(rows, [paths.part_order_key(F.col("relative_path")), F.col("path")], name="index")
    return ranked.select(
        "index",
        "path",
        "relative_path",
        "file_name",
        "extension",
        "file_size_bytes",
        "split",
        "class_name",
        "sha256",
        "is_valid_image",
        "image_error",
    )


def corrupt_images(
    files: DataFrame, root: str = "file:/data/cxr/", extensions: Iterable[str] | None = None, decoded: DataFrame | None = None
) -> DataFrame:
    """Selected files whose content does not decode completely, with the reason.

    Formats that this library does not read are not counted as corrupt, unless ``decoded`` says
    so: ``path, valid`` of the same files by Spark's image source, which reads most of them.
    """
    audited = audited_files(files, root, extensions)
    rows = audited.select("path", "relative_path", "split", "class_name", image_error(F.col("content")).alias("error"))
    if decoded is not None:
        kind = F.regexp_extract("error", "^unsupported image format: (.*)$", 1)
        damaged = kind.isin(*SOURCE_FORMATS) & ~F.col("valid")
        rows = rows.join(decoded.select("path", "valid"), "path", "left")
        rows = rows.withColumn("error", F.when(damaged, F.concat(F.lit("does not decode as "), kind)).otherwise(F.col("error"))).drop("valid")
    return rows.filter(is_corrupt(F.col("error")))


def digest_groups(labelled: DataFrame) -> DataFrame:
    """Per digest: file count, reference (smallest relative path) and sorted involved splits."""
    return labelled.groupBy("sha256").agg(
        F.count(F.lit(1)).alias("num_files_in_group"),
        F.min("relative_path").alias("reference_relative_path"),
        F.array_sort(F.collect_set("split")).alias("splits"),
    )


def duplicate_groups(labelled: DataFrame) -> DataFrame:
    """One row per file whose digest occurs at least twice: the duplicates report.

    ``labelled`` is :func:`labelled_files` output or a stored inventory.  Group ids number
    digests from 1 in digest order; members are numbered from 1 by relative path in binary
    order, and member 1 is the reference.
    """
    labelled = labelled.select("sha256", "relative_path", "path", "file_name", "file_size_bytes", "split", "class_name")
    groups = digest_groups(labelled).filter(F.col("num_files_in_group") >= 2)
    groups = row_number(groups, ["sha256"], name="duplicate_group_id")
    # One digest can hold a large share of all files (a placeholder image): salt the join.
    members = salted_join(labelled, groups, ["sha256"])
    members = row_number(
        members, ["relative_path", "path"], group=["sha256"], name="duplicate_index"
    )
    return members.select(
        "duplicate_group_id",
        "duplicate_index",
        "sha256",
        "relative_path",
        "path",
        "file_name",
        "file_size_bytes",
        "split",
        "class_name",
        "reference_relative_path",
        (F.col("duplicate_index") == 1).alias("is_reference"),
        "num_files_in_group",
        F.array_join("splits", ",").alias("involved_splits"),
        (F.size("splits") > 1).alias("possible_split_leakage"),
    )


def audit_distributions(labelled: DataFrame) -> DataFrame:
    """File counts by class and by split (duplicates included, nulls left out), in one pass."""
    pairs = labelled.select(
        F.explode(
            F.array(
                F.struct(F.lit("class").alias("dimension"), F.col("class_name").alias("value")),
                F.struct(F.lit("split").alias("dimension"), F.col("split").alias("value")),
            )
        ).alias("d")
    ).select("d.dimension", "d.value")
    return pairs.filter(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("num_files")
    )


def audit_summary(labelled: DataFrame, data_dir: str | None = None) -> DataFrame:
    """One-row totals of the audit, from :func:`labelled_files` with images checked.

    With ``data_dir`` the row also carries ``data_dir``, ``extensions_used`` and the class and
    split distributions as maps, as the written summary report does.
    """
    with_distributions = data_dir is not None
    per_digest = labelled.groupBy("sha256").agg(
        F.count(F.lit(1)).alias("n"),
        F.size(F.collect_set("split")).alias("n_splits"),
        F.count_if(is_corrupt(F.col("image_error"))).alias("n_corrupt"),
    )
    cols = [
        "total_image_files",
        "unique_hashes",
        "duplicate_groups",
        "duplicate_files_including_references",
        "duplicated_files_beyond_reference",
        "possible_split_leakage_groups",
        "corrupted_or_unreadable_images",
    ]
    # One long table (digest rows, distribution rows, extension rows) and one aggregate over
    # it: every output value comes from the same pass, with no join of one-row tables.
    rows = per_digest.select(
        F.lit("digest").alias("kind"), "n", "n_splits", "n_corrupt", F.lit(None).cast("string").alias("value")
    )
    if with_distributions:
        dist = audit_distributions(labelled).select(
            F.col("dimension").alias("kind"),
            F.col("num_files").alias("n"),
            F.lit(None).cast("int").alias("n_splits"),
            F.lit(None).cast("long").alias("n_corrupt"),
            "value",
        )
        exts = labelled.select("extension").distinct().select(
            F.lit("extension").alias("kind"),
            F.lit(None).cast("long").alias("n"),
            F.lit(None).cast("int").alias("n_splits"),
            F.lit(None).cast("long").alias("n_corrupt"),
            F.col("extension").alias("value"),
        )
        rows = rows.unionByName(dist).unionByName(exts)
    digest = F.col("kind") == "digest"
    dup = digest & (F.col("n") >= 2)
    aggs = [
        F.coalesce(F.sum(F.when(digest, F.col("n"))), F.lit(0)).cast("long").alias("total_image_files"),
        F.count_if(digest).cast("long").alias("unique_hashes"),
        F.count_if(dup).cast("long").alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("long").alias(
            "duplicate_files_including_references"
        ),
        F.count_if(dup & (F.col("n_splits") > 1)).cast("long").alias("possible_split_leakage_groups"),
        F.coalesce(F.sum(F.when(digest, F.col("n_corrupt"))), F.lit(0)).cast("long").alias(
            "corrupted_or_unreadable_images"
        ),
    ]
    if with_distributions:

        def as_map(kind: str) -> Column:
            entries = F.collect_list(F.when(F.col("kind") == kind, F.struct("value", F.col("n").cast("long"))))
            return F.map_from_entries(F.array_sort(entries)).alias(f"{kind}_distribution")

        aggs += [
            F.array_sort(F.collect_list(F.when(F.col("kind") == "extension", F.col("value")))).alias(
                "extensions_used"
            ),
            as_map("class"),
            as_map("split"),
        ]
    out = rows.agg(*aggs).withColumn(
        "duplicated_files_beyond_reference",
        F.col("duplicate_files_including_references") - F.col("duplicate_groups"),
    )
    if not with_distributions:
        return out.select(*cols)
    return out.select(
        F.lit(data_dir).alias("data_dir"), *cols, "extensions_used", "class_distribution", "split_distribution"
    )


def deduplicate(labelled: DataFrame) -> DataFrame:
    """One row per distinct content: its reference copy (smallest relative path) and copy count.

    ``min_by`` is a partial aggregate, so a digest shared by millions of files costs one
    row per map task in the shuffle.
    """
    return labelled.groupBy("sha256").agg(
        F.min_by(F.struct("path", "relative_path", "split", "class_name"), F.col("relative_path")).alias("ref"),
        F.count(F.lit(1)).alias("num_copies"),
    ).select("sha256", "ref.path", "ref.relative_path", "ref.split", "ref.class_name", "num_copies")


def dedup_summary(labelled: DataFrame) -> DataFrame:
    """Per class: files before and after deduplication and the number removed, plus ``Total``.

    A removed file is charged to its own class.  Per class, removed = files − references of
    that class, so only per-(digest, class) counts and each digest's reference class are
    needed: both are small aggregates, never a join of file rows on a hot digest.
    """
    labelled = labelled.select("sha256", "class_name", "relative_path")
    per_class = labelled.groupBy("sha256", "class_name").agg(F.count(F.lit(1)).alias("n"))
    refs = labelled.groupBy("sha256").agg(F.min_by("class_name", F.col("relative_path")).alias("ref_class"))
    joined = per_class.join(refs, "sha256").withColumn(
        "kept", F.when(F.col("class_name").eqNullSafe(F.col("ref_class")), 1).otherwise(0)
    )
    by_class = joined.filter(F.col("class_name").isNotNull()).groupBy(F.col("class_name").alias("class")).agg(
        F.sum("n").cast("long").alias("original"), F.sum("kept").cast("long").alias("unique")
    )
    total = joined.agg(
        F.lit("Total").alias("class"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("original"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("long").alias("unique"),
    )
    return by_class.unionByName(total).withColumn(
        "duplicates_removed", F.col("original") - F.col("unique")
    )


def label_conflicts(labelled: DataFrame) -> DataFrame:
    """Digests whose files carry two or more distinct class names (exact comparison)."""
    return (
        labelled.groupBy("sha256")
        .agg(
            F.count(F.lit(1)).alias("num_files"),
            F.array_sort(F.collect_set("class_name")).alias("class_names"),
            F.array_sort(F.collect_set("split")).alias("splits"),
        )
        .filter(F.size("class_names") >= 2)
    )


def leakage_by_split_pair(labelled: DataFrame) -> DataFrame:
    """Shared digests and involved files for each unordered pair of splits.

    Each digest holds at most a handful of splits, so its pairs come from array functions
    on one aggregated row, not from a self-join of file rows.
    """
    per_split = labelled.select("sha256", "split").filter(F.col("split").isNotNull()).groupBy("sha256", "split").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_digest = per_split.groupBy("sha256").agg(F.array_sort(F.collect_list(F.struct("split", "n"))).alias("s"))
    pairs = per_digest.select(
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda a, i: F.transform(
                        F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
                        lambda b: F.struct(
                            a["split"].alias("split_a"), b["split"].alias("split_b"), (a["n"] + b["n"]).alias("files")
                        ),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy("p.split_a", "p.split_b").agg(
        F.count(F.lit(1)).alias("shared_digests"), F.sum("p.files").cast("long").alias("files_involved")
    )


def approx_distinct_images(
    files: DataFrame, base: str = "file:/data/cxr/", extensions: Iterable[str] | None = None, rsd: float = 0.01
) -> DataFrame:
    """Per top folder below ``base``: exact file count and a HyperLogLog++ count of distinct contents."""
    rel = paths.relative_to(F.col("path"), base)
    scoped = files.filter(paths.under_root(F.col("path"), base)).select(
        F.substring_index(rel, "/", 1).alias("folder"),
        paths.extension(paths.file_name(F.col("path"))).alias("extension"),
        F.xxhash64("content").alias("h"),
    )
    scoped = scoped.filter(F.col("extension").isin(paths.normalize_extensions(extensions)))
    return scoped.groupBy("folder").agg(
        F.count(F.lit(1)).alias("num_files"),
        F.approx_count_distinct("h", rsd=rsd).alias("approx_distinct"),
    )
