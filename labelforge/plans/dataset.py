"""Dataset jobs over a stored file listing: audit, folder views and splits.

Each job reads ``image_files`` (a recursive listing with bytes) from ``data_dir``.  Roots
are the dataset folders the listing records: ``<base>raw/`` is a class-per-folder tree,
``<base>splits/`` an already split tree and ``<base>inbox/`` unlabelled arrivals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge.operators import audit, images, splits
from labelforge.session import fresh_dir
from labelforge.sinks import reports
from labelforge.sources import files as views
from labelforge.sources import tables

BASE = "file:/data/cxr/"
RAW_ROOT = BASE + "raw/"
SPLITS_ROOT = BASE + "splits/"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.image_files(spark, data_dir)


def hashed_files(spark: SparkSession, data_dir: str, root: str = SPLITS_ROOT, extensions=None, check_images: bool = False) -> DataFrame:
    """Labels and digest of every image file below ``root``, stored, so that reports read no bytes."""
    labelled = audit.labelled_files(_files(spark, data_dir), root, extensions, check_images)
    return reports.stored(labelled, os.path.join(fresh_dir(spark, "digests"), "files"))


def file_inventory(spark: SparkSession, data_dir: str, root: str = SPLITS_ROOT, extensions=None) -> DataFrame:
    """Per-file inventory of the split tree: names, size, labels, digest and decodability."""
    labelled = hashed_files(spark, data_dir, root, extensions, check_images=True)
    return audit.file_inventory(audit.require_rows(labelled, f"image file under {root}"))


def corrupt_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files of the whole dataset that do not decode, with the reason."""
    return audit.corrupt_images(_files(spark, data_dir), BASE)


def corrupt_images_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Image files of a real folder that do not decode, with the reason; JPEG, BMP and others included."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return audit.corrupt_images(views.list_folder(spark, folder), f"{root}/", decoded=images.read_image_folder(spark, folder))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies in the split tree, grouped by digest, with split leakage flags."""
    return audit.duplicate_groups(hashed_files(spark, data_dir))


def audit_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited files of the split tree counted by class and by split."""
    return audit.audit_distributions(audit.labelled_files(_files(spark, data_dir), SPLITS_ROOT))


def audit_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-row audit totals of the split tree.

    The ``summary`` written below ``out_dir`` (JSON) also carries the extensions used and the
    number of files of each class and split.
    """
    summary = audit.audit_summary(hashed_files(spark, data_dir, check_images=True), data_dir=SPLITS_ROOT)
    out = out_dir or fresh_dir(spark, "audit-summary")
    stored = reports.stored(summary, os.path.join(out, "summary_table"))
    reports.write_json(stored, os.path.join(out, "summary"))
    return stored.drop("data_dir", "extensions_used", "class_distribution", "split_distribution")


def deduplicate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One reference file per distinct content of the split tree; written to ``out_dir`` as the list to keep."""
    kept = audit.deduplicate(audit.labelled_files(_files(spark, data_dir), SPLITS_ROOT))
    return reports.stored(kept, os.path.join(out_dir or fresh_dir(spark, "deduplicated"), "kept_files"))


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: files before and after deduplication, and the number removed."""
    return audit.dedup_summary(hashed_files(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical images filed under different classes anywhere in the dataset."""
    return audit.label_conflicts(audit.labelled_files(_files(spark, data_dir), BASE))


def leakage_by_split_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and files shared between each pair of splits."""
    return audit.leakage_by_split_pair(audit.labelled_files(_files(spark, data_dir), SPLITS_ROOT))


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct contents per dataset folder (raw, splits, inbox)."""
    return audit.approx_distinct_images(_files(spark, data_dir), BASE)


def scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files of the whole dataset with names and sizes."""
    return views.scan_files(_files(spark, data_dir), BASE)


def path_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and class of every listed file, from its folder path."""
    return views.path_labels(_files(spark, data_dir), BASE)


def class_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class vocabulary of the raw class-per-folder tree."""
    return views.class_catalog(_files(spark, data_dir), RAW_ROOT)


def split_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of the split tree with loader labels."""
    return views.split_catalog(_files(spark, data_dir), SPLITS_ROOT)


def extension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listed files counted by lower-cased extension."""
    return views.extension_counts(_files(spark, data_dir), BASE)


def layout_violations(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Whether the split tree has train, val and test folders with class folders.

    With ``strict`` any violation is an error that lists them; there are at most three.
    """
    found = views.layout_violations(_files(spark, data_dir), SPLITS_ROOT)
    if strict and (rows := found.collect()):
        raise ValueError("; ".join(", ".join(str(value) for value in row) for row in rows))
    return found


def class_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes missing from one or two of train, val and test."""
    return views.class_mismatches(_files(spark, data_dir), SPLITS_ROOT)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes across train, val and test of the split tree."""
    return views.dataset_overview(_files(spark, data_dir), SPLITS_ROOT)


def stratify_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the raw tree can be split with stratification."""
    return splits.stratify_check(_files(spark, data_dir), RAW_ROOT)


def split_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files per class and split that the stratified split of the raw tree assigns."""
    return splits.split_quotas(_files(spark, data_dir), RAW_ROOT)


def destination_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened class/file_name destinations of the raw tree, with clashes renamed."""
    catalog = views.class_folder_files(_files(spark, data_dir), RAW_ROOT)
    out = splits.destination_paths(catalog, "class_name")
    return out.select("path", "class_name", "file_name", "destination_relative_path")


def split_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split tree counts by split, class, both and in total, with shares.

    Writes ``summary`` and ``class_distribution`` (one row per class) as CSV below ``out_dir``.
    """
    out = out_dir or fresh_dir(spark, "split-summary")
    summary = reports.stored(splits.split_summary(audit.audited_files(_files(spark, data_dir), SPLITS_ROOT)), os.path.join(out, "summary_table"))
    reports.write_csv(summary, os.path.join(out, "summary"))
    cells = summary.where("split is not null and class_name is not null")
    by_class = cells.groupBy("class_name").pivot("split", ["train", "val", "test"]).agg(F.sum("num_files")).fillna(0)
    reports.write_csv(by_class, os.path.join(out, "class_distribution"))
    return summary


def assigned_split(spark: SparkSession, data_dir: str, ratios=splits.DEFAULT_RATIOS, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    """The raw tree's manifest: each file with its class, split and flattened destination."""
    catalog = splits.split_catalog_raw(_files(spark, data_dir), RAW_ROOT)
    return split_manifest(splits.plan_splits(catalog, ratios, seed).place(catalog))


def split_manifest(assigned: DataFrame) -> DataFrame:
    assigned = assigned.withColumn("_folder", F.concat_ws("/", "split", "class_name"))
    out = splits.destination_paths(assigned, "_folder")
    return out.select(
        F.col("path").alias("original_path"),
        "relative_path",
        "file_name",
        "class_name",
        "class_index",
        "extension",
        "file_size_bytes",
        "split",
        "destination_relative_path",
    )


def audit_dataset(
    spark: SparkSession,
    data_dir: str,
    root: str = SPLITS_ROOT,
    out_dir: str | None = None,
    extensions=None,
) -> DataFrame:
    """Audit one dataset folder and write its reports; returns the duplicates report.

    File bytes are read, hashed and decoded once, into a stored inventory table; every
    other report (corrupt files, summary, duplicates) is computed from that table.
    Written below ``out_dir`` (default: a fresh folder in the work folder): ``inventory``
    (Parquet), ``inventory_report``, ``corrupted_images`` and ``duplicates`` (CSV with header,
    also when empty), ``duplicates_table`` (Parquet) and ``summary`` (JSON).
    """
    out = out_dir or fresh_dir(spark, "audit")
    inventory = file_inventory(spark, data_dir, root, extensions)
    inv = spark.read.parquet(reports.write_parquet(inventory, os.path.join(out, "inventory")))
    reports.write_csv(inv, os.path.join(out, "inventory_report"))
    corrupt = inv.filter(~F.col("is_valid_image")).select(
        "path", "relative_path", "split", "class_name", F.col("image_error").alias("error")
    )
    reports.write_csv(corrupt, os.path.join(out, "corrupted_images"))
    reports.write_json(audit.audit_summary(inv, data_dir=root), os.path.join(out, "summary"))
    dup_path = reports.write_parquet(audit.duplicate_groups(inv), os.path.join(out, "duplicates_table"))
    duplicates = spark.read.parquet(dup_path)
    reports.write_csv(duplicates, os.path.join(out, "duplicates"))
    return duplicates


def split_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ratios=splits.DEFAULT_RATIOS,
    seed: int = splits.DEFAULT_SEED,
    overwrite: bool = False,
    renamed_limit: int = 500_000,
) -> DataFrame:
    """Split the raw class-per-folder tree into train, val and test and write it with a manifest.

    The bytes go from the scan to their partition without a shuffle: a file's path tells its split,
    and its destination unless another file of the folder has its name.  Those renamed are looked
    up, which needs a shuffle of bytes only if there are more than ``renamed_limit`` of them.

    Ratios are validated before anything is written.  Below ``out_dir``: ``files`` (the file
    bytes as Parquet partitioned by split and class), ``manifest`` (Parquet and CSV),
    ``summary`` and ``class_distribution`` (CSV).  An existing ``out_dir`` is an error unless
    ``overwrite``; overwriting never deletes: the new output is written as a new generation
    ``generation-<id>`` inside it.  Returns the manifest.
    """
    splits.validate_ratios(*ratios)
    out = out_dir or fresh_dir(spark, "split")
    if _exists(spark, out):
        if not overwrite:
            raise FileExistsError(f"output {out} exists; pass overwrite=True to write a new generation")
        out = os.path.join(out, f"generation-{os.urandom(6).hex()}")
    catalog = splits.split_catalog_raw(_files(spark, data_dir), RAW_ROOT)
    plan = splits.plan_splits(catalog, ratios, seed)
    stored = spark.read.parquet(reports.write_parquet(split_manifest(plan.place(catalog)), os.path.join(out, "manifest_table")))
    reports.write_csv(stored, os.path.join(out, "manifest"))
    reports.write_parquet(placed_bytes(_files(spark, data_dir), plan, stored, renamed_limit), os.path.join(out, "files"), partition_by=["split", "class_name"])
    reports.write_csv(splits.split_summary(stored), os.path.join(out, "summary"))
    dist = stored.groupBy("class_name").pivot("split", ["train", "val", "test"]).agg(F.count(F.lit(1))).fillna(0)
    reports.write_csv(dist, os.path.join(out, "class_distribution"))
    return stored


def placed_bytes(files: DataFrame, plan: splits.SplitPlan, manifest: DataFrame, renamed_limit: int) -> DataFrame:
    """``original_path, split, class_name, destination_relative_path, content`` of every file of the manifest."""
    placed = plan.place(views.class_folder_files(files, RAW_ROOT, keep=["content"]))
    usual = F.concat_ws("/", "split", "class_name", "file_name")
    renamed = manifest.where(F.col("destination_relative_path") != usual).select(F.col("original_path").alias("path"), F.col("destination_relative_path").alias("_renamed"))
    if renamed.limit(renamed_limit + 1).count() <= renamed_limit:
        renamed = F.broadcast(renamed)
    destination = F.coalesce("_renamed", usual).alias("destination_relative_path")
    return placed.join(renamed, "path", "left").select(F.col("path").alias("original_path"), "split", "class_name", destination, "content")


def split_leakage_after_split(
    spark: SparkSession, data_dir: str, ratios=splits.DEFAULT_RATIOS, seed: int = splits.DEFAULT_SEED
) -> DataFrame:
    """Contents that a fresh split of the raw tree places in more than one of train, val and test.

    The split is the one :func:`split_dataset` writes for the same ratios and seed.  Files are
    hashed where they are read, and a content's copies are counted before they are shuffled.
    """
    files = _files(spark, data_dir)
    plan = splits.plan_splits(splits.split_catalog_raw(files, RAW_ROOT), ratios, seed)
    placed = audit.with_digest(plan.place(views.class_folder_files(files, RAW_ROOT, keep=["content"])))
    counts = [F.count_if(F.col("split") == name).alias(f"{name}_files") for name in ("train", "val", "test")]
    by_content = placed.groupBy("sha256").agg(
        F.count(F.lit(1)).alias("num_files"), *counts, F.array_join(F.array_sort(F.collect_set("split")), ",").alias("involved_splits")
    )
    return by_content.where(F.col("involved_splits").contains(","))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


# DuckDB statements stating what the dataset jobs return, over the same tables registered as
# views under their names.  They are the independent definition the tests compare with.

_IMAGE_EXTENSIONS_SQL = "('.jpg', '.jpeg', '.png', '.bmp', '.tif', '.tiff', '.webp')"


def labelled_files_cte(root: str, name: str = "lab", filter_images: bool = True) -> str:
    """CTE ``name``: files below ``root`` with names, extension, audit labels and digest."""
    keep = f"WHERE extension IN {_IMAGE_EXTENSIONS_SQL}" if filter_images else ""
    return f"""
{name}_f AS (
  SELECT path, substr(path, {len(root) + 1}) AS relative_path, length AS file_size_bytes, content
  FROM image_files WHERE starts_with(path, '{root}')
),
{name}_n AS (
  SELECT *, str_split(relative_path, '/') AS parts, regexp_extract(relative_path, '[^/]*$') AS file_name FROM {name}_f
),
{name}_e AS (
  SELECT *,
    CASE WHEN strpos(reverse(file_name), '.') = 0 THEN ''
         WHEN len(file_name) - strpos(reverse(file_name), '.') + 1 <= 1 THEN ''
         WHEN strpos(reverse(file_name), '.') = 1 THEN ''
         ELSE lower(substr(file_name, len(file_name) - strpos(reverse(file_name), '.') + 1)) END AS extension,
    list_filter(list_transform(range(len(parts)),
      lambda i: CASE WHEN lower(parts[i + 1]) IN ('train', 'val', 'validation', 'test') THEN i END),
      lambda x: x IS NOT NULL)[1] AS idx
  FROM {name}_n
),
{name} AS (
  SELECT path, relative_path, file_name, extension, file_size_bytes,
    CASE WHEN lower(parts[idx + 1]) = 'validation' THEN 'val' ELSE lower(parts[idx + 1]) END AS split,
    CASE WHEN idx IS NOT NULL THEN parts[idx + 2]
         WHEN len(parts) >= 2 THEN parts[len(parts) - 1] END AS class_name,
    sha256(content) AS sha256
  FROM {name}_e {keep}
)"""


PATH_LABELS_SQL = "WITH " + labelled_files_cte(BASE, filter_images=False) + """
SELECT path, split, class_name FROM lab
"""

EXTENSION_COUNTS_SQL = "WITH " + labelled_files_cte(BASE, filter_images=False) + """
SELECT CASE WHEN extension = '' THEN '<no_extension>' ELSE extension END AS extension,
  CAST(count(*) AS BIGINT) AS num_files
FROM lab GROUP BY 1
"""

SCAN_FILES_SQL = "WITH " + labelled_files_cte(BASE) + """
SELECT path, relative_path, file_name, extension, file_size_bytes FROM lab
"""

DUPLICATE_GROUPS_SQL = "WITH " + labelled_files_cte(SPLITS_ROOT) + """,
g AS (
  SELECT sha256, count(*) AS n, min(relative_path) AS ref,
    list_sort(list_distinct(list(split) FILTER (WHERE split IS NOT NULL))) AS splits
  FROM lab GROUP BY sha256 HAVING count(*) >= 2
),
gid AS (SELECT g.*, row_number() OVER (ORDER BY sha256) AS gid FROM g)
SELECT CAST(gid.gid AS BIGINT) AS duplicate_group_id,
  CAST(row_number() OVER (PARTITION BY lab.sha256 ORDER BY lab.relative_path, lab.path) AS BIGINT) AS duplicate_index,
  lab.sha256, lab.relative_path, lab.path, lab.file_name, lab.file_size_bytes, lab.split, lab.class_name,
  gid.ref AS reference_relative_path, lab.relative_path = gid.ref AS is_reference,
  CAST(gid.n AS BIGINT) AS num_files_in_group, array_to_string(gid.splits, ',') AS involved_splits,
  len(gid.splits) > 1 AS possible_split_leakage
FROM lab JOIN gid USING (sha256)
"""

DEDUPLICATE_SQL = "WITH " + labelled_files_cte(SPLITS_ROOT) + """
SELECT sha256, arg_min(path, relative_path) AS path, min(relative_path) AS relative_path,
  arg_min(split, relative_path) AS split, arg_min(class_name, relative_path) AS class_name,
  CAST(count(*) AS BIGINT) AS num_copies
FROM lab GROUP BY sha256
"""

DEDUP_SUMMARY_SQL = "WITH " + labelled_files_cte(SPLITS_ROOT) + """,
r AS (SELECT lab.*, relative_path = min(relative_path) OVER (PARTITION BY sha256) AS is_ref FROM lab)
SELECT class_name AS class, CAST(count(*) AS BIGINT) AS original,
  CAST(count(*) FILTER (WHERE is_ref) AS BIGINT) AS unique,
  CAST(count(*) FILTER (WHERE NOT is_ref) AS BIGINT) AS duplicates_removed
FROM r WHERE class_name IS NOT NULL GROUP BY class_name
UNION ALL
SELECT 'Total', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE is_ref) AS BIGINT),
  CAST(count(*) FILTER (WHERE NOT is_ref) AS BIGINT)
FROM r
"""

LABEL_CONFLICTS_SQL = "WITH " + labelled_files_cte(BASE) + """
SELECT sha256, CAST(count(*) AS BIGINT) AS num_files,
  list_sort(list_distinct(list(class_name) FILTER (WHERE class_name IS NOT NULL))) AS class_names,
  list_sort(list_distinct(list(split) FILTER (WHERE split IS NOT NULL))) AS splits
FROM lab GROUP BY sha256
HAVING len(list_distinct(list(class_name) FILTER (WHERE class_name IS NOT NULL))) >= 2
"""

LEAKAGE_BY_SPLIT_PAIR_SQL = "WITH " + labelled_files_cte(SPLITS_ROOT) + """,
ds AS (SELECT sha256, split, count(*) AS n FROM lab WHERE split IS NOT NULL GROUP BY ALL)
SELECT a.split AS split_a, b.split AS split_b, CAST(count(*) AS BIGINT) AS shared_digests,
  CAST(sum(a.n + b.n) AS BIGINT) AS files_involved
FROM ds a JOIN ds b ON a.sha256 = b.sha256 AND a.split < b.split
GROUP BY ALL
"""

AUDIT_DISTRIBUTIONS_SQL = "WITH " + labelled_files_cte(SPLITS_ROOT) + """
SELECT 'class' AS dimension, class_name AS value, CAST(count(*) AS BIGINT) AS num_files
FROM lab WHERE class_name IS NOT NULL GROUP BY class_name
UNION ALL
SELECT 'split', split, CAST(count(*) AS BIGINT) FROM lab WHERE split IS NOT NULL GROUP BY split
"""

SPLIT_SUMMARY_SQL = "WITH " + labelled_files_cte(SPLITS_ROOT) + """,
k AS (SELECT * FROM lab WHERE split IS NOT NULL AND class_name IS NOT NULL),
c AS (SELECT split, class_name, count(*) AS n FROM k GROUP BY CUBE (split, class_name))
SELECT split, class_name, CAST(n AS BIGINT) AS num_files, n / (SELECT count(*) FROM k) AS share FROM c
"""

_CLASS_FOLDERS_CTE = "WITH " + labelled_files_cte(RAW_ROOT) + """,
cf AS (
  SELECT lab.*, CASE WHEN strpos(relative_path, '/') > 0 THEN split_part(relative_path, '/', 1) END AS top
  FROM lab
),
cls AS (
  SELECT top AS class_name, count(*) AS n FROM cf
  WHERE top IS NOT NULL AND NOT starts_with(top, '.')
    AND lower(top) NOT IN ('train', 'val', 'validation', 'test')
  GROUP BY top
)"""

CLASS_CATALOG_SQL = _CLASS_FOLDERS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY lower(class_name), class_name) - 1 AS INT) AS class_index,
  class_name, CAST(n AS BIGINT) AS num_files
FROM cls
"""

STRATIFY_CHECK_SQL = _CLASS_FOLDERS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS num_classes, CAST(min(n) AS BIGINT) AS min_class_count,
  count(*) >= 2 AND coalesce(min(n) >= 3, false) AS can_stratify
FROM cls
"""

_SPLIT_TREE_CTE = f"""WITH st AS (
  SELECT path, split_part(substr(path, {len(SPLITS_ROOT) + 1}), '/', 1) AS split,
    CASE WHEN len(str_split(substr(path, {len(SPLITS_ROOT) + 1}), '/')) >= 3
         THEN split_part(substr(path, {len(SPLITS_ROOT) + 1}), '/', 2) END AS class_name,
    lower(regexp_extract(path, '(\\.[^./]*)$', 1)) AS ext,
    regexp_extract(path, '[^/]*$') AS file_name
  FROM image_files WHERE starts_with(path, '{SPLITS_ROOT}')
),
tree AS (SELECT * FROM st WHERE split IN ('train', 'val', 'test'))"""

LAYOUT_VIOLATIONS_SQL = _SPLIT_TREE_CTE + """,
req AS (SELECT unnest(['train', 'val', 'test']) AS split),
agg AS (SELECT split, count(DISTINCT class_name) AS c, count(*) AS n FROM tree GROUP BY split)
SELECT req.split, CAST(coalesce(agg.c, 0) AS BIGINT) AS num_class_folders, CAST(coalesce(agg.n, 0) AS BIGINT) AS num_files,
  coalesce(agg.c, 0) > 0 AS ok
FROM req LEFT JOIN agg USING (split)
"""

CLASS_MISMATCHES_SQL = _SPLIT_TREE_CTE + """,
f AS (
  SELECT class_name, bool_or(split = 'train') AS in_train, bool_or(split = 'val') AS in_val,
    bool_or(split = 'test') AS in_test
  FROM tree WHERE class_name IS NOT NULL GROUP BY class_name
)
SELECT * FROM f WHERE NOT (in_train AND in_val AND in_test)
"""

_LOADER_EXTENSIONS_SQL = "('.jpg', '.jpeg', '.png', '.ppm', '.bmp', '.pgm', '.tif', '.tiff', '.webp')"

SPLIT_CATALOG_SQL = _SPLIT_TREE_CTE + """,
folders AS (SELECT DISTINCT split, class_name FROM tree WHERE class_name IS NOT NULL),
labels AS (SELECT split, class_name, CAST(row_number() OVER (PARTITION BY split ORDER BY class_name) - 1 AS INT) AS label FROM folders)
SELECT t.split, t.path, t.class_name, l.label
FROM tree t JOIN labels l USING (split, class_name)
WHERE t.ext IN """ + _LOADER_EXTENSIONS_SQL + """
"""

DATASET_OVERVIEW_SQL = _SPLIT_TREE_CTE + """,
s AS (SELECT * FROM tree WHERE class_name IS NOT NULL AND ext IN """ + _LOADER_EXTENSIONS_SQL + """)
SELECT class_name,
  CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS train,
  CAST(count(*) FILTER (WHERE split = 'val') AS BIGINT) AS val,
  CAST(count(*) FILTER (WHERE split = 'test') AS BIGINT) AS test,
  CAST(count(*) AS BIGINT) AS total
FROM s GROUP BY class_name
"""

# The stratified case only: when a cut falls back, its per-class counts are not fixed.
SPLIT_QUOTAS_SQL = _CLASS_FOLDERS_CTE + """,
idx AS (SELECT class_name, n, row_number() OVER (ORDER BY lower(class_name), class_name) - 1 AS ci FROM cls),
tot AS (SELECT sum(n) AS total FROM idx),
cut1 AS (SELECT CAST(floor(0.7::DOUBLE * total) AS BIGINT) AS t FROM tot),
tq AS (
  SELECT idx.*, (cut1.t * n) // tot.total AS base, (cut1.t * n) % tot.total AS rem, cut1.t, tot.total
  FROM idx, cut1, tot
),
tq2 AS (
  SELECT *, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, ci) <= t - sum(base) OVER () THEN 1 ELSE 0 END AS train_n
  FROM tq
),
rest AS (SELECT *, n - train_n AS r FROM tq2),
cut2 AS (
  SELECT sum(r) AS rr, sum(r) - CAST(ceil((0.15::DOUBLE / (0.15::DOUBLE + 0.15::DOUBLE)) * sum(r)) AS BIGINT) AS v FROM rest
),
vq AS (
  SELECT rest.*, (cut2.v * r) // cut2.rr AS vbase, (cut2.v * r) % cut2.rr AS vrem, cut2.v FROM rest, cut2
),
vq2 AS (
  SELECT *, vbase + CASE WHEN row_number() OVER (ORDER BY vrem DESC, ci) <= v - sum(vbase) OVER () THEN 1 ELSE 0 END AS val_n
  FROM vq
)
SELECT 'train' AS split, class_name, CAST(train_n AS BIGINT) AS num_files FROM vq2 WHERE train_n > 0
UNION ALL SELECT 'val', class_name, CAST(val_n AS BIGINT) FROM vq2 WHERE val_n > 0
UNION ALL SELECT 'test', class_name, CAST(r - val_n AS BIGINT) FROM vq2 WHERE r - val_n > 0
"""
