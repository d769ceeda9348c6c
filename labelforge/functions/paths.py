"""Path rules as Spark column expressions.

Every rule works on the path text of a file listing, so a listing of billions of files is
labelled inside the scan stage, with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Image extensions kept by default when scanning a folder.
DEFAULT_IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tif", "tiff", "webp")

#: Extensions an already split tree is read with (the image-folder loader's list).
LOADER_EXTENSIONS = ("jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp")

#: Folder names that mark a split, compared ignoring case; ``validation`` is written ``val``.
SPLIT_NAMES = ("train", "val", "validation", "test")

#: Split folder names of a split tree, in their fixed order.
REQUIRED_SPLITS = ("train", "val", "test")

NO_EXTENSION = "<no_extension>"


def normalize_extensions(extensions: Iterable[str] | None) -> list[str]:
    """Lower-case, trim and dot a list of extensions; an empty list means the defaults."""
    values = [e.strip().lower() for e in (extensions or []) if e and e.strip()]
    if not values:
        values = list(DEFAULT_IMAGE_EXTENSIONS)
    return sorted({v if v.startswith(".") else "." + v for v in values})


def under_root(path: Column, root: str) -> Column:
    """True for paths below ``root`` (a prefix ending in '/'); case matters."""
    return path.startswith(root)


def relative_to(path: Column, root: str) -> Column:
    """The path text after ``root``."""
    return F.substring(path, len(root) + 1, 1 << 30)


def file_name(path: Column) -> Column:
    """The last part of a '/'-separated path."""
    return F.substring_index(path, "/", -1)


def extension(name: Column, *, lower: bool = True) -> Column:
    """Text from the last dot of a file name, dot included.

    Empty when the name has no dot, when its only dot is the first character, or when it
    ends with the dot, as Python's ``PurePath.suffix`` has it.
    """
    pos = F.length(name) - F.locate(".", F.reverse(name)) + 1
    dot_at = F.when(F.locate(".", F.reverse(name)) == 0, F.lit(0)).otherwise(pos)
    ext = F.when((dot_at <= 1) | (dot_at == F.length(name)), F.lit("")).otherwise(
        F.substring(name, dot_at, 1 << 30)
    )
    return F.lower(ext) if lower else ext


def stem(name: Column) -> Column:
    """The file name without :func:`extension` (as written)."""
    ext = extension(name, lower=False)
    return name.substr(F.lit(1), F.length(name) - F.length(ext))


def extension_or_marker(name: Column) -> Column:
    """Lower-cased extension, or ``<no_extension>`` when there is none."""
    ext = extension(name)
    return F.when(ext == "", F.lit(NO_EXTENSION)).otherwise(ext)


def has_extension(name: Column, extensions: Iterable[str] | None = None) -> Column:
    return extension(name).isin(normalize_extensions(extensions))


def split_and_class(relative_path: Column) -> Column:
    """Audit labelling rule, as a ``struct<split, class_name>``.

    The split is the first part (the file name included) equal to train, val, validation or
    test ignoring case, in lower case with validation written val; the class is the part
    right after it, null if none follows.  Without a split part the class is the parent
    folder, null for a file directly under the root.
    """
    parts = F.split(relative_path, "/")
    marks = F.transform(
        parts,
        lambda p, i: F.when(F.lower(p).isin(*SPLIT_NAMES), i),
    )
    idx = F.array_min(F.filter(marks, lambda m: m.isNotNull()))
    split_raw = F.lower(F.get(parts, idx))
    split = F.when(split_raw == "validation", F.lit("val")).otherwise(split_raw)
    class_after = F.get(parts, idx + 1)
    parent = F.when(F.size(parts) >= 2, F.get(parts, F.size(parts) - 2))
    class_name = F.when(idx.isNotNull(), class_after).otherwise(parent)
    return F.struct(split.alias("split"), class_name.alias("class_name"))


def top_folder(relative_path: Column) -> Column:
    """First part of a relative path when it is a folder (the path has another part), else null."""
    parts = F.split(relative_path, "/")
    return F.when(F.size(parts) >= 2, F.get(parts, 0))


def is_class_folder(folder: Column) -> Column:
    """A class folder of a class-per-folder tree: not hidden and not named like a split."""
    return folder.isNotNull() & ~folder.startswith(".") & ~F.lower(folder).isin(*SPLIT_NAMES)


def part_order_key(relative_path: Column) -> Column:
    """Sort key that compares a relative path part by part ('a/x' before 'a-b/x')."""
    return F.split(relative_path, "/")
