"""Image jobs: decode, preprocess and augment, chained inside one stage per image.

Bytes are decoded, resized and normalised in ``mapInArrow`` batches right after the scan, so
full-size pixels never cross a shuffle.  One decoded image can be megabytes, so results are
handed on whenever they reach a fixed number of bytes.  Augmentation parameters are Spark columns drawn from
``hash(seed, epoch, path)``, so they are reproducible and inspectable without the pixels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge.functions import paths, tensors
from labelforge.functions.png import ImageDecodeError, decode_png
from labelforge.functions.randomness import uniform_between

TENSOR_TYPE = "struct<channels:int,height:int,width:int,data:array<float>>"
_TENSOR_ARROW = pa.struct(
    [("channels", pa.int32()), ("height", pa.int32()), ("width", pa.int32()), ("data", pa.list_(pa.float32()))]
)
#: Results of this many bytes are handed on at once.
TENSOR_BATCH_BYTES = 64 << 20

#: Augmentation ranges: rotation degrees, shift as a share of the size, scale, colour factors.
AUGMENT_RANGES = {
    "angle": (-7.0, 7.0),
    "translate_x": (-0.03, 0.03),
    "translate_y": (-0.03, 0.03),
    "scale": (0.97, 1.03),
    "brightness": (0.92, 1.08),
    "contrast": (0.92, 1.08),
}


def _tensor_array(chws: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [
            {"channels": int(t.shape[0]), "height": int(t.shape[1]), "width": int(t.shape[2]), "data": t.astype(np.float32).ravel()}
            for t in chws
        ],
        type=_TENSOR_ARROW,
    )


def _decoded(content) -> np.ndarray | None:
    try:
        rgb = decode_png(bytes(content) if content is not None else b"")
    except ImageDecodeError:
        return None
    return np.transpose(rgb, (2, 0, 1)).astype(np.float64)


def _map_tensors(df: DataFrame, keep: list[str], kernel, out_schema: str) -> DataFrame:
    """Apply ``kernel(row_dict, chw) -> chw | None`` to decoded content; rows returning None are dropped."""

    def handed_on(batch: pa.RecordBatch, kept: dict[str, list], outs: list[np.ndarray]) -> pa.RecordBatch:
        arrays = [pa.array(kept[k], type=batch.schema.field(k).type) for k in keep] + [_tensor_array(outs)]
        return pa.RecordBatch.from_arrays(arrays, names=[*keep, "tensor"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            kept = {k: [] for k in keep}
            outs, held = [], 0
            for i, content in enumerate(cols["content"]):
                chw = _decoded(content)
                if chw is None:
                    continue
                row = {k: cols[k][i] for k in cols if k != "content"}
                out = kernel(row, chw)
                if out is None:
                    continue
                for k in keep:
                    kept[k].append(cols[k][i])
                outs.append(out)
                held += out.nbytes
                if held >= TENSOR_BATCH_BYTES:
                    yield handed_on(batch, kept, outs)
                    kept, outs, held = {k: [] for k in keep}, [], 0
            yield handed_on(batch, kept, outs)

    return df.mapInArrow(run, out_schema)


def decode_images(files: DataFrame) -> DataFrame:
    """``(path, tensor)`` of every file whose content decodes: RGB, 0–255 floats, CHW."""
    schema = f"path string, tensor {TENSOR_TYPE}"
    return _map_tensors(files.select("path", "content"), ["path"], lambda row, chw: chw, schema)


def preprocess_images(files: DataFrame, size: int = 16) -> DataFrame:
    """Decode, resize to ``size × size`` (antialiased linear), scale to [0, 1] and normalise."""
    schema = f"path string, tensor {TENSOR_TYPE}"

    def kernel(row, chw):
        return tensors.normalize(tensors.resize(chw, size) / 255.0)

    return _map_tensors(files.select("path", "content"), ["path"], kernel, schema)


def augmentation_parameters(files: DataFrame, seed: int, epoch: int) -> DataFrame:
    """Add the six augmentation draws of every (image, epoch), open within their ranges."""
    out = files.withColumn("epoch", F.lit(epoch).cast("int"))
    for name, (lo, hi) in AUGMENT_RANGES.items():
        out = out.withColumn(name, uniform_between(lo, hi, seed, f"augment-{name}", "epoch", "path"))
    return out


def augment_images(files: DataFrame, seed: int = 42, epoch: int = 1, size: int = 16) -> DataFrame:
    """Training augmentation: resize, rotate/shift/scale (nearest, zero fill), colour jitter, normalise."""
    params = augmentation_parameters(files.select("path", "content"), seed, epoch)
    names = list(AUGMENT_RANGES)
    schema = f"path string, epoch int, {', '.join(n + ' double' for n in names)}, tensor {TENSOR_TYPE}"

    def kernel(row, chw):
        x = tensors.resize(chw, size) / 255.0
        x = tensors.affine_nearest(x, row["angle"], row["translate_x"] * size, row["translate_y"] * size, row["scale"])
        x = tensors.adjust(x, row["brightness"], row["contrast"])
        return tensors.normalize(x)

    return _map_tensors(params, ["path", "epoch", *names], kernel, schema)


def select_files(files: DataFrame, root: str, extensions: Iterable[str] | None = None) -> DataFrame:
    """Files below ``root`` with a listed extension (decoding itself goes by content)."""
    name = paths.file_name(F.col("path"))
    return files.filter(paths.under_root(F.col("path"), root) & paths.has_extension(name, extensions))


def read_image_folder(spark: SparkSession, root: str, extensions: Iterable[str] | None = None) -> DataFrame:
    """Decode the images of a real folder with Spark's image source (Java ImageIO).

    Returns ``path, height, width, channels, valid`` plus the raw ``image`` struct; files that
    do not decode keep a row with ``valid`` false (the source marks them with height −1).
    Paths are written as the binary-file reader writes them.
    """
    exts = [e.lstrip(".") for e in paths.normalize_extensions(extensions)]
    glob = "*.{" + ",".join("".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in e) for e in exts) + "}"
    df = (
        spark.read.format("image")
        .option("dropInvalid", "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    img = F.col("image")
    return df.select(
        F.regexp_replace(F.url_decode(F.replace(img["origin"], F.lit("+"), F.lit("%2B"))), "^file:///", "file:/").alias("path"),
        img["height"].alias("height"),
        img["width"].alias("width"),
        img["nChannels"].alias("channels"),
        (img["height"] >= 0).alias("valid"),
        img.alias("image"),
    )


def image_folder_tensors(images: DataFrame) -> DataFrame:
    """``(path, tensor)`` RGB CHW tensors from :func:`read_image_folder` rows that decoded.

    The image source stores BGR (or BGRA, or one grey channel) in row-major HWC order; the
    conversion to RGB CHW runs in Arrow batches.
    """
    schema = f"path string, tensor {TENSOR_TYPE}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            keep, outs = [], []
            for path, h, w, c, data in zip(cols["path"], cols["height"], cols["width"], cols["channels"], cols["data"]):
                hwc = np.frombuffer(bytes(data), dtype=np.uint8).reshape(h, w, c).astype(np.float64)
                rgb = np.repeat(hwc[..., :1], 3, axis=2) if c == 1 else hwc[..., [2, 1, 0]]
                keep.append(path)
                outs.append(np.transpose(rgb, (2, 0, 1)))
            yield pa.RecordBatch.from_arrays([pa.array(keep, type=pa.string()), _tensor_array(outs)], names=["path", "tensor"])

    valid = images.filter(F.col("valid")).select(
        "path", "height", "width", "channels", F.col("image")["data"].alias("data")
    )
    return valid.mapInArrow(run, schema)
