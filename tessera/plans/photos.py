"""Plant-photo jobs: crop, colour spaces, segmentation, colour and wavelet features.

Each job reads ``plant_photos`` (row-major 8-bit RGB bytes per photo) from a
dataset folder. Photos are processed independently, so no job shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import images as I
from tessera.session import run_folder
from tessera.sources import files
from tessera.sources.images import read_images
from tessera.sources.tables import read_table


def photos(spark: SparkSession, root: str) -> DataFrame:
    """The raw photo table."""
    return read_table(spark, root, "plant_photos")


def crop_photos(spark: SparkSession, root: str) -> DataFrame:
    """The fixed field-of-view rectangle of every photo."""
    return I.crop_photos(photos(spark, root))


def photo_lab(spark: SparkSession, root: str) -> DataFrame:
    """CIE Lab (D65) of every cropped pixel."""
    return I.lab_pixels(photos(spark, root))


def segment_photos(spark: SparkSession, root: str) -> DataFrame:
    """Three colour clusters per cropped photo, best of three k-means attempts, by greenness."""
    return I.segment_photos(photos(spark, root))


def mask_foreground(spark: SparkSession, root: str) -> DataFrame:
    """Foreground cluster per photo, switching clusters when the kept one is too green."""
    return I.mask_foreground(photos(spark, root))


def channel_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean red, green and blue of every cropped photo."""
    return I.channel_means(photos(spark, root))


def colour_differences(spark: SparkSession, root: str) -> DataFrame:
    """Green-over-red and green-over-blue excess means and spreads of every cropped photo."""
    return I.colour_differences(photos(spark, root)).select(
        "photo_id", "PDer", "PDvr", "PDeb", "PDvb")


def grey_photos(spark: SparkSession, root: str) -> DataFrame:
    """8-bit grey level of every cropped pixel."""
    return I.grey_pixels(photos(spark, root))


def resize_photos(spark: SparkSession, root: str) -> DataFrame:
    """Grey crops resized to 1,000 x 1,000 with antialiased bicubic interpolation."""
    return I.resize_photos(photos(spark, root))


def haar_bands(spark: SparkSession, root: str) -> DataFrame:
    """Two-level Haar wavelet bands of every trimmed grey crop."""
    return I.haar_bands(photos(spark, root))


def wavelet_energy(spark: SparkSession, root: str) -> DataFrame:
    """Share of wavelet energy in each band, the seven texture features."""
    return I.wavelet_energy(photos(spark, root))


def plant_capture_time(spark: SparkSession, root: str) -> DataFrame:
    """Capture date and time read from each photo's file name."""
    p = photos(spark, root)
    return p.select("photo_id", I.capture_time("file_name").alias("t")).select("photo_id", "t.*")


def plant_image_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per photo: capture time, colour and wavelet-energy features, irrigation label."""
    p = photos(spark, root)
    feats = I.image_features(p)
    times = p.select("photo_id", "group", I.capture_time("file_name").alias("t"))
    return (feats.join(times, "photo_id")
            .select(F.col("t.month").alias("month"), F.col("t.day").alias("day"),
                    F.col("t.hour").alias("hour"), F.col("t.minute").alias("min"),
                    F.col("t.second").alias("sec"), *I.FEATURES, "group", "photo_id"))


TIMES = {"month": "month", "day": "day", "hour": "hour", "min": "minute", "sec": "second"}


def photo_features(df: DataFrame) -> DataFrame:
    """A photo table as rows of the plant feature table, with ``photo_id`` for the sample and no label."""
    return I.image_features(df, keep="file_name string").select(*_dated())


def _dated() -> list[str | F.Column]:
    """Feature columns in the order of the plant feature table, with the capture time of ``file_name``."""
    time = I.capture_time("file_name")
    return ["photo_id", *I.FEATURES, *(time[part].alias(name) for name, part in TIMES.items())]


def plant_image_features_labels(spark: SparkSession, root: str) -> DataFrame:
    """Features of every photo on the label sheet with its latest label, to train classifiers on."""
    sheet = read_table(spark, root, "photo_labels").groupBy(I.plain_name("file_name").alias("name")).agg(
        F.max_by("group", F.struct("labelled_at", "label_id")).alias("group"))
    labelled = photos(spark, root).drop("group").withColumn("name", I.plain_name("file_name")).join(sheet, "name")
    return I.image_features(labelled, keep="file_name string, group int").select(*_dated(), "group")


def load_photos(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append a feature row for every image file below ``source`` to the table ``target``; the table.

    Files go to stored features in one pass, and files with equal pixels each
    get their own row.
    """
    rows = photo_features(read_images(spark, source))
    files.append_features(rows, target, rows.columns)
    return spark.read.parquet(target)


def append_plant_features(spark: SparkSession, root: str) -> DataFrame:
    """Plant feature rows appended, in the fixed column order, to a stored table."""
    path = run_folder(spark, "plant-feature-table")
    files.append_features(read_table(spark, root, "plant_features"), path)
    return spark.read.parquet(path)
