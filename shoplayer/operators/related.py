"""Products seen by the same devices.

Products are cut into blocks, and every two blocks meet in one tile, which counts
the devices that viewed one product of each.  A tile reads its views in order of
devices and keeps only the counts, so neither a device that saw everything
nor a product that everyone saw fills a task's memory, and no pairs are listed
but the best ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplayer.session import materialize
from shoplayer.sources.changelog import nonempty

#: Products in a block, about.
BLOCK = 1000
TILE = ["first", "second"]


def product_views(page_topic: DataFrame) -> DataFrame:
    """Distinct ``sku_id`` and ``mid`` of stored product page views."""
    p, mid = F.col("page"), F.col("common")["mid"]
    rows = page_topic.where((p["page_id"] == "good_detail") & (p["item_type"] == "sku_id") & nonempty(p["item"]) & nonempty(mid))
    return rows.select(p["item"].alias("sku_id"), mid.alias("mid")).distinct()


class Counts:
    """Devices in common of the products of two blocks."""

    def __init__(self, rows: pd.DataFrame):
        self.blocks = [rows[side].iloc[0] for side in TILE]
        self.names: list[dict[int, str]] = [{}, {}]
        self.viewers: list[dict[int, int]] = [{}, {}]
        self.common = np.zeros((0, 0))

    def add(self, rows: pd.DataFrame) -> None:
        """Count more devices; all rows of a device come at once."""
        device = np.unique(rows["device"], return_inverse=True)[1]
        seen = []
        for side, block in enumerate(self.blocks):
            mine = (rows["block"] == block).to_numpy()
            slots = rows["slot"].to_numpy()[mine]
            self.names[side].update(zip(slots, rows["sku_id"].to_numpy()[mine]))
            self.viewers[side].update(zip(slots, rows["viewers"].to_numpy()[mine]))
            if mine.any() and not self.common.shape[side]:
                width = int(rows["width"].to_numpy()[mine][0])
                self.common = np.zeros((width, self.common.shape[1]) if side == 0 else (self.common.shape[0], width))
            marks = np.zeros((device.max() + 1, self.common.shape[side]), dtype="f4")
            marks[device[mine], slots] = 1
            seen.append(marks)
        self.common += seen[0].T @ seen[1]

    def best(self, top: int) -> Iterator[pd.DataFrame]:
        """For each product its best ones in the other block; equally similar ones in order of their names."""
        same = self.blocks[0] == self.blocks[1]
        if same:
            np.fill_diagonal(self.common, 0)
        for here, there in ((0, 1),) if same else ((0, 1), (1, 0)):
            common = self.common if here == 0 else self.common.T
            viewers = [np.array([self.viewers[side].get(k, 0) for k in range(n)]) for side, n in ((here, common.shape[0]), (there, common.shape[1]))]
            alike = common / np.maximum(viewers[0][:, None] + viewers[1][None, :] - common, 1)
            order = np.argsort(-alike, axis=1, kind="stable")[:, :top]
            a, b = np.repeat(np.arange(len(order)), order.shape[1]), order.ravel()
            a, b = a[common[a, b] > 0], b[common[a, b] > 0]
            yield pd.DataFrame({"sku_id": [self.names[here][k] for k in a], "related_sku_id": [self.names[there][k] for k in b],
                                "common_devices": common[a, b].astype("i8"), "similarity": alike[a, b]})


def whole_devices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, cut only between devices of a tile."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if frame.empty:
            continue
        keys = frame[[*TILE, "device"]].to_numpy()
        start = len(keys) - int(np.argmin(np.r_[(keys[::-1] == keys[-1]).all(axis=1), False]))
        held = frame[start:]
        if start:
            yield frame[:start]
    if held is not None:
        yield held


def related_products(views: DataFrame, top: int = 10, block: int = BLOCK) -> DataFrame:
    """For each ``sku_id`` the ``top`` others with the most similar sets of devices.

    ``similarity`` is the number of devices that viewed both over those that viewed
    at least one.  ``views`` holds each pair of ``sku_id`` and ``mid`` once.
    """
    spark = views.sparkSession
    views = materialize(views, spark, "product-views")
    devices = materialize(views.select("mid").distinct().withColumn("device", F.monotonically_increasing_id()), spark, "devices")
    products = views.groupBy("sku_id").agg(F.count("*").alias("viewers"))
    blocks = max(1, -(-products.count() // block))
    mine = Window.partitionBy("block")
    products = products.withColumn("block", F.pmod(F.xxhash64("sku_id"), F.lit(blocks)).cast("int")) \
        .withColumn("slot", F.row_number().over(mine.orderBy("sku_id")) - 1).withColumn("width", F.count("*").over(mine).cast("int"))
    rows = views.join(materialize(products, spark, "product-blocks"), "sku_id").join(devices, "mid").drop("mid")
    met = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")).drop("other")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, counts = None, None
        for frame in whole_devices(frames):
            for key, part in frame.groupby(TILE, sort=False):
                if key != tile:
                    if counts:
                        yield from counts.best(top)
                    tile, counts = key, Counts(part)
                counts.add(part)
        if counts:
            yield from counts.best(top)

    best = met.repartition(*TILE).sortWithinPartitions(*TILE, "device").mapInPandas(
        count, "sku_id string, related_sku_id string, common_devices bigint, similarity double")
    # Each block gives a product a few rows.
    order = Window.partitionBy("sku_id").orderBy(F.desc("similarity"), "related_sku_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("sku_id", "rank", "related_sku_id", "common_devices", "similarity")
