"""Tables kept as layers of changes, so that a change costs as much as what it touches.

Each version adds one layer, dealt into buckets by key.  A reader that knows its
keys opens only their buckets.  When ``fanout`` layers of one size have come
together they are merged into a larger one, so a table has few layers however
many versions it has had.  A small file lists the layers of each version; it is
written last, so readers see a version whole or not at all, and a version that is
added again replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION, BUCKET, LAYER = "_version", "_bucket", "_layer"


@dataclass(frozen=True)
class LayeredTable:
    """``newest`` keeps what counts of the rows of several layers; ``_version`` tells their order.

    It has to give the same whether it sees all layers at once or merges them
    step by step.  Rows that meet ``hides`` only hide older ones, so they go when
    no older layer is left.  ``buckets`` stays the same for the life of a table;
    choose it so that a bucket holds some hundred megabytes in the end.
    """

    root: str
    schema: T.StructType
    key: tuple[str, ...]
    newest: Callable[[DataFrame], DataFrame]
    hides: str | None = None
    buckets: int = 32
    fanout: int = 8

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that rows with these keys are in."""
        return [row[0] for row in keys.select(BUCKET if BUCKET in keys.columns else self.bucket()).distinct().collect()]

    def add(self, rows: DataFrame, version: int, gather: bool = True) -> DataFrame:
        """Add a layer and merge what has come together; returns the layer's own rows.

        Without ``gather`` each task writes its rows to their buckets itself, so
        no row moves, at the price of more files until layers are merged.
        """
        spark = rows.sparkSession
        layers = [*self.layers(spark, before=version), f"{version:010d}-0"]
        self._write(rows.select(*self.schema.names).withColumn(VERSION, F.lit(version).cast("long")), layers[-1], gather)
        while len(tail := layers[-self.fanout:]) == self.fanout and len({name.partition("-")[2] for name in tail}) == 1:
            merged = self.newest(self.rows_of(spark, tail))
            if self.hides and len(layers) == self.fanout:
                merged = merged.where(f"NOT ({self.hides})")
            layers[-self.fanout:] = [f"{version:010d}-{int(tail[0].partition('-')[2]) + 1}"]
            self._write(merged, layers[-1])
        files, path = self._files(spark, f"_versions/{version:010d}")
        with_layers = files.create(path, True)
        with_layers.write("\n".join(layers).encode())
        with_layers.close()
        return self.rows_of(spark, [f"{version:010d}-0"])

    def read(self, spark: SparkSession, before: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows that count in the latest version, or the latest one ``before`` another, of all buckets or some."""
        rows = self.rows_of(spark, self.layers(spark, before))
        if buckets is not None:
            rows = rows.where(F.col(BUCKET).isin(list(buckets)))
        rows = self.newest(rows)
        return (rows.where(f"NOT ({self.hides})") if self.hides else rows).select(*self.schema.names)

    def layers(self, spark: SparkSession, before: int | None = None) -> list[str]:
        """The names of the layers that a version consists of, oldest first."""
        files, folder = self._files(spark, "_versions")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        names = [name for name in names if before is None or int(name) < before]
        if not names:
            return []
        files, path = self._files(spark, f"_versions/{max(names)}")
        listed = files.open(path)
        try:
            return spark._jvm.org.apache.commons.io.IOUtils.toString(listed, "UTF-8").split("\n")
        finally:
            listed.close()

    def unread(self, spark: SparkSession, keep: int = 2) -> list[str]:
        """Layer folders that none of the latest ``keep`` versions reads, for the storage's own clean-up."""
        files, folder = self._files(spark, "_versions")
        versions = sorted((int(f.getPath().getName()) for f in files.listStatus(folder)), reverse=True)[:keep]
        read = {name for version in versions for name in self.layers(spark, before=version + 1)}
        found = (f.getPath() for f in files.listStatus(folder.getParent()) if f.getPath().getName().startswith(f"{LAYER}="))
        return sorted(path.toString() for path in found if path.getName().partition("=")[2] not in read)

    def _write(self, rows: DataFrame, layer: str, gather: bool = True) -> None:
        rows = rows.select(*self.schema.names, VERSION, self.bucket().alias(BUCKET))
        ((rows.hint("rebalance", BUCKET) if gather else rows).write.mode("overwrite").option("compression", "zstd")
         .partitionBy(BUCKET).parquet(f"{self.root}/{LAYER}={layer}"))

    def rows_of(self, spark: SparkSession, layers: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema, T.StructField(VERSION, T.LongType()), T.StructField(LAYER, T.StringType()),
                               T.StructField(BUCKET, T.IntegerType())])
        if not layers:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.root).parquet(*(f"{self.root}/{LAYER}={name}" for name in layers))

    def _files(self, spark: SparkSession, name: str):
        """The file system of the table and the path of a file or folder in it."""
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
