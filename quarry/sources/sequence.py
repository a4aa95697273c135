"""SequenceFile sources and sinks.

Spark has no DataFrame source for Hadoop SequenceFiles, so this module reads
and writes them through Hadoop's own formats.  Rows go straight from typed
Spark rows to Hadoop records and back inside the JVM, with the converters that
Spark ships for this purpose: no Python worker takes part.  Key and value
classes and the codec of an input come from each file's header.  Partition
order survives the write: partition *i* becomes file ``part-r-0000i``.  The
Hadoop writer cannot replace an existing folder, so each write goes to a folder
beside the output path and takes its place once it is complete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INT = "org.apache.hadoop.io.IntWritable"
TEXT = "org.apache.hadoop.io.Text"
NULL = "org.apache.hadoop.io.NullWritable"
_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
_COMPRESS = "mapreduce.output.fileoutputformat.compress"
# Hadoop settings for block-compressed gzip output.
GZIP_BLOCK = {
    _COMPRESS: "true",
    "mapreduce.output.fileoutputformat.compress.codec": "org.apache.hadoop.io.compress.GzipCodec",
    "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _swap_in(spark: SparkSession, staged: str, path: str) -> None:
    """Make the finished folder ``staged`` the output at ``path``; an earlier output moves aside, whole."""
    fs, target, jvm = _fs(spark, path)
    moves = [(jvm.org.apache.hadoop.fs.Path(staged), target)]
    if fs.exists(target):
        moves.insert(0, (target, jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.earlier-{time.time_ns()}")))
    for old, new in moves:
        if not fs.rename(old, new):
            raise OSError(f"could not move {old} to {new}")


def _record_encoder(jvm):
    """The encoder of rows with an int ``_1`` (NULL for no key) and a string ``_2``."""
    encoders = jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(encoders.INT(), encoders.STRING())


def read_sequence_file(
    spark: SparkSession, path: str, keyed: bool = True, min_partitions: int | None = None
) -> DataFrame:
    """Keyed ``(key int, value string)`` or keyless ``(value string)`` records of a file or folder."""
    sc, jvm = spark.sparkContext, spark.sparkContext._jvm
    classes = [jvm.java.lang.Class.forName(name) for name in (INT if keyed else NULL, TEXT)]
    records = sc._jsc.sequenceFile(path, *classes, min_partitions or sc.defaultMinPartitions)
    conf = jvm.org.apache.spark.util.SerializableConfiguration.broadcast(sc._jsc.sc())
    unwrap = jvm.org.apache.spark.api.python.WritableToJavaConverter(conf)
    plain = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(records.rdd(), unwrap, unwrap)
    if keyed:
        typed = spark._jsparkSession.createDataset(plain, _record_encoder(jvm))
        return DataFrame(typed.toDF(), spark).toDF("key", "value")
    values = jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(plain.toJavaRDD()).values().rdd()
    return DataFrame(spark._jsparkSession.createDataset(values, jvm.org.apache.spark.sql.Encoders.STRING()).toDF(), spark)


def write_sequence_file(
    df: DataFrame,
    path: str,
    key: str | None = "key",
    value: str = "value",
    codec: str | None = None,
) -> str:
    """Write ``(int, text)`` records, or ``(null, text)`` when ``key`` is None.

    One file per partition, in partition order, in the folder ``path``
    (returned).  An earlier output there is replaced once the new one is
    complete; it is kept beside it under the name ``<path>.earlier-<time>``, for
    the owner to delete.  ``codec='gzip'`` writes block-compressed gzip.
    """
    spark = df.sparkSession
    sc, jvm = spark.sparkContext, spark.sparkContext._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration(sc._jsc.hadoopConfiguration())
    for name, setting in (GZIP_BLOCK if codec == "gzip" else {_COMPRESS: "false"}).items():
        conf.set(name, setting)
    number = F.lit(None) if key is None else F.col(key)
    rows = df.select(number.cast("int").alias("_1"), F.col(value).cast("string").alias("_2"))
    typed = getattr(rows._jdf, "as")(_record_encoder(jvm)).rdd()
    wrap = jvm.org.apache.spark.api.python.JavaToWritableConverter()
    records = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(typed, wrap, wrap).toJavaRDD()
    staged = f"{path.rstrip('/')}.writing-{uuid.uuid4().hex}"
    classes = [jvm.java.lang.Class.forName(name) for name in (NULL if key is None else INT, TEXT, _OUTPUT_FORMAT)]
    jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(records).saveAsNewAPIHadoopFile(staged, *classes, conf)
    _swap_in(spark, staged, path)
    return path


def list_part_files(spark: SparkSession, path: str) -> list[str]:
    """Data file names of an output folder, in name order (``_``/``.`` skipped)."""
    fs, hpath, _ = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith(("_", ".")))
