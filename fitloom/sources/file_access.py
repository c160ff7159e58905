"""List folders and read byte ranges on executors, on any file system that the Spark session can access.

None of Spark's readers can do this. ``binaryFile`` reads whole files of up to 2 GB, the fixed-length formats fail on a
short last record, and all of them list files on the driver and skip empty files and names that start with ``_`` or
``.``. Python libraries do not use the session's Hadoop configuration, mounts or credentials.

This module therefore wraps three small Java UDFs built on Hadoop's ``FileSystem`` as column expressions. They are
compiled on first use with Spark's bundled Janino compiler, so the package needs no build step.
"""

import io
import zipfile
from functools import cache, reduce
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.storage import ensure_checkpoint_dir, new_run_dir, path_exists


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list files at a path or glob, returning ``folder_id``, ``file_name``, ``path`` and ``n_bytes``.

    ``folder_id`` is the path of the file's parent folder. Executors list each directory level in parallel, and no
    entries are collected to the driver. The listing is checkpointed, so files that arrive later do not change it.
    """
    ensure_checkpoint_dir(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = _call_java_udf(
        spark,
        "ListFolder",
        "array<struct<path: string, is_file: boolean, n_bytes: long>>",
        F.col("path"),
    )
    levels = [
        spark.range(1, numPartitions=1)
        .select(F.lit(path).alias("path"))
        .select(F.inline(entries))
        .checkpoint()
    ]
    if not path_exists(spark, path) and levels[0].isEmpty():
        raise FileNotFoundError(path)
    while not (folders_df := levels[-1].filter(~F.col("is_file"))).isEmpty():
        levels.append(
            folders_df.repartition(n_partitions, "path")
            .select(F.inline(entries))
            .checkpoint()
        )

    files_df = (
        reduce(DataFrame.union, levels)
        .filter(F.col("is_file"))
        .repartition(n_partitions, "path")
    )
    folder = F.regexp_replace("path", r"/[^/]*\z", "")
    file_name = F.substring_index("path", "/", -1)
    return files_df.select(
        folder.alias("folder_id"), file_name.alias("file_name"), "path", "n_bytes"
    )


def read_range(
    spark: SparkSession,
    start: Column | int,
    length: Column | int,
    count: Column | int = 1,
    stride: Column | int = 0,
) -> Column:
    """Read ``length`` bytes at offset ``start`` from the file at each row's ``path``. Reading past EOF raises an error.

    With ``count``, read and concatenate that many ranges, with start offsets ``stride`` bytes apart.
    """
    range_args = (F.lit(arg).cast("long") for arg in (start, length, count, stride))
    return _call_java_udf(spark, "ReadRanges", "binary", F.col("path"), *range_args)


def find_line_start(spark: SparkSession, offset: Column) -> Column:
    """Return the first line start at or after ``offset`` in the file at each row's ``path``, or the EOF offset."""
    return F.when(
        offset > 0,
        _call_java_udf(
            spark, "LineEnd", "long", F.col("path"), offset.cast("long") - 1
        ),
    ).otherwise(0)


def _call_java_udf(
    spark: SparkSession, name: str, return_type: str, *args: Column
) -> Column:
    """Call the named Java UDF with the session's current Hadoop configuration."""
    jvm = spark._jvm
    java_function = (
        _load_java_udfs(spark).loadClass(f"fitloom.FileFunction${name}").newInstance()
    )
    conf = jvm.org.apache.spark.util.SerializableConfiguration(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    java_function.configure(spark._jsc.broadcast(conf))
    udf = jvm.functions.udf(
        java_function, jvm.org.apache.spark.sql.types.DataType.fromDDL(return_type)
    ).withName(name)
    # Marked nondeterministic so that Spark never copies a call into a filter, which would open every file again.
    return Column(
        udf.asNondeterministic().apply(jvm.PythonUtils.toSeq([arg._jc for arg in args]))
    )


@cache
def _load_java_udfs(spark: SparkSession) -> JavaObject:
    """Compile the UDFs, distribute them to executors as a JAR on shared storage, and return their class loader."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(__package__).joinpath("FileFunction.java").read_text()
    )
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as jar_file:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar_file.writestr(f"{class_name.replace('.', '/')}.class", bytecode)

    jar_path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{new_run_dir(spark, 'file_functions')}.jar"
    )
    file_system = jar_path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = file_system.create(jar_path, False)
    try:
        stream.write(jar_buffer.getvalue())
    finally:
        stream.close()
    spark.sql(f'ADD JAR "{file_system.makeQualified(jar_path).toUri()}"')
    return compiler.getClassLoader()
