"""Writing and publishing tables: Parquet folders, the star, single-file exports.

A table is replaced as a whole: it is written completely into a staging folder
beside the target and then renamed into place, so readers see either the old
table or the new one, never a mix and never a partial write. The folder it
replaces is renamed aside (a hidden ``.name.replaced-*`` folder that readers skip),
not deleted; removing old copies is left to the lake's retention policy.
Renames go through Hadoop's FileSystem API, so this works on any file system
Spark can write to; on object stores a rename is a copy and is not atomic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.star import Star
from vitrine.schemas import RAW_TABLES, STAR_TABLES
from vitrine.sources.tables import conform


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _split(path: str) -> tuple[str, str]:
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    return parent, name


def staging_path(target: str, tag: str = "staging") -> str:
    """A fresh hidden folder beside ``target``."""
    parent, name = _split(target)
    return f"{parent}/.{name}.{tag}-{uuid.uuid4().hex[:12]}"


def recover(spark: SparkSession, target: str) -> bool:
    """Bring back the table at ``target`` if a replacement stopped between its two renames.

    The old table then lies beside the missing target; the newest one is moved back.
    Returns True if it did. Jobs that read a table in order to replace it call this first.
    """
    fs, target_path = _fs(spark, target)
    _, name = _split(target)
    if fs.exists(target_path) or not fs.exists(target_path.getParent()):
        return False
    aside = [s for s in fs.listStatus(target_path.getParent()) if s.getPath().getName().startswith(f".{name}.replaced-")]
    if not aside:
        return False
    newest = max(aside, key=lambda s: s.getModificationTime()).getPath()
    if not fs.rename(newest, target_path):
        raise OSError(f"could not restore {target}")
    return True


def swap_in(spark: SparkSession, staged: str, target: str) -> None:
    """Move the complete folder ``staged`` to ``target``, moving any old one aside."""
    fs, target_path = _fs(spark, target)
    if fs.exists(target_path):
        aside = staging_path(target, "replaced")
        if not fs.rename(target_path, _path(spark, aside)):
            raise OSError(f"could not move {target} aside")
    else:
        fs.mkdirs(target_path.getParent())
    if not fs.rename(_path(spark, staged), target_path):
        raise OSError(f"could not move {staged} to {target}")


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df`` as a whole."""
    spark = df.sparkSession
    staged = staging_path(path)
    df.write.partitionBy(*partition_by).parquet(staged)
    swap_in(spark, staged, path)


def swap_in_partitions(spark: SparkSession, staged: str, target: str) -> None:
    """Move each partition folder of the complete table ``staged`` into the table ``target``.

    Partitions that are replaced are moved aside, others stay. The emptied staging folder is removed.
    """
    for name in subfolders(spark, staged):
        swap_in(spark, f"{staged}/{name}", f"{target.rstrip('/')}/{name}")
    fs, staged_path = _fs(spark, staged)
    fs.delete(staged_path, True)


def recover_partitions(spark: SparkSession, target: str) -> None:
    """Bring back partitions of ``target`` whose replacement stopped between its two renames."""
    fs, target_path = _fs(spark, target)
    names = [s.getPath().getName() for s in fs.listStatus(target_path)] if fs.exists(target_path) else []
    for name in {n[1:].partition(".replaced-")[0] for n in names if n[0] == "." and ".replaced-" in n} - set(names):
        recover(spark, f"{target.rstrip('/')}/{name}")


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table (its ``_SUCCESS`` marker)."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders in ``path``; none when ``path`` does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n[0] not in "._")


def write_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` to ``path`` unless a complete table is already there.

    For outputs whose content is fixed by their name (a stream epoch, a numbered
    batch): a replay finds the committed output and writes nothing; output left
    by a stopped attempt is moved aside and replaced. Returns True if it wrote.
    """
    if is_committed(df.sparkSession, path):
        return False
    write_parquet(df, path, partition_by)
    return True


def publish_star(star: Star, root: str) -> DataFrame:
    """Full refresh of the four star tables under ``root``, one folder each.

    Returns (table_name, row_count) as read back from each published folder.
    """
    spark = star.fact_orders.sparkSession
    counts = []
    for name, df in star.tables().items():
        write_parquet(df, f"{root.rstrip('/')}/{name}")
        counts.append((name, spark.read.parquet(f"{root.rstrip('/')}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_star(spark: SparkSession, root: str) -> Star:
    """Open a published star and register its tables as views for SQL."""
    tables = {}
    for name, schema in STAR_TABLES.items():
        df = conform(spark.read.parquet(f"{root.rstrip('/')}/{name}"), schema, name)
        df.createOrReplaceTempView(name)
        tables[name] = spark.table(name)
    return Star(**tables)


def export_single_file(df: DataFrame, root: str, name: str) -> str:
    """Compact ``df`` into exactly one Parquet file ``root/name/name.parquet``.

    All tasks first write their rows, well compressed, into a folder of parts beside the table's
    folder. One task then copies the columns of the parts into a file in a staging folder, which takes a
    fraction of the bytes that the rows have in a shuffle. The file is renamed there, and the
    staging folder is swapped into place.
    Use for tables a downstream tool needs as one file; at scale the single
    writer task is the bottleneck, so the default sink is ``write_parquet``.
    """
    spark = df.sparkSession
    target = f"{root.rstrip('/')}/{name}"
    staged, collected = staging_path(target), staging_path(target, "parts")
    df.write.option("compression", "zstd").parquet(collected)
    spark.read.schema(df.schema).parquet(collected).coalesce(1).write.parquet(staged)
    fs, staged_path = _fs(spark, staged)
    fs.delete(_path(spark, collected), True)
    parts = [s.getPath() for s in fs.listStatus(staged_path) if s.getPath().getName().endswith(".parquet")]
    if len(parts) != 1:
        raise OSError(f"expected one data file in {staged}, found {len(parts)}")
    final_name = f"{name}.parquet"
    fs.rename(parts[0], _path(spark, f"{staged}/{final_name}"))
    for status in fs.listStatus(staged_path):
        child = status.getPath().getName()
        if child != final_name:
            fs.delete(status.getPath(), False)
    swap_in(spark, staged, target)
    return f"{target}/{final_name}"


def export_star_files(star: Star, root: str) -> DataFrame:
    """Publish the four star tables as one named Parquet file each.

    Returns (table_name, file_name below ``root``, row_count as read back).
    """
    spark = star.fact_orders.sparkSession
    rows = []
    for name, df in star.tables().items():
        path = export_single_file(df, root, name)
        rows.append((name, f"{name}/{name}.parquet", spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, file_name string, row_count bigint")


#: What an empty (not NULL) text reads as until ``_restored`` turns it back.
_EMPTY = "\x01"

#: NULL is an empty field and empty text a quoted one; quotes are doubled, outer spaces kept.
_CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
}
_CSV_READ = {**_CSV, "multiLine": "true", "emptyValue": _EMPTY, "enforceSchema": "false", "mode": "FAILFAST"}


def _restored(df: DataFrame) -> DataFrame:
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(
        *[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns]
    )


def with_headers(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Rename columns to their mixed-case CSV headers."""
    return df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])


def write_raw_csv(df: DataFrame, path: str, headers: dict[str, str]) -> None:
    """Write a raw table as headed CSV files (mixed-case headers, no index column)."""
    with_headers(df, headers).write.options(**_CSV, emptyValue='""').csv(path)


def read_raw_csv(spark: SparkSession, path: str, schema, headers: dict[str, str]) -> DataFrame:
    """Read headed CSV written by ``write_raw_csv`` with the declared schema.

    Header names are checked against the schema (case-insensitively) and a
    malformed row stops the read.
    """
    csv_schema = T.StructType([T.StructField(headers.get(f.name, f.name), f.dataType, True) for f in schema.fields])
    df = spark.read.schema(csv_schema).options(**_CSV_READ).csv(path)
    return _restored(df).toDF(*[f.name for f in schema.fields])


def register_csv(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Register the headed CSV folder ``path`` as catalog table ``database.name``.

    Columns follow the files' header; those of the raw table ``name`` get its declared
    types, others are text.
    """
    declared = {f.name: f.dataType for f in RAW_TABLES[name].fields}
    header = spark.read.options(**_CSV_READ).csv(path).columns
    schema = T.StructType([T.StructField(c, declared.get(c.lower(), T.StringType())) for c in header])
    spark.catalog.createTable(f"{database}.{name}", path=path, source="csv", schema=schema, **_CSV_READ)


def read_csv_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A raw table registered with ``register_csv``; generated ones lack two columns."""
    return conform(_restored(spark.table(f"{database}.{name}")), RAW_TABLES[name], name, ("material", "ingested_at"))
