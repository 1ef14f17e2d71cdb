"""Small file-system queries through Spark's Hadoop client (works for any URI scheme)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of several part files."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint directory.

    The folder is named from ``name`` and a random suffix; nothing is created
    until a job writes there. Raises when the session names no checkpoint
    directory, because machine-local temporary folders are not shared by the
    executors of a cluster.
    """
    import uuid

    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by all executors) to run this job")
    return f"{root.rstrip('/')}/starload/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and written to a new scratch folder.

    Later steps read the columns they need, compressed, and Spark knows their size.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, name)
    rows.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (and its parent folders); fails if it already exists."""
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file that appears whole; False if there is one already.

    Of several writers of the same path exactly one succeeds, where the store renames
    without replacing (HDFS does) and on local disks.
    """
    import uuid

    from py4j.protocol import Py4JJavaError

    fs, target = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    try:
        if fs.getUri().getScheme() != "file":
            return not fs.exists(target) and bool(fs.rename(draft, target))
        local = [jvm.java.nio.file.Path.of(fs.makeQualified(p).toUri()) for p in (target, draft)]
        jvm.java.nio.file.Files.createLink(*local)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    finally:
        if fs.exists(draft):
            fs.delete(draft, False)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def folder_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Bytes in each folder that matches a glob pattern, by full path."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p) or []
    return {str(s.getPath()): int(fs.getContentSummary(s.getPath()).getLength()) for s in found if s.isDirectory()}


class OwnFolders:
    """Folders that this object's user creates in the present run: the only ones that it can delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def _name(self, path: str) -> str:
        fs, p = _fs_path(self._spark, path)
        return str(fs.makeQualified(p))

    def new(self, path: str) -> str:
        """Note that ``path``, which must not exist yet, is about to be created here."""
        if path_exists(self._spark, path):
            raise FileExistsError(path)
        self._made.add(self._name(path))
        return path

    def __contains__(self, path: str) -> bool:
        return self._name(path) in self._made

    def delete(self, path: str) -> None:
        """Delete a folder made here; others raise ``PermissionError``."""
        if path not in self:
            raise PermissionError(f"{path} was not made in this run")
        fs, p = _fs_path(self._spark, path)
        fs.delete(p, True)
        self._made.discard(self._name(path))


class VersionedFolder:
    """A folder whose content is replaced by publishing a new version.

    Each write goes to ``<path>/run=<id>``; an empty marker
    ``<path>/_versions/<seq>_<id>`` then makes it the current content. Readers
    see the old or the new version, never a partial one, and nothing is
    deleted; superseded versions are left for a retention job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _markers(self) -> list[tuple[int, str]]:
        out = []
        for name in list_names(self.spark, f"{self.path}/_versions"):
            seq, run = name.split("_", 1)
            out.append((int(seq), run))
        return sorted(out)

    def new_version(self) -> str:
        import uuid

        return f"{self.path}/run={uuid.uuid4().hex}"

    def publish(self, version: str) -> None:
        run = version.rsplit("run=", 1)[1]
        seq = max((s for s, _ in self._markers()), default=0) + 1
        touch(self.spark, f"{self.path}/_versions/{seq:012d}_{run}")

    def current(self) -> str | None:
        markers = self._markers()
        return f"{self.path}/run={markers[-1][1]}" if markers else None
